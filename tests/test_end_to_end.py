"""End-to-end tests from CSV input to forecast, covering the jobs and the CLI."""

import csv

import pytest

from tallycast import cli
from tallycast.config import ForestSettings, TrainingSettings
from tallycast.plans.preprocess import JunkCountError, preprocess_files
from tallycast.queries import ingest_sql, models
from tallycast.sources.sheet_files import SheetFile
from tests import small_election
from tests.helpers import assert_rows, run_sql

TINY_SETTINGS = TrainingSettings(
    forest=ForestSettings(trees=3, max_depth=3, min_leaf_rows=1)
)


@pytest.fixture
def files(tmp_path):
    (tmp_path / "2016.csv").write_text(small_election.PAIR_SHEET)
    (tmp_path / "2021.csv").write_text(small_election.TRIPLET_SHEET)
    return [
        SheetFile(str(tmp_path / "2016.csv"), 2016, "pair"),
        SheetFile(str(tmp_path / "2021.csv"), 2021, "triplet"),
    ]


def read_output_csv(output_dir):
    lines_per_file = [
        path.read_text().splitlines() for path in output_dir.glob("*.csv")
    ]
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def test_preprocessing_publishes_results_and_audits_every_line(spark, files, tmp_path):
    for _ in range(2):
        output = preprocess_files(spark, files, str(tmp_path / "out"), strict=True)
        assert_rows(output.table, small_election.RESULTS)
    assert_rows(
        output.reports["line_audit"], [(1, 5, 1, 1, 0, 3, 8), (2, 4, 0, 0, 0, 4, 8)]
    )
    assert_rows(output.reports["table_profile"], [(16, 0, "2016,2021", 4, 4)])
    assert output.reports["preview"].first() == small_election.RESULTS[0]
    reasons = sorted(
        row["reason"] for row in read_output_csv(tmp_path / "out/dropped_lines")
    )
    assert reasons == ["no_name", "no_total"]


def test_malformed_count_fails_strict_mode_and_excess_votes_only_warn(
    spark, files, tmp_path, caplog
):
    # Two synthetic invalid lines: a non-numeric count, and votes that exceed the total.
    invalid_lines = "5,Junk,10,b,many,,,,,,,\n6,Over,10,b,11,,,,,,,\n"
    (tmp_path / "2021.csv").write_text(small_election.TRIPLET_SHEET + invalid_lines)
    with pytest.raises(JunkCountError, match="junk_count in sheet 2"):
        preprocess_files(spark, files, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()

    output = preprocess_files(spark, files, str(tmp_path / "out"))
    assert_rows(
        output.table, [*small_election.RESULTS, ("Over", 2021, "Blue", 11, 10, "Blue")]
    )
    assert "1 result rows have more votes" in caplog.text


def test_corrupted_sheets_yield_one_prediction_per_constituency(spark, odd_dir):
    rows = sorted(models.run_sheets_to_forecast(spark, odd_dir).collect())
    _, contests = run_sql(
        odd_dir,
        f"""SELECT constituency, list(DISTINCT party), winning_party
            FROM ({ingest_sql.SHEET_RESULTS}) WHERE year = 2021 GROUP BY ALL""",
    )
    assert rows[0].constituency == ""
    for row, (constituency, parties, winner) in zip(
        rows, sorted(contests), strict=True
    ):
        assert (row.constituency, *row[4:]) == (constituency, len(parties), winner)
        assert row.predicted_winning_party in {contest[2] for contest in contests}
        assert row.runner_up_party in (parties if len(parties) > 1 else ["None"])


def test_cli_commands_chain_through_output_files(spark, files, tmp_path, capsys):
    (tmp_path / "groups.csv").write_text("party,group_name\nBlue,national\n")
    sheet_args = " ".join(
        f"--sheet {file.path} {file.year} {file.layout}" for file in files
    )
    common_args = (
        f"--results {tmp_path}/pre/results --party-groups {tmp_path}/groups.csv"
    )
    common_args += f" --model {tmp_path}/model"
    for command in (
        f"preprocess {sheet_args} --output {tmp_path}/pre",
        f"train {common_args} --trees 3 --min-leaf-rows 1",
        f"evaluate {common_args} --output {tmp_path}/evaluation",
        f"forecast {common_args} --output {tmp_path}/next --newcomer 2 --local-strength",
    ):
        cli.main(command.split())
    assert "seat_pct" in capsys.readouterr().out
    constituencies = sorted(
        row["constituency"] for row in read_output_csv(tmp_path / "next/forecast")
    )
    assert constituencies == ["Alpha", "Beta", "Delta", "Gamma"]


def test_query_command_saves_all_rows(spark, supplied_dir, tmp_path):
    cli.main(
        [
            "query",
            "period_profile",
            "--data",
            supplied_dir,
            "--save",
            str(tmp_path / "rows"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 4
