"""Test CSV input and output, sheet files, the year-partitioned store and scratch storage."""

import csv
import io
from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from tallycast.core.files import CommitLog
from tallycast.core.workspace import get_application_folder, materialize, scratch_scope
from tallycast.functions.csv_cells import split_record
from tallycast.plans.archive import append_projected_period
from tallycast.plans.preprocess import UnclosedQuoteError, preprocess_files
from tallycast.schemas import FORECAST_SCHEMA, RESULTS_SCHEMA
from tallycast.sources import csv_tables, records
from tallycast.sources.period_store import PeriodStore
from tallycast.sources.sheet_files import LINES_PER_SHEET, SheetFile, read_sheet_files
from tests import small_election
from tests.helpers import assert_rows, make_df, settings

# Synthetic names that CSV writers and readers tend to corrupt.
EDGE_CASE_NAMES = [
    "",
    " ",
    " a ",
    "\tb",
    "a,b",
    '"',
    '""',
    '"a",b',
    'a"',
    "a\nb",
    "a\r\nb",
    "a\rb",
]
EDGE_CASE_NAMES += ["\n", "\r", "\\", 'a\\"', "#a", "None", "NA", "東𝒜"]
EDGE_CASE_NAMES += ["\N{BYTE ORDER MARK}a", "a\x00", "x" * 9000]


def test_results_csv_round_trips_after_overwrite(spark, tmp_path):
    rows = [(name, 2021, name, -1, None, name) for name in EDGE_CASE_NAMES]
    rows += [("a", 2016, "b", None, 2**62, None)] * 2
    for _ in range(2):
        csv_tables.write_results(make_df(spark, RESULTS_SCHEMA, rows), str(tmp_path))
    assert_rows(csv_tables.read_results(spark, str(tmp_path)), rows)


def test_forecast_csv_preserves_none_string_and_float_precision(spark, tmp_path):
    rows = [("", "Red", 0.1 + 0.2, "None", 1)]
    csv_tables.write_forecast(make_df(spark, FORECAST_SCHEMA, rows), str(tmp_path))
    assert csv_tables.read_forecast(spark, str(tmp_path)).collect() == rows


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_large_external_csv_is_read_in_multiple_partitions(spark, tmp_path, gap):
    path = tmp_path / "results.csv"
    lines = [",".join(RESULTS_SCHEMA.names), *[f'"A,{gap}""B""",2021,NA,,7,""'] * 200]
    path.write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual_df = csv_tables.read_results(spark, str(path))
        assert_rows(actual_df, [(f'A,{gap}"B"', 2021, "NA", None, 7, "")] * 200)
        with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
            assert actual_df.select(spark_partition_id()).distinct().count() > 1


def test_parallel_read_of_multiline_results_matches_csv_module(spark, tmp_path):
    rng, expected = Random(5), []
    # Synthetic names that consist of CSV special characters or look like complete records.
    tokens = ["a", ",", '"', "\n", "\r\n", "\r", " ", "東", "\nX,2016,Y,1,2,Z\n"]
    line_endings = {
        "crlf [1].csv": "\r\n",
        "lf é%20.csv": "\n",
        "cr.csv": "\r",
        "plain.csv": "\n",
    }
    for filename, line_ending in line_endings.items():
        file_tokens = tokens[:3] if filename == "plain.csv" else tokens
        with open(tmp_path / filename, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(
                file, lineterminator=line_ending, quoting=csv.QUOTE_NONNUMERIC
            )
            writer.writerow(RESULTS_SCHEMA.names)
            for n in range(150):
                constituency, party, winner = (
                    "".join(rng.choices(file_tokens, k=4)) for _ in range(3)
                )
                writer.writerow([constituency, 2021, party, n, 2**40, winner])
            file.write(f'O"Hara,2016,5",1,2,x\rmixed,2016,ends,1,2,x\n{line_ending}')
        with open(tmp_path / filename, newline="", encoding="utf-8") as file:
            parsed_rows = [row for row in csv.reader(file) if row][1:]
        expected += [
            (a, int(b), c, int(d), int(e), f) for a, b, c, d, e, f in parsed_rows
        ]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        actual_df = csv_tables.read_results(spark, str(tmp_path))
    assert_rows(actual_df, expected)
    files_per_dir = Counter(path.rpartition("/")[0] for path in actual_df.inputFiles())
    assert max(files_per_dir.values()) >= 9


@pytest.mark.parametrize("name", ["A", '"A\nB"'])
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            "party,year,constituency,votes,total_votes,winning_party\n{}",
            "header does not conform",
        ),
        (",".join(RESULTS_SCHEMA.names) + "\n{}\nC,soon,Red,1,2,Red", "MALFORMED"),
        (
            ",".join(RESULTS_SCHEMA.names)
            + '\n{}\n"C,2021,Red,1,2,Red\nD,2021,Red,1,2,Red',
            "never closes",
        ),
    ],
)
def test_read_results_rejects_mismatched_header_or_malformed_row(
    spark, tmp_path, name, text, complaint
):
    path = tmp_path / "results.csv"
    path.write_text(text.format(f"{name},2021,Red,1,2,Red"))
    with pytest.raises(Exception, match=complaint):
        csv_tables.read_results(spark, str(path)).collect()


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_results_does_not_overwrite_unrelated_files(results, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_tables.write_results(results, str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def write_sheet_file(directory, filename, text):
    (directory / filename).write_bytes(text.encode())
    return SheetFile(str(directory / filename), 2016, "pair")


def test_split_sheet_file_preserves_order_and_multiline_records(spark, tmp_path):
    templates = [
        "plain {},1",
        '"two\nlines {}",2',
        'x,"a\n\n""b"" {}\n","c\nd"',
        'O"Brien {},3',
        "",
    ]
    data_records = [templates[i % 5].format(i) for i in range(400)] + ["last,0"]
    text = "\n".join(['\N{BYTE ORDER MARK}"Na\nme",Total', *data_records])
    files = [
        write_sheet_file(tmp_path, "z é%20.csv", text),
        write_sheet_file(tmp_path, "a.csv", "Name,Total\r\nonly,1\r\n"),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        sheets_df, lines_df = read_sheet_files(spark, files)
    expected_headers = [(1, '"Na\nme",Total'), (2, "Name,Total")]
    assert_rows(sheets_df.select("sheet_id", "header_line"), expected_headers)
    actual = sorted(lines_df.collect())
    assert [row.line_text for row in actual] == [*data_records, "only,1"]
    assert actual[-1].line_id == 2 * LINES_PER_SHEET + 2


def assert_matches_csv_module(spark, directory, texts):
    files = [
        write_sheet_file(directory, f"{n}.csv", f"Name\n{text}")
        for n, text in enumerate(texts)
    ]
    _, lines_df = read_sheet_files(spark, files)
    actual = (
        lines_df.orderBy("line_id").select(split_record(col("line_text"))).collect()
    )
    expected = [
        fields or [""] for text in texts for fields in csv.reader(io.StringIO(text))
    ]
    assert [row[0] for row in actual] == expected


def test_quote_in_unquoted_field_is_literal_with_or_without_multiline_fields(
    spark, tmp_path
):
    texts = ['O"Hara,"x\ny",7,10\n', 'A,Raj 5",7,10\n', 'B,"x\ny" z,"\n",1\nC,5",2\n']
    assert_matches_csv_module(spark, tmp_path, texts)


def test_random_quoting_matches_csv_module_across_splits(spark, tmp_path, monkeypatch):
    rng = Random(3)
    # Random CSV special characters, with a suffix that closes any open quoted field.
    texts = ["".join(rng.choices('aa,,""\n', k=3000)) + 'a"\n' for _ in range(3)]
    monkeypatch.setattr(records, "_LINES_PER_STRETCH", 3)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        assert_matches_csv_module(spark, tmp_path, texts)


def test_read_sheet_files_handles_leading_blank_lines_and_empty_files(spark, tmp_path):
    files = [
        write_sheet_file(tmp_path, "a.csv", "\n\nName\nAsh\n"),
        write_sheet_file(tmp_path, "b.csv", ""),
    ]
    sheets_df, lines_df = read_sheet_files(spark, files)
    assert_rows(sheets_df.select("sheet_id", "header_line"), [(1, "Name"), (2, "")])
    assert_rows(lines_df, [(LINES_PER_SHEET + 4, 1, "Ash")])


def test_unclosed_quote_rejects_only_its_line_or_raises_in_strict_mode(spark, tmp_path):
    header = "Name,Red,Votes,Total\n"
    files = [
        write_sheet_file(
            tmp_path, "a.csv", header + '"A\nsh",x,1,9\nBeech,"open,2,9\nCedar,y,3,9\n'
        ),
        write_sheet_file(tmp_path, "b.csv", header + '"Elm",z,4,9\n'),
        write_sheet_file(tmp_path, "c.csv", '"' + header + "Fir,z,5,9\n"),
    ]
    with pytest.raises(
        UnclosedQuoteError, match=f"sheet 1, line {LINES_PER_SHEET + 4}"
    ):
        preprocess_files(spark, files, f"{tmp_path}/strict", strict=True)
    assert not (tmp_path / "strict").exists()

    output = preprocess_files(spark, files, f"{tmp_path}/out")
    valid_df = output.table.select("constituency", "votes")
    assert_rows(valid_df, [("A Sh", 1), ("Cedar", 3), ("Elm", 4)])
    rejected_df = spark.read.csv(
        f"{tmp_path}/out/dropped_lines", header=True, escape='"'
    )
    assert_rows(
        rejected_df.select("sheet_id", "reason", "line_text"),
        [
            ("1", "unclosed_quote", 'Beech,"open,2,9'),
            ("3", "unclosed_quote", '"' + header.strip()),
            ("3", "no_total", "Fir,z,5,9"),
        ],
    )
    audit_df = output.reports["line_audit"].select(
        "sheet_id", "n_lines", "n_junk", "n_accepted"
    )
    assert_rows(audit_df, [(1, 3, 1, 2), (2, 1, 0, 1), (3, 2, 1, 0)])


def goes_on_after_its_end_quote(line):
    _, _, after_quote = line.replace('""', "x").partition('"')
    return after_quote[:1] not in ("", ",")


def reference_records(lines, max_lines, isolate_stray_quotes=False):
    """Yield each record's first line number and text, using the csv module to find record boundaries."""
    start = 0
    while start < len(lines):
        lookahead = lines[start : start + max_lines]
        reader = csv.reader([f"{line}\n" for line in [*lookahead, "beyond"]])
        next(reader)
        n_lines = reader.line_num if reader.line_num <= len(lookahead) else 1
        if isolate_stray_quotes and any(
            map(goes_on_after_its_end_quote, lookahead[1:n_lines])
        ):
            n_lines = 1
        yield start + 1, "\n".join(lines[start : start + n_lines])
        start += n_lines


@pytest.mark.parametrize("max_lines", [1, 3, 1000])
def test_read_records_recovers_after_unclosed_quote(
    spark, tmp_path, monkeypatch, max_lines
):
    # Random CSV special characters, with a suffix that leaves a quoted field unclosed.
    text = "".join(Random(max_lines).choices('aa,,""\n\n', k=3000)) + 'a"\n"open\nlast'
    monkeypatch.setattr(records, "_LINES_PER_STRETCH", 3)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        actual_df = records.read_records(
            spark, [write_sheet_file(tmp_path, "a.csv", text).path], max_lines
        )
    assert_rows(actual_df.drop("file"), reference_records(text.split("\n"), max_lines))


def test_isolating_stray_quote_preserves_subsequent_quoted_lines(spark, tmp_path):
    body = 'Ash,"stray,1,9\nBeech,y,2,9\n"Cedar",y,3,9\n"E\nlm","z\n",4,9\n'
    files = [write_sheet_file(tmp_path, "a.csv", f"Name,Red,Votes,Total\n{body}")]
    assert read_sheet_files(spark, files)[1].count() == 2

    output = preprocess_files(
        spark, files, f"{tmp_path}/out", isolate_stray_quotes=True
    )
    valid_df = output.table.select("constituency", "votes")
    assert_rows(valid_df, [("Beech", 2), ("Cedar", 3), ("E Lm", 4)])
    rejected_df = spark.read.csv(
        f"{tmp_path}/out/dropped_lines", header=True, escape='"'
    )
    assert_rows(
        rejected_df.select("reason", "line_text"),
        [("unclosed_quote", 'Ash,"stray,1,9')],
    )


def test_stray_quotes_are_isolated_across_splits(spark, tmp_path, monkeypatch):
    # Random CSV special characters.
    text = "".join(Random(11).choices('aa,,""\n\n', k=4000)) + "last"
    paths = [write_sheet_file(tmp_path, "a.csv", text).path]
    lines = text.split("\n")
    monkeypatch.setattr(records, "_LINES_PER_STRETCH", 3)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        actual_df = records.read_records(spark, paths, 1000, isolate_stray_quotes=True)
    expected = list(reference_records(lines, 1000, isolate_stray_quotes=True))
    assert len(list(reference_records(lines, 1000))) < len(expected) < len(lines)
    assert_rows(actual_df.drop("file"), expected)


def test_rejects_missing_sheet_file_or_unknown_layout(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sheet_files(spark, [SheetFile(str(tmp_path), 2016, "pair")])
    with pytest.raises(ValueError, match="layout"):
        SheetFile("a.csv", 2016, "quad")


def test_rerun_overwrites_only_projected_partition(spark, results, tmp_path):
    stale_df = make_df(spark, RESULTS_SCHEMA, [("Stale", 2026, "Red", 1, 1, "Red")])
    store = PeriodStore(spark, str(tmp_path / "store"))
    store.load(results.union(stale_df))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("store/*/year=2021/*")
    }
    first_run_rows = append_projected_period(store).collect()
    assert_rows(append_projected_period(store), first_run_rows)
    assert_rows(store.read().filter("year < 2026"), small_election.RESULTS)
    assert len(first_run_rows) == len(small_election.RESULTS) + 8
    assert original_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_failed_load_or_replace_preserves_last_committed_table(
    spark, results, tmp_path
):
    def inject_failure(df):
        return df.filter(assert_true(col("constituency") != "Delta").isNull())

    store = PeriodStore(spark, str(tmp_path))
    source_df = materialize(results.repartition(4))
    with pytest.raises(PySparkException):
        store.load(inject_failure(source_df))
    assert not store.is_loaded()
    store.load(source_df)
    committed_rows = append_projected_period(store).collect()
    with pytest.raises(PySparkException):
        store.replace(2026, inject_failure(source_df.withColumn("year", lit(2026))))
    assert_rows(store.read(), committed_rows)
    assert_rows(append_projected_period(store), committed_rows)


def test_empty_projection_clears_its_partition(spark, tmp_path):
    store = PeriodStore(spark, str(tmp_path / "store"))
    store.load(make_df(spark, RESULTS_SCHEMA, [("Stale", 2026, "Red", 1, 1, "Red")]))
    assert append_projected_period(store).isEmpty()


def test_commit_log_returns_latest_entry(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() is None
    for i in range(10):
        log.append({"number": i, "text": "東"})
        assert CommitLog(spark, str(tmp_path)).latest() == {"number": i, "text": "東"}


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = Path(materialize(outer_df).inputFiles()[0].removeprefix("file:"))
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_application_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
