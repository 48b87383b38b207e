"""Tests that a bucketed archive avoids downstream shuffles and a key summary avoids skew probes."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, lit, raise_error, when

from tallycast.config import ForestSettings, TrainingSettings
from tallycast.core.workspace import materialize
from tallycast.ml.model import WinnerModel, training_features
from tallycast.operators import features, history, parties, projection, standings
from tallycast.plans.forecast import forecast
from tallycast.plans.training import load_results
from tallycast.schemas import CANDIDACY_KEY, PARTY_GROUPS_SCHEMA, RESULTS_SCHEMA
from tallycast.skew import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    detection,
    summarized,
    summary,
)
from tallycast.sources.bucketed_archive import BucketedArchive
from tallycast.sources.tables import read_archive, read_table
from tests.helpers import assert_rows, counted_jobs, make_df, settings

# Synthetic name that would cause SQL injection if interpolated without escaping.
HOT_CONSTITUENCY = "At large'); ${env:HOME} \\ {0}"


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bucketed") / "it's here")
    BucketedArchive(spark, path).load(read_archive(spark, odd_dir), buckets=5)
    return path


def labelled_features(results, data_dir):
    party_groups = read_table(results.sparkSession, data_dir, "party_groups")
    return features.build_features(results, party_groups)


def make_unary_operator_param(operator):
    return pytest.param(lambda results, _: operator(results), id=operator.__name__)


@pytest.mark.parametrize(
    "operator",
    [
        labelled_features,
        make_unary_operator_param(history.align_periods),
        make_unary_operator_param(history.turnout_change),
        make_unary_operator_param(standings.contest_standings),
        make_unary_operator_param(projection.project_turnout),
        make_unary_operator_param(projection.project_votes),
        make_unary_operator_param(projection.project_next_period),
    ],
)
def test_bucketed_input_avoids_shuffle(spark, odd_dir, folder, capsys, operator):
    actual = operator(load_results(spark, folder), odd_dir)
    actual.explain("formatted")
    assert not re.search(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE)
    assert_rows(actual, operator(read_archive(spark, odd_dir), odd_dir).collect())


def test_stored_summary_is_not_applied_to_other_sources(spark, odd_dir, folder):
    results = load_results(spark, folder)
    keys = read_table(spark, odd_dir, "nominations")
    assert summary.KeySummary.known_for(results.filter("year = 2021"))
    assert not summary.KeySummary.known_for(
        results.unionByName(keys, allowMissingColumns=True)
    )
    expected = history.attach_history(keys, read_archive(spark, odd_dir)).collect()
    assert_rows(history.attach_history(keys, results), expected)


def nominee_features(keys, results):
    party_groups = make_df(
        results.sparkSession, PARTY_GROUPS_SCHEMA, [("0", "national")]
    )
    profiles = materialize(parties.party_profiles(results, party_groups, 2021))
    return features.build_scoring_features(keys, results, profiles)


@pytest.mark.parametrize("look_up", [history.attach_history, nominee_features])
def test_nominee_lookup_shuffles_only_nominee_keys(
    spark, odd_dir, folder, capsys, look_up
):
    keys = read_table(spark, odd_dir, "nominations")
    actual = look_up(keys, load_results(spark, folder))
    actual.explain("formatted")
    (exchange_input,) = re.findall(
        r"(?m)^\(\d+\) Exchange\n(.*)", capsys.readouterr().out
    )
    assert tuple(re.findall(r"(\w+)#", exchange_input)) == CANDIDACY_KEY
    assert_rows(actual, look_up(keys, read_archive(spark, odd_dir)).collect())


def test_hot_keys_on_either_side_bypass_bucketed_join(spark, tmp_path):
    constituencies = [HOT_CONSTITUENCY] * 30 + ["Popular", "Quiet"]
    rows = [
        (constituency, 2021, str(n), n, 99, "0")
        for n, constituency in enumerate(constituencies)
    ]
    nominees = [("Popular", str(n)) for n in range(40)] + [
        (HOT_CONSTITUENCY, "3"),
        ("New", "0"),
    ]
    results = materialize(make_df(spark, RESULTS_SCHEMA, rows))
    keys = make_df(
        spark, "constituency string, party string", nominees + [("Quiet", "31")] * 2
    )
    archive = BucketedArchive(spark, str(tmp_path))
    expected = nominee_features(keys, results).collect()
    with settings(spark, {MAX_GROUP_ROWS: 12}):
        archive.load(results, buckets=3)
        hot_keys = detection.find_joint_hot_keys(archive.read(), keys, ["constituency"])
        assert_rows(
            keys.filter(~hot_keys.is_listed).distinct(), [("New", "0"), ("Quiet", "31")]
        )
        assert_rows(nominee_features(keys, archive.read()), expected)


def test_reads_archive_missing_from_catalog_without_skew_probes(spark, odd_dir, folder):
    for table in spark.catalog.listTables(pattern="tallycast_results_*"):
        spark.sql(f"DROP TABLE {table.name}")
    with counted_jobs(spark) as jobs:
        results = BucketedArchive(spark, folder).read()
        projected = projection.project_next_period(results)
    assert not jobs
    assert "Exchange" not in projected._jdf.queryExecution().executedPlan().toString()
    assert_rows(results, read_archive(spark, odd_dir).collect())


def test_failed_load_preserves_last_complete_table(spark, results, tmp_path):
    archive = BucketedArchive(spark, str(tmp_path))
    source = materialize(results)
    with pytest.raises(FileNotFoundError):
        archive.read()
    archive.load(source)
    failing_expr = when(col("constituency") == "Delta", raise_error("stop")).otherwise(
        1
    )
    with pytest.raises(PySparkException):
        archive.load(source.withColumn("votes", failing_expr.cast("bigint")))
    assert_rows(archive.read(), results.collect())


def test_hot_key_is_written_and_read_by_multiple_tasks(spark, tmp_path):
    row_id = col("id")
    constituency = when(row_id % 3 == 0, HOT_CONSTITUENCY).otherwise(
        floor(row_id / 12).cast("string")
    )
    columns = [
        constituency,
        lit(2021),
        row_id.cast("string"),
        row_id,
        row_id + 9,
        lit("0"),
    ]
    results = materialize(
        spark.range(6000, numPartitions=6).select(columns).toDF(*RESULTS_SCHEMA.names)
    )
    archive = BucketedArchive(spark, str(tmp_path))
    with settings(spark, {MAX_GROUP_ROWS: 500, "spark.sql.adaptive.enabled": False}):
        archive.load(results, buckets=8)
        with counted_jobs(spark) as jobs:
            hot_keys = detection.find_hot_keys(archive.read(), ["constituency"])
        non_hot_df = archive.read().filter(~hot_keys.is_listed)
        assert not jobs and len(non_hot_df.collect()) == 4000
        ranked = standings.contest_standings(archive.read())
    scan = non_hot_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 4000
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.glob("*/*.parquet"))
        < 800
    )
    assert_rows(ranked, standings.contest_standings(results).collect())


def test_key_summary_detects_hot_keys_for_any_key_column_without_jobs(
    spark, tight_limits
):
    rows = [(None if n % 2 else HOT_CONSTITUENCY, str(n)) for n in range(40)] + [
        ("Small", "0")
    ]
    df = make_df(spark, "constituency string, party string", rows)
    with summarized(df, CANDIDACY_KEY), counted_jobs(spark) as jobs:
        hot_keys = detection.find_hot_keys(df, ["constituency"])
        assert detection.find_hot_keys(df, ["party"]) is None
        assert detection.find_hot_keys(df, CANDIDACY_KEY) is None
    assert not jobs
    assert_rows(df.filter(~hot_keys.is_listed), [("Small", "0")])


def test_forecast_probes_unbucketed_input_once_and_skips_bucketed_input(
    spark, odd_dir, folder, tmp_path, monkeypatch
):
    results = read_archive(spark, odd_dir)
    party_groups = read_table(spark, odd_dir, "party_groups")
    small_settings = TrainingSettings(forest=ForestSettings(trees=2, max_depth=3))
    WinnerModel.train(
        training_features(results, party_groups, small_settings), small_settings
    ).save(f"{tmp_path}/model")
    probe_calls = []
    original_probe = summary.oversized_groups

    def probe_spy(keys, *args):
        probe_calls.append(tuple(keys.columns))
        return original_probe(keys, *args)

    for module in (summary, detection):
        monkeypatch.setattr(module, "oversized_groups", probe_spy)
    with settings(spark, {MAX_BROADCAST_BYTES: 1}):
        unbucketed, bucketed = (
            forecast(df, party_groups, f"{tmp_path}/model", f"{tmp_path}/{name}").table
            for name, df in (
                ("plain", results),
                ("bucketed", load_results(spark, folder)),
            )
        )
    assert probe_calls == [CANDIDACY_KEY]
    assert_rows(bucketed, unbucketed.collect())
