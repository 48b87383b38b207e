"""Test StoredTable upserts, batch replays and interrupted writes, and the merge job built on it."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, format_string, md5, when

from tallycast.core.files import CommitLog
from tallycast.plans.archive import MergedResults
from tallycast.queries import archive_sql
from tallycast.sources import keyed
from tallycast.sources.stored_table import StoredTable
from tallycast.sources.tables import read_archive, read_table
from tests.helpers import assert_matches_sql, assert_rows, make_df, settings

TABLE_SCHEMA = "place string, party string, votes bigint"
COLUMN_NAMES = ("place", "party", "votes")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), TABLE_SCHEMA, ["place", "party"])


def test_repeated_upserts_keep_latest_value_and_compact_segments(
    spark, table, tmp_path
):
    assert table.is_new() and table.read().isEmpty()
    rng, expected = Random(0), {}
    for i in range(10):
        updates = {(rng.choice("abcdef"), rng.choice("xy")): i for _ in range(i % 5)}
        expected |= updates
        table.upsert(
            make_df(
                spark, TABLE_SCHEMA, [(*key, votes) for key, votes in updates.items()]
            )
        )
        assert_rows(table.read(), [(*key, votes) for key, votes in expected.items()])
    assert len(CommitLog(spark, str(tmp_path)).latest()["segments"]) == 3
    assert table.obsolete_folders() == [f"{tmp_path}/segment={i}" for i in range(8)]

    reopened_table = StoredTable(spark, str(tmp_path), TABLE_SCHEMA, ["place", "party"])
    keys_df = make_df(spark, "place string", [("c",), ("c",), ("z",)])
    expected_matches = [
        (*key, votes) for key, votes in expected.items() if key[0] == "c"
    ]
    assert expected_matches
    assert_rows(reopened_table.read_matching(keys_df, ["place"]), expected_matches)


def test_accumulate_is_idempotent_on_batch_replay(spark, table):
    for batch_id in (0, 0, 1, 1):
        table.accumulate(make_df(spark, TABLE_SCHEMA, [("a", "x", 5)]), batch_id)
    assert_rows(table.read(), [("a", "x", 10)])
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        table.upsert(table.read(), batch_id=0)


def test_uncommitted_writes_are_not_visible(spark, table, monkeypatch):
    table.upsert(make_df(spark, TABLE_SCHEMA, [("a", "x", 1)]))
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "append", lambda *_: None)
        table.upsert(make_df(spark, TABLE_SCHEMA, [("a", "x", 2), ("lost", "x", 2)]))
    table.upsert(make_df(spark, TABLE_SCHEMA, [("b", "x", 3)]))
    assert_rows(table.read(), [("a", "x", 1), ("b", "x", 3)])


def test_merge_is_idempotent_and_independent_of_batch_order(spark, odd_dir, tmp_path):
    updates_df = read_table(spark, odd_dir, "count_updates")
    for batch_index in (2, 0, 1, 2):
        merged_results = MergedResults(spark, str(tmp_path))
        merged_results.start_from(read_archive(spark, odd_dir))
        merged_results.merge(updates_df.filter(col("update_id") % 3 == batch_index))
    assert_matches_sql(merged_results.read(), odd_dir, archive_sql.MERGED_RESULTS)
    assert_rows(
        merged_results.set_aside(),
        updates_df.filter("total_votes IS NULL").distinct().collect(),
    )


def make_large_skewed_df(spark):
    """Build a DataFrame where one `place` key has a third of the rows and the others at most two each."""
    row_id = col("id")
    place = when(row_id % 3 == 0, "hot").otherwise(
        md5(floor(row_id / 2).cast("string"))
    )
    return (
        spark.range(120_000)
        .select(place, row_id.cast("string"), row_id)
        .toDF(*COLUMN_NAMES)
    )


def test_small_batch_lookup_avoids_full_table_scan(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "_ROWS_PER_GROUP", 200)
    table.upsert(make_large_skewed_df(spark))
    batch_df = make_large_skewed_df(spark).filter("votes < 60 AND place <> 'hot'")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = table.read_matching(batch_df, ["place"])
        assert_rows(matched_df, batch_df.collect())
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 31 * 200


@pytest.mark.parametrize("kind", ["string", "bigint"])
@pytest.mark.parametrize(
    ("batch", "most_read"),
    [
        ("n BETWEEN 41000 AND 45999", 5_400),
        ("n < 2500 OR n >= 117500 OR n = 60000", 5_800),
        ("n % 24 = 0", 120_000),
    ],
)
def test_large_batch_lookup_scans_only_matching_key_ranges(
    spark, monkeypatch, kind, batch, most_read
):
    monkeypatch.setattr(keyed, "_ROWS_PER_GROUP", 200)
    row_id = col("id")
    place = (
        format_string("Ward 𝒜%06d", row_id)
        if kind == "string"
        else row_id * 7 - 300_000
    )
    df = spark.range(120_000).select(place.alias("place"), row_id.alias("n"))
    sorted_df = keyed.materialize_sorted(df, ["place"])
    batch_df = df.filter(batch)
    null_key_df = make_df(spark, f"place {kind}, n bigint", [(None, 0)])
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = keyed.matching(sorted_df, batch_df.union(null_key_df), ["place"])
        assert_rows(matched_df, batch_df.collect())
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 5000 <= scan.metrics().apply("numOutputRows").value() <= most_read


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_sparse_key_lookup_scans_only_matching_row_groups(spark, monkeypatch, kind):
    monkeypatch.setattr(keyed, "_ROWS_PER_GROUP", 20)
    monkeypatch.setattr(keyed, "_BYTES_WORTH_A_KEY", 1)
    row_id = col("id")
    # Synthetic names that would break a SQL string literal unless escaped.
    place = (
        format_string("𝒜'\\ ${x} %06d", row_id)
        if kind == "string"
        else row_id + -(2**63)
    )
    df = spark.range(120_000).select(place.alias("place"), row_id.alias("n"))
    sorted_df = keyed.materialize_sorted(df, ["place"])
    batch_df = df.filter("n % 100 = 0")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = keyed.matching(sorted_df, batch_df, ["place"])
        assert_rows(matched_df, batch_df.collect())
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1210 * 20

    monkeypatch.setattr(keyed, "_MOST_LISTED_KEYS", 1199)
    assert_rows(keyed.matching(sorted_df, batch_df, ["place"]), batch_df.collect())


def test_hot_leading_key_is_written_by_multiple_tasks(spark, table, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.upsert(make_large_skewed_df(spark))
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("segment=0/*.parquet")
    ]
    assert sum(rows_per_file) == 120_000 and max(rows_per_file) < 25_000
