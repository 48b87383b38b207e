"""Test that hot keys are detected and distributed across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, floor, row_number, when

from tallycast.skew import MAX_GROUP_ROWS, detection, lookup, number_rows
from tallycast.skew.detection import find_hot_keys
from tests.helpers import assert_rows, make_df, settings


def make_skewed_df(spark, n_rows):
    """Build a DataFrame with a third of its rows duplicated under one key and the rest in groups of ten."""
    is_hot = col("id") % 3 == 0
    return spark.range(n_rows, numPartitions=8).select(
        when(is_hot, -1).otherwise(floor(col("id") / 15)).alias("key"),
        when(is_hot, 0).otherwise(col("id") % 4).alias("value"),
    )


def test_find_hot_keys_flags_only_oversized_groups(spark):
    df = make_skewed_df(spark, 1_200_000)
    hot_keys = find_hot_keys(df, ["key"])
    assert_rows(df.filter(hot_keys.is_listed).select("key").distinct(), [(-1,)])
    assert find_hot_keys(df.filter("key >= 0"), ["key"]) is None


def test_number_rows_distributes_exact_duplicates_across_tasks(spark):
    df = make_skewed_df(spark, 9000)
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        numbered_df = number_rows(df, ["key"], ["-value"], "position")
    position = row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_rows(numbered_df, df.withColumn("position", position).collect())
    assert len(numbered_df.inputFiles()) >= 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("n_keys", [0, 2, 30])
def test_lookup_matches_plain_join_for_any_table_size(spark, tight_limits, how, n_keys):
    df = make_skewed_df(spark, 600).union(
        make_df(spark, "key long, value long", [(None, 1)] * 20)
    )
    lookup_df = make_df(
        spark, "key long, label string", [(key - 1, str(key)) for key in range(n_keys)]
    )
    assert_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how).collect()
    )


def test_lookup_does_not_broadcast_very_wide_rows(spark, tight_limits, capsys):
    df = spark.range(5).withColumnRenamed("id", "key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for label, expect_broadcast in (("short", True), ("long" * 1000, False)):
            lookup(
                df, make_df(spark, "key long, label string", [(1, label)]), ["key"]
            ).explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="equal types"):
        lookup(
            make_skewed_df(spark, 6),
            make_df(spark, "key int, label string", [(1, "a")]),
            ["key"],
        )


def test_all_hot_keys_are_distributed_when_key_list_limit_is_exceeded(
    spark, monkeypatch, capsys
):
    df = spark.range(900).select((col("id") % 3).alias("key"), "id")
    monkeypatch.setattr(detection, "_MOST_LISTED_KEYS", 2)
    with settings(spark, {MAX_GROUP_ROWS: 50}):
        numbered_df = number_rows(df, ["key"], ["id"], "position")
    numbered_df.explain()
    assert "row_number" not in capsys.readouterr().out
    assert_rows(numbered_df, [(n % 3, n, n // 3 + 1) for n in range(900)])


def test_large_lookup_table_size_check_does_not_collect_table(
    spark, tight_limits, monkeypatch
):
    df, collect_results = spark.range(500), []
    original_collect = type(df).collect
    monkeypatch.setattr(type(df), "toArrow", None)
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collect_results.append(original_collect(self))
        or collect_results[-1],
    )
    joined_df = lookup(df, df.groupBy("id").count(), ["id"])
    assert sum(map(len, collect_results)) == 1
    assert joined_df.filter("count = 1").count() == 500
