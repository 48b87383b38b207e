"""Test that stratified splits and folds are exactly sized, randomized and reproducible."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, floor, format_string, when

from tallycast.config import SplitSettings
from tallycast.ml.splits import split_sizes, stratified_split, with_folds
from tallycast.queries import features, features_sql
from tests.helpers import assert_rows, make_df, run_sql


@pytest.fixture
def labelled(spark):
    label = (
        when(col("id") == 0, "lone").when(col("id") % 50 == 1, "rare").otherwise("big")
    )
    return spark.range(30_001).select(
        format_string("place %05d", floor(col("id") / 10)).alias("constituency"),
        (col("id") % 10).cast("string").alias("party"),
        label.alias("winning_party"),
    )


@pytest.mark.parametrize(
    ("sizes", "test_rows"),
    [
        ([1], [0]),
        ([2], [1]),
        ([1, 3, 3, 3], [0, 1, 1, 0]),
        ([2, 9, 14], [0, 2, 3]),
        ([4 * 10**12 + 1, 10**12], [8 * 10**11 + 1, 2 * 10**11]),
    ],
)
def test_split_sizes_allocates_test_rows_by_largest_remainder(spark, sizes, test_rows):
    class_counts_df = make_df(
        spark, "winning_party string, n_rows bigint", list(zip("abcd", sizes))
    )
    expected = [
        (label, n_test, n_rows - n_test)
        for label, n_rows, n_test in zip("abcd", sizes, test_rows)
    ]
    assert_rows(split_sizes(class_counts_df), expected)


@pytest.mark.parametrize("tables", ["supplied_dir", "odd_dir", "empty_dir"])
def test_train_counts_per_class_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_df = features.stratified_split(spark, data_dir)
    _, class_weights = run_sql(data_dir, features_sql.CLASS_WEIGHTS)
    train_counts_df = (
        split_df.filter("data_split = 'train'").groupBy("winning_party").count()
    )
    assert_rows(train_counts_df, [row[:2] for row in class_weights])


def test_split_depends_on_seed_but_not_partitioning_or_name_order(labelled):
    def collect_test_set(df, seed=42):
        split_df = stratified_split(df, SplitSettings(seed=seed))
        return set(split_df.filter("data_split = 'test'").collect())

    test_set = collect_test_set(labelled)
    assert Counter(row.winning_party for row in test_set) == {"big": 5880, "rare": 120}
    assert (
        collect_test_set(labelled.repartition(5).sortWithinPartitions(desc("party")))
        == test_set
    )
    assert len(collect_test_set(labelled, seed=7) & test_set) == pytest.approx(
        len(test_set) / 5, rel=0.15
    )
    n_first_half = sum(row.constituency < "place 01500" for row in test_set)
    assert n_first_half == pytest.approx(len(test_set) / 2, rel=0.1)


def test_folds_are_balanced_and_grouped_by_constituency(labelled, request):
    folds = (
        with_folds(labelled, 5, seed=1)
        .select("constituency", "fold")
        .distinct()
        .collect()
    )
    assert sorted(Counter(row.fold for row in folds).values()) == [
        600,
        600,
        600,
        600,
        601,
    ]
    request.getfixturevalue("tight_limits")
    repartitioned_folds_df = with_folds(labelled.repartition(3), 5, seed=1)
    assert_rows(repartitioned_folds_df.select("constituency", "fold").distinct(), folds)
