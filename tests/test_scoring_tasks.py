"""Test how rows are partitioned for scoring with a large forest, using synthetic data."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lower, spark_partition_id, xxhash64

from tallycast.core.workspace import materialize
from tallycast.ml import forest, scoring
from tallycast.ml.encoding import assemble_features
from tallycast.ml.model import WinnerModel, predict, training_features
from tallycast.operators.features import build_features
from tallycast.skew import number_rows
from tests.helpers import assert_rows, settings
from tests.test_training_steps import TINY_SETTINGS


def test_large_forest_scores_without_materializing_features(
    results, party_groups, monkeypatch
):
    monkeypatch.setattr(forest, "_MOST_DRIVER_BYTES", 0)
    model = WinnerModel.train(
        training_features(results, party_groups, TINY_SETTINGS), TINY_SETTINGS
    )
    features_df = build_features(results, party_groups)
    materialized_df = scoring.stored_for_scoring(
        assemble_features(features_df, model.encoders)
    )
    monkeypatch.setattr(
        scoring, "stored_for_scoring", lambda _: pytest.fail("rows were stored")
    )
    assert_rows(
        model.score(features_df),
        predict(model.forest, model.classes, materialized_df).collect(),
    )
    with pytest.raises(PySparkException, match="party encoder has not seen"):
        model.score(features_df.withColumn("party", lower("party"))).collect()


def test_single_partition_input_is_materialized_for_scoring(spark):
    assert scoring.partition_for_scoring(
        spark.range(100).repartition("id").limit(50)
    ).inputFiles()


def test_number_rows_uses_one_partition_per_core_for_medium_table(spark):
    n_cores = spark.sparkContext.defaultParallelism
    key = (col("id") % (15_000 * n_cores)).alias("key")
    df = materialize(
        spark.range(60_000 * n_cores).select(key, xxhash64("id").alias("value"))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        numbered_df = number_rows(df, ["key"], ["value"], "position")
        partition_sums = (
            numbered_df.groupBy(spark_partition_id()).sum("position").collect()
        )
    assert len(partition_sums) == n_cores
    assert (
        sum(total for _, total in partition_sums) == (1 + 2 + 3 + 4) * 15_000 * n_cores
    )
