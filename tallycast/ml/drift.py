"""Measure feature drift between training and scoring data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, inline, stddev_pop, try_divide

from tallycast.core.frames import make_struct
from tallycast.operators.features import FEATURE_COLUMNS


def feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Return each feature's mean in both datasets and its shift in training standard deviations.

    The shift is null for a feature that was constant in training. In that case, any change in
    the mean indicates values that the model has never seen.
    """
    mean_diff = col("mean_scoring") - col("mean_training")
    return (
        _feature_stats(training, "training")
        .join(_feature_stats(scoring, "scoring"), "feature_name")
        .withColumn("shift", try_divide(mean_diff, "stddev_training"))
    )


def _feature_stats(features: DataFrame, suffix: str) -> DataFrame:
    moments = [
        make_struct(feature_name=name, mean=avg(name), stddev=stddev_pop(name))
        for name in FEATURE_COLUMNS
    ]
    per_feature = features.agg(array(*moments).alias("moments")).select(
        inline("moments")
    )
    return per_feature.dropna().toDF(
        "feature_name", f"mean_{suffix}", f"stddev_{suffix}"
    )
