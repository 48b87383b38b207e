"""Skew-safe row numbering and group aggregates that never send an oversized group to one task.

Operators are written once against the ``Groups`` protocol. ``by_group`` processes normal groups
with a single shuffle and window functions, and any skewed groups with partial aggregation and a
range-partitioned sort. Both strategies produce the same rows.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallycast.core.layout import get_bucket_spec, scanned_bytes, steps
from tallycast.core.workspace import materialize
from tallycast.functions.ordering import sort_keys
from tallycast.skew.detection import find_hot_keys, find_joint_hot_keys
from tallycast.skew.joins import lookup

WHOLE_TABLE = ("_whole_table",)

# On-disk bytes per core: the minimum that justifies a task, and the maximum for a single task.
_LEAST_SHARE_BYTES = 256 * 1024
_MOST_SHARE_BYTES = 8 * 1024 * 1024


class Groups(Protocol):
    """Per-group operations. Keys must be non-null and include those passed to ``by_group``."""

    def attach(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Compute the given aggregates per group and add them to every row."""

    def number(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        """Add a 1-based row number within each group, with no gaps or ties."""


class _WindowStrategy:
    def attach(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def number(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_keys(order_by))
        return df.withColumn(output_col, F.row_number().over(window).cast("bigint"))


class _SkewedGroupStrategy:
    def attach(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        df = materialize(df)
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return lookup(df, df.groupBy(*keys).agg(*agg_exprs), keys)

    def number(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        # Break ties by source partition ID so that even exact duplicates are split across tasks.
        # Unlike a random salt, the ID is stable across task retries.
        # An explicit count stops Spark from coalescing partitions that merely compress well.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sorted_df = (
            df.withColumn("_source", spark_partition_id())
            .repartitionByRange(num_partitions, *keys, *sort_keys(order_by), "_source")
            .sortWithinPartitions(*keys, *sort_keys(order_by))
            .drop("_source")
        )
        return number_slices(sorted_df, keys, spark_partition_id(), output_col)


def by_group(
    df: DataFrame,
    keys: Sequence[str],
    operator: Callable[[DataFrame, Groups], DataFrame],
    sized_by: DataFrame | None = None,
    added: DataFrame | None = None,
) -> DataFrame:
    """Apply an operator that processes each group independently.

    Non-skewed groups are pre-partitioned by ``keys``, so all of the operator's aggregations and
    windows share one shuffle, or need none if the table is bucketed by those keys. If there are
    too many hot keys to list, every group uses the skew strategy.

    Args:
        sized_by: a DataFrame for estimating group sizes, with roughly the same groups as ``df``
            but keys that are cheaper to scan, such as the input to a filter on other columns.
        added: extra rows to union in, with missing columns set to null. If ``df`` is bucketed,
            these rows are shuffled to match its buckets and its own rows are not moved.
    """
    sizing_df = df if sized_by is None else sized_by
    hot_keys = (
        find_hot_keys(sizing_df, keys)
        if added is None
        else find_joint_hot_keys(sizing_df, added, keys)
    )
    bucket_spec = get_bucket_spec(df, keys)

    def filter_inputs(condition: Column, *partitioning: int | str) -> DataFrame:
        if added is None:
            return df.filter(condition)
        extra_df = added.filter(condition)
        extra_df = extra_df.repartition(*partitioning) if partitioning else extra_df
        # In this order both sides end in a projection, which the union needs to preserve bucketing.
        return extra_df.unionByName(df.filter(condition), allowMissingColumns=True)

    def apply_window_strategy(condition: Column) -> DataFrame:
        partitioning = bucket_spec or _get_repartition_args(keys, df, added)
        return operator(
            filter_inputs(condition, *bucket_spec).repartition(*partitioning),
            _WindowStrategy(),
        )

    if hot_keys is None:
        return apply_window_strategy(lit(True))
    if not hot_keys.is_complete:
        return operator(filter_inputs(lit(True)), _SkewedGroupStrategy())
    return apply_window_strategy(~hot_keys.is_listed).unionByName(
        operator(filter_inputs(hot_keys.is_listed), _SkewedGroupStrategy())
    )


def _get_repartition_args(
    keys: Sequence[str], df: DataFrame, added: DataFrame | None
) -> tuple[int | str, ...]:
    """Return ``repartition`` arguments, with one partition per core if the input size suits it.

    By default, Spark coalesces a shuffle of this size into slightly more tasks than cores, leaving
    most cores idle during the last wave. This is negligible when there are many tasks per core.
    """
    tables = [df] if added is None else [df, added]
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if all(set(steps(table)) <= {"Project", "Filter", "Union"} for table in tables):
        if (
            _LEAST_SHARE_BYTES
            <= sum(map(scanned_bytes, tables)) // num_cores
            <= _MOST_SHARE_BYTES
        ):
            return (num_cores, *keys)
    return tuple(keys)


def as_one_group(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with the constant key ``WHOLE_TABLE`` for global ranks and aggregates."""
    return materialize(df.withColumn(*WHOLE_TABLE, lit(True)))


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a skew-safe ``row_number`` within each group."""
    return by_group(
        df,
        keys,
        lambda subset_df, strategy: strategy.number(
            subset_df, keys, order_by, output_col
        ),
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based row number.

    Spark limits each group to ``n`` rows before the shuffle, so a few large groups are safe.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_keys(order_by))
    )
    top_df = df.withColumn(output_col, row_number).filter(col(output_col) <= n)
    return top_df.withColumn(output_col, col(output_col).cast("bigint"))


def number_slices(
    df: DataFrame, keys: Sequence[str], slice_id: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key in the existing row order, without shuffling the rows.

    A slice is a contiguous run of rows within one partition, and slices are ordered by
    ``slice_id``. Only per-slice row counts are shuffled, to compute each slice's offset.
    """
    indexed_df = materialize(
        df.withColumns({"_slice": slice_id, "_serial": monotonically_increasing_id()})
    )
    slice_stats_df = indexed_df.groupBy(*keys, "_slice").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets_df = slice_stats_df.select(
        *keys, "_slice", (running_count - col("last_serial")).alias("_shift")
    )
    joined_df = lookup(indexed_df, offsets_df, [*keys, "_slice"])
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
