"""Skew-aware joins against lookup tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import NumericType

from tallycast.core.layout import is_plain_scan, scanned_bytes, steps
from tallycast.core.workspace import materialize
from tallycast.skew.detection import find_hot_keys

# Session config: the maximum measured size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = "spark.tallycast.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16
# Up to this on-disk size, a single-task scan is faster than starting a second job for a shuffle.
_SINGLE_TASK_MAX_BYTES = 1024 * 1024


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table of any size with unique join keys.

    The lookup table is computed once and measured in place. A small table is broadcast. A larger
    one uses a shuffle join, except that its few rows matching the hottest keys are broadcast to
    avoid shuffling the skewed rows. Spark's adaptive skew join handles any remaining hot keys.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    join_keys = list(keys)
    if df.select(join_keys).dtypes != lookup_df.select(join_keys).dtypes:
        raise TypeError(
            f"hot keys are matched by hash, so both sides need equal types for {join_keys}"
        )
    if not is_plain_scan(lookup_df):
        lookup_df = materialize(lookup_df)
    if _is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)
    hot_joined_df = df.filter(hot_keys.is_listed).join(
        broadcast(lookup_df.filter(hot_keys.is_listed)), join_keys, how
    )
    return (
        df.filter(~hot_keys.is_listed)
        .join(lookup_df, join_keys, how)
        .unionByName(hot_joined_df)
    )


def _is_small(df: DataFrame) -> bool:
    """Return whether a stored table fits within the broadcast threshold.

    Large unfiltered tables are rejected on file size alone. Others are scanned to estimate their
    uncompressed size.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
    file_bytes = scanned_bytes(df)
    if file_bytes > max(max_bytes, _DEFAULT_BROADCAST_BYTES) and "Filter" not in steps(
        df
    ):
        return False
    if file_bytes <= _SINGLE_TASK_MAX_BYTES:
        df = df.coalesce(1)
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    byte_lengths = [
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in non_numeric_cols
    ]
    row_bytes = sum(byte_lengths, lit(_BYTES_PER_FIELD * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
