"""Sorted Parquet tables that use predicate pushdown for efficient batch key lookups."""

from bisect import bisect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    shiftright,
    substring,
    xxhash64,
)

from tallycast.core.layout import scanned_bytes
from tallycast.core.workspace import new_scratch_folder
from tallycast.skew import lookup

_ROWS_PER_GROUP = 50_000
_MAX_PUSHDOWN_KEYS = 1000
_MAX_PUSHDOWN_RANGES = 128
# Large IN lists take seconds to plan, so they only pay off with enough stored bytes per key.
_MOST_LISTED_KEYS = 20_000
_BYTES_WORTH_A_KEY = 1 << 17
# A row group is read if any IN-list key passes its Bloom filter, so keep false positives very rare.
_BLOOM_ERROR_RATE = 1e-7
# Timestamps are excluded because a round trip through Python applies a time zone conversion.
_EXACT_LITERAL_TYPES = ("string", "int", "bigint")


def write_sorted(df: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Write Parquet sorted by ``keys``, with small row groups for fine-grained data skipping.

    Range partitioning uses all key columns, so a skewed leading key is split across tasks.
    Row groups whose leading key has too many distinct values for dictionary encoding get a
    Bloom filter on that column, which takes 0.5 MB.
    """
    write_options = {
        "parquet.block.row.count.limit": _ROWS_PER_GROUP,
        f"parquet.bloom.filter.enabled#{keys[0]}": True,
        f"parquet.bloom.filter.fpp#{keys[0]}": _BLOOM_ERROR_RATE,
        f"parquet.bloom.filter.expected.ndv#{keys[0]}": _ROWS_PER_GROUP,
    }
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    sorted_df.write.options(**write_options).parquet(folder)


def materialize_sorted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write ``df`` to a sorted scratch table and read it back for lookups with ``matching``."""
    folder = new_scratch_folder(df.sparkSession, "sorted")
    write_sorted(df, keys, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def matching(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``wanted``.

    A filter on the leading key is pushed down to skip row groups: an IN list for a few values,
    or range predicates over clusters of values otherwise. Large tables also get an IN list of up
    to 20,000 values, regardless of clustering, which is checked against each row group's
    dictionary or Bloom filter. A semi join selects the exact matches.
    """
    leading_key, *other_keys = keys
    key = col(leading_key)
    if dict(df.dtypes)[leading_key] in _EXACT_LITERAL_TYPES:
        keys_df = wanted.select(key).dropna()
        sample_rows = (
            keys_df.distinct().orderBy(xxhash64(key)).take(_MAX_PUSHDOWN_KEYS + 1)
        )
        values = [value for (value,) in sample_rows]
        if len(values) <= _MAX_PUSHDOWN_KEYS:
            df = df.filter(key.isin(values))
            if not other_keys:
                return df
        else:
            max_keys = min(_MOST_LISTED_KEYS, scanned_bytes(df) // _BYTES_WORTH_A_KEY)
            if max_keys > _MAX_PUSHDOWN_KEYS:
                df = df.filter(_build_large_in_filter(keys_df, max_keys))
            clusters = keys_df.groupBy(_select_key_prefix(key, values).alias("cluster"))
            ranges = clusters.agg(
                F.min(key).alias("low"), F.max(key).alias("high")
            ).drop("cluster")
            ranges = ranges.orderBy("low").take(_MAX_PUSHDOWN_RANGES + 1)
            if len(ranges) <= _MAX_PUSHDOWN_RANGES:
                df = df.filter(_build_range_filter(key, ranges))
    return lookup(df, wanted.select(*keys).distinct(), keys, "left_semi").select(
        df.columns
    )


def _build_large_in_filter(keys_df: DataFrame, max_keys: int) -> Column:
    """Build an IN filter from a single-column DataFrame; always true above ``max_keys`` values.

    Uses one SQL expression of numeric or hex literals, as ``isin`` makes several JVM calls per key.
    """
    ((name, dtype),) = keys_df.dtypes
    literal_col = (
        format_string("X'%s'", F.hex(name)) if dtype == "string" else col(name)
    )
    literal_rows = keys_df.distinct().select(literal_col).take(max_keys + 1)
    if len(literal_rows) > max_keys:
        return lit(True)
    literals = ", ".join(f"CAST({value} AS {dtype})" for (value,) in literal_rows)
    return expr(f"`{name}` IN ({literals})")


def _select_key_prefix(key: Column, sample: list[str] | list[int]) -> Column:
    """Return the longest character or bit prefix of the key with low cardinality in the sample."""
    max_prefixes = _MAX_PUSHDOWN_RANGES // 2
    if isinstance(sample[0], str):
        lengths = range(1, max(map(len, sample)) + 1)
        length = bisect(
            lengths, max_prefixes, key=lambda n: len({value[:n] for value in sample})
        )
        return substring(key, 1, length)
    shift = next(
        n for n in range(64) if len({value >> n for value in sample}) <= max_prefixes
    )
    return shiftright(key.cast("bigint"), shift)


def _build_range_filter(key: Column, ranges: list[Row]) -> Column:
    """Build a binary search predicate over sorted ranges to minimize comparisons per row."""
    if len(ranges) == 1:
        return key.between(*ranges[0])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = (key <= lower[-1].high) & _build_range_filter(key, lower)
    return in_lower | (key >= upper[0].low) & _build_range_filter(key, upper)
