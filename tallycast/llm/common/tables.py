"""Apply vectorized functions to DataFrames in size-limited slices and materialize the results."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.core.frames import explode_records
from tallycast.core.workspace import materialize

# Takes one Arrow array per input and returns one Arrow array, NumPy array or list per output.
ArrayFunction = Callable[..., Sequence]

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def content_hash(value: Column) -> Column:
    """Return a 128-bit hash of a text or vector, for use as a compact shuffle key."""
    return struct(xxhash64(value).alias("low"), xxhash64(lit(1), value).alias("high"))


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in ``excluded``, quoting names to handle special characters."""
    remaining = [name for name in df.columns if name.lower() not in excluded]
    return [col("`" + name.replace("`", "``") + "`") for name in remaining]


def slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split columns into row slices with about 1 MiB of text in the first column.

    Peak memory then depends on the longest text rather than on Spark's batch size.
    """
    first_column = columns[0]
    sizes = np.full(len(first_column), _SLICE_BYTES // _SLICE_ROWS)
    if pa.types.is_string(first_column.type) or pa.types.is_large_string(
        first_column.type
    ):
        sizes = np.maximum(
            sizes, pc.binary_length(first_column).fill_null(0).to_numpy()
        )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*starts, len(first_column)]):
        yield [column[start:end] for column in columns]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_arrow_columns(
    df: DataFrame, func: ArrayFunction, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, computed once per row. Only ``inputs`` are sent to Python."""
    output_schema = ddl_to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute(*columns: pa.Array) -> pa.Array:
        batches = [
            record_batch(func(*chunk), output_schema) for chunk in slices(*columns)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return df.select(
        *columns_except(df, *output_schema.names), explode_records(compute(*inputs))
    )


def flat_map_batches(df: DataFrame, func: ArrayFunction, schema: str) -> DataFrame:
    """Map each slice of rows to zero or more output rows. The text column must come first."""
    output_schema = ddl_to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(*batch.columns):
                yield record_batch(func(*chunk), output_schema)

    return df.mapInArrow(compute, schema)


def map_partition_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's records, in order, through a stateful generator."""
    output_schema = ddl_to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_records = func(
            record for batch in batches for record in batch.to_pylist()
        )
        while chunk := list(islice(output_records, _SLICE_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, output_schema)

    return df.mapInArrow(compute, schema)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files.

    A materialized table survives executor loss. Spark also knows its size and can split skewed
    keys when joining it, which is not possible when one side comes directly from an aggregation.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
