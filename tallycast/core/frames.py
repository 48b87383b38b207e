"""DataFrame helpers used throughout the library."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, assert_true, inline, lit, struct
from pyspark.sql.types import StructType


def create_local_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, which unlike a list needs no Python workers to read."""
    struct_type = StructType.fromDDL(schema)
    columns = {name: [record[name] for record in records] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def make_struct(**fields: Column | str | int | None) -> Column:
    """Build a struct from named fields, treating non-Column values as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_records(*records: Column) -> Column:
    """Return a generator expression that emits one row per struct, with its fields as columns."""
    return inline(array(*records))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumns``, the optimizer inlines an expression into downstream filters and array
    lambdas, where it is re-evaluated for every element. Generator output is not inlined.
    """
    return df.select("*", explode_records(make_struct(**columns)))


def assert_rows(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Add a row-level assertion that fails the job with ``message`` unless ``condition`` holds."""
    return df.filter(assert_true(condition, message).isNull())
