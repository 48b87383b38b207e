"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.core.files import get_total_bytes
from tallycast.schemas import TABLE_SCHEMAS

_ROW_GROUP_BYTES = 32 * 1024 * 1024
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long-format results table of all past elections."""
    return read_table(spark, data_dir, "contest_results")


def read_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the wide-format sheets and their lines.

    Lines are expensive to parse and compress so well that a small table has fewer row groups than
    there are cores. Small tables are repartitioned for parallelism; large ones skip the shuffle.
    """
    lines = read_table(spark, data_dir, "sheet_lines")
    cores = spark.sparkContext.defaultParallelism
    if (
        get_total_bytes(spark, table_path(data_dir, "sheet_lines"))
        < cores * _ROW_GROUP_BYTES
    ):
        lines = lines.repartition(cores, "line_id")
    return read_table(spark, data_dir, "sheets"), lines


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read one input table as a stream, picking up new files as they arrive.

    A backlog is processed in micro-batches of about ``batch_bytes``. The default is sized to
    keep every core busy.
    """
    if batch_bytes is None:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The file source rejects a plain file path, but accepts a glob matching a file or directory.
    pattern = f"{data_dir}/{name}.{{parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        # By default, files more than a week older than the newest one are silently skipped.
        .option("maxFileAge", "36500d")
        .parquet(pattern)
    )
