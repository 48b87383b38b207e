"""Scratch tables on storage shared by all executors.

Intermediate results are written to shared storage rather than cached on executors, so an executor
failure only requires a re-read and never loses a result.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallycast.core.files import get_hadoop_path
from tallycast.core.session import clone_session

Outcome = TypeVar("Outcome")

# Parquet files can only be split at row group boundaries.
_ROWS_PER_SMALL_GROUP = 20_000

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_application_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallycast-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallycast-{sc.applicationId}"


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that ``scratch_scope`` does not clean up."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when the current ``scratch_scope`` exits."""
    folder = new_output_folder(spark, prefix)
    scratch_paths = _scoped_scratch_paths.get()
    if scratch_paths is not None:
        scratch_paths.append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once as Parquet, enabling downstream pruning and size estimates."""
    return _write_and_read(df, new_scratch_folder(df.sparkSession, "table"))


def materialize_without_dictionary(df: DataFrame) -> DataFrame:
    """Materialize without dictionary encoding, which does not benefit high-cardinality numbers."""
    folder = new_scratch_folder(df.sparkSession, "table")
    return _write_and_read(df, folder, **{"parquet.enable.dictionary": "false"})


def materialize_in_splits(df: DataFrame, split_bytes: int) -> DataFrame:
    """Materialize and read back in partitions of ``split_bytes``, for expensive per-row work."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "table")
    df.write.option("parquet.block.row.count.limit", _ROWS_PER_SMALL_GROUP).parquet(
        folder
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 32,
    }
    caller_df, split_df = (
        session.read.schema(df.schema).parquet(folder)
        for session in (spark, clone_session(spark, split_conf))
    )
    # The reading session determines split size; the union rebinds the result to the caller's session.
    return caller_df.limit(0).union(split_df)


def _write_and_read(df: DataFrame, folder: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch folders created inside the block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            fs, hadoop_path = get_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def releases_scratch(job: Callable[..., Outcome]) -> Callable[..., Outcome]:
    """Decorate a job that writes its own outputs so its scratch tables are deleted on exit.

    At least one of the job's arguments must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> Outcome:
        with scratch_scope(_get_session(*args, *kwargs.values())):
            return job(*args, **kwargs)

    return wrapper


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Like ``releases_scratch``, but materialize the returned DataFrame before cleanup."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = _get_session(*args, *kwargs.values())
        folder = new_scratch_folder(spark, "result")
        with scratch_scope(spark):
            return _write_and_read(job(*args, **kwargs), folder)

    return wrapper


def _get_session(*args: object) -> SparkSession:
    source = next(arg for arg in args if isinstance(arg, (SparkSession, DataFrame)))
    return source.sparkSession if isinstance(source, DataFrame) else source
