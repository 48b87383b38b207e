"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(app_name: str = "tallycast") -> SparkSession:
    """Build a session for the CLI. Master, memory and parallelism come from spark-submit.

    Local mode defaults to one shuffle partition per core.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session with the same config plus overrides that do not affect other threads."""
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in (inherited_conf | settings).items():
        new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run a Spark action per item, up to ``max_workers`` at a time, in the caller's job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return run_concurrently(spark, lambda action: action(), actions)
