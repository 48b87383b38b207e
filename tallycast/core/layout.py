"""Inspect a DataFrame's storage layout from its query plan, without running a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def steps(rows: DataFrame) -> list[str]:
    """Return the optimized plan's node names from the root to, but excluding, its first leaf."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    node_names = []
    while not plan.children().isEmpty():
        node_names.append(plan.nodeName())
        plan = plan.children().head()
    return node_names


def is_plain_scan(rows: DataFrame) -> bool:
    """Check whether the plan only projects and filters one source, making it cheap to recompute."""
    return set(steps(rows)) <= {"Project", "Filter"}


def scanned_bytes(rows: DataFrame) -> int:
    """Estimate the number of bytes that a plain scan reads."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_table_property(rows: DataFrame, name: str) -> str | None:
    """Return a property of the DataFrame's single source catalog table, or None if unavailable."""
    table = _get_source_table(rows)
    if table is None or not table.properties().contains(name):
        return None
    return table.properties().apply(name)


def get_bucket_spec(rows: DataFrame, keys: Sequence[str]) -> tuple[int | str, ...]:
    """Return the single source's bucket count and columns if it is bucketed by a subset of ``keys``.

    Pass the result to ``repartition``; Spark skips the shuffle if the partitioning already matches.
    """
    table = _get_source_table(rows)
    if table is None or table.bucketSpec().isEmpty():
        return ()
    bucket_spec = table.bucketSpec().get()
    columns = bucket_spec.bucketColumnNames().mkString("\n").split("\n")
    return (bucket_spec.numBuckets(), *columns) if set(columns) <= set(keys) else ()


def _get_source_table(rows: DataFrame):
    """Return the source's catalog entry, or None unless the only source is a catalog table."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    if sources.size() > 1 or sources.head().nodeName() != "LogicalRelation":
        return None
    table = sources.head().catalogTable()
    return table.get() if table.isDefined() else None
