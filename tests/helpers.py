"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "TIMESTAMP": "timestamp_ntz",
}


def make_arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_file(data_dir, name, rows):
    """Append a Parquet part file to the named table in ``data_dir``."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[name], rows), part_path)


def write_tables(data_dir, tables, n_files=3):
    for name, rows in tables.items():
        for start in range(n_files):
            add_file(data_dir, name, rows[start::n_files])
    return str(data_dir)


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def run_sql(data_dir, query):
    """Query the tables in ``data_dir`` with DuckDB and return (name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.sql(query)
        types = [_SPARK_TYPES.get(str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row):
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted((tuple(row) for row in actual.collect()), key=_sort_key)
    expected_rows = sorted((tuple(row) for row in expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual, data_dir, query):
    """Assert that the DataFrame matches the query's schema and rows, and return those rows."""
    columns, rows = run_sql(data_dir, query)
    assert actual.dtypes == columns
    assert_rows(actual, rows)
    return rows


def mean_recall(rows, actual="winning_party"):
    """Return the macro-averaged recall of the collected rows and the number of classes."""
    hits_by_class = {}
    for row in rows:
        hits_by_class.setdefault(row[actual], []).append(
            row.predicted_winner == row[actual]
        )
    return sum(sum(hits) / len(hits) for hits in hits_by_class.values()) / len(
        hits_by_class
    ), len(hits_by_class)


def reference_forecast(scored_rows):
    """Compute the expected forecast rows from collected scored rows."""
    rows_by_constituency = {}
    for row in sorted(
        scored_rows, key=lambda row: (-row.prediction_confidence, row.party)
    ):
        rows_by_constituency.setdefault(row.constituency, []).append(row)
    return [
        (
            constituency,
            rows[0].predicted_winner,
            rows[0].prediction_confidence,
            rows[1].party if len(rows) > 1 else "None",
            len(rows),
        )
        for constituency, rows in rows_by_constituency.items()
    ]
