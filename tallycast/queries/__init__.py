"""Predefined queries over a data directory, each with the signature ``(spark, data_dir)``.

The queries run the operators, jobs and streams with default settings on the tables listed in
``tallycast.schemas.TABLE_SCHEMAS``. Any output is written to a new directory in the shared scratch
space. Each companion ``<module>_sql`` module provides equivalent DuckDB SQL, which the tests use
as a reference to verify the results.
"""
