"""Shared helpers to filter, group and deduplicate the long-format results table."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tallycast.config import Periods
from tallycast.functions.ordering import REPRESENTATIVE_ORDER, first_row
from tallycast.schemas import CANDIDACY_KEY, RESULTS_SCHEMA, RESULT_KEY
from tallycast.skew import Groups, by_group, summarized


def complete_rows(results: DataFrame) -> DataFrame:
    """Return the result rows with no nulls. Only these rows are used in analysis."""
    is_complete = reduce(
        Column.__and__, [col(name).isNotNull() for name in RESULTS_SCHEMA.names]
    )
    return results.filter(is_complete).select(RESULTS_SCHEMA.names)


def in_years(results: DataFrame, *years: int) -> DataFrame:
    """Return all result rows for the given election years, including incomplete ones."""
    return results.filter(col("year").isin(*years))


def period_slice(results: DataFrame, *years: int) -> DataFrame:
    """Return the complete result rows for the given election years."""
    return complete_rows(in_years(results, *years))


def shared_key_probe(
    results: DataFrame, periods: Periods
) -> AbstractContextManager[None]:
    """Return a context in which all operators share one skew probe of both elections' keys."""
    return summarized(in_years(results, periods.prev, periods.cur), CANDIDACY_KEY)


def by_result_group(
    results: DataFrame,
    keys: Sequence[str],
    operator: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply ``by_group`` to the complete rows, sizing groups from the key columns only."""
    return by_group(complete_rows(results), keys, operator, sized_by=results)


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate by constituency, year and party, recording each key's row count in ``n_rows``.

    Keeps the row with the most votes, breaking ties by largest total, then by declared winner in
    ascending order. Unlike ``dropDuplicates``, the result is deterministic.
    """
    return (
        complete_rows(results)
        .groupBy(*RESULT_KEY)
        .agg(first_row(REPRESENTATIVE_ORDER).alias("first"), count("*").alias("n_rows"))
        .select(*RESULT_KEY, "first.*", "n_rows")
    )
