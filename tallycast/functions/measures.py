"""Column expressions for vote shares, changes and trends."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    try_divide,
    when,
)

_INT64_LIMIT = 2.0**63


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 for a zero denominator or null input."""
    return zero_if_null(try_divide(numerator, denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null for a zero denominator."""
    return try_divide(numerator, denominator) * 100


def vote_share() -> Column:
    """Return a result row's percentage of the total votes, or null if no votes were cast."""
    return percent("votes", "total_votes")


def is_declared_winner() -> Column:
    """Check whether a result row's party is the declared winner of its contest."""
    return col("party") == col("winning_party")


def percent_change(previous: Column, current: Column, without_base: float) -> Column:
    """Return the percentage change, or ``without_base`` if ``previous`` is null or not positive."""
    return when(previous > 0, percent(current - previous, previous)).otherwise(
        without_base
    )


def signed_margin(
    votes: Column,
    is_winner: Column,
    top_votes: Column,
    runner_up_votes: Column,
    unopposed: Column,
) -> Column:
    """Return first place's lead over second for the winner, otherwise the signed gap to first."""
    return when(is_winner, coalesce(top_votes - runner_up_votes, unopposed)).otherwise(
        votes - top_votes
    )


def truncate_votes(value: Column) -> Column:
    """Truncate toward zero. On 64-bit overflow, fail with an error naming the constituency."""
    error_message = format_string(
        "%s votes in '%s' are too many to count", value, "constituency"
    )
    is_overflow = F.abs(value) >= _INT64_LIMIT
    return when(is_overflow, raise_error(error_message)).otherwise(value.cast("bigint"))


def widen_count(col_name: str) -> Column:
    """Cast a count column to a wide decimal so that sums cannot overflow."""
    return col(col_name).cast("decimal(28,0)")


def extrapolate_trend(previous: Column, current: Column) -> Column:
    """Extrapolate one period ahead using the growth rate from ``previous`` to ``current``.

    The order of floating-point operations matters: 9 then 15 truncates to 24 here, but to
    25 with the algebraically equivalent ``current * current / previous``.
    """
    previous = previous.cast("double")
    current = current.cast("double")
    return current * (1 + (current - previous) / previous)


def rescale_votes(votes: Column, votes_sum: Column, total: Column) -> Column:
    """Scale votes so that they sum to ``total``, apart from remainders lost to truncation."""
    scale_factor = try_divide(total, votes_sum.cast("double"))
    return when(votes_sum > 0, truncate_votes(votes * scale_factor)).otherwise(votes)
