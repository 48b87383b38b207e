"""Align each candidacy's results from the previous and current elections.

Both elections are combined in a single aggregation rather than a self-join, which also reduces
duplicate rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from tallycast.config import Periods
from tallycast.core.layout import get_bucket_spec
from tallycast.functions.measures import flag, zero_if_null, percent, percent_change
from tallycast.functions.ordering import REPRESENTATIVE_ORDER, first_row
from tallycast.operators.results import period_slice
from tallycast.schemas import CANDIDACY_KEY, CONSTITUENCY_KEY
from tallycast.skew import by_group


def in_year(year: int | Column, value: Column | str) -> Column:
    """Return ``value`` for rows in the given year, and null otherwise."""
    return when(col("year") == year, col(value) if isinstance(value, str) else value)


def pair_periods(df: DataFrame, periods: Periods, **extra_aggs: Column) -> DataFrame:
    """Pivot each candidacy's rows into ``prev`` and ``cur`` structs, null if not contested."""
    return df.groupBy(*CANDIDACY_KEY).agg(
        first_row(REPRESENTATIVE_ORDER, col("year") == periods.prev).alias("prev"),
        first_row(REPRESENTATIVE_ORDER, col("year") == periods.cur).alias("cur"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def requested_keys(keys: DataFrame) -> DataFrame:
    """Select the candidacy keys to append as rows without a year, dropping null keys."""
    return keys.select(*CANDIDACY_KEY).dropna()


def is_requested() -> Column:
    """Return an aggregate that is true for candidacies appended from ``requested_keys``."""
    return bool_or(col("year").isNull())


def period_share(period: str) -> Column:
    """Return the ``prev`` or ``cur`` vote share, or 0 if there is no row or no votes were cast."""
    return zero_if_null(percent(f"{period}.votes", f"{period}.total_votes"))


def history_columns() -> dict[str, Column]:
    """Build the five history columns for each period, all 0 if the party did not contest it."""
    columns = {}
    for period in ("prev", "cur"):
        columns |= {
            f"votes_{period}": zero_if_null(f"{period}.votes"),
            f"total_votes_{period}": zero_if_null(f"{period}.total_votes"),
            f"vote_share_{period}": period_share(period),
            f"was_winner_{period}": flag(
                col("party") == col(f"{period}.winning_party")
            ),
            f"contested_{period}": flag(col(period).isNotNull()),
        }
    return columns


def swing_columns() -> dict[str, Column]:
    """Build the swing columns from the history columns. Growth from zero counts as 100%."""
    votes_prev = col("votes_prev")
    votes_cur = col("votes_cur")
    return {
        "vote_change_abs": votes_cur - votes_prev,
        "vote_change_pct": percent_change(votes_prev, votes_cur, without_base=100.0),
        "vote_share_change": col("vote_share_cur") - col("vote_share_prev"),
    }


def win_count() -> Column:
    """Count a candidacy's wins across both elections, using the history columns."""
    return col("was_winner_prev") + col("was_winner_cur")


def _history(paired_df: DataFrame) -> DataFrame:
    columns = history_columns()
    return paired_df.withColumns(columns).select(*CANDIDACY_KEY, *columns)


def align_periods(results: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Return each current candidacy with its metrics for both elections and its win count."""
    paired_df = pair_periods(period_slice(results, periods.prev, periods.cur), periods)
    current_df = _history(paired_df.filter(col("cur").isNotNull()))
    return current_df.withColumn("consecutive_wins", win_count())


def attach_history(
    keys: DataFrame, results: DataFrame, periods: Periods = Periods()
) -> DataFrame:
    """Return each distinct candidacy in ``keys`` with its metrics for both past elections.

    If ``results`` is bucketed by constituency, only the keys are shuffled.
    """
    period_df = period_slice(results, periods.prev, periods.cur)
    keys_df = requested_keys(keys)

    def build_history(union_df: DataFrame) -> DataFrame:
        return _history(
            pair_periods(union_df, periods, wanted=is_requested()).filter("wanted")
        )

    if get_bucket_spec(period_df, CONSTITUENCY_KEY):
        return by_group(
            period_df, CONSTITUENCY_KEY, lambda df, _: build_history(df), added=keys_df
        )
    return build_history(period_df.unionByName(keys_df, allowMissingColumns=True))


def vote_swing(results: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Compute each current candidacy's swing in votes, percent and vote share points."""
    columns = swing_columns()
    return (
        align_periods(results, periods)
        .withColumns(columns)
        .select(*CANDIDACY_KEY, *columns)
    )


def turnout_change(results: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Compute each current constituency's turnout in both elections and the percent change.

    If a contest's rows have conflicting totals, the maximum is used.
    """
    total_prev = col("total_votes_prev")
    total_cur = col("total_votes_cur")
    return (
        period_slice(results, periods.prev, periods.cur)
        .groupBy("constituency")
        .agg(
            F.max(in_year(periods.prev, "total_votes")).alias("total_votes_prev"),
            F.max(in_year(periods.cur, "total_votes")).alias("total_votes_cur"),
        )
        .filter(total_cur.isNotNull())
        .withColumn(
            "turnout_change", percent_change(total_prev, total_cur, without_base=0.0)
        )
    )
