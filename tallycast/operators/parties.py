"""Party-level metrics: overall strength, group flags and trends between elections.

Party is a skewed key, since one party may contest nearly every seat. Rows are partially aggregated
map-side rather than shuffled by party, and the per-party table is joined back with ``lookup``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallycast.config import FeatureOptions
from tallycast.core.workspace import materialize
from tallycast.functions.measures import (
    flag,
    zero_if_null,
    percent,
    vote_share,
    is_declared_winner,
)
from tallycast.operators.results import (
    by_result_group,
    complete_rows,
    deduplicate_results,
    period_slice,
)
from tallycast.schemas import CANDIDACY_KEY, CONSTITUENCY_KEY
from tallycast.skew import Groups, lookup

STRENGTH_COLUMNS = (
    "party_seats_won_cur",
    "party_contested_constituencies_cur",
    "party_avg_vote_share_cur",
)
GROUP_FLAGS = {"is_national_party": "national", "is_regional_party": "regional"}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def strength_aggregates(
    year: int, output_cols: tuple[str, str, str]
) -> dict[str, Column]:
    """Build a year's win count, row count and mean share aggregates, named by ``output_cols``."""
    is_target_year = col("year") == year
    seats_col, contested_col, share_col = output_cols
    return {
        seats_col: count_if(is_target_year & is_declared_winner()),
        contested_col: count_if(is_target_year),
        share_col: zero_if_null(avg(when(is_target_year, zero_if_null(vote_share())))),
    }


def _summarise(
    df: DataFrame, keys: tuple[str, ...], aggregates: dict[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def party_strength(results: DataFrame, year: int) -> DataFrame:
    """Compute seats won, seats contested and mean vote share per party, counting duplicates."""
    aggregates = strength_aggregates(year, ("seats_won", "contested", "avg_vote_share"))
    return _summarise(period_slice(results, year), ("party",), aggregates)


def party_profiles(
    results: DataFrame,
    party_groups: DataFrame,
    year: int,
    flags: Mapping[str, str] = GROUP_FLAGS,
) -> DataFrame:
    """Compute strength and group flags for each party that ran in ``year`` or is in a group.

    Args:
        flags: Mapping from each flag column to the ``group_name`` whose members it marks.
    """
    union_df = period_slice(results, year).unionByName(
        party_groups, allowMissingColumns=True
    )
    flag_aggs = {
        name: F.max(flag(col("group_name") == group)) for name, group in flags.items()
    }
    return _summarise(
        union_df, ("party",), strength_aggregates(year, STRENGTH_COLUMNS) | flag_aggs
    )


def is_major_party(options: FeatureOptions) -> Column:
    """Return 1 if the row's party meets the major-party seat threshold, and 0 otherwise."""
    return flag(col("party_seats_won_cur") >= options.major_party_seats)


def attach_party_strength(results: DataFrame, year: int) -> DataFrame:
    """Return each candidacy with its party's overall and constituency-level strength."""
    year_df = period_slice(results, year)
    local_cols = ("local_seats_won", "local_contested", "local_avg_vote_share")
    local_df = _summarise(year_df, CANDIDACY_KEY, strength_aggregates(year, local_cols))
    overall_df = _summarise(
        year_df, ("party",), strength_aggregates(year, STRENGTH_COLUMNS)
    )
    return lookup(local_df, overall_df, ["party"]).select(
        *CANDIDACY_KEY, *STRENGTH_COLUMNS, *local_cols
    )


def flag_parties(
    results: DataFrame,
    party_groups: DataFrame,
    year: int,
    options: FeatureOptions = FeatureOptions(),
    flags: Mapping[str, str] = GROUP_FLAGS,
) -> DataFrame:
    """Return each candidacy with its major-party and group membership flags."""
    candidacies_df = period_slice(results, year).select(*CANDIDACY_KEY).distinct()
    joined_df = lookup(
        candidacies_df, party_profiles(results, party_groups, year, flags), ["party"]
    )
    return joined_df.select(
        *CANDIDACY_KEY, is_major_party(options).alias("is_major_party"), *flags
    )


def party_trends(results: DataFrame, gap: int) -> DataFrame:
    """Compute votes, vote share and seats per year and party.

    Seat and share changes, and the counts of constituencies entered and left, are relative to
    the election ``gap`` years earlier and are null if there was none.
    """

    def lag_by_gap(value: Column | str, *keys: str) -> Column:
        return F.max(value).over(
            Window.partitionBy(*keys).orderBy("year").rangeBetween(-gap, -gap)
        )

    def flag_returning(df: DataFrame, _: Groups) -> DataFrame:
        return deduplicate_results(df).withColumn(
            "returned", lag_by_gap("year", *CANDIDACY_KEY).isNotNull()
        )

    party_totals_df = materialize(
        by_result_group(results, CONSTITUENCY_KEY, flag_returning)
        .groupBy("year", "party")
        .agg(
            count("*").alias("contested"),
            count_if(is_declared_winner()).alias("seats_won"),
            F.sum("votes").alias("votes"),
            count_if("returned").alias("retained"),
        )
    )
    year_totals_df = party_totals_df.groupBy("year").agg(
        F.sum("votes").alias("all_votes")
    )
    next_years_df = year_totals_df.select(
        (col("year") + gap).alias("year"), lit(True).alias("follows")
    )
    lagged_df = (
        lookup(
            party_totals_df,
            year_totals_df.join(next_years_df, "year", "left"),
            ["year"],
        )
        .withColumn("vote_share", percent("votes", "all_votes"))
        .withColumn(
            "before",
            lag_by_gap(struct("contested", "seats_won", "vote_share"), "party"),
        )
    )
    share_prev = when(col("before").isNull(), 0.0).otherwise(col("before.vote_share"))
    changes = {
        "seat_change": col("seats_won") - zero_if_null("before.seats_won"),
        "share_change": col("vote_share") - share_prev,
        "n_entered": col("contested") - col("retained"),
        "n_left": zero_if_null("before.contested") - col("retained"),
    }
    return lagged_df.select(
        "year",
        "party",
        "contested",
        "seats_won",
        "votes",
        "vote_share",
        *[when(col("follows"), change).alias(name) for name, change in changes.items()],
    )


def approx_share_quantiles(results: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of vote share per year and party."""
    levels = {"share_p10": 0.1, "share_p50": 0.5, "share_p90": 0.9}
    quantiles = percentile_approx(
        vote_share(), list(levels.values()), _QUANTILE_ACCURACY
    )
    return (
        complete_rows(results)
        .filter(col("total_votes") > 0)
        .groupBy("year", "party")
        .agg(
            count("*").alias("n_rows"),
            *[quantiles[index].alias(name) for index, name in enumerate(levels)],
        )
    )
