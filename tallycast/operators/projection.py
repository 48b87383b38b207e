"""Project elections by extrapolating each constituency's and party's latest growth rate.

Turnout is projected first. Each party's votes are then extrapolated, capped at that turnout and
rescaled to sum to it. Constituencies are independent, so every operator here shuffles the results
once, regardless of how many elections it projects.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tallycast.config import GrowthRates, Periods
from tallycast.core.frames import explode_records, make_struct
from tallycast.functions.measures import (
    extrapolate_trend,
    rescale_votes,
    truncate_votes,
    widen_count,
)
from tallycast.functions.ordering import leading_party
from tallycast.operators.history import in_year, turnout_change
from tallycast.operators.results import by_result_group, complete_rows, in_years
from tallycast.schemas import (
    CANDIDACY_KEY,
    CONSTITUENCY_KEY,
    CONTEST_KEY,
    RESULTS_SCHEMA,
    RESULT_KEY,
)
from tallycast.skew import Groups, lookup

UNDECIDED = "Unknown"
# Above this limit, floating-point arithmetic is no longer reliably accurate to one vote.
MAX_TURNOUT = 10**15


def _projected_turnout(growth: GrowthRates, max_turnout: int | None = None) -> Column:
    """Return the projected turnout, or null if it would exceed ``max_turnout``."""
    total_prev = col("total_votes_prev")
    total_cur = col("total_votes_cur")
    trend = when(total_prev > 0, extrapolate_trend(total_prev, total_cur)).otherwise(
        total_cur * growth.turnout
    )
    return truncate_votes(
        trend if max_turnout is None else when(F.abs(trend) < max_turnout + 1, trend)
    )


def _trend_inputs(
    df: DataFrame,
    groups: Groups,
    contest_key: Sequence[str],
    prev_year: int | Column,
    cur_year: int | Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each year's maximum party votes and contest total, per contest and party."""
    parties_df = df.groupBy(*contest_key, "party").agg(
        F.max(in_year(prev_year, "votes")).alias("votes_prev"),
        F.max(in_year(cur_year, "votes")).alias("votes_cur"),
        F.max(in_year(prev_year, "total_votes")).alias("own_total_prev"),
        F.max(in_year(cur_year, "total_votes")).alias("own_total_cur"),
        *extra_aggs,
    )
    return groups.attach(
        parties_df,
        contest_key,
        total_votes_prev=F.max("own_total_prev"),
        total_votes_cur=F.max("own_total_cur"),
    )


def _grow(parties_df: DataFrame, growth: GrowthRates, next_total: Column) -> DataFrame:
    """Add the projected total and each party's votes before and after capping at that total."""
    votes_prev = col("votes_prev")
    votes_cur = col("votes_cur")
    trend = (
        when(votes_prev > 0, extrapolate_trend(votes_prev, votes_cur))
        .when(votes_prev.isNull(), votes_cur * growth.newcomer)
        .otherwise(votes_cur * growth.zero_base)
    )
    basis = (
        when(votes_prev > 0, "trend")
        .when(votes_prev.isNull(), "newcomer")
        .otherwise("zero_base")
    )
    raw_votes = col("trend_votes")
    total = col("projected_total")
    # Clamp to the turnout before casting, since an extreme trend could overflow bigint.
    capped_votes = greatest(least(raw_votes, total), lit(0)).cast("bigint")
    return parties_df.withColumns(
        {"basis": basis, "trend_votes": trend, "projected_total": next_total}
    ).withColumn(
        "projected_votes", when(raw_votes.isNotNull() & total.isNotNull(), capped_votes)
    )


def _rescale(
    projected_df: DataFrame, groups: Groups, contest_key: Sequence[str]
) -> DataFrame:
    """Add ``votes_next``, the capped votes rescaled to sum to the projected total."""
    votes = rescale_votes(
        col("projected_votes"), col("votes_sum"), col("projected_total")
    )
    summed_df = groups.attach(
        projected_df, contest_key, votes_sum=F.sum(widen_count("projected_votes"))
    )
    return summed_df.withColumn("votes_next", votes).drop("votes_sum")


def _project_per_constituency(
    results: DataFrame,
    periods: Periods,
    project: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply ``project`` to the trend inputs of the parties contesting the current election."""

    def apply_projection(df: DataFrame, groups: Groups) -> DataFrame:
        parties_df = _trend_inputs(
            df, groups, CONSTITUENCY_KEY, periods.prev, periods.cur
        )
        return project(parties_df.filter(col("votes_cur").isNotNull()), groups)

    return by_result_group(
        in_years(results, periods.prev, periods.cur), CONSTITUENCY_KEY, apply_projection
    )


def _project_next_election(
    results: DataFrame, periods: Periods, growth: GrowthRates
) -> DataFrame:
    def project(parties_df: DataFrame, groups: Groups) -> DataFrame:
        return _rescale(
            _grow(parties_df, growth, _projected_turnout(growth)),
            groups,
            CONSTITUENCY_KEY,
        )

    return _project_per_constituency(results, periods, project)


def project_turnout(
    results: DataFrame,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
) -> DataFrame:
    """Project each current constituency's turnout at the next election."""
    totals_df = turnout_change(results, periods)
    return totals_df.select(
        "constituency", _projected_turnout(growth).alias("projected_total")
    )


def project_votes(
    results: DataFrame,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
) -> DataFrame:
    """Project each current candidacy's raw and turnout-capped votes, with the growth basis used."""
    projected_df = _project_per_constituency(
        results, periods, lambda df, _: _grow(df, growth, _projected_turnout(growth))
    )
    raw_votes = truncate_votes(col("trend_votes")).alias("raw_votes")
    return projected_df.select(
        *CANDIDACY_KEY, "basis", raw_votes, "projected_votes", "projected_total"
    )


def rescale_to_total(results: DataFrame) -> DataFrame:
    """Rescale the votes of complete rows so that each contest sums to its total votes cast."""

    def add_contest_totals(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.attach(
            df,
            CONTEST_KEY,
            contest_total=F.max("total_votes"),
            votes_sum=F.sum(widen_count("votes")),
        )

    rescaled_votes = rescale_votes(col("votes"), col("votes_sum"), col("contest_total"))
    return by_result_group(results, CONTEST_KEY, add_contest_totals).select(
        *RESULT_KEY, "votes", "contest_total", rescaled_votes.alias("rescaled_votes")
    )


def project_next_period(
    results: DataFrame,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
) -> DataFrame:
    """Project the next election as a results table with winners set to ``Unknown``."""
    return _project_next_election(results, periods, growth).select(
        "constituency",
        lit(periods.next).alias("year"),
        "party",
        col("votes_next").alias("votes"),
        col("projected_total").alias("total_votes"),
        lit(UNDECIDED).alias("winning_party"),
    )


def project_many_periods(
    results: DataFrame,
    elections: int,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
    largest_turnout: int | None = MAX_TURNOUT,
) -> DataFrame:
    """Project successive elections as a results table with winners, each based on the last.

    Compound growth from a tiny base can diverge, so a constituency's projection stops at the
    first election whose turnout would exceed ``largest_turnout``. Pass None to disable the limit.
    """
    next_total = _projected_turnout(growth, largest_turnout)
    years = [periods.shifted(step).next for step in range(elections)]

    def project(parties_df: DataFrame, groups: Groups) -> DataFrame:
        votes = col("votes_next")
        turnout = col("projected_total")
        for year in years:
            parties_df = _rescale(
                _grow(parties_df, growth, next_total), groups, CONSTITUENCY_KEY
            ).withColumns(
                {
                    f"in_{year}": make_struct(
                        year=year, votes=votes, total_votes=turnout
                    ),
                    "votes_prev": col("votes_cur"),
                    "votes_cur": votes,
                    "total_votes_prev": col("total_votes_cur"),
                    "total_votes_cur": turnout,
                }
            )
        exploded_df = parties_df.select(
            *CANDIDACY_KEY, explode_records(*[col(f"in_{year}") for year in years])
        )
        valid_df = exploded_df.filter(col("total_votes").isNotNull())
        return groups.attach(valid_df, CONTEST_KEY, winning_party=leading_party())

    return _project_per_constituency(results, periods, project).select(
        RESULTS_SCHEMA.names
    )


def project_with_winners(
    results: DataFrame,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
) -> DataFrame:
    """Return the ``project_next_period`` rows with the highest-polling party as the winner."""
    return project_many_periods(results, 1, periods, growth, largest_turnout=None)


def trend_leaders(
    results: DataFrame,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
) -> DataFrame:
    """Return each constituency's current leader (``incumbent``) and projected ``trend_winner``."""
    projected_df = _project_next_election(results, periods, growth)
    return projected_df.groupBy(*CONSTITUENCY_KEY).agg(
        leading_party("votes_cur").alias("incumbent"),
        leading_party("votes_next").alias("trend_winner"),
    )


def projected_seats(
    results: DataFrame,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
) -> DataFrame:
    """Count the seats each party leads now and in the projection, with its gains and losses."""
    leaders_df = trend_leaders(results, periods, growth)
    is_projected = col("projected")
    leader_changed = col("changed")
    return (
        leaders_df.select(
            (col("incumbent") != col("trend_winner")).alias("changed"),
            explode_records(
                make_struct(party=col("incumbent"), projected=False),
                make_struct(party=col("trend_winner"), projected=True),
            ),
        )
        .groupBy("party")
        .agg(
            count_if(~is_projected).alias("seats_cur"),
            count_if(is_projected).alias("seats_projected"),
            count_if(is_projected & leader_changed).alias("gains"),
            count_if(~is_projected & leader_changed).alias("losses"),
        )
    )


def _backtest_years(df: DataFrame, targets: Column) -> DataFrame:
    """Return the years that have results for both that election and the two preceding ones."""
    targets_df = df.select("year").distinct().select(targets)
    return (
        targets_df.groupBy("target").count().filter(col("count") == 3).select("target")
    )


def projection_backtest(
    results: DataFrame, gap: int, growth: GrowthRates = GrowthRates()
) -> DataFrame:
    """Project each past election from the two before it and report errors per year and party.

    Votes and seats are compared only for candidacies with both projected and actual results.
    """
    complete_df = complete_rows(results)
    year, target = col("year"), col("target")
    targets = explode(array(year, year + gap, year + 2 * gap)).alias("target")
    backtest_years_df = _backtest_years(complete_df, targets)
    contest_key = ("constituency", "target")

    def project_with_actuals(df: DataFrame, groups: Groups) -> DataFrame:
        inputs_df = lookup(
            df.select("*", targets), backtest_years_df, ["target"], "left_semi"
        )
        actual_votes = F.max(in_year(target, "votes")).alias("votes_actual")
        parties_df = _trend_inputs(
            inputs_df, groups, contest_key, target - 2 * gap, target - gap, actual_votes
        )
        return groups.attach(
            _rescale(
                _grow(parties_df, growth, _projected_turnout(growth)),
                groups,
                contest_key,
            ),
            contest_key,
            projected_leader=leading_party("votes_next"),
            actual_leader=leading_party("votes_actual"),
        )

    error = col("votes_next") - col("votes_actual")
    is_projected_leader = col("party") == col("projected_leader")
    is_actual_leader = col("party") == col("actual_leader")
    return (
        by_result_group(results, CONSTITUENCY_KEY, project_with_actuals)
        .filter(error.isNotNull())
        .groupBy(target.alias("year"), "party")
        .agg(
            count("*").alias("n_compared"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            count_if(is_projected_leader).alias("seats_projected"),
            count_if(is_actual_leader).alias("seats_actual"),
            count_if(is_projected_leader & is_actual_leader).alias("seats_both"),
        )
    )
