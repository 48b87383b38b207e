"""Contest rankings, winning margins and lead changes between elections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tallycast.config import Periods
from tallycast.functions.measures import (
    flag,
    zero_if_null,
    percent,
    signed_margin,
    vote_share,
    is_declared_winner,
)
from tallycast.functions.ordering import (
    LEADER_ORDER,
    RANKING_ORDER,
    first_row,
    leading_party,
)
from tallycast.operators.history import pair_periods, period_share
from tallycast.operators.results import by_result_group, complete_rows, in_years
from tallycast.schemas import CANDIDACY_KEY, CONSTITUENCY_KEY, CONTEST_KEY
from tallycast.skew import Groups, by_group


def attach_winner(
    tallies: DataFrame, tie_breakers: Sequence[str] = ("party",)
) -> DataFrame:
    """Add ``winning_party`` to every row, taken from the contest's row with the most votes."""

    def add_winning_party(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.attach(
            df, CONTEST_KEY, winning_party=leading_party(ties=tie_breakers)
        )

    return by_group(tallies.drop("winning_party"), CONTEST_KEY, add_winning_party)


def at_rank(rank: int, value: Column) -> Column:
    """Return an aggregate that selects ``value`` from the row with the given ``contest_rank``."""
    return F.max(when(col("contest_rank") == rank, value))


def contest_standings(results: DataFrame) -> DataFrame:
    """Return each complete row with its vote share, rank, margin, party count and winner's share.

    Duplicate rows are ranked separately. The declared winner is used regardless of its rank.
    """

    def rank_parties(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.attach(
            groups.number(df, CONTEST_KEY, RANKING_ORDER, "contest_rank"),
            CONTEST_KEY,
            num_parties=count("*"),
            winner_share=F.max(when(is_declared_winner(), vote_share())),
            first=F.max("votes"),
            second=at_rank(2, col("votes")),
        )

    votes = col("votes")
    return by_result_group(results, CONTEST_KEY, rank_parties).select(
        *CONTEST_KEY,
        "contest_rank",
        "party",
        "votes",
        vote_share().alias("vote_share"),
        "num_parties",
        zero_if_null("winner_share").alias("winner_vote_share"),
        signed_margin(
            votes, is_declared_winner(), col("first"), col("second"), votes
        ).alias("margin_votes"),
    )


def winning_margins(results: DataFrame, year: int) -> DataFrame:
    """Return each constituency's leading party, vote share, runner-up and margin for a year."""

    def get_top_two(df: DataFrame, groups: Groups) -> DataFrame:
        parties = (
            df.groupBy(*CANDIDACY_KEY)
            .agg(first_row(["-votes", "-total_votes"]).alias("first"))
            .select(*CANDIDACY_KEY, "first.*")
        )
        party_result = struct("party", "votes", vote_share().alias("share"))
        return (
            groups.number(parties, CONSTITUENCY_KEY, LEADER_ORDER, "contest_rank")
            .groupBy(*CONSTITUENCY_KEY)
            .agg(
                at_rank(1, party_result).alias("first"),
                at_rank(2, party_result).alias("second"),
            )
        )

    return by_result_group(
        in_years(results, year), CONSTITUENCY_KEY, get_top_two
    ).select(
        "constituency",
        col("first.party").alias("leading_party"),
        "first.votes",
        col("first.share").alias("vote_share"),
        col("second.party").alias("runner_up_party"),
        (col("first.votes") - zero_if_null("second.votes")).alias("margin_votes"),
    )


def contest_leaders(results: DataFrame) -> DataFrame:
    """Return each contest's ``leader`` by votes, which may differ from the declared winner."""
    leader = first_row(LEADER_ORDER)["party"]
    return complete_rows(results).groupBy(*CONTEST_KEY).agg(leader.alias("leader"))


def seat_flows(results: DataFrame, gap: int) -> DataFrame:
    """Count seats retained or transferred between parties across elections ``gap`` years apart."""
    previous_election = (
        Window.partitionBy("constituency").orderBy("year").rangeBetween(-gap, -gap)
    )
    flows = (
        contest_leaders(results)
        .withColumn("from_party", F.max("leader").over(previous_election))
        .filter(col("from_party").isNotNull())
        .groupBy("year", "from_party", col("leader").alias("to_party"))
        .agg(count("*").alias("seats"))
    )
    seats_defended = F.sum("seats").over(Window.partitionBy("year", "from_party"))
    return flows.withColumn("pct_of_defended", percent("seats", seats_defended))


def swing_constituencies(results: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Return volatility and a lead-change flag for each constituency contested in both periods.

    Volatility is the Pedersen index: half the summed absolute changes in the parties' shares.
    """

    def compute_swing(df: DataFrame, _: Groups) -> DataFrame:
        abs_share_change = F.abs(period_share("cur") - period_share("prev"))
        return (
            pair_periods(df, periods)
            .withColumns(
                {"votes_prev": col("prev.votes"), "votes_cur": col("cur.votes")}
            )
            .groupBy(*CONSTITUENCY_KEY)
            .agg(
                (F.sum(abs_share_change) / 2).alias("volatility"),
                leading_party("votes_prev").alias("leader_prev"),
                leading_party("votes_cur").alias("leader_cur"),
            )
        )

    return (
        by_result_group(
            in_years(results, periods.prev, periods.cur),
            CONSTITUENCY_KEY,
            compute_swing,
        )
        .dropna(subset=["leader_prev", "leader_cur"])
        .withColumn("changed_hands", flag(col("leader_prev") != col("leader_cur")))
    )
