"""Seat counts under uniform swing: a party gains the same percentage points wherever it runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, struct, when

from tallycast.core.frames import make_struct
from tallycast.functions.measures import widen_count
from tallycast.functions.ordering import LEADER_ORDER
from tallycast.operators.results import by_result_group, in_years
from tallycast.operators.standings import at_rank
from tallycast.schemas import CANDIDACY_KEY, CONSTITUENCY_KEY
from tallycast.skew import Groups


def uniform_swing_seats(
    results: DataFrame, year: int, swings: Sequence[int] = range(-10, 11)
) -> DataFrame:
    """Return the ``seats`` led and the ``seat_change`` from zero swing, per party and swing.

    Each row is an independent scenario. The party's gain is taken from its rivals in proportion to
    their votes, and counts are floored at zero. No swing is applied where the rivals have no votes
    or any count is negative. Ties are broken by ascending party name. Uses only integer arithmetic.
    """

    def add_contest_stats(df: DataFrame, groups: Groups) -> DataFrame:
        parties = df.groupBy(*CANDIDACY_KEY).agg(F.max("votes").alias("votes"))
        party_result = struct("party", "votes")
        return groups.attach(
            groups.number(parties, CONSTITUENCY_KEY, LEADER_ORDER, "contest_rank"),
            CONSTITUENCY_KEY,
            all_votes=F.sum(widen_count("votes")),
            fewest=F.min("votes"),
            first=at_rank(1, party_result),
            second=at_rank(2, party_result),
        )

    is_leader = col("contest_rank") == 1
    ranked = by_result_group(
        in_years(results, year), CONSTITUENCY_KEY, add_contest_stats
    ).withColumn("rival", when(is_leader, col("second")).otherwise(col("first")))
    # Rivals keep their relative order, so only the top rival matters. With v = the party's votes,
    # r = the top rival's votes, o = all rivals' votes and m = votes transferred,
    # v + m > r (o - m) / o simplifies to m (o + r) > o (r - v).
    other_votes = col("all_votes") - col("votes")
    rival_votes = widen_count("rival.votes")
    candidacies = ranked.select(
        "party",
        is_leader.alias("is_leader"),
        ((other_votes > 0) & (col("fewest") >= 0)).alias("moves"),
        (col("party") < col("rival.party")).alias("wins_ties"),
        (col("all_votes") * (other_votes + rival_votes)).alias("per_point"),
        (other_votes * (rival_votes - col("votes")) * 100).alias("needed"),
    )

    def count_seats(swing: int) -> Column:
        gain = col("per_point") * swing
        threshold = col("needed")
        is_ahead = when(col("wins_ties"), gain >= threshold).otherwise(gain > threshold)
        return count_if(when(col("moves"), is_ahead).otherwise(col("is_leader")))

    baseline = count_if("is_leader")
    scenarios = [
        make_struct(
            swing_points=swing,
            seats=count_seats(swing),
            seat_change=count_seats(swing) - baseline,
        )
        for swing in swings
    ]
    party_scenarios = candidacies.groupBy("party").agg(
        array(*scenarios).alias("scenarios")
    )
    return party_scenarios.select("party", inline("scenarios"))
