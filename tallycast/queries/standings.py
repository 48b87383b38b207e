"""Queries for contest standings and party performance."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.config import Periods
from tallycast.operators import count_feed, parties, standings, swing
from tallycast.sources.tables import read_archive, read_table

_DEFAULT_PERIODS = Periods()


def contest_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party with the most votes in each contest, using the latest reported counts."""
    return count_feed.contest_winners(read_table(spark, data_dir, "count_updates"))


def attach_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported counts as a results table with the winner on every row."""
    return count_feed.counted_results(read_table(spark, data_dir, "count_updates"))


def postal_vote_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contests in which postal votes overturned the voting machine lead."""
    return count_feed.postal_vote_upsets(read_table(spark, data_dir, "count_updates"))


def withdrawn_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest counts that are lower than an earlier report, for auditing."""
    return count_feed.downward_revisions(read_table(spark, data_dir, "count_updates"))


def contest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote share, rank, margin, party count and winner's share for each result row."""
    return standings.contest_standings(read_archive(spark, data_dir))


def winning_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader, runner-up and margin for each contest in the current election."""
    return standings.winning_margins(
        read_archive(spark, data_dir), _DEFAULT_PERIODS.cur
    )


def seat_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seats each party held or lost to each other party between consecutive elections."""
    return standings.seat_flows(read_archive(spark, data_dir), _DEFAULT_PERIODS.gap)


def swing_constituencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituency's vote volatility and lead change flag for the latest election."""
    return standings.swing_constituencies(read_archive(spark, data_dir))


def uniform_swing_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seats each party would lead under uniform swings of -10 to +10 points."""
    return swing.uniform_swing_seats(
        read_archive(spark, data_dir), _DEFAULT_PERIODS.cur
    )


def party_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seats won, seats contested and mean vote share per party in the current election."""
    return parties.party_strength(read_archive(spark, data_dir), _DEFAULT_PERIODS.cur)


def party_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes, share, seats and constituencies entered and left per party and election."""
    return parties.party_trends(read_archive(spark, data_dir), _DEFAULT_PERIODS.gap)


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate vote share quantiles per party and election.

    The spread distinguishes concentrated support from evenly distributed support.
    """
    return parties.approx_share_quantiles(read_archive(spark, data_dir))
