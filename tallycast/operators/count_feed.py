"""Compute standings from the count feed, where each message supersedes a party's earlier counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from tallycast.core.workspace import materialize
from tallycast.functions.measures import zero_if_null
from tallycast.functions.ordering import LEADER_ORDER, first_row, leading_party
from tallycast.operators.standings import attach_winner
from tallycast.schemas import CONTEST_KEY, RESULTS_SCHEMA, RESULT_KEY
from tallycast.skew import Groups, by_group

# Among a party's messages, the one that sorts last by these columns takes precedence.
MESSAGE_ORDER = ("reported_at", "update_id")


def message_votes() -> Column:
    """Sum a message's machine and postal votes, treating nulls as 0."""
    return zero_if_null("evm_votes") + zero_if_null("postal_votes")


def latest_counts(updates: DataFrame) -> DataFrame:
    """Return the counts from the latest message per constituency, year and party.

    This is a plain aggregation, so it supports both streaming and batch input. Late-arriving and
    redelivered messages cannot overwrite a newer one.
    """
    message = struct(
        *MESSAGE_ORDER,
        zero_if_null("evm_votes").alias("evm_votes"),
        message_votes().alias("votes"),
        "total_votes",
    )
    latest = updates.groupBy(*RESULT_KEY).agg(F.max(message).alias("latest"))
    return latest.select(*RESULT_KEY, "latest.*")


def counted_results(updates: DataFrame) -> DataFrame:
    """Return the latest counts as long-format results, with the contest's winner on every row.

    Partial aggregation drops superseded messages before the shuffle.
    """
    latest = latest_counts(updates).select(*RESULT_KEY, "votes", "total_votes")
    return attach_winner(materialize(latest)).select(RESULTS_SCHEMA.names)


def contest_winners(updates: DataFrame) -> DataFrame:
    """Return each contest's leader by the latest counts, and how many parties tie for first."""
    return (
        latest_counts(updates)
        .groupBy(*CONTEST_KEY, "votes")
        .agg(F.min("party").alias("party"), count("*").alias("n_tied"))
        .groupBy(*CONTEST_KEY)
        .agg(first_row([*LEADER_ORDER, "n_tied"]).alias("top"))
        .select(
            *CONTEST_KEY,
            col("top.party").alias("winning_party"),
            col("top.votes").alias("winning_votes"),
            "top.n_tied",
        )
    )


def postal_vote_upsets(updates: DataFrame) -> DataFrame:
    """Return contests where postal votes changed the leader, with the lead before and after."""
    return (
        latest_counts(updates)
        .groupBy(*CONTEST_KEY)
        .agg(
            first_row(["-evm_votes", "party", "votes"]).alias("machine"),
            first_row([*LEADER_ORDER, "evm_votes"]).alias("final"),
        )
        .filter(col("machine.party") != col("final.party"))
        .select(
            *CONTEST_KEY,
            col("machine.party").alias("machine_leader"),
            col("final.party").alias("winning_party"),
            (col("machine.evm_votes") - col("final.evm_votes")).alias("machine_lead"),
            (col("final.votes") - col("machine.votes")).alias("final_lead"),
        )
    )


def downward_revisions(updates: DataFrame) -> DataFrame:
    """Return parties whose latest count is below their peak count, with the difference."""
    latest_votes = max_by(message_votes(), struct(*MESSAGE_ORDER))
    return (
        updates.groupBy(*RESULT_KEY)
        .agg(F.max(message_votes()).alias("peak_votes"), latest_votes.alias("votes"))
        .withColumn("withdrawn", col("peak_votes") - col("votes"))
        .filter(col("withdrawn") > 0)
    )


def apply_updates(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the ``latest`` counts into the affected contests and recompute their winners.

    ``existing`` holds those contests' current rows with their ``merge_action`` and, for rows that
    came from a message, its ``MESSAGE_ORDER`` columns. Storing these on the row makes the merge
    idempotent and independent of batch order.
    """
    value_cols = (*MESSAGE_ORDER, "votes", "total_votes")
    combined = existing.select(*RESULT_KEY, *value_cols, "merge_action").unionByName(
        latest.select(*RESULT_KEY, *value_cols, lit("inserted").alias("merge_action"))
    )
    # Keys found only in the archive stay "kept"; keys found only in messages stay "inserted".
    min_action = F.min("merge_action")
    max_action = F.max("merge_action")

    def upsert(df: DataFrame, groups: Groups) -> DataFrame:
        deduplicated = df.groupBy(*RESULT_KEY).agg(
            F.max(struct(*value_cols)).alias("newest"),
            when(min_action == max_action, min_action)
            .otherwise("updated")
            .alias("merge_action"),
        )
        merged = deduplicated.select(*RESULT_KEY, "newest.*", "merge_action")
        return groups.attach(merged, CONTEST_KEY, winning_party=leading_party())

    return by_group(combined, CONTEST_KEY, upsert)
