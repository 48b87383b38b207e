"""Aggregate scored candidacies into calls, and summarize the calls.

A call is one model's predicted winner for one constituency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tallycast.core.frames import explode_records, make_struct
from tallycast.functions.measures import percent
from tallycast.functions.ordering import CONFIDENCE_ORDER, first_row
from tallycast.operators.evaluation import MODEL, MODEL_CONTEST, with_model_name
from tallycast.operators.standings import at_rank
from tallycast.schemas import FORECAST_SCHEMA
from tallycast.skew import Groups, by_group, top_rows

NO_RUNNER_UP = "None"


def call_contests(scored: DataFrame) -> DataFrame:
    """Return the predicted winner, confidence, runner-up and party count per model and contest.

    The winner and confidence come from the highest-confidence row's prediction. The runner-up is
    the ``party`` of the second-ranked row, so it can equal the predicted winner.
    """

    def aggregate_calls(df: DataFrame, groups: Groups) -> DataFrame:
        runner_up = coalesce(at_rank(2, col("party")), lit(NO_RUNNER_UP))
        return (
            groups.number(
                df.distinct(), MODEL_CONTEST, CONFIDENCE_ORDER, "contest_rank"
            )
            .groupBy(*MODEL_CONTEST)
            .agg(
                at_rank(1, col("predicted_winner")).alias("predicted_winning_party"),
                F.max("prediction_confidence").alias("confidence"),
                runner_up.alias("runner_up_party"),
                count("*").alias("num_parties_contested"),
            )
        )

    predictions = scored.select(
        *MODEL_CONTEST, "party", "predicted_winner", "prediction_confidence"
    )
    return by_group(predictions, MODEL_CONTEST, aggregate_calls).select(
        *MODEL, *FORECAST_SCHEMA.names
    )


def call_constituencies(scored: DataFrame) -> DataFrame:
    """Apply ``call_contests`` to a single model's rows, which have no ``model_name`` column."""
    return call_contests(with_model_name(scored)).drop(*MODEL)


def call_winners(scored: DataFrame) -> DataFrame:
    """Return only the winner and confidence of each call, using a single aggregation."""
    winner = first_row([*CONFIDENCE_ORDER, "predicted_winner"])["predicted_winner"]
    calls = scored.groupBy(*MODEL_CONTEST).agg(
        winner.alias("predicted_winning_party"),
        F.max("prediction_confidence").alias("confidence"),
    )
    return calls.select(*MODEL, "constituency", "predicted_winning_party", "confidence")


def seat_distribution(calls: DataFrame) -> DataFrame:
    """Return the predicted seat count and percentage of all seats per model and party."""
    seats = calls.groupBy(*MODEL, "predicted_winning_party").agg(
        count("*").alias("seats")
    )
    total_seats = F.sum("seats").over(Window.partitionBy(*MODEL))
    return seats.withColumn("seat_pct", percent("seats", total_seats))


def confidence_summary(calls: DataFrame) -> DataFrame:
    """Return the number of calls and the mean, minimum and maximum confidence per model."""
    return calls.groupBy(*MODEL).agg(
        count("*").alias("n_contests"),
        avg("confidence").alias("mean_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def confidence_extremes(calls: DataFrame, n: int = 10) -> DataFrame:
    """Return each model's ``most`` and ``least`` confident calls as two ranked lists."""
    confidence = col("confidence")
    sort_keys = explode_records(
        make_struct(list_name="most", sort_by=-confidence),
        make_struct(list_name="least", sort_by=confidence),
    )
    ranked = top_rows(
        calls.select("*", sort_keys),
        [*MODEL, "list_name"],
        ["sort_by", "constituency"],
        n,
        "list_rank",
    )
    return ranked.select(
        *MODEL,
        "list_name",
        "list_rank",
        "constituency",
        "predicted_winning_party",
        "confidence"
    )


def model_consensus(calls: DataFrame) -> DataFrame:
    """Return the most frequently predicted party per constituency and how many models agree.

    Ties are broken by the highest single confidence, then by party name in ascending order.
    """
    model_votes = calls.groupBy(
        "constituency", col("predicted_winning_party").alias("party")
    ).agg(count("*").alias("n_agreeing"), F.max("confidence").alias("top_confidence"))
    consensus = first_row(["-n_agreeing", "-top_confidence", "party"])
    return model_votes.groupBy("constituency").agg(
        consensus["party"].alias("consensus_party"),
        consensus["top_confidence"].alias("top_confidence"),
        consensus["n_agreeing"].alias("n_agreeing"),
        F.sum("n_agreeing").alias("n_models"),
    )
