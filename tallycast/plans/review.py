"""Post-election evaluation of the published forecast against trend and incumbent baselines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, when

from tallycast.config import GrowthRates, Periods
from tallycast.core.frames import explode_records, make_struct
from tallycast.core.session import side_by_side
from tallycast.core.workspace import materialize, releases_scratch
from tallycast.operators.count_feed import contest_winners
from tallycast.operators.projection import trend_leaders
from tallycast.plans.output import JobOutput, Report, publish_reports
from tallycast.sources.csv_tables import read_csv, read_forecast, write_csv

# Maps each prediction method to the column that holds its predicted winner.
_WINNER_COLUMN_BY_METHOD = {
    "model": "predicted_winning_party",
    "trend": "trend_winner",
    "incumbent": "incumbent",
}


@releases_scratch
def review_forecast(
    results: DataFrame,
    updates: DataFrame,
    forecast_csv: str,
    output: str,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
) -> JobOutput:
    """Evaluate the published forecast against the actual winners from the count feed.

    The returned table includes every constituency that was forecast or counted. Only those in
    both sources get the ``compared`` status and are included in the reports. Overwrites
    ``constituencies`` and ``reports`` under ``output``.
    """
    spark = results.sparkSession
    forecast = read_forecast(spark, forecast_csv)
    trend_winners, actual_winners = side_by_side(
        spark,
        lambda: materialize(trend_leaders(results, periods, growth)),
        lambda: materialize(
            contest_winners(updates.filter(col("year") == periods.next))
        ),
    )
    predictions = forecast.join(trend_winners, "constituency", "left")
    joined = predictions.withColumn("is_forecast", lit(True)).join(
        actual_winners, "constituency", "full"
    )

    actual = col("winning_party")
    status = (
        when(col("is_forecast").isNull(), "not_forecast")
        .when(actual.isNull(), "not_counted")
        .otherwise("compared")
    )
    correct_by_method = {
        method: col(column) == actual
        for method, column in _WINNER_COLUMN_BY_METHOD.items()
    }
    evaluation = joined.select(
        "constituency",
        status.alias("review_status"),
        actual.alias("actual_winner"),
        "predicted_winning_party",
        "confidence",
        "trend_winner",
        "incumbent",
        *[
            is_correct.cast("int").alias(f"{method}_correct")
            for method, is_correct in correct_by_method.items()
        ],
    )
    write_csv(evaluation, f"{output}/constituencies")
    evaluation = read_csv(spark, f"{output}/constituencies", evaluation.schema)
    compared = evaluation.filter(col("review_status") == "compared")
    reports = publish_reports(
        output,
        accuracy=Report(_accuracy(compared), ["-accuracy"]),
        seats=Report(_seats(compared), ["-seats_actual"]),
    )
    return JobOutput(evaluation, reports)


def _accuracy(compared: DataFrame) -> DataFrame:
    scores = [
        make_struct(
            called_by=method,
            n_contests=count("*"),
            n_correct=count_if(col(f"{method}_correct") == 1),
            accuracy=avg(f"{method}_correct"),
        )
        for method in _WINNER_COLUMN_BY_METHOD
    ]
    return compared.agg(array(*scores).alias("scores")).select(inline("scores"))


def _seats(compared: DataFrame) -> DataFrame:
    winner_columns = {"actual": "actual_winner", **_WINNER_COLUMN_BY_METHOD}
    seats = compared.select(
        explode_records(
            *[
                make_struct(party=col(c), by=method)
                for method, c in winner_columns.items()
            ]
        )
    )
    return seats.groupBy("party").agg(
        *[
            count_if(col("by") == method).alias(f"seats_{method}")
            for method in winner_columns
        ]
    )
