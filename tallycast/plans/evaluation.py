"""Evaluate how well a saved model predicts the winners of the current election."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tallycast.core.session import side_by_side
from tallycast.core.workspace import materialize, releases_scratch
from tallycast.functions.measures import flag
from tallycast.functions.ordering import first_row
from tallycast.ml.model import WinnerModel
from tallycast.operators import evaluation
from tallycast.operators.features import build_features
from tallycast.operators.results import shared_key_probe
from tallycast.plans.output import JobOutput, Report, publish_reports
from tallycast.plans.training import load_results, materialize_predictions
from tallycast.sources.csv_tables import read_csv, write_csv


@releases_scratch
def evaluate_from_csv(
    spark: SparkSession,
    results_csv: str,
    party_groups: DataFrame,
    model_folder: str,
    output: str,
) -> JobOutput:
    """Run ``evaluate`` on the results CSV published by preprocessing."""
    return evaluate(
        load_results(spark, results_csv), party_groups, model_folder, output
    )


@releases_scratch
def evaluate(
    results: DataFrame, party_groups: DataFrame, model_folder: str, output: str
) -> JobOutput:
    """Score all feature rows with the saved model and report per row, class and constituency.

    The output table has one row per constituency, using the prediction for its first party by
    name. Fails on names that the model's encoders have not seen. Overwrites ``constituencies``
    and ``reports`` under ``output``.
    """
    spark = results.sparkSession
    model = WinnerModel.load(spark, model_folder)
    scored = model.forest.while_loading(
        lambda: _score_results(results, party_groups, model)
    )
    outcomes = _constituency_outcomes(scored)
    row_reports, class_reports, contest_reports, _ = side_by_side(
        spark,
        lambda: publish_reports(
            output, row_accuracy=Report(evaluation.row_accuracy(scored))
        ),
        lambda: _publish_class_reports(scored, output),
        lambda: _publish_contest_reports(scored, output),
        lambda: write_csv(outcomes, f"{output}/constituencies"),
    )
    reports = row_reports | class_reports | contest_reports
    return JobOutput(
        read_csv(spark, f"{output}/constituencies", outcomes.schema), reports
    )


def _score_results(
    results: DataFrame, party_groups: DataFrame, model: WinnerModel
) -> DataFrame:
    periods = model.settings.periods
    options = model.settings.features
    with shared_key_probe(results, periods):
        features = build_features(results, party_groups, periods, options)
        return materialize_predictions(model.score_labelled(features))


def _publish_class_reports(scored: DataFrame, output: str) -> dict[str, DataFrame]:
    confusion_counts = materialize(evaluation.confusion_counts(scored))
    # Run concurrently: ranking the classes eagerly triggers small jobs that leave most cores idle.
    matrix, per_class, averages = side_by_side(
        scored.sparkSession,
        lambda: evaluation.top_confusion_matrix(confusion_counts),
        lambda: evaluation.class_report(confusion_counts),
        lambda: evaluation.class_report_averages(confusion_counts),
    )
    return publish_reports(
        output,
        confusion_matrix=Report(matrix, ["actual_rank", "predicted_rank"]),
        class_report=Report(per_class, ["class_rank"]),
        class_averages=Report(averages),
    )


def _publish_contest_reports(scored: DataFrame, output: str) -> dict[str, DataFrame]:
    outcomes = materialize(evaluation.contest_outcomes(scored))
    return publish_reports(
        output,
        contest_accuracy=Report(evaluation.contest_accuracy(outcomes)),
        outcome_samples=Report(evaluation.outcome_samples(outcomes), ["-correct"]),
    )


def _constituency_outcomes(scored: DataFrame) -> DataFrame:
    first = first_row(["party", "winning_party", "predicted_winner"])
    return scored.groupBy("constituency").agg(
        first["winning_party"].alias("actual_winner"),
        first["predicted_winner"].alias("predicted_winner"),
        flag(first["winning_party"] == first["predicted_winner"]).alias("correct"),
        count("*").alias("n_rows"),
        count_if(evaluation.is_correct()).alias("n_correct_rows"),
    )
