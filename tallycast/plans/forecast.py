"""Forecast the next election from a saved model: one call (predicted winner) per constituency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, min_by, struct

from tallycast.config import FeatureOptions, GrowthRates
from tallycast.core.session import side_by_side
from tallycast.core.workspace import materialize, releases_scratch
from tallycast.functions.measures import is_declared_winner
from tallycast.functions.ordering import CONFIDENCE_ORDER, order_key
from tallycast.ml.encoding import assemble_features
from tallycast.ml.explanation import ranked_contributions, with_contributions
from tallycast.ml.model import WinnerModel, with_prediction
from tallycast.ml.scoring import stored_for_scoring
from tallycast.operators import calls
from tallycast.operators.evaluation import with_model_name
from tallycast.operators.features import build_features
from tallycast.operators.projection import project_next_period, project_with_winners
from tallycast.operators.results import period_slice, shared_key_probe
from tallycast.plans.output import JobOutput, Report, publish_reports
from tallycast.plans.training import load_results
from tallycast.schemas import CANDIDACY_KEY
from tallycast.sources.csv_tables import (
    read_csv,
    read_forecast,
    write_csv,
    write_forecast,
    write_results,
)


def _build_calls(scored: DataFrame) -> DataFrame:
    predictions = scored.select(
        *CANDIDACY_KEY, "predicted_winner", "prediction_confidence"
    )
    return calls.call_constituencies(materialize(predictions))


@releases_scratch
def forecast_from_csv(
    spark: SparkSession,
    results_csv: str,
    party_groups: DataFrame,
    model_folder: str,
    output: str,
    growth: GrowthRates = GrowthRates(),
    options: FeatureOptions | None = None,
) -> JobOutput:
    """Run ``forecast`` on the results CSV published by preprocessing."""
    results = load_results(spark, results_csv)
    return forecast(results, party_groups, model_folder, output, growth, options)


@releases_scratch
def forecast(
    results: DataFrame,
    party_groups: DataFrame,
    model_folder: str,
    output: str,
    growth: GrowthRates = GrowthRates(),
    options: FeatureOptions | None = None,
) -> JobOutput:
    """Project the next election, score its candidacies and publish a call per constituency.

    The projection determines the candidacies, but features use only their past results. To use
    the projected votes as model input, see ``forecast_from_projection``. Fails on names that the
    model's encoders have not seen. Overwrites ``forecast``, ``projection`` and ``reports`` under
    ``output``.

    Args:
        options: feature options for scoring. Defaults to the options used in training.
    """
    spark = results.sparkSession
    model = WinnerModel.load(spark, model_folder)
    periods, options = model.settings.periods, options or model.settings.features

    def predict() -> DataFrame:
        # The projection contains exactly the current candidacies, so their features can be reused.
        return _build_calls(
            model.score(build_features(results, party_groups, periods, options))
        )

    def predict_and_project() -> list[DataFrame]:
        with shared_key_probe(results, periods):
            return side_by_side(
                spark, predict, lambda: project_next_period(results, periods, growth)
            )

    predictions, projection = model.forest.while_loading(predict_and_project)
    side_by_side(
        spark,
        lambda: write_results(projection, f"{output}/projection"),
        lambda: write_forecast(predictions, f"{output}/forecast"),
    )

    published = read_forecast(spark, f"{output}/forecast")
    report_input = materialize(with_model_name(published))
    reports = publish_reports(
        output,
        seats=Report(calls.seat_distribution(report_input), ["-seats"]),
        confidence=Report(calls.confidence_summary(report_input)),
        confidence_extremes=Report(calls.confidence_extremes(report_input)),
    )
    return JobOutput(published, reports)


def forecast_from_projection(
    results: DataFrame,
    party_groups: DataFrame,
    model: WinnerModel,
    growth: GrowthRates = GrowthRates(),
) -> DataFrame:
    """Predict winners from the projected election, adding its own winner as ``trend_winner``."""
    periods = model.settings.periods
    options = model.settings.features
    with shared_key_probe(results, periods):
        projection = model.forest.while_loading(
            lambda: materialize(project_with_winners(results, periods, growth))
        )
        combined = period_slice(results, periods.cur).unionByName(projection)
        features = build_features(combined, party_groups, periods.shifted(1), options)
        predictions = _build_calls(model.score(features))
    trend_winners = projection.filter(is_declared_winner()).select(
        "constituency", col("party").alias("trend_winner")
    )
    return predictions.join(trend_winners, "constituency")


def explain_calls(
    results: DataFrame, party_groups: DataFrame, model: WinnerModel
) -> DataFrame:
    """Return each feature's contribution to the predicted winner's probability, for every call.

    Explains the row that determines the call; ``party`` is the party on that row. ``baseline``
    is the predicted winner's probability before any feature is considered. The baseline and the
    27 contributions sum to the call's ``confidence``.
    """
    settings = model.settings
    with shared_key_probe(results, settings.periods):
        features = build_features(
            results, party_groups, settings.periods, settings.features
        )
        scored = model.forest.with_probabilities(
            assemble_features(features, model.encoders)
        )
    prediction = struct(
        "party",
        col("predicted_winner").alias("predicted_winning_party"),
        col("prediction_confidence").alias("confidence"),
        "predicted_code",
        "features",
    )
    top_predictions = (
        with_prediction(scored, model.classes)
        .groupBy("constituency")
        .agg(min_by(prediction, order_key(CONFIDENCE_ORDER)).alias("call"))
        .select("constituency", "call.*")
    )
    contributions = with_contributions(
        stored_for_scoring(top_predictions), model.forest
    )
    return ranked_contributions(contributions).select(
        "constituency",
        "feature_name",
        "party",
        "predicted_winning_party",
        "confidence",
        "baseline",
        "feature_value",
        "contribution",
        "contribution_rank",
    )


@releases_scratch
def explain(
    results: DataFrame, party_groups: DataFrame, model_folder: str, output: str
) -> JobOutput:
    """Publish ``explain_calls`` and report the top contributing features for each party.

    Overwrites ``contributions`` and ``reports`` under ``output``.
    """
    spark = results.sparkSession
    contributions = materialize(
        explain_calls(results, party_groups, WinnerModel.load(spark, model_folder))
    )
    write_csv(contributions, f"{output}/contributions")
    summary = contributions.groupBy("predicted_winning_party", "feature_name").agg(
        count_if(col("contribution_rank") == 1).alias("n_calls_led"),
        avg("contribution").alias("mean_contribution"),
    )
    report = Report(
        summary.filter("n_calls_led > 0"), ["predicted_winning_party", "-n_calls_led"]
    )
    published = read_csv(spark, f"{output}/contributions", contributions.schema)
    return JobOutput(published, publish_reports(output, deciding_inputs=report))
