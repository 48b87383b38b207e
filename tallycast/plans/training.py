"""Training job: fit and save the winner model from the long-format results table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.config import TrainingSettings
from tallycast.core.session import side_by_side
from tallycast.core.workspace import materialize
from tallycast.ml.model import WinnerModel, predict, training_features
from tallycast.ml.splits import class_distribution
from tallycast.operators.evaluation import PREDICTION, with_model_name, row_accuracy
from tallycast.operators.quality import table_profile
from tallycast.operators.results import shared_key_probe
from tallycast.plans.output import JobOutput, Report, publish_reports
from tallycast.sources.bucketed_archive import BucketedArchive
from tallycast.sources.csv_tables import read_results


def load_results(spark: SparkSession, path: str) -> DataFrame:
    """Load results from a bucketed archive, or materialize them from CSV, for cheap repeated scans."""
    archive = BucketedArchive(spark, path)
    return (
        archive.read()
        if archive.is_loaded()
        else materialize(read_results(spark, path))
    )


def materialize_predictions(
    predictions: DataFrame, model_name: str = "forest"
) -> DataFrame:
    """Materialize the columns needed for evaluation so that scoring runs only once."""
    model_predictions = with_model_name(predictions, model_name)
    return materialize(
        model_predictions.select(*PREDICTION, "prediction_confidence", "data_split")
    )


def train_from_csv(
    spark: SparkSession,
    results_csv: str,
    party_groups: DataFrame,
    model_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> JobOutput:
    """Run ``train`` on the results written by the preprocessing job."""
    return train(load_results(spark, results_csv), party_groups, model_dir, settings)


def train(
    results: DataFrame,
    party_groups: DataFrame,
    model_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> JobOutput:
    """Fit and save the winner model, overwriting any existing one, and report fit metrics.

    The returned table contains every feature row with its split and prediction. Features and
    labels come from the same election, so the accuracy metrics measure fit, not forecast
    performance. Use ``plans.experiments`` to measure the latter.
    """
    with shared_key_probe(results, settings.periods):
        features = training_features(results, party_groups, settings)
        model, examples = WinnerModel.train_on_examples(features, settings)
    model.forest.while_loading(lambda: model.save(model_dir))
    predictions, class_sizes = side_by_side(
        results.sparkSession,
        lambda: materialize_predictions(predict(model.forest, model.classes, examples)),
        lambda: class_distribution(features),
    )
    top_features = (
        model.feature_importance().filter(col("in_top_ten") == 1).drop("in_top_ten")
    )
    reports = publish_reports(
        model_dir,
        table_profile=Report(table_profile(results)),
        class_distribution=Report(class_sizes, ["class_rank"]),
        split_accuracy=Report(row_accuracy(predictions)),
        top_features=Report(top_features, ["importance_rank"]),
    )
    return JobOutput(predictions.drop("model_name"), reports)
