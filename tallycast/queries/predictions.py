"""Queries that evaluate logged predictions and derive each constituency's predicted winner."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import calls, evaluation
from tallycast.sources.tables import read_table


def _read_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logged_predictions")


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        evaluation.deduplicate_predictions(_read_logged_predictions(spark, data_dir))
    )


def row_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's row-level accuracy, overall and for the train and test splits."""
    deduplicated_df = evaluation.deduplicate_predictions(
        _read_logged_predictions(spark, data_dir), "data_split"
    )
    return evaluation.row_accuracy(deduplicated_df)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix of actual and predicted winners over all classes."""
    return evaluation.confusion_matrix(_compute_confusion_counts(spark, data_dir))


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, predicted and true positive counts for each model's ten largest classes."""
    return evaluation.top_classes(_compute_confusion_counts(spark, data_dir))


def top_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix restricted to its ten largest classes."""
    return evaluation.top_confusion_matrix(_compute_confusion_counts(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support for each model's ten largest classes."""
    return evaluation.class_report(_compute_confusion_counts(spark, data_dir))


def class_report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the micro, macro and weighted averages of each model's classification report."""
    return evaluation.class_report_averages(_compute_confusion_counts(spark, data_dir))


def contest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's first and highest-confidence prediction per constituency."""
    return evaluation.contest_outcomes(_read_logged_predictions(spark, data_dir))


def contest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's constituency-level accuracy."""
    return evaluation.contest_accuracy(contest_outcomes(spark, data_dir))


def outcome_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten correct and ten incorrect constituency predictions per model for manual review."""
    return evaluation.outcome_samples(contest_outcomes(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean confidence and accuracy in ten confidence bins."""
    return evaluation.confidence_calibration(_read_logged_predictions(spark, data_dir))


def call_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted winner, confidence, runner-up and party count per model and constituency."""
    return calls.call_contests(_read_logged_predictions(spark, data_dir))


def seat_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted seat count and seat share per model and party."""
    return calls.seat_distribution(
        calls.call_winners(_read_logged_predictions(spark, data_dir))
    )


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum confidence of each model's predicted winners."""
    return calls.confidence_summary(
        calls.call_winners(_read_logged_predictions(spark, data_dir))
    )


def confidence_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ten most and ten least confident constituency predictions."""
    return calls.confidence_extremes(
        calls.call_winners(_read_logged_predictions(spark, data_dir))
    )


def model_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most commonly predicted winner per constituency and how many models agree."""
    return calls.model_consensus(
        calls.call_winners(_read_logged_predictions(spark, data_dir))
    )
