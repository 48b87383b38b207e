"""Tests that evaluation reports are computed concurrently, using synthetic predictions."""

from tallycast.operators import evaluation as measures
from tallycast.plans import evaluation
from tests.helpers import assert_rows
from tests.test_overlap import patch_with_barrier


def test_class_reports_are_computed_concurrently(spark, tmp_path, monkeypatch):
    function_names = ("top_confusion_matrix", "class_report", "class_report_averages")
    patch_with_barrier(monkeypatch, *((measures, name) for name in function_names))
    predictions = spark.createDataFrame(
        [
            ("forest", "Red", "Red"),
            ("forest", "Red", "Blue"),
            ("forest", "Blue", "Blue"),
        ],
        "model_name string, winning_party string, predicted_winner string",
    ).selectExpr("*", "'test' AS data_split")
    reports = evaluation._publish_class_reports(predictions, str(tmp_path))
    confusion_matrix = reports["confusion_matrix"].select(
        "actual_party", "predicted_party", "n_rows"
    )
    assert_rows(
        confusion_matrix,
        [
            ("Blue", "Blue", 1),
            ("Blue", "Red", 0),
            ("Red", "Blue", 1),
            ("Red", "Red", 1),
        ],
    )
    class_metrics = reports["class_report"].select(
        "class_name", "precision_score", "recall_score"
    )
    assert_rows(class_metrics, [("Blue", 0.5, 1.0), ("Red", 1.0, 0.5)])
    assert reports["class_averages"].count() == 3
