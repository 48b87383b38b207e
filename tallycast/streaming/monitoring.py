"""Streaming job that monitors model precision and recall as predictions are logged."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.evaluation import (
    MODEL_CLASS,
    MODEL_CONTEST,
    PREDICTION,
    class_counts,
    confusion_counts,
    declared,
    with_class_scores,
)
from tallycast.streaming.job import StreamJob, deduplicate_stream

_CLASS_COUNTS_SCHEMA = "model_name string, class_name string, support bigint, n_predicted bigint, n_hits bigint"


class ClassAccuracy(StreamJob):
    """Maintains support, prediction and true positive counts per model and class.

    Predictions are deduplicated, so a retried write is counted once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.classes = self.table("classes", _CLASS_COUNTS_SCHEMA, MODEL_CLASS)

    def prepare(self, source: DataFrame) -> DataFrame:
        return deduplicate_stream(
            declared(source).select(*PREDICTION), (*MODEL_CONTEST, "party")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.classes.accumulate(class_counts(confusion_counts(batch)), batch_id)

    def result(self) -> DataFrame:
        return with_class_scores(self.classes.read()).drop("f1_score")
