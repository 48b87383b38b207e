"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallycast import streaming
from tallycast.core.workspace import new_output_folder, releases_scratch
from tallycast.queries.models import saved_model_folder
from tallycast.sources.tables import read_archive, read_table, stream_table


def stream_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the results table, including winners, from a stream of sheet lines."""
    sheets_df = read_table(spark, data_dir, "sheets")
    job = streaming.SheetIngest(sheets_df, new_output_folder(spark, "sheet-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "sheet_lines"))


def stream_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest count per contest and party despite late, revised and duplicate messages."""
    job = streaming.LatestCounts(spark, new_output_folder(spark, "latest-counts"))
    return job.catch_up(stream_table(spark, data_dir, "count_updates"))


@releases_scratch
def stream_seat_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the seats each party leads, holds, gains and loses as count updates arrive."""
    job = streaming.SeatTally(
        read_archive(spark, data_dir), new_output_folder(spark, "seat-tally")
    )
    return job.catch_up(stream_table(spark, data_dir, "count_updates"))


def stream_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of messages, contests, late arrivals and invalid vote totals."""
    job = streaming.CountAudit(spark, new_output_folder(spark, "count-audit"))
    return job.catch_up(stream_table(spark, data_dir, "count_updates"))


@releases_scratch
def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved model's predicted winner per constituency as nominations arrive."""
    job = streaming.LiveForecast(
        read_archive(spark, data_dir),
        read_table(spark, data_dir, "party_groups"),
        saved_model_folder(spark, data_dir),
        new_output_folder(spark, "live-forecast"),
    )
    return job.catch_up(stream_table(spark, data_dir, "nominations"))


def stream_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's precision and recall per party as predictions are logged."""
    job = streaming.ClassAccuracy(spark, new_output_folder(spark, "class-accuracy"))
    return job.catch_up(stream_table(spark, data_dir, "logged_predictions"))
