"""Queries that extrapolate vote trends to future elections without a model."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.config import Periods
from tallycast.core.workspace import new_output_folder, releases_scratch
from tallycast.operators import projection
from tallycast.plans import archive
from tallycast.sources.period_store import PeriodStore
from tallycast.sources.tables import read_archive


def project_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each constituency's turnout from its latest growth rate."""
    return projection.project_turnout(read_archive(spark, data_dir))


def project_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each candidacy's votes from its own trend, before and after capping at turnout."""
    return projection.project_votes(read_archive(spark, data_dir))


def rescale_to_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each contest's party votes proportionally to sum to the total votes cast."""
    return projection.rescale_to_total(read_archive(spark, data_dir))


def project_next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected results table for the next election."""
    return projection.project_next_period(read_archive(spark, data_dir))


def project_many_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected results and winners for the next three elections."""
    return projection.project_many_periods(read_archive(spark, data_dir), elections=3)


def projected_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's projected seats, gains and losses if vote trends continue."""
    return projection.projected_seats(read_archive(spark, data_dir))


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the projection on past elections and return its vote and seat errors."""
    return projection.projection_backtest(read_archive(spark, data_dir), Periods().gap)


@releases_scratch
def append_projected_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-partitioned archive after writing the projected election's partition."""
    store = PeriodStore(spark, new_output_folder(spark, "periods"))
    store.load(read_archive(spark, data_dir))
    return archive.append_projected_period(store)
