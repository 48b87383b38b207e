"""Job output types and report publishing."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallycast.core.session import run_concurrently
from tallycast.functions.ordering import sort_keys
from tallycast.sources.csv_tables import read_csv, write_csv

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A small, human-readable summary table and its sort order."""

    rows: DataFrame
    order: Sequence[str] = ()


@dataclass(frozen=True)
class JobOutput:
    """A job's main table and its reports by name, all read back from storage."""

    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def publish_reports(folder: str, **reports: Report) -> dict[str, DataFrame]:
    """Write each report as one CSV file under ``folder/reports``, overwriting any existing one."""
    spark = next(iter(reports.values())).rows.sparkSession

    def publish(name: str) -> DataFrame:
        df, order = reports[name]
        path = f"{folder}/reports/{name}"
        write_csv(
            df.repartition(1).sortWithinPartitions(*sort_keys(order), *df.columns), path
        )
        log.info("wrote report %s", path)
        return read_csv(spark, path, df.schema)

    return dict(zip(reports, run_concurrently(spark, publish, reports)))
