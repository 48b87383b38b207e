"""Streaming job that ingests wide-format sheet lines into the long-format results table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallycast.core.workspace import materialize
from tallycast.functions.ordering import first_row
from tallycast.operators.sheets import (
    FILE_ORDER,
    rejected_lines,
    parse_lines,
    explode_tallies,
)
from tallycast.schemas import CONTEST_KEY
from tallycast.skew import lookup
from tallycast.streaming.job import StreamJob

_RESULTS_SCHEMA = """
    line_id bigint, cell_index int, constituency string, year int, party string, votes bigint,
    total_votes bigint, winning_party string
"""
_WINNERS_SCHEMA = """
    constituency string, year int, votes bigint, line_id bigint, cell_index int, party string
"""
_DROPPED_LINES_SCHEMA = (
    "line_id bigint, sheet_id bigint, reason string, line_text string"
)
_WINNER_SORT_ORDER = ("-votes", *FILE_ORDER, "party")


class SheetIngest(StreamJob):
    """Unpivots incoming lines into stored results. Rejected lines go to ``dropped`` with a reason.

    Each contest's winning row is stored in a separate table. A batch compares its rows with that
    row and rewrites the contest's existing rows only if the winner has changed.
    """

    def __init__(self, sheets: DataFrame, folder: str):
        super().__init__(sheets.sparkSession, folder)
        self._sheets = sheets
        self.results = self.table(
            "results", _RESULTS_SCHEMA, (*CONTEST_KEY, *FILE_ORDER)
        )
        self.dropped = self.table("dropped_lines", _DROPPED_LINES_SCHEMA, ["line_id"])
        self._winners = self.table("winners", _WINNERS_SCHEMA, CONTEST_KEY)

    def prepare(self, source: DataFrame) -> DataFrame:
        # A batch is often a single file, whose lines would otherwise be parsed on one core.
        return source.repartition(self.spark.sparkContext.defaultParallelism, "line_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_lines(self._sheets, batch))
        new_rows = explode_tallies(parsed)
        previous_winners = self._winners.read_matching(
            new_rows, CONTEST_KEY
        ).withColumn("holder", col("party"))
        winners = materialize(
            new_rows.unionByName(previous_winners, allowMissingColumns=True)
            .groupBy(*CONTEST_KEY)
            .agg(
                first_row(_WINNER_SORT_ORDER).alias("best"),
                F.max("holder").alias("holder"),
            )
            .select(*CONTEST_KEY, "best.*", "holder")
        )
        changed_winners = winners.filter(col("party") != col("holder"))
        stale_rows = self.results.read_matching(changed_winners, CONTEST_KEY).drop(
            "winning_party"
        )
        winning_parties = winners.select(
            *CONTEST_KEY, col("party").alias("winning_party")
        )
        self.results.upsert(
            lookup(new_rows.unionByName(stale_rows), winning_parties, CONTEST_KEY),
            batch_id,
        )
        self._winners.upsert(winners, batch_id)
        self.dropped.upsert(rejected_lines(parsed), batch_id)

    def result(self) -> DataFrame:
        return self.results.read()
