"""Jobs that update the stored results by merging counts or appending a projected election."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallycast.config import GrowthRates, Periods
from tallycast.core.workspace import materialize
from tallycast.operators.count_feed import MESSAGE_ORDER, apply_updates, latest_counts
from tallycast.operators.projection import project_with_winners
from tallycast.operators.results import deduplicate_results
from tallycast.schemas import CONTEST_KEY, COUNT_UPDATES_SCHEMA, RESULT_KEY
from tallycast.sources.period_store import PeriodStore
from tallycast.sources.stored_table import StoredTable

_MERGED_RESULTS_SCHEMA = """
    constituency string, year int, party string, votes bigint, total_votes bigint,
    winning_party string, merge_action string, reported_at timestamp_ntz, update_id bigint
"""


class MergedResults:
    """A stored results table that supports upserting recounts and new counts.

    Merges are idempotent and independent of batch order. A row's ``merge_action`` records its
    state relative to the initial archive: ``kept``, ``updated`` or ``inserted``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._results = StoredTable(
            spark, f"{folder}/results", _MERGED_RESULTS_SCHEMA, RESULT_KEY
        )
        self._set_aside = StoredTable(
            spark, f"{folder}/no_total", COUNT_UPDATES_SCHEMA, ["update_id"]
        )

    def start_from(self, archive: DataFrame) -> None:
        """Initialize the table from the deduplicated archive. No-op if the table already exists."""
        if self._results.is_new():
            null_message_cols = {name: lit(None) for name in MESSAGE_ORDER}
            initial_rows = deduplicate_results(archive).withColumns(
                null_message_cols | {"merge_action": lit("kept")}
            )
            self._results.upsert(initial_rows)

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates, rewriting only the affected contests."""
        has_total = col("total_votes").isNotNull()
        self._set_aside.upsert(updates.filter(~has_total).distinct())
        latest = materialize(latest_counts(updates.filter(has_total)))
        existing = materialize(self._results.read_matching(latest, CONTEST_KEY))
        self._results.upsert(apply_updates(existing, latest))

    def read(self) -> DataFrame:
        return self._results.read().drop(*MESSAGE_ORDER)

    def set_aside(self) -> DataFrame:
        """Return the updates that were quarantined because they have no total."""
        return self._set_aside.read()


def append_projected_period(
    store: PeriodStore,
    periods: Periods = Periods(),
    growth: GrowthRates = GrowthRates(),
) -> DataFrame:
    """Write the projected next election, with winners, overwriting that year's partition."""
    store.replace(periods.next, project_with_winners(store.read(), periods, growth))
    return store.read()
