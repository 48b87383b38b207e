"""Streaming jobs over the count feed: latest counts, the seat tally and an hourly audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    lit,
    make_dt_interval,
    when,
)

from tallycast.config import Periods
from tallycast.core.frames import explode_records, make_struct
from tallycast.core.workspace import materialize
from tallycast.functions.measures import flag
from tallycast.functions.ordering import leading_party
from tallycast.operators.count_feed import latest_counts, message_votes
from tallycast.operators.results import period_slice
from tallycast.operators.standings import contest_leaders
from tallycast.schemas import (
    CONSTITUENCY_KEY,
    CONTEST_KEY,
    COUNT_UPDATES_SCHEMA,
    RESULT_KEY,
)
from tallycast.sources.keyed import matching, materialize_sorted
from tallycast.streaming.job import StreamJob, deduplicate_stream

_COUNTS_SCHEMA = """
    constituency string, year int, party string, update_id bigint, votes bigint,
    total_votes bigint
"""
_LEADS_SCHEMA = "constituency string, leader string, incumbent string"
_SEAT_COUNT_COLUMNS = ("seats_held", "seats_gained", "seats_new", "seats_lost")
_SEAT_TALLY_SCHEMA = "party string, seats_leading bigint, " + ", ".join(
    f"{k} bigint" for k in _SEAT_COUNT_COLUMNS
)
_HOURLY_AUDIT_SCHEMA = """
    hour_start timestamp_ntz, n_updates bigint, n_contests bigint, n_late bigint,
    n_missing_total bigint, n_over_total bigint
"""
_CONTEST_HOURS_SCHEMA = "constituency string, year int, hour_start timestamp_ntz"
_CONTEST_HOUR_KEY = (*CONTEST_KEY, "hour_start")


class LatestCounts(StreamJob):
    """Maintains each party's latest count per contest. A batch upserts only the affected keys."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self.table("counts", _COUNTS_SCHEMA, RESULT_KEY)

    def prepare(self, source: DataFrame) -> DataFrame:
        return latest_counts(source)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class SeatTally(LatestCounts):
    """Tracks the seats each party leads, holds, gains and loses as the next election is counted.

    A constituency's incumbent is the party with the most votes in the current election. Each batch
    retracts the previous leads of the affected constituencies and adds their new ones.
    """

    def __init__(self, results: DataFrame, folder: str, periods: Periods = Periods()):
        super().__init__(results.sparkSession, folder)
        self._year = periods.next
        leaders = contest_leaders(period_slice(results, periods.cur))
        self._incumbents = materialize_sorted(
            leaders.select("constituency", col("leader").alias("incumbent")),
            CONSTITUENCY_KEY,
        )
        self.leads = self.table("leads", _LEADS_SCHEMA, CONSTITUENCY_KEY)
        self.tally = self.table("tally", _SEAT_TALLY_SCHEMA, ["party"])

    def prepare(self, source: DataFrame) -> DataFrame:
        return super().prepare(source.filter(col("year") == self._year))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        incumbents = matching(self._incumbents, batch, CONSTITUENCY_KEY)
        new_leads = materialize(
            self.counts.read_matching(batch, CONSTITUENCY_KEY)
            .groupBy(*CONSTITUENCY_KEY)
            .agg(leading_party().alias("leader"))
            .join(incumbents, "constituency", "left")
        )
        old_leads = self.leads.read_matching(batch, CONSTITUENCY_KEY)
        signed_leads = new_leads.withColumn("sign", lit(1)).unionByName(
            old_leads.withColumn("sign", lit(-1))
        )
        self.tally.accumulate(_compute_seat_deltas(signed_leads), batch_id)
        self.leads.upsert(new_leads, batch_id)

    def result(self) -> DataFrame:
        return self.tally.read().filter(col("seats_leading") + col("seats_lost") > 0)


def _compute_seat_deltas(signed_leads: DataFrame) -> DataFrame:
    """Sum ``sign`` to get each party's net change in every seat category."""
    leader = col("leader")
    incumbent = col("incumbent")
    kind = col("kind")
    lead_kind = (
        when(incumbent.isNull(), "seats_new")
        .when(incumbent == leader, "seats_held")
        .otherwise("seats_gained")
    )
    seats = explode_records(
        make_struct(party=leader, kind=lead_kind),
        make_struct(party=when(incumbent != leader, incumbent), kind="seats_lost"),
    )

    def signed_count_if(condition: Column) -> Column:
        return F.sum(col("sign") * flag(condition))

    return (
        signed_leads.select("sign", seats)
        .filter(col("party").isNotNull())
        .groupBy("party")
        .agg(
            signed_count_if(kind != "seats_lost").alias("seats_leading"),
            *[
                signed_count_if(kind == name).alias(name)
                for name in _SEAT_COUNT_COLUMNS
            ],
        )
    )


class CountAudit(StreamJob):
    """Maintains hourly message counts and data quality metrics, plus a ``warnings`` table.

    Each message is counted once, in the hour it was reported, even if it is redelivered or late.
    """

    def __init__(self, spark: SparkSession, folder: str, late_minutes: int = 15):
        super().__init__(spark, folder)
        self._late_minutes = late_minutes
        self.hours = self.table("hours", _HOURLY_AUDIT_SCHEMA, ["hour_start"])
        self.warnings = self.table("warnings", COUNT_UPDATES_SCHEMA, ["update_id"])
        self._contest_hours = self.table(
            "contest_hours", _CONTEST_HOURS_SCHEMA, _CONTEST_HOUR_KEY
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return deduplicate_stream(source, ["update_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.withColumn("hour_start", _truncate_to_hour(col("reported_at")))
        exceeds_total = message_votes() > col("total_votes")
        deadline = col("reported_at") + make_dt_interval(mins=lit(self._late_minutes))
        batch_keys = messages.select(*_CONTEST_HOUR_KEY).distinct()
        existing_keys = self._contest_hours.read_matching(messages, _CONTEST_HOUR_KEY)
        new_keys = materialize(
            batch_keys.join(existing_keys, list(_CONTEST_HOUR_KEY), "left_anti")
        )

        message_counts = messages.groupBy("hour_start").agg(
            count("*").alias("n_updates"),
            count_if(col("received_at") > deadline).alias("n_late"),
            count_if(col("total_votes").isNull()).alias("n_missing_total"),
            count_if(exceeds_total).alias("n_over_total"),
        )
        contest_counts = new_keys.groupBy("hour_start").agg(
            count("*").alias("n_contests")
        )
        deltas = message_counts.join(contest_counts, "hour_start", "left").fillna(
            {"n_contests": 0}
        )
        self.hours.accumulate(deltas, batch_id)
        self._contest_hours.upsert(new_keys, batch_id)
        self.warnings.upsert(messages.filter(exceeds_total), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def _truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which applies the session time zone and DST."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
