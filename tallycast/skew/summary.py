"""Hot key summaries, sampled once and reused within a job or across jobs on a stored table."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallycast.core.frames import explode_records, make_struct
from tallycast.core.layout import get_table_property

# Session config: the row count above which a group is split across multiple tasks.
MAX_GROUP_ROWS = "spark.tallycast.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000
# Table property: a catalog table's serialized ``KeySummary``.
KEY_SUMMARY = "tallycast.keySummary"

_SAMPLES_PER_FULL_GROUP = 50
_MAX_LISTED_VALUES = 4096

_active_summary: ContextVar["KeySummary | None"] = ContextVar(
    "key_summary", default=None
)


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def oversized_groups(keys: DataFrame, *groups: Column) -> DataFrame:
    """Return the groups estimated from a small sample to exceed the row limit, largest first."""
    limit = get_max_group_rows(keys.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / limit)
    sample_df = keys.sample(fraction=fraction, seed=0).select(*groups)
    counts_df = sample_df.groupBy(sample_df.columns).count()
    return counts_df.filter(col("count") > limit * fraction).orderBy(desc("count"))


@dataclass(frozen=True)
class KeySummary:
    """Hot keys of selected string columns: all values with more than roughly ``limit`` rows."""

    limit: int
    heavy: dict[str, list[str | None]]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "KeySummary":
        """Reuse an existing summary that covers ``columns``, or sample them all in one pass.

        If there are too many hot keys to list, the summary is empty and operators fall back to
        their own sampling.
        """
        existing = cls.known_for(rows)
        if existing and existing.heavy.keys() >= set(columns):
            return existing
        unpivoted = explode_records(
            *[make_struct(name=name, value=col(name)) for name in columns]
        )
        hot_groups = oversized_groups(rows.select(*columns), unpivoted).take(
            _MAX_LISTED_VALUES
        )
        hot_keys = {
            name: [row.value for row in hot_groups if row.name == name]
            for name in columns
        }
        is_complete = len(hot_groups) < _MAX_LISTED_VALUES
        return cls(
            get_max_group_rows(rows.sparkSession), hot_keys if is_complete else {}
        )

    @classmethod
    def known_for(cls, rows: DataFrame) -> "KeySummary | None":
        """Return the active summary, or else the table's, if it matches the current row limit."""
        summary = _active_summary.get()
        if summary is None and (summary_json := get_table_property(rows, KEY_SUMMARY)):
            summary = cls(**json.loads(summary_json))
        return (
            summary
            if summary and summary.limit == get_max_group_rows(rows.sparkSession)
            else None
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def is_heavy(self, column: str) -> Column:
        """Build a hot key predicate that is never null and supports Parquet row group pruning."""
        key = col(column)
        values = self.heavy.get(column, [])
        is_listed = key.isin([value for value in values if value is not None])
        return (
            key.isNull() | is_listed if None in values else key.isNotNull() & is_listed
        )


@contextmanager
def summarized(rows: DataFrame, columns: Sequence[str]) -> Iterator[None]:
    """Reuse one summary of ``rows`` for all skew detection on ``columns`` within the context.

    Intended for jobs whose DataFrames all derive from ``rows``, so that none has a larger group.
    """
    token = _active_summary.set(KeySummary.of(rows, columns))
    try:
        yield
    finally:
        _active_summary.reset(token)
