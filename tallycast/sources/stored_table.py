"""A merge-on-read Parquet table with upserts, for jobs that update their output incrementally.

Each upsert writes only its own rows to a new ``segment=N`` folder, then commits a log entry listing
the active segments. Readers resolve each key to the latest segment that contains it. Nothing is
overwritten, so a job that fails at any point leaves the table at its last commit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tallycast.core.files import CommitLog, exists
from tallycast.sources.keyed import matching, write_sorted

# This many segments of one generation are compacted into one segment of the next, so that both
# the segment count and write amplification grow logarithmically.
_SEGMENTS_PER_GENERATION = 8


class StoredTable:
    """A single-writer table with one row per key.

    Args:
        keys: the key columns. Segments are sorted by them so ``read_matching`` can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._values = [name for name in self._schema.names if name not in keys]
        self._log = CommitLog(spark, folder)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._state()["segments"]

    def read(self) -> DataFrame:
        """Read all rows as of the latest commit."""
        segments = self._state()["segments"]
        return self._newest(self._scan(segments), segments)

    def read_matching(self, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read the rows that match ``keys_df`` on ``join_keys``, a prefix of the key columns."""
        segments = self._state()["segments"]
        scan_df = self._scan(segments)
        return self._newest(
            matching(scan_df, keys_df, join_keys) if segments else scan_df, segments
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must have unique keys. Replaying the last batch is a no-op."""
        state = self._state()
        if batch_id is not None:
            if batch_id < state["batch_id"]:
                raise RuntimeError(
                    f"{self._folder} is ahead of the stream's checkpoint"
                )
            if batch_id == state["batch_id"]:
                return
            state["batch_id"] = batch_id
        segments = state["segments"]
        segments.append(self._write(df, state, generation=0))
        while to_compact := self._due_for_merging(segments):
            compacted_df = self._newest(self._scan(to_compact), to_compact)
            segments[-len(to_compact) :] = [
                self._write(compacted_df, state, to_compact[0]["generation"] + 1)
            ]
        self._log.append(state)

    def accumulate(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to the stored counts of the same keys, exactly once."""
        combined_df = self.read_matching(deltas_df, self._keys).unionByName(deltas_df)
        sums = [F.sum(name).alias(name) for name in self._values]
        self.upsert(combined_df.groupBy(*self._keys).agg(*sums), batch_id)

    def obsolete_folders(self) -> list[str]:
        """List the segment folders that new readers no longer need, so they can be expired."""
        active_numbers = {segment["number"] for segment in self._state()["segments"]}
        inactive_folders = [
            self._segment_folder(n)
            for n in range(max(active_numbers, default=0))
            if n not in active_numbers
        ]
        return [folder for folder in inactive_folders if exists(self._spark, folder)]

    def _state(self) -> dict:
        return self._log.latest() or {"batch_id": -1, "segments": []}

    def _segment_folder(self, segment_number: int) -> str:
        return f"{self._folder}/segment={segment_number}"

    def _write(self, df: DataFrame, state: dict, generation: int) -> dict:
        segment_number = state["segments"][-1]["number"] + 1 if state["segments"] else 0
        # A failed job may have left an uncommitted segment behind.
        while exists(self._spark, self._segment_folder(segment_number)):
            segment_number += 1
        typed_df = df.select(
            [col(field.name).cast(field.dataType) for field in self._schema]
        )
        write_sorted(typed_df, self._keys, self._segment_folder(segment_number))
        return {"number": segment_number, "generation": generation}

    @staticmethod
    def _due_for_merging(segments: list[dict]) -> list[dict]:
        candidates = [
            segment
            for segment in segments
            if segment["generation"] == segments[-1]["generation"]
        ]
        return candidates if len(candidates) >= _SEGMENTS_PER_GENERATION else []

    def _scan(self, segments: list[dict]) -> DataFrame:
        schema = StructType(list(self._schema)).add("segment", "long")
        if not segments:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(1).select(null_cols).limit(0)
        folders = [self._segment_folder(segment["number"]) for segment in segments]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*folders)
        )

    def _newest(self, scan_df: DataFrame, segments: list[dict]) -> DataFrame:
        """Deduplicate across segments, keeping the latest record for each key.

        The oldest segment is usually by far the largest, so it is anti-joined against the
        others rather than aggregated with them.
        """
        columns = self._schema.names
        if len(segments) < 2:
            return scan_df.select(columns)
        is_oldest = col("segment") == segments[0]["number"]
        updates_df = scan_df.filter(~is_oldest)
        unchanged_df = scan_df.filter(is_oldest).join(
            updates_df, self._keys, "left_anti"
        )
        if len(segments) > 2:
            latest = max_by(struct(*columns), "segment").alias("latest")
            updates_df = updates_df.groupBy(*self._keys).agg(latest).select("latest.*")
        return unchanged_df.select(columns).unionByName(updates_df.select(columns))
