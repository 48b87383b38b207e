"""Shared streaming logic: startup, checkpoint recovery and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallycast.core.session import session_defaults
from tallycast.core.workspace import new_scratch_folder, scratch_scope
from tallycast.sources.stored_table import StoredTable

# Late data is always accepted, so state never expires and must be stored off-heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output tables in one folder.

    On restart, Spark replays the unfinished micro-batch with the same id, and each table skips
    batches it has already committed. If table A's update is computed from table B's previous
    rows, a job must therefore commit A *before* B.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows are passed to ``process``."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of its last commit. Safe to call while the stream runs."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_defaults(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return (
                self.prepare(source)
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._handle)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(source).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> StoredTable:
        """Return the named stored table under the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch once, then read it back in the job's own session because Spark
        # disables adaptive query execution (AQE) in the session of a stateful stream.
        with scratch_scope(self.spark):
            folder = new_scratch_folder(self.spark, "batch")
            batch.write.parquet(folder)
            self.process(self.spark.read.schema(batch.schema).parquet(folder), batch_id)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Rows with the same key are assumed to be identical. ``dropDuplicates`` would shuffle all
    duplicates of a row to one task, whereas partial aggregation merges them before the shuffle.
    A row is new if all its occurrences so far have the same batch timestamp.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    value_aggs = [
        first(name).alias(name) for name in stream.columns if name not in keys
    ]
    aggregated = timestamped.groupBy(*keys).agg(is_new.alias("_new"), *value_aggs)
    return aggregated.filter("_new").select(stream.columns)
