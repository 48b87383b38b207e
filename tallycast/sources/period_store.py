"""Results archive partitioned by year, so each election can be read or replaced independently."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.core.files import CommitLog
from tallycast.core.frames import union_all
from tallycast.schemas import RESULTS_SCHEMA


class PeriodStore:
    """Storage for the long-format results table, partitioned by year.

    Each write goes to a new subfolder and becomes visible only once committed. If a job fails
    midway, readers still see the last committed table and the job can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)

    def is_loaded(self) -> bool:
        return self._log.latest() is not None

    def load(self, results: DataFrame) -> None:
        """Replace the entire table with ``results``."""
        self._log.append({"loaded": self._write(results), "replaced": {}})

    def replace(self, year: int, results: DataFrame) -> None:
        """Replace one year's partition with its rows in ``results``. Other years are untouched."""
        state = self._state()
        state["replaced"][str(year)] = self._write(results.filter(col("year") == year))
        self._log.append(state)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Filtering on year prunes other partitions."""
        state, year = self._state(), col("year")
        not_replaced = year.isNull() | ~year.isin(
            [int(year_str) for year_str in state["replaced"]]
        )
        base_df = self._read(state["loaded"]).filter(not_replaced)
        return union_all(base_df, *map(self._read, state["replaced"].values()))

    def _state(self) -> dict:
        state = self._log.latest()
        if state is None:
            raise FileNotFoundError(f"no results have been loaded into {self._folder}")
        return state

    def _write(self, results: DataFrame) -> str:
        version = f"version-{uuid4().hex}"
        results.select(RESULTS_SCHEMA.names).write.partitionBy("year").parquet(
            f"{self._folder}/{version}"
        )
        return version

    def _read(self, version: str) -> DataFrame:
        df = self._spark.read.schema(RESULTS_SCHEMA).parquet(
            f"{self._folder}/{version}"
        )
        return df.select(RESULTS_SCHEMA.names)
