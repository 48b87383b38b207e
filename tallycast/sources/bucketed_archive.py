"""Results archive bucketed by constituency, for workloads that query it repeatedly.

Rows are shuffled once on write. Standings, history, features and projections then read the buckets
directly, without shuffling by constituency or sampling for skewed groups.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallycast.core.files import CommitLog, get_hadoop_path
from tallycast.schemas import CANDIDACY_KEY, RESULTS_SCHEMA, RESULT_KEY
from tallycast.skew.summary import KEY_SUMMARY, KeySummary

_ROWS_PER_GROUP = 500_000


class BucketedArchive:
    """Bucketed storage for the long-format results table, with a summary of its hot keys.

    The folder is self-describing, so any session can register it in its own catalog without a
    metastore. Each load writes to a new subfolder and becomes visible only once committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        fs, hadoop_path = get_hadoop_path(spark, folder)
        self._spark = spark
        # The catalog would resolve a relative path against its warehouse directory.
        self._folder = fs.makeQualified(hadoop_path).toString()
        self._log = CommitLog(spark, self._folder)

    def is_loaded(self) -> bool:
        return self._log.latest() is not None

    def load(self, results: DataFrame, buckets: int | None = None) -> None:
        """Replace the entire table with ``results``.

        A skewed constituency is written to separate files by multiple tasks. On read, its bucket's
        task skips those files, and they are scanned in parallel instead.

        Args:
            buckets: the bucket count, which sets the parallelism of downstream jobs. Defaults to
                the session's shuffle partition count.
        """
        buckets = buckets or int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        df = results.select(RESULTS_SCHEMA.names)
        version = uuid4().hex
        summary = KeySummary.of(df, CANDIDACY_KEY)
        is_hot_key = summary.is_heavy("constituency")
        non_skewed_df = df.filter(~is_hot_key).repartition(buckets, "constituency")
        (
            non_skewed_df.union(df.filter(is_hot_key))
            .write.bucketBy(buckets, "constituency")
            .sortBy(*RESULT_KEY)
            .option("parquet.block.row.count.limit", _ROWS_PER_GROUP)
            .saveAsTable(
                _table_name(version), "parquet", path=self._version_folder(version)
            )
        )
        self._log.append(
            {"version": version, "buckets": buckets, "keys": summary.to_json()}
        )

    def read(self) -> DataFrame:
        """Register the latest committed version in the session catalog and return it."""
        commit = self._log.latest()
        if commit is None:
            raise FileNotFoundError(f"no results have been loaded into {self._folder}")
        table_name = _table_name(commit["version"])
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({RESULTS_SCHEMA.toDDL()}) USING parquet
                CLUSTERED BY (constituency) SORTED BY ({", ".join(RESULT_KEY)})
                INTO {commit["buckets"]:d} BUCKETS
                LOCATION {_to_sql_literal(self._version_folder(commit["version"]))}"""
        )
        summary_property = (
            f"{_to_sql_literal(KEY_SUMMARY)} = {_to_sql_literal(commit['keys'])}"
        )
        self._spark.sql(
            f"ALTER TABLE {table_name} SET TBLPROPERTIES ({summary_property})"
        )
        return self._spark.table(table_name)

    def _version_folder(self, version: str) -> str:
        return f"{self._folder}/version-{version}"


def _table_name(version: str) -> str:
    return f"tallycast_results_{version}"


def _to_sql_literal(text: str) -> str:
    """Quote a SQL string literal, also escaping ``$`` to prevent ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
