"""Class sizes, stratified train/test splits, class weights and cross-validation folds.

Rows are sampled by a seeded hash of their key, so results are deterministic regardless of input
order or partitioning.
"""

import math
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallycast.config import SplitSettings
from tallycast.core.frames import create_local_df
from tallycast.core.workspace import materialize
from tallycast.functions.measures import flag
from tallycast.schemas import CANDIDACY_KEY
from tallycast.skew import (
    WHOLE_TABLE,
    Groups,
    as_one_group,
    by_group,
    lookup,
    number_rows,
    top_rows,
)

LABEL = "winning_party"
SAMPLE_INDEX = "_nth"

_SAMPLE_ORDER = ("draw", *CANDIDACY_KEY)
# The leading bits of a row's hash select one of 4096 histogram buckets per class.
_BUCKET_BITS = 12


def class_sizes(df: DataFrame) -> DataFrame:
    """Count the rows in each class."""
    return df.groupBy(LABEL).agg(count("*").alias("n_rows"))


def class_distribution(df: DataFrame) -> DataFrame:
    """Count the rows in each class and rank the classes by descending size."""
    sizes = as_one_group(class_sizes(df))
    return number_rows(sizes, WHOLE_TABLE, ["-n_rows", LABEL], "class_rank").drop(
        *WHOLE_TABLE
    )


def split_sizes(
    sizes: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Compute ``n_test`` and ``n_train`` per class using the largest remainder method.

    Single-row classes are excluded and stay in the training set. All arithmetic is exact.
    """
    eligible = when(col("n_rows") > 1, col("n_rows")).otherwise(0)

    def allocate_test_rows(classes: DataFrame, groups: Groups) -> DataFrame:
        quotas = (
            groups.attach(classes, WHOLE_TABLE, pool=F.sum(eligible))
            .withColumn(
                "wanted", expr(f"(pool * {settings.test_percent:d} + 99) div 100")
            )
            .withColumn("claim", eligible.cast("decimal(19,0)") * col("wanted"))
            .withColumn("quota", expr("claim div greatest(pool, 1)"))
            .withColumn("remainder", expr("claim % greatest(pool, 1)"))
        )
        ranked = groups.number(quotas, WHOLE_TABLE, ["-remainder", LABEL], "priority")
        return groups.attach(ranked, WHOLE_TABLE, granted=F.sum("quota"))

    n_test = col("quota") + flag(col("priority") <= col("wanted") - col("granted"))
    return by_group(as_one_group(sizes), WHOLE_TABLE, allocate_test_rows).select(
        LABEL, n_test.alias("n_test"), (col("n_rows") - n_test).alias("n_train")
    )


def balanced_weights(train_sizes: DataFrame) -> DataFrame:
    """Compute per-class row weights from ``n_train`` so all classes have equal total weight."""
    nonempty = train_sizes.filter(col("n_train") > 0)
    mean_size = lit(nonempty.agg(avg("n_train")).first()[0]).cast("double")
    return nonempty.select(
        LABEL, "n_train", (mean_size / col("n_train")).alias("class_weight")
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """Add a balanced ``class_weight`` to each training row."""
    weights = balanced_weights(
        class_sizes(train).withColumnRenamed("n_rows", "n_train")
    )
    return lookup(train, weights.drop("n_train"), [LABEL])


def _sampling_hash(seed: int, *keys: str) -> Column:
    return xxhash64(lit(seed), *keys).alias("draw")


@dataclass(frozen=True)
class Draws:
    """Samples of a materialized table, one per seed, with at most ``cap`` rows per class."""

    rows: DataFrame
    seeds: Sequence[int]
    sizes: dict[str, int]
    cap: int

    @classmethod
    def of(cls, df: DataFrame, max_rows: int, seeds: Sequence[int]) -> "Draws":
        """Plan ``capped_samples`` without sampling. A table within ``max_rows`` uses one seed."""
        sizes = dict(class_sizes(df).collect())
        if sum(sizes.values()) <= max_rows:
            return cls(df, seeds[:1], sizes, max_rows)
        caps = range(1, max_rows + 1)
        cap = bisect(
            caps, max_rows, key=lambda cap: sum(min(n, cap) for n in sizes.values())
        )
        return cls(df, seeds, sizes, max(1, cap))

    @property
    def n_rows(self) -> int:
        """The number of rows in each sample."""
        return sum(min(size, self.cap) for size in self.sizes.values())

    def tables(self) -> list[DataFrame]:
        """Return each sample as a materialized DataFrame."""
        if self.n_rows == sum(self.sizes.values()):
            return [self.rows] * len(self.seeds)
        samples = materialize(self._capped(self._likely()))
        columns = self.rows.columns
        return [
            samples.filter(col(SAMPLE_INDEX) == i).select(columns)
            for i in range(len(self.seeds))
        ]

    def weighted(self) -> DataFrame:
        """Return all samples with ``class_weight`` and ``SAMPLE_INDEX``, one per partition."""
        sizes = [
            {LABEL: label, "n_train": min(n, self.cap)}
            for label, n in self.sizes.items()
        ]
        sizes = create_local_df(
            self.rows.sparkSession, sizes, f"{LABEL} string, n_train bigint"
        )
        prefiltered = lookup(
            self._likely(), balanced_weights(sizes).drop("n_train"), [LABEL]
        )
        return self._capped(
            prefiltered.repartitionById(len(self.seeds), col(SAMPLE_INDEX))
        )

    def _likely(self) -> DataFrame:
        # Pad the cap so the chance of the hash limit dropping a needed row is below 1 in 10**14.
        padded_cap = self.cap + 8 * math.isqrt(self.cap) + 40
        limits = [
            {LABEL: label, "_limit": min(2**64 * padded_cap // size, 2**64 - 1) - 2**63}
            for label, size in self.sizes.items()
        ]
        limits = create_local_df(
            self.rows.sparkSession, limits, f"{LABEL} string, _limit bigint"
        )
        # Invert the seed's bits so samples are independent of a split that uses the same seed.
        hashes = array(*[_sampling_hash(~seed, *CANDIDACY_KEY) for seed in self.seeds])
        with_limits = lookup(self.rows, limits, [LABEL])
        return with_limits.select(
            "*", posexplode(hashes).alias(SAMPLE_INDEX, "_draw")
        ).filter("_draw <= _limit")

    def _capped(self, prefiltered: DataFrame) -> DataFrame:
        return top_rows(
            prefiltered,
            [SAMPLE_INDEX, LABEL],
            ["_draw", *CANDIDACY_KEY],
            self.cap,
            "_place",
        )


def capped_samples(
    df: DataFrame, max_rows: int, seeds: Sequence[int]
) -> list[DataFrame]:
    """Sample up to ``max_rows`` rows of a materialized table per seed, at least one per class.

    Small classes are kept in full. Large classes are downsampled to a common size, with different
    rows for each seed. All samples are built in two scans. A table within ``max_rows`` is returned
    as the only sample.
    """
    return Draws.of(df, max_rows, seeds).tables()


def _is_sampled(seed: int) -> Column:
    return struct(_sampling_hash(seed, *CANDIDACY_KEY), *CANDIDACY_KEY) <= col("cutoff")


def holdout_cutoffs(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the cutoff for each class with test rows: its last test row in hash order.

    To avoid sorting the whole class, a histogram locates the bucket containing the cutoff, and
    only that bucket is ranked.
    """
    hashed = df.select(
        LABEL, *CANDIDACY_KEY, _sampling_hash(settings.seed, *CANDIDACY_KEY)
    ).withColumn("band", shiftright("draw", 64 - _BUCKET_BITS))
    histogram = materialize(hashed.groupBy(LABEL, "band").count())
    quotas = split_sizes(
        histogram.groupBy(LABEL).agg(F.sum("count").alias("n_rows")), settings
    )
    n_preceding = F.sum("count").over(Window.partitionBy(LABEL).orderBy("band")) - col(
        "count"
    )
    boundary_buckets = (
        histogram.join(quotas, LABEL)
        .withColumn("needed", col("n_test") - n_preceding)
        .filter(col("needed").between(1, col("count")))
        .select(LABEL, "band", "needed")
    )
    boundary_rows = materialize(
        lookup(hashed, boundary_buckets, [LABEL, "band"], "inner")
    )
    return (
        number_rows(boundary_rows, [LABEL], _SAMPLE_ORDER, "position")
        .filter(col("position") == col("needed"))
        .select(LABEL, struct(*_SAMPLE_ORDER).alias("cutoff"))
    )


def with_split(df: DataFrame, cutoffs: DataFrame, settings: SplitSettings) -> DataFrame:
    """Add ``data_split`` by comparing each row's sampling hash with its class's cutoff."""
    split = when(_is_sampled(settings.seed), "test").otherwise("train")
    return lookup(df, cutoffs, [LABEL]).select(*df.columns, split.alias("data_split"))


def stratified_split(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``data_split``, assigning exactly each class's quota to ``test``.

    Expects one row per candidacy. The input is scanned three times and never shuffled, so pass a
    materialized table.
    """
    return with_split(df, holdout_cutoffs(df, settings), settings)


def with_folds(df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add ``fold``, assigning whole constituencies round-robin in a seeded random order."""
    constituencies = as_one_group(
        df.select("constituency", _sampling_hash(seed, "constituency")).distinct()
    )
    assignments = number_rows(
        constituencies, WHOLE_TABLE, ["draw", "constituency"], "position"
    ).select(
        "constituency", ((col("position") - 1) % n_folds).cast("int").alias("fold")
    )
    return lookup(df, assignments, ["constituency"])
