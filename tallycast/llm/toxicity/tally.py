"""Count vote patterns across a corpus with Spark and aggregate statistics over them.

There can be millions of distinct patterns. If there are at most ``max_patterns``, they are
collected to the driver once. Otherwise they stay in a materialised table, and each aggregation
runs as a Spark job that collects only its result. Both paths cover every document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallycast.llm.common.tables import with_arrow_columns, store, whole_text
from tallycast.llm.toxicity.label_model import Statistic
from tallycast.llm.toxicity.voters import LowerWords, VoterEnsemble

MAX_COLLECTED_PATTERNS = 100_000


class VotePatternCounts:
    """Document counts grouped by vote bitmask (one bit per voter) and optional label."""

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        panel: VoterEnsemble,
        max_patterns: int = MAX_COLLECTED_PATTERNS,
    ):
        texts = docs.select("doc_id", whole_text().alias("text"))
        votes = with_arrow_columns(
            texts, partial(_encode_votes, panel), "ballot bigint", col("text")
        )
        with_labels = votes.join(labels, "doc_id", "left")
        label = col("label").cast("double").alias("label")
        self._patterns = store(with_labels.groupBy("ballot", label).count())
        self._n_voters = len(panel.names)
        self._fetched = None
        if self._patterns.count() <= max_patterns:
            order = [("ballot", "ascending"), ("label", "ascending")]
            self._fetched = _unpack_patterns(
                self._patterns.toArrow().sort_by(order), self._n_voters
            )

    def total(self, statistic: Statistic) -> np.ndarray:
        """Sum ``statistic`` over all vote patterns."""
        if self._fetched is not None:
            return statistic(*self._fetched)
        aggregate_fn = partial(_aggregate_partition, statistic, self._n_voters)
        partials = self._patterns.mapInArrow(aggregate_fn, "cell bigint, value double")
        sums = (
            partials.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        empty_result = statistic(
            np.zeros((0, self._n_voters), bool), np.zeros(0), np.zeros(0)
        )
        return sums["value"].to_numpy().reshape(empty_result.shape)


def _encode_votes(panel: VoterEnsemble, texts: pa.Array) -> list[np.ndarray]:
    votes, _ = panel.examine(texts, LowerWords.of(texts))
    return [votes @ (1 << np.arange(votes.shape[1]))]


def _unpack_patterns(patterns: pa.Table, n_voters: int) -> tuple[np.ndarray, ...]:
    votes = patterns["ballot"].to_numpy()[:, None] >> np.arange(n_voters) & 1
    return votes > 0, patterns["count"].to_numpy(), patterns["label"].to_numpy()


def _aggregate_partition(
    statistic: Statistic, n_voters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.ravel(
        sum(
            statistic(*_unpack_patterns(pa.table(batch), n_voters)) for batch in batches
        )
    )
    yield pa.record_batch([np.arange(len(sums)), sums.astype(float)], ["cell", "value"])
