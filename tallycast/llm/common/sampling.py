"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallycast.llm.common.tables import store, whole_text


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the row count and total text size of a classifier's training sample.

    ``reserve_bytes`` is an extra budget for labels whose texts are all too long to fit.
    """

    max_rows: int = 4000
    max_bytes: int = 12_000_000
    reserve_bytes: int = 64_000_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their labels by hashing ``doc_id``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped. Sampling uses
    only the IDs, so only sampled texts are shuffled. With ``balanced``, each label gets roughly
    the same number of rows, provided it has enough.
    """
    labelled = labels.select("doc_id", "label").dropna()
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    if balanced:
        labelled = labelled.join(store(labelled.groupBy("label").count()), "label")
        sample_key *= col("count")
    ranked = labelled.select("doc_id", "label", sample_key.alias("draw")).orderBy(
        "draw", "label"
    )
    texts = docs.select("doc_id", whole_text().alias("text"))
    candidates = texts.join(broadcast(ranked.limit(limits.max_rows)), "doc_id")
    return take_texts_within_limits(candidates, limits, every_label=balanced)


def take_texts_within_limits(
    df: DataFrame, limits: SampleLimits, every_label: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Collect distinct ``(text, label)`` pairs within ``limits``, preferring the lowest ``draw``.

    Sizes are collected before any text. Texts that exceed the remaining byte budget are skipped,
    never truncated. With ``every_label``, the reserve budget is used to add the shortest text of
    each label missing from the sample.
    """
    deduplicated = df.groupBy("text", "label").agg(F.min("draw").alias("draw"))
    examples = store(
        deduplicated.withColumns(
            {"key": xxhash64("text", "label"), "size": octet_length("text")}
        )
    )
    ranked = examples.orderBy("draw", "key").select("key", "size", xxhash64("label"))
    candidates = ranked.take(limits.max_rows)
    remaining_bytes = limits.max_bytes
    selected = {}
    for key, size, label in candidates:
        if size <= remaining_bytes:
            remaining_bytes, selected[key] = remaining_bytes - size, label
    if every_label:
        for key, size, label in sorted(candidates, key=lambda row: row.size):
            if (
                size <= remaining_bytes + limits.reserve_bytes
                and label not in selected.values()
            ):
                remaining_bytes, selected[key] = remaining_bytes - size, label
    selected_keys = df.sparkSession.createDataFrame(
        pa.table({"key": pa.array(list(selected), pa.int64())})
    )
    sample = (
        examples.join(broadcast(selected_keys), "key", "left_semi")
        .toArrow()
        .sort_by("key")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
