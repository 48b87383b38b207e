"""Exact deduplication of sliding word windows, without shuffling one row per word in the corpus.

Recompression keys each window by one of its interior symbols. Adjacent windows usually share a
symbol, so they are grouped into a *segment* (``stretch`` in column and attribute names) and
shuffled as one row. Three aggregations resolve ownership:

1. The document with the lowest id owns a segment; copies in other documents are duplicates.
2. An owned segment whose symbol appears in no other owner's segment is safe to keep.
3. Only the remaining ambiguous segments, mostly at the edges of duplicate passages, are verified
   window by window.

Each aggregation computes a minimum with a map-side combine, so even a passage that appears in a
third of all documents shuffles only one row per task. Segments and windows are compared by their
symbol and a 64-bit hash of their words.

Documents with only safe segments need just the first pass: they are not recompressed again, and a
Bloom filter on ``doc_id`` keeps their text out of the shuffles. The other documents are joined to
the segments and windows they own, and their remaining windows are removed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tallycast.core.workspace import keeps_only_result
from tallycast.llm.common.arrays import (
    sizes_to_offsets,
    combine_hashes,
    interval_mask,
    from_list_array,
    get_segment_ids,
    concat_ranges,
    segment_sums,
    to_list_array,
    find_true_runs,
    window_hashes,
)
from tallycast.llm.common.sieve import MAX_BLOOM_FILTER_BYTES, bloom_might_contain
from tallycast.llm.common.tables import (
    with_arrow_columns,
    columns_except,
    flat_map_batches,
    store,
    whole_text,
)
from tallycast.llm.common.words import Words, decode_utf8
from tallycast.llm.substrings.recompression import window_symbols

_OCCURRENCE_SCHEMA = "symbol bigint, content bigint, doc_id bigint"
_RESULT_SCHEMA = (
    "kept_text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<first_word: bigint, n_words: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_sieve_bytes: int = MAX_BLOOM_FILTER_BYTES
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` to the documents.

    ``text`` is split into words on ASCII whitespace. A word is removed if it falls within
    ``window`` consecutive words that also appear in a document with a lower integer ``doc_id``.
    All windows are matched against the original input. ``kept_text`` is the text without the
    removed words and their trailing whitespace; everything else is unchanged.

    Null text is treated as empty. Duplicates within a document, or across rows with the same id,
    are kept. Rows with a null id are excluded from matching. Duplicate rows get identical results,
    and empty input gives empty output. The added columns overwrite any with the same name. Each
    text is processed whole and needs about twenty times its size in memory.

    Args:
        max_sieve_bytes: maximum size of the Bloom filter sent to each task to identify texts that
            can skip the shuffle. Does not affect the result.
    """
    texts = docs.select(whole_text().alias("text"), col("doc_id").cast("bigint"))
    ownership = _resolve_ownership(
        texts.filter(col("doc_id").isNotNull()), window, max_sieve_bytes
    )
    is_candidate = bloom_might_contain(ownership, "doc_id", max_sieve_bytes)
    # Store ownership in a column that the result overwrites, to avoid column name collisions.
    ownership = ownership.select(
        "doc_id", struct("stretches", "windows").alias("removed_spans")
    )
    input_columns = columns_except(docs, "removed_spans")
    joined = (
        docs.drop("removed_spans")
        .filter(is_candidate)
        .join(ownership, "doc_id", "left")
    )
    unaffected = docs.filter(~is_candidate).select(*input_columns, lit(None))
    annotated = joined.select(*input_columns, "removed_spans").union(unaffected)
    owned_hashes = map(col, ["removed_spans.stretches", "removed_spans.windows"])
    return with_arrow_columns(
        annotated,
        partial(_remove_duplicate_spans, window),
        _RESULT_SCHEMA,
        whole_text(),
        *owned_hashes
    )


@keeps_only_result
def _resolve_ownership(
    texts: DataFrame, window: int, max_sieve_bytes: int
) -> DataFrame:
    """Return the hashes of each affected document's safe ``stretches`` and owned ``windows``."""
    affected_docs = store(
        _find_affected_docs(
            store(
                flat_map_batches(
                    texts, partial(_extract_segments, window), _OCCURRENCE_SCHEMA
                )
            )
        )
    )
    ambiguous_docs = affected_docs.filter(size("doubtful") > 0)
    prefiltered = texts.filter(
        bloom_might_contain(ambiguous_docs, "doc_id", max_sieve_bytes)
    )
    to_verify = prefiltered.join(ambiguous_docs, "doc_id").select(
        "text", "doc_id", "doubtful"
    )
    windows = flat_map_batches(
        to_verify, partial(_extract_windows, window), _OCCURRENCE_SCHEMA
    )
    windows_by_owner = _first_owners(windows).groupBy("doc_id")
    return affected_docs.drop("doubtful").join(
        store(windows_by_owner.agg(collect_list("content").alias("windows"))),
        "doc_id",
        "left",
    )


def _find_affected_docs(occurrences: DataFrame) -> DataFrame:
    """Return the documents that have a duplicate or ambiguous segment.

    Safe segments are listed in ``stretches`` and ambiguous ones in ``doubtful``. A segment that
    occurs twice under the same id is owned only once, so those documents are also included.
    """
    segments = store(_first_owners(occurrences))
    shared_symbols = store(
        segments.groupBy("symbol")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    segment_counts = occurrences.groupBy("doc_id").agg(count("*").alias("n_stretches"))
    classified = (
        segments.join(shared_symbols, "symbol", "left")
        .unionByName(segment_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_list(when(isnull("shared"), col("content"))).alias("stretches"),
            collect_list(when(col("shared"), col("content"))).alias("doubtful"),
            F.max("n_stretches").alias("n_stretches"),
        )
    )
    return classified.filter(size("stretches") < col("n_stretches")).drop("n_stretches")


def _first_owners(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("symbol", "content").agg(F.min("doc_id").alias("doc_id"))


@dataclass(frozen=True)
class _Windows:
    """The text index, start word, symbol and hash of every window in a batch of texts.

    ``stretch_bounds`` holds the offsets that split the windows into segments.
    """

    texts: np.ndarray
    starts: np.ndarray
    symbols: np.ndarray
    hashes: np.ndarray
    stretch_bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int) -> "_Windows":
        hashes = words.hashes()
        counts = np.maximum(words.counts - window + 1, 0)
        text_indices = get_segment_ids(sizes_to_offsets(counts))
        starts = concat_ranges(words.bounds[:-1], counts)
        symbols = window_symbols(hashes, window)[starts]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (symbols[1:] != symbols[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            text_indices,
            starts,
            symbols,
            window_hashes(hashes, window)[starts],
            np.flatnonzero(is_boundary),
        )

    def stretch_hashes(self) -> np.ndarray:
        """Return one hash per segment, identifying it by the windows it contains."""
        return segment_sums(self.hashes, self.stretch_bounds, np.uint64)

    def in_stretches(self, hashes_by_text: pa.Array) -> np.ndarray:
        """Return a mask of the windows whose segment hash is listed for their text."""
        text_indices = self.texts[self.stretch_bounds[:-1]]
        is_listed = _is_hash_listed(self.stretch_hashes(), text_indices, hashes_by_text)
        return np.repeat(is_listed, np.diff(self.stretch_bounds))


def _is_hash_listed(
    hashes: np.ndarray, texts: np.ndarray, hashes_by_text: pa.Array
) -> np.ndarray:
    values, offsets = from_list_array(hashes_by_text)
    return np.isin(
        combine_hashes(hashes, texts),
        combine_hashes(values.view(np.uint64), get_segment_ids(offsets)),
    )


def _extract_segments(window: int, texts: pa.Array, ids: pa.Array):
    windows = _Windows.of(Words.split(texts), window)
    segment_starts = windows.stretch_bounds[:-1]
    symbols = windows.symbols[segment_starts]
    hashes = windows.stretch_hashes()
    return (
        symbols.view(np.int64),
        hashes.view(np.int64),
        ids.take(windows.texts[segment_starts]),
    )


def _extract_windows(window: int, texts: pa.Array, ids: pa.Array, stretches: pa.Array):
    windows = _Windows.of(Words.split(texts), window)
    mask = windows.in_stretches(stretches)
    symbols = windows.symbols[mask]
    hashes = windows.hashes[mask]
    return symbols.view(np.int64), hashes.view(np.int64), ids.take(windows.texts[mask])


def _find_duplicate_windows(
    window: int, texts: pa.Array, stretches: pa.Array, singles: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word offset of each window that its text does not own."""
    words = Words.split(texts)
    windows = _Windows.of(words, window)
    unowned = np.flatnonzero(~windows.in_stretches(stretches))
    unowned = unowned[
        ~_is_hash_listed(windows.hashes[unowned], windows.texts[unowned], singles)
    ]
    return (
        windows.texts[unowned],
        windows.starts[unowned] - words.bounds[windows.texts[unowned]],
    )


def _remove_duplicate_spans(
    window: int, texts: pa.Array, stretches: pa.Array, singles: pa.Array
):
    affected_rows = np.flatnonzero(stretches.is_valid().to_numpy(zero_copy_only=False))
    match_rows, word_offsets = _find_duplicate_windows(
        window, *(a.take(affected_rows) for a in (texts, stretches, singles))
    )
    words = Words.split(texts)
    window_starts = words.bounds[affected_rows[match_rows]] + word_offsets
    is_removed = interval_mask(window_starts, window_starts + window, len(words.starts))

    span_starts, span_ends = find_true_runs(is_removed, words.bounds)
    span_offsets = np.searchsorted(span_starts, words.bounds)
    text_indices = get_segment_ids(span_offsets)
    spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[text_indices], span_ends - span_starts],
        ["first_word", "n_words"],
    )
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_lengths = (
        np.minimum(next_word_starts, words.byte_bounds[text_indices + 1])
        - words.starts[span_starts]
    )
    kept_bytes = np.delete(
        words.data, concat_ranges(words.starts[span_starts], byte_lengths)
    )
    kept_texts = decode_utf8(
        kept_bytes, words.byte_bounds - sizes_to_offsets(byte_lengths)[span_offsets]
    )
    n_removed = segment_sums(span_ends - span_starts, span_offsets, np.int64)
    return kept_texts, words.counts, n_removed, to_list_array(spans, span_offsets)
