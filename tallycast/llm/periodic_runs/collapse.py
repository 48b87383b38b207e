"""Report each document's periodic runs and collapse them to one period, without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallycast.llm.common.arrays import (
    sizes_to_offsets,
    interval_mask,
    get_segment_ids,
    segment_sums,
    to_list_array,
    find_true_runs,
)
from tallycast.llm.common.tables import with_arrow_columns, whole_text
from tallycast.llm.common.words import Words, decode_utf8
from tallycast.llm.periodic_runs.runs import find_runs

_COLLAPSE_SCHEMA = """n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
            n_dropped bigint, collapsed_text string"""


def collapse_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add ``n_words``, ``runs``, ``n_dropped`` and ``collapsed_text``, computed from ``text``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal
    periodic span of at least ``min_words`` words that repeats its smallest period at least
    ``min_repeats`` times. All runs are reported, including nested and overlapping ones, sorted by
    ``start`` and then ``period``. A word and its preceding whitespace are dropped if the word is
    inside any run but past that run's first period. All other text is unchanged.

    A null text is treated as empty. Rows are processed independently, so null ids, duplicate rows
    and empty input need no special handling. The added columns overwrite existing columns of the
    same name. A text of n words needs about 200 * n bytes and O(n log^2 n) time in the worst case.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    return with_arrow_columns(
        docs,
        partial(_collapse_runs, min_repeats, min_words),
        _COLLAPSE_SCHEMA,
        whole_text(),
    )


def _collapse_runs(min_repeats: int, min_words: int, texts: pa.Array) -> tuple:
    words = Words.split(texts)
    code_bounds = words.bounds + np.arange(len(words.bounds))
    starts, ends, periods = find_runs(
        _encode_with_sentinels(words), min_repeats, min_words
    )
    run_bounds = np.searchsorted(starts, code_bounds)
    text_idx = get_segment_ids(run_bounds)
    runs = pa.StructArray.from_arrays(
        [starts - code_bounds[text_idx], ends - starts, periods],
        ["start", "length", "period"],
    )
    is_dropped = interval_mask(
        starts + periods - text_idx, ends - text_idx, len(words.starts)
    )
    n_dropped = segment_sums(is_dropped, words.bounds, np.int64)
    return (
        words.counts,
        to_list_array(runs, run_bounds),
        n_dropped,
        _drop_words(words, is_dropped),
    )


def _encode_with_sentinels(words: Words) -> np.ndarray:
    """Encode words with a disjoint code range per text, ending each text with a unique sentinel."""
    codes, _ = words.encode()
    sentinels = np.arange(len(words.counts)) << 32
    return np.insert(
        np.repeat(sentinels, words.counts) + codes + 1, words.bounds[1:], sentinels
    )


def _drop_words(words: Words, is_dropped: np.ndarray) -> pa.Array:
    """Remove the flagged words from each text. Assumes a text's first word is never flagged."""
    drop_starts, drop_ends = find_true_runs(is_dropped, words.bounds)
    byte_ranges = np.stack(
        [words.ends[drop_starts - 1], words.ends[drop_ends - 1]], axis=1
    )
    span_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    dropped_bytes = sizes_to_offsets(span_lengths[1::2])[
        np.searchsorted(drop_starts, words.bounds)
    ]
    return decode_utf8(words.data[keep_mask], words.byte_bounds - dropped_bytes)
