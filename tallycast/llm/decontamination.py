"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts are tokenized into words, with A-Z lowercased. Non-alphanumeric ASCII characters act only as
delimiters. The automaton scans each document once within its partition, so no shuffle is needed.

Two optimizations keep the automaton small enough for a whole benchmark suite. Each word is encoded
as a single letter, so it takes one transition. Long items are indexed as overlapping *seeds* of
just over half a window, spaced so that every window contains one. The candidate windows around
each match are then verified word by word, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, octet_length, pmod, xxhash64

from tallycast.llm.common.arrays import (
    sizes_to_offsets,
    interval_mask,
    get_segment_ids,
    concat_ranges,
    to_list_array,
    find_true_runs,
)
from tallycast.llm.common.tables import with_arrow_columns, store, whole_text
from tallycast.llm.common.words import NOT_PUNCTUATION, Words

_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)
# The automaton scans a state's transitions linearly, so a larger alphabet would slow every step.
_ALPHABET_SIZE = 63
_MATCH_BATCH_SIZE = 1 << 15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    max_automaton_bytes: int = 10_000_000,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` to the documents.

    A window is an n-gram of ``window`` words from an item's field; a shorter field is one window.
    A word of ``text`` is a hit if it falls inside any occurrence of a window. ``item_ids`` lists
    the matched items, sorted as strings. ``hit_spans`` lists every run of consecutive hits, with
    its ``start`` and ``end`` code point offsets in the original text.

    Null and empty texts have no words. Items that share an ``item_id`` count as one, and an item
    with a null id produces hits but is not listed. Duplicate rows get identical results, an empty
    benchmark matches nothing, and empty input produces empty output. The added columns overwrite
    any of the same name. Time and memory are linear in text length.

    Args:
        fields: the benchmark's text columns, such as question and answer.
        max_automaton_bytes: maximum bytes of benchmark text per automaton; each task needs about
            30 times that much memory. A larger benchmark is sharded and takes one pass over the
            corpus per shard, with the same result.
    """
    previous_matches = [array().cast("array<string>"), array().cast(_SPANS_TYPE)]
    for shard_idx, items in enumerate(
        _shard_benchmark(benchmark, fields, max_automaton_bytes)
    ):
        scan = partial(_scan, _BenchmarkShard(items, window))
        docs = with_arrow_columns(
            store(docs) if shard_idx else docs,
            scan,
            _CONTAMINATION_SCHEMA,
            whole_text(),
            *previous_matches,
        )
        previous_matches = [col("item_ids"), col("hit_spans")]
    return docs


def _shard_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[pa.Table]:
    """Split the benchmark texts into one or more shards of up to roughly ``max_bytes``."""
    items = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(whole_text, fields))).alias("text"),
    )
    n_shards = (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // max_bytes + 1
    for shard_idx in range(n_shards):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_idx
        )
        yield shard.distinct().toArrow()


class _Matcher:
    """Matches benchmark items using a seed automaton and a sorted lookup table of windows.

    Word ids are 1-based indices into the items' vocabulary; out-of-vocabulary words map to 0.
    """

    def __init__(self, items: pa.Table, window: int):
        self._window, self._seed = window, window // 2 + 1
        self._stride = window - self._seed + 1
        self._item_ids = items["item_id"].combine_chunks()
        words = Words.split(items["text"].combine_chunks(), NOT_PUNCTUATION)
        self._vocabulary = pc.ascii_lower(words.encode()[1]).unique()
        word_ids = self._numbered(words)
        self._automaton = self._automaton_of(_encode_as_letters(word_ids), words.bounds)

        sizes = np.minimum(words.counts, window)
        n_windows = np.where(sizes > 0, words.counts - sizes + 1, 0)
        item_indices = get_segment_ids(sizes_to_offsets(n_windows))
        self._windows = self._keys(
            word_ids, concat_ranges(words.bounds[:-1], n_windows), sizes[item_indices]
        )
        self._window_items = item_indices[np.argsort(self._windows)]
        self._windows.sort()

    def search(self, words: Words) -> tuple[np.ndarray, list[list[str]]]:
        """Return a mask of matched words and the matching item ids for each text."""
        word_ids = self._numbered(words)
        hit_mask = np.zeros(len(words.starts), bool)
        matches_by_text = [set() for _ in words.counts]
        for starts, sizes in self._candidates(_encode_as_letters(word_ids)):
            text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            keys = self._keys(word_ids, starts, sizes)
            window_indices = np.searchsorted(self._windows, keys)
            is_window = self._windows.take(window_indices, mode="clip") == keys
            is_match = is_window & (starts + sizes <= words.bounds[text_indices + 1])
            hit_mask[concat_ranges(starts[is_match], sizes[is_match])] = True
            for text_idx, window_idx in zip(
                text_indices[is_match].tolist(), window_indices[is_match].tolist()
            ):
                matches_by_text[text_idx].add(window_idx)
        return hit_mask, [
            self._items_with(np.array([*matches])) if matches else []
            for matches in matches_by_text
        ]

    def _numbered(self, words: Words) -> np.ndarray:
        """Map words to vocabulary ids, right-padded with one window of zeros."""
        codes, dictionary = words.encode()
        vocab_indices = pc.index_in(
            pc.ascii_lower(dictionary), self._vocabulary
        ).fill_null(-1)
        return np.pad((vocab_indices.to_numpy() + 1)[codes], (0, self._window))

    def _automaton_of(self, letters: str, bounds: np.ndarray) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for item_start, item_end in pairwise(bounds.tolist()):
            if item_end - item_start >= self._window:
                for start in range(item_start, item_end - self._seed + 1, self._stride):
                    automaton.add_word(letters[start : start + self._seed])
            elif item_end > item_start:
                automaton.add_word(letters[item_start:item_end])
        automaton.make_automaton()
        return automaton

    def _candidates(self, letters: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield starts and sizes of matches (possible short items) and of windows around seeds."""
        matches = self._automaton.iter(letters) if len(self._automaton) else iter(())
        while batch := list(islice(matches, _MATCH_BATCH_SIZE)):
            last_indices, sizes = np.array(batch).T
            starts = last_indices + 1 - sizes
            window_starts = (
                starts[sizes == self._seed, None] - np.arange(self._stride)
            ).ravel()
            window_starts = window_starts[window_starts >= 0]
            yield np.append(starts, window_starts), np.append(
                sizes, np.full(len(window_starts), self._window)
            )

    def _keys(
        self, word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Encode word sequences as fixed-width, collision-free byte string keys."""
        windows = sliding_window_view(word_ids, self._window)[starts]
        windows *= np.arange(self._window) < sizes[:, None]
        return windows.view(f"S{self._window * windows.itemsize}").ravel()

    def _items_with(self, window_indices: np.ndarray) -> list[str]:
        """Return the ids of all items containing a window at one of the given table indices."""
        ends = np.searchsorted(
            self._windows, self._windows[window_indices], side="right"
        )
        item_indices = np.unique(
            self._window_items[concat_ranges(window_indices, ends - window_indices)]
        )
        return self._item_ids.take(item_indices).drop_null().to_pylist()


@dataclass
class _BenchmarkShard:
    """Benchmark items serialized to tasks. The much larger matcher is built lazily in each task."""

    items: pa.Table
    window: int

    @cached_property
    def matcher(self) -> _Matcher:
        return _Matcher(self.items, self.window)


def _encode_as_letters(word_ids: np.ndarray) -> str:
    """Hash each word to one letter. Known words may collide; unknown ones get a reserved letter."""
    letters = np.where(word_ids > 0, word_ids % _ALPHABET_SIZE + 1, 0) + ord("0")
    return letters.astype(np.uint8).tobytes().decode()


def _scan(
    benchmark: _BenchmarkShard,
    texts: pa.Array,
    known_items: pa.Array,
    known_spans: pa.Array,
):
    """Scan a batch of texts against one shard and merge in the matches from earlier shards."""
    words = Words.split(texts, NOT_PUNCTUATION)
    hit_mask, matched_items = benchmark.matcher.search(words)
    item_ids = [
        sorted({*new, *old}) for new, old in zip(matched_items, known_items.to_pylist())
    ]
    flat_spans = known_spans.flatten()
    span_starts = flat_spans.field("first_word").to_numpy() + np.repeat(
        words.bounds[:-1], known_spans.value_lengths().to_numpy()
    )
    hit_mask |= interval_mask(
        span_starts, span_starts + flat_spans.field("n_words").to_numpy(), len(hit_mask)
    )
    return (
        words.counts,
        np.diff(sizes_to_offsets(hit_mask)[words.bounds]),
        item_ids,
        _find_hit_spans(words, hit_mask),
    )


def _find_hit_spans(words: Words, hit_mask: np.ndarray) -> pa.Array:
    """Return each text's runs of matched words, with code point offsets into the original text."""
    span_starts, span_ends = find_true_runs(hit_mask, words.bounds)
    bounds = np.searchsorted(span_starts, words.bounds)
    text_indices = get_segment_ids(bounds)
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(words.byte_bounds[text_indices])
    fields = {
        "first_word": span_starts - words.bounds[text_indices],
        "n_words": span_ends - span_starts,
        "start": to_code_point_offsets(words.starts[span_starts]) - text_starts,
        "end": to_code_point_offsets(words.ends[span_ends - 1]) - text_starts,
    }
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), bounds
    )
