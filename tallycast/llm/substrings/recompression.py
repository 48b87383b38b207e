"""Recompression: assign the same symbols to identical passages, regardless of position.

See Jeż, "Recompression: a simple and powerful technique for word equations", JACM 2016. Each
level first replaces every run of a repeated symbol with a new symbol (block compression). It then
partitions the alphabet into left and right symbols, and replaces every adjacent left-right pair
with a new symbol (pair compression).

A new symbol's id is a hash of its children, and its side is a hash of its id. All tasks therefore
derive the same ids without a shared dictionary, and no shuffle is needed between levels.

Symbols near the edge of a passage depend on the surrounding words, so each symbol tracks its
*context*: the range of words examined to build it. A symbol is *interior* to a window that contains
its entire context, and identical windows have exactly the same interior symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from tallycast.llm.common.arrays import combine_hashes

_SENTINEL = 1 << 30


@dataclass(frozen=True)
class _Symbols:
    """A symbol sequence in which symbol ``i`` covers the word range ``[edges[i], edges[i + 1])``.

    Its context is the word range ``[since[i], until[i])``. Both bounds increase with ``i``, and
    the context includes at least one word on each side of the symbol.
    """

    names: np.ndarray
    edges: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def merge_runs(self, word_hashes: np.ndarray) -> tuple["_Symbols", np.ndarray]:
        """Merge runs of equal symbols; return the new sequence and the indices of its new symbols.

        A run's context includes its neighbour only if the adjacent word could extend the run.
        """
        first, last = _group_bounds(self.names[:-1] == self.names[1:])
        new_indices = np.flatnonzero(last > first)
        edges = self.edges[np.append(first, -1)]
        prev_words = word_hashes[edges - 1]
        next_words = word_hashes.take(edges, mode="clip")
        merged = self._grouped(
            first,
            first - (prev_words[:-1] == prev_words[1:]),
            last + (next_words[:-1] == next_words[1:]),
        )
        merged.names[new_indices] = combine_hashes(
            merged.names[new_indices], last[new_indices] - first[new_indices]
        )
        return merged, new_indices

    def merge_pairs(self, level: int) -> tuple["_Symbols", np.ndarray]:
        """Merge left-right pairs; return the new sequence and the indices of its new symbols.

        An unpaired symbol's context includes the neighbour it could have been paired with.
        """
        is_left = combine_hashes(self.names, -1 - level).view(np.int64) < 0
        first, last = _group_bounds(is_left[:-1] & ~is_left[1:])
        new_indices = np.flatnonzero(last > first)
        merged = self._grouped(first, first - ~is_left[first], last + is_left[last])
        merged.names[new_indices] = combine_hashes(
            merged.names[new_indices], self.names[last[new_indices]]
        )
        return merged, new_indices

    def _grouped(
        self, first: np.ndarray, context_first: np.ndarray, context_last: np.ndarray
    ) -> "_Symbols":
        context_starts = np.append(self.since, np.int32(-_SENTINEL))[context_first]
        context_ends = np.append(self.until, np.int32(_SENTINEL - 1))[context_last]
        return _Symbols(
            self.names[first],
            self.edges[np.append(first, -1)],
            context_starts,
            context_ends,
        )


def _group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.flatnonzero(np.append(~merges_with_next, True))
    return np.append(0, last[:-1] + 1), last


def _interior_symbols(
    word_hashes: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ids, sizes and context bounds of each step's new symbols that fit in a window."""
    edges = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = _Symbols(word_hashes, edges, edges[:-1] - 1, edges[1:] + 1)
    for step in count():
        symbols, new_indices = (
            symbols.merge_pairs(step // 2)
            if step % 2
            else symbols.merge_runs(word_hashes)
        )
        fits_window = (symbols.until - symbols.since <= window) & (symbols.since >= 0)
        new_indices = new_indices[fits_window[new_indices]]
        sizes = symbols.edges[new_indices + 1] - symbols.edges[new_indices]
        yield symbols.names[new_indices], sizes, symbols.since[
            new_indices
        ], symbols.until[new_indices]
        if not fits_window.any():
            return


def window_symbols(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the id of one high-level interior symbol for each sliding window of word hashes.

    Identical windows get the same id. Symbols spanning at least a sixth of the window are
    preferred because they rarely match by chance. Of those, the one with the shortest context is
    chosen, as it is interior to the most windows. A window with no interior symbol above the word
    level, such as a single repeated word, gets id 0.
    """
    if len(word_hashes) < window:
        return np.zeros(0, np.uint64)
    symbol_ids, sizes, context_starts, context_ends = map(
        np.concatenate, zip(*_interior_symbols(word_hashes, window))
    )
    scores = np.minimum(sizes, max(window // 6, 1)).astype(np.int64) * window - (
        context_ends - context_starts
    )
    # The low 32 bits hold a 1-based symbol index, so ties go to the later step, then position.
    ranks = scores << 32 | np.arange(1, len(symbol_ids) + 1)
    max_ranks = _max_covering_rank(
        np.maximum(context_ends - window, 0),
        context_starts + 1,
        ranks,
        len(word_hashes),
    )
    return np.append(np.uint64(0), symbol_ids)[
        max_ranks[: len(word_hashes) - window + 1] & 0xFFFFFFFF
    ]


def _max_covering_rank(
    starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray, size: int
):
    """Return the highest rank among the intervals covering each position, or 0 if there are none.

    Works like a sparse table in reverse: each interval is split into two overlapping power-of-two
    spans, and ranks are pushed down by halving the spans to length 1.
    """
    max_ranks = np.zeros(size, np.int64)
    levels = (np.frexp(ends - starts)[1] - 1).astype(np.int8)
    for level in range(int(levels.max(initial=0)), -1, -1):
        span = 1 << level
        indices = np.flatnonzero(levels == level)
        max_ranks[span:] = np.maximum(max_ranks[span:], max_ranks[:-span])
        np.maximum.at(max_ranks, starts[indices], ranks[indices])
        np.maximum.at(max_ranks, ends[indices] - span, ranks[indices])
    return max_ranks
