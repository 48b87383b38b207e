"""Find all runs in a sequence by detecting branching squares in its LCP intervals.

A square (tandem repeat) *ww* is *branching* if the next code differs from its first code, making it
the last square of a periodic span. Its two halves then start suffixes in different children of the
interval of *w*, and at least one of them is not in the largest child. Testing only the smaller
children finds all branching squares in O(n log n) steps (Stoye and Gusfield, 2002; Abouelhoda,
Kurtz and Ohlebusch, 2004).
"""

from collections.abc import Iterator

import numpy as np

from tallycast.llm.common.arrays import concat_ranges
from tallycast.llm.periodic_runs.suffix_array import (
    LcpChildIntervals,
    SuffixArray,
    matching_length,
)

_SUFFIXES_PER_STEP = 1 << 19


def find_runs(codes: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return the runs that meet both thresholds as three rows: starts, ends, smallest periods."""
    suffix_array = SuffixArray.of(codes)
    # The last period of a qualifying run occurs at least min_repeats times.
    squares = _find_branching_squares(suffix_array, suffix_array.children(min_repeats))
    runs = np.hstack([np.zeros((3, 0), int), *_rotate_squares(codes, squares)])
    starts, ends, periods = runs
    runs = runs[:, ends - starts >= np.maximum(min_length, min_repeats * periods)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_branching_squares(
    suffix_array: SuffixArray, children: LcpChildIntervals
) -> np.ndarray:
    """Return the branching squares, encoded as ``end << 32 | period``, in ascending order."""
    sizes = children.end - children.start
    squares = [np.zeros(0, int)]
    small_children = _exclude_largest_children(
        sizes, np.flatnonzero(children.start == children.parent_start)
    )
    batch_ids = np.cumsum(sizes[small_children]) // _SUFFIXES_PER_STEP
    for batch in np.split(small_children, np.flatnonzero(np.diff(batch_ids)) + 1):
        child = np.repeat(batch, sizes[batch])
        depth = children.depth[child]
        suffixes = suffix_array.order[
            concat_ranges(children.start[batch], sizes[batch])
        ]
        for candidates in (suffixes + depth, suffixes - depth):
            rank = suffix_array.rank[candidates]
            is_sibling = (children.parent_start[child] <= rank) & (
                rank < children.start[child]
            )
            is_sibling |= (children.end[child] <= rank) & (
                rank < children.parent_end[child]
            )
            matches = np.flatnonzero(is_sibling & (candidates >= 0))
            squares.append(
                (np.maximum(suffixes[matches], candidates[matches]) + depth[matches])
                << 32
                | depth[matches]
            )
    return np.unique(np.concatenate(squares))


def _exclude_largest_children(
    sizes: np.ndarray, first_children: np.ndarray
) -> np.ndarray:
    indices = np.arange(len(sizes))
    largest_idx = (
        np.maximum.reduceat(sizes << 32 | indices, first_children) & 0xFFFFFFFF
    )
    return np.delete(indices, largest_idx)


def _rotate_squares(codes: np.ndarray, squares: np.ndarray) -> Iterator[np.ndarray]:
    """Extend squares into runs by left-rotating them for as long as they remain squares.

    Among squares with the same end, the shortest is processed first. Longer ones contained in its
    run repeat the same period, so they are merged into that run without being rotated.
    """
    ends = squares >> 32
    periods = squares & 0xFFFFFFFF
    while len(ends):
        is_shortest = np.diff(ends, prepend=-1) != 0
        end = ends[is_shortest]
        period = periods[is_shortest]
        start = end - 2 * period
        start -= matching_length(codes, start - 1, start - 1 + period, -1)
        yield np.stack([start, end, period])
        starts_before_run = ends - 2 * periods < start[np.cumsum(is_shortest) - 1]
        ends = ends[starts_before_run]
        periods = periods[starts_before_run]
