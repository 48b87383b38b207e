"""Enhanced suffix array for a batch of texts: suffix order, inverse, LCP array and LCP intervals.

A *sequence* is the concatenated word codes of several texts. Each text uses a disjoint code range
and ends with a unique sentinel, so a common prefix never crosses a text boundary. All steps are
vectorized and use memory linear in the sequence length.
"""

from dataclasses import dataclass

import numpy as np

_COMPARISONS_PER_STEP = 1 << 20


def matching_length(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, forward (1) or backward (-1)."""
    lengths, active, width = np.zeros(len(left), int), np.arange(len(left)), 1
    while len(active):
        offsets = step * (lengths[active, None] + np.arange(width))
        left_codes, right_codes = (
            codes.take(pos[active, None] + offsets, mode="wrap")
            for pos in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_codes == right_codes, axis=1).sum(
            axis=1
        )
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = min(2 * width, 1 + _COMPARISONS_PER_STEP // (1 + len(active)))
    return lengths


@dataclass(frozen=True)
class LcpChildIntervals:
    """The children of all LCP intervals as rank ranges, with siblings stored contiguously.

    The suffixes in ``[parent_start, parent_end)`` share their first ``depth`` codes, and suffixes
    in the same child also share the next code.
    """

    start: np.ndarray
    end: np.ndarray
    parent_start: np.ndarray
    parent_end: np.ndarray
    depth: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array with its inverse and longest common prefix (LCP) array.

    The suffix at ``order[r]`` has rank ``r`` and shares ``lcp[r]`` leading codes with the suffix
    of rank ``r - 1``.
    """

    order: np.ndarray
    rank: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> "SuffixArray":
        order, rank = _sort_suffixes(codes)
        return cls(order, rank, _compute_lcp_array(codes, order, rank))

    def children(self, min_size: int) -> LcpChildIntervals:
        """Return the children of LCP intervals with depth > 0 and at least ``min_size`` suffixes."""
        # A rank with a positive LCP separates two children of the interval at that depth.
        splits = np.flatnonzero(self.lcp)
        splits = splits[np.argsort(self.lcp[splits], kind="stable")]
        starts = _find_previous_smaller(self.lcp, splits)
        size = len(self.lcp)
        reversed_lcp = np.append(self.lcp, 0)[::-1]
        ends = size - _find_previous_smaller(reversed_lcp, size - splits)
        meets_min_size = ends - starts >= min_size
        splits, starts, ends = (
            splits[meets_min_size],
            starts[meets_min_size],
            ends[meets_min_size],
        )
        depths = self.lcp[splits]
        group_starts = np.flatnonzero(
            np.diff(starts, prepend=-1) | np.diff(depths, prepend=0)
        )
        group_ends = np.append(group_starts, len(splits))[1:]
        return LcpChildIntervals(
            np.insert(splits, group_starts, starts[group_starts]),
            np.insert(splits, group_ends, ends[group_starts]),
            *(
                np.insert(arr, group_starts, arr[group_starts])
                for arr in (starts, ends, depths)
            ),
        )


def _sort_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    order = np.arange(len(codes))
    rank = np.zeros(len(codes), int)
    tied = np.arange(len(codes))
    keys = codes
    prefix_length = 1
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = order[tied][sort_idx]
        is_boundary = np.diff(keys[sort_idx], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = rank[order[tied]] << 32 | rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order, rank


def _compute_lcp_array(
    codes: np.ndarray, order: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Compute the LCP array, comparing suffixes only for irreducible LCP values.

    If two suffixes of adjacent rank are preceded by the same code, their LCP is one less than that
    of the suffixes starting one position earlier. The remaining values sum to O(n log n).
    """
    predecessor = order[rank - 1]
    positions = np.flatnonzero((codes[predecessor] == codes) & (rank > 0))
    is_consecutive = np.diff(positions, prepend=-2) == 1
    positions = positions[
        ~is_consecutive | (codes[positions - 1] != codes[predecessor[positions] - 1])
    ]
    match_ends = np.arange(len(codes))
    match_ends[positions] += matching_length(
        codes, positions, predecessor[positions], 1
    )
    return np.maximum.accumulate(match_ends)[order] - order


def _find_previous_smaller(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each position. One must exist.

    Each search ascends a range-minimum tree until the block to its left contains a smaller value,
    then descends into that block.
    """
    min_tree = [values]
    result = np.zeros(len(positions), int)
    active = np.arange(len(positions))
    boundary = positions
    threshold = values[positions]
    while len(active):
        top_level = min_tree[-1]
        has_smaller = top_level[boundary - 1] < threshold
        block = boundary[has_smaller] - 1
        block_threshold = threshold[has_smaller]
        for level in reversed(min_tree[:-1]):
            block = 2 * block + (level[2 * block + 1] < block_threshold)
        result[active[has_smaller]] = block
        active = active[~has_smaller]
        boundary = boundary[~has_smaller] // 2
        threshold = threshold[~has_smaller]
        min_tree.append(np.minimum(top_level[:-1:2], top_level[1::2]))
    return result
