"""Order MinHash.

See Marcais et al., "Locality-sensitive hashing for the edit distance", Bioinformatics 2019.
Standard MinHash treats a text as a set of shingles. Order MinHash tags each shingle with its
occurrence index and builds each sketch from several minimum-hash shingles in text order, so it is
sensitive to both repetition and order.
"""

import math
from itertools import count, pairwise

import numpy as np

from tallycast.llm.common.arrays import (
    sizes_to_offsets,
    combine_hashes,
    mix64,
    get_segment_ids,
    concat_ranges,
    window_hashes,
)

_MAX_CELLS = 1 << 20


def collision_probability(similarity: float, shingle_words: int, depth: int) -> float:
    """Return the sketch collision probability under random substitutions, the worst-case edit."""
    intact_prob = similarity**shingle_words
    return (intact_prob / (2 - intact_prob)) ** depth


def required_sketch_count(match_prob: float, min_matches: int, recall: float) -> int:
    """Return the fewest sketches that give at least ``min_matches`` with probability ``recall``."""

    def miss_probability(n: int) -> float:
        match_counts = range(min_matches)
        return sum(
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in match_counts
        )

    return next(n for n in count(min_matches) if miss_probability(n) <= 1 - recall)


def order_min_hashes(
    word_hashes: np.ndarray,
    bounds: np.ndarray,
    shingle_words: int,
    depth: int,
    n_sketches: int,
) -> np.ndarray:
    """Compute ``n_sketches`` sketches per text, each a hash of ``depth`` shingles."""
    shingles, bounds = hash_shingles_with_occurrence(word_hashes, bounds, shingle_words)
    seeds = mix64(np.arange(1, n_sketches + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32)[:, None] | 1
    base_hashes = shingles.astype(np.uint32) | 1
    positions = np.empty((len(bounds) - 1, n_sketches, depth), np.int64)
    for text_idx, (start, end) in enumerate(pairwise(bounds.tolist())):
        batch_size = max(1, _MAX_CELLS // (end - start))
        for batch_start in range(0, n_sketches, batch_size):
            ranks = (
                multipliers[batch_start : batch_start + batch_size]
                * base_hashes[start:end]
            )
            for k in range(depth):
                min_idx = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_idx] = 0xFFFFFFFF
                positions[text_idx, batch_start : batch_start + batch_size, k] = (
                    start + min_idx
                )

    sketches = seeds
    for shingle_idx in np.sort(positions, axis=2).transpose(2, 0, 1):
        sketches = combine_hashes(sketches, shingles[shingle_idx])
    return sketches


def hash_shingles_with_occurrence(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle with its occurrence index in its text; return hashes and per-text offsets.

    A text of fewer than ``width`` words is padded to one shingle.
    """
    counts = np.diff(bounds)
    padded_bounds = sizes_to_offsets(np.maximum(counts, width))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], counts)] = word_hashes
    n_shingles = np.diff(padded_bounds) - width + 1
    shingles = window_hashes(padded, width)[
        concat_ranges(padded_bounds[:-1], n_shingles)
    ]

    keys = combine_hashes(shingles, get_segment_ids(sizes_to_offsets(n_shingles)))
    order = np.argsort(keys, kind="stable")
    occurrence = np.empty(len(keys), np.int64)
    occurrence[order] = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
    return combine_hashes(shingles, occurrence), sizes_to_offsets(n_shingles)
