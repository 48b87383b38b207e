"""Build a packing plan from a histogram of piece lengths.

See Krell et al., "Efficient sequence packing without cross-contamination", 2021. A *pattern* is
a combination of lengths that fills a sequence exactly. Non-negative least squares finds the repeat
count for each pattern that best reproduces the histogram. The plan's size depends on the sequence
length, not on the number of pieces.
"""

from bisect import bisect_left, insort

import numpy as np

# Each entry is (piece lengths in a sequence, number of sequences with that layout).
Plan = list[tuple[tuple[int, ...], int]]

_FIT_ROUNDS = 4
_GRADIENT_STEPS = 150


def plan_packing(histogram: np.ndarray) -> Plan:
    """Build a plan that packs exactly ``histogram[n]`` pieces of each length ``n >= 1``.

    The last index is the sequence capacity. Integer repeat counts only approximate the fit, so the
    residual is refitted a few times. Any remaining pieces are packed with best-fit decreasing.
    """
    remaining, plan = histogram.astype(np.int64), []
    for _ in range(_FIT_ROUNDS):
        patterns = enumerate_full_patterns(remaining)
        repeats = _round_with_carry(fit_repeats(patterns, remaining))
        for pattern, target_repeats in zip(
            patterns.T[repeats > 0].tolist(), repeats[repeats > 0].tolist()
        ):
            lengths = tuple(length for length in pattern if length)
            feasible_repeats = min(
                target_repeats,
                *(int(remaining[n]) // lengths.count(n) for n in lengths)
            )
            if feasible_repeats:
                plan.append((lengths, feasible_repeats))
                for length in lengths:
                    remaining[length] -= feasible_repeats
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly.

    Each column is one pattern, with lengths in descending order and 0 for an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths, patterns = np.flatnonzero(is_present), []
    for longest in lengths:
        shortest = capacity - longest - lengths
        valid_idx = np.flatnonzero(
            (lengths <= longest) & (shortest >= 0) & (shortest <= lengths)
        )
        valid_idx = valid_idx[is_present[shortest[valid_idx]]]
        patterns.append(
            [np.full(len(valid_idx), longest), lengths[valid_idx], shortest[valid_idx]]
        )
    return np.hstack(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram with weighted non-negative least squares.

    Each length's squared error is divided by its count to avoid over-allocating rare lengths.
    The solver is accelerated projected gradient descent, with a safe step size for each pattern.
    """

    def count_by_length(repeats: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )

    def sum_by_pattern(values: np.ndarray) -> np.ndarray:
        return sum(values.take(lengths) for lengths in patterns)

    weights = np.append(0.0, 1 / np.maximum(histogram[1:], 1))
    repeats = np.ones(patterns.shape[1])
    for _ in range(5):
        repeats *= sum_by_pattern(weights * histogram) / sum_by_pattern(
            weights * count_by_length(repeats)
        )
    step_sizes = repeats / sum_by_pattern(weights * count_by_length(repeats))
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        gradient = sum_by_pattern(weights * (count_by_length(lookahead) - histogram))
        repeats, prev_repeats = (
            np.maximum(lookahead - step_sizes * gradient, 0),
            repeats,
        )
        lookahead = repeats + step / (step + 3) * (repeats - prev_repeats)
    return repeats


def _round_with_carry(repeats: np.ndarray) -> np.ndarray:
    """Round repeat counts to integers, carrying each remainder to the next (similar) pattern."""
    return np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Pack with best-fit decreasing, updating sequences with the same layout in one step."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            best_idx = bisect_left(bins, (length,))
            is_new = best_idx == len(bins)
            free_space, lengths, count = (
                (capacity, (), remaining) if is_new else bins.pop(best_idx)
            )
            n_per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // n_per_bin)
            insort(
                bins,
                (
                    free_space - n_per_bin * length,
                    lengths + (length,) * n_per_bin,
                    n_filled,
                ),
            )
            if n_filled < count and not is_new:
                insort(bins, (free_space, lengths, count - n_filled))
            remaining -= n_per_bin * n_filled
    return [(lengths, count) for _, lengths, count in bins]
