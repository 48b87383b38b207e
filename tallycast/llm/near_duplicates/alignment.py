"""Banded alignment of two word sequences.

Only the diagonals reachable within the edit limit are computed (Ukkonen, 1985). Each column of the
band is encoded as two bit vectors of positive and negative vertical deltas (Myers, JACM 1999).
"""

import numpy as np

_BATCH_COLUMNS = 64
# A narrower band would not be any faster.
_INITIAL_BAND_WIDTH = 512


def allowed_edits(n_words: int, threshold: float) -> int:
    """Return the maximum edit distance between similar texts when the longer has ``n_words``."""
    return int((1 - threshold) * n_words + 1e-9)


def are_similar(first: np.ndarray, second: np.ndarray, threshold: float) -> bool:
    """Return whether ``1 - edit distance / longer length`` is at least ``threshold``.

    The band starts narrow and doubles, so long texts with few edits take linear time.
    """
    max_edits = allowed_edits(max(len(first), len(second)), threshold)
    band_width = _INITIAL_BAND_WIDTH
    while band_width < max_edits:
        if within_distance(first, second, band_width):
            return True
        band_width *= 2
    return within_distance(first, second, max_edits)


def within_distance(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    rows, columns = sorted((first, second), key=len)
    length_diff = len(columns) - len(rows)
    if length_diff > max_edits:
        return False
    rows, columns = _strip_common_affixes(rows, columns)
    if len(columns) <= max_edits:
        return True
    slack = int(max_edits - length_diff) // 2

    # The band covers rows[top:bottom]; top_cost is the edit distance just above it.
    # vp/vn and hp/hn are the positive/negative vertical and horizontal delta bit vectors.
    top = bottom = top_cost = vp = vn = 0
    for start in range(0, len(columns), _BATCH_COLUMNS):
        end = min(start + _BATCH_COLUMNS, len(columns))
        n_dropped = max(start - length_diff - slack, 0) - top
        top_cost += _sum_vertical_deltas(vp, vn, n_dropped)
        top = top + n_dropped
        vp = vp >> n_dropped
        vn = vn >> n_dropped
        n_added = min(end + slack, len(rows)) - bottom
        vp |= ((1 << n_added) - 1) << (bottom - top)
        bottom += n_added

        band_mask = (1 << (bottom - top)) - 1
        match_matrix = columns[start:end, None] == rows[top:bottom]
        for packed in np.packbits(match_matrix, axis=1, bitorder="little"):
            matches = int.from_bytes(packed, "little")
            diagonal_zero = (((matches & vp) + vp) ^ vp) | matches | vn
            hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
            hn = (vp & diagonal_zero) << 1
            vp = (hn | ~(diagonal_zero | hp)) & band_mask
            vn = hp & diagonal_zero & band_mask
        top_cost += end - start

        # Costs never decrease along a diagonal, so exit early once the diagonal through the final
        # cell exceeds the limit.
        if (
            end >= length_diff
            and top_cost + _sum_vertical_deltas(vp, vn, end - length_diff - top)
            > max_edits
        ):
            return False
    return True


def _strip_common_affixes(
    shorter: np.ndarray, longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        prefix_length = np.append(shorter == longer[: len(shorter)], False).argmin()
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    return shorter, longer


def _sum_vertical_deltas(vp: int, vn: int, n_rows: int) -> int:
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()
