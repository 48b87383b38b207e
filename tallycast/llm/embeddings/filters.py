"""Spherical-cap filters from a random product code.

See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving", SODA 2016. A filter is a direction, and a vector passes it if
their dot product exceeds the cap height. A direction concatenates one codeword from each of a few
small codebooks, so there are far more filters than codewords, and the filters a vector passes can
be enumerated without an exhaustive search.

Real embeddings often share a dominant direction, which would skew them into the few caps around
it. They are therefore recentred on a point inside the sphere along that direction. This spreads
them out but widens the angles between linked vectors, so each vector's cap height is lowered to
compensate.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallycast.llm.common.arrays import sizes_to_offsets, get_segment_ids, concat_ranges

_MIN_WIDTH = 64
_MAX_CODEWORDS = 8192
_N_CODES = 8
_MIN_FILTERS = 1 << 14
_FILTERS_PER_VECTOR = 40
_CALIBRATED_COSINES = 4
_BATCH_ROWS = 250


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in double precision, scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


@dataclass(frozen=True)
class CapFilters:
    """Spherical-cap filters built from several independent product codes.

    Filters from the same code share codewords, so their misses are correlated. Combining a few
    modest-recall codes gives high recall with far fewer filters per vector than a single code.
    """

    codes: list["ProductCode"]
    cosine: float
    centre: np.ndarray
    # Ascending cosine similarities and the cap height that achieves the target recall at each.
    calibration: tuple[np.ndarray, np.ndarray]

    @classmethod
    def design(
        cls,
        dimensions: int,
        n_vectors: int,
        cosine: float,
        recall: float,
        seed: int,
        sample: np.ndarray | None = None,
    ) -> "CapFilters":
        """Build filters where a pair at exactly ``cosine`` collides with probability ``recall``.

        The filter count scales with the vector count, so unrelated vectors rarely collide.
        ``sample`` is used to estimate the mean direction and does not affect recall.
        """
        rng = np.random.default_rng(seed)
        n_filters = max(_MIN_FILTERS, _FILTERS_PER_VECTOR * n_vectors)
        codes = [ProductCode.draw(dimensions, n_filters, rng) for _ in range(_N_CODES)]
        centre = (
            np.zeros(dimensions)
            if sample is None
            else _compute_centre(normalize_rows(sample), cosine)
        )
        offset = np.linalg.norm(centre)
        min_cosines = _min_cosines(np.linspace(-1, 1, 201), offset, cosine)
        cosines = np.linspace(min_cosines.min(), min_cosines.max(), _CALIBRATED_COSINES)
        collision_heights = [
            [code.meeting_heights(similarity, rng) for code in codes]
            for similarity in cosines
        ]
        heights = np.quantile(
            collision_heights, (1 - recall) ** (1 / _N_CODES), axis=(1, 2)
        )
        return cls(codes, cosine, centre, (cosines, heights))

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids, with one entry for each filter a vector passes."""
        matches, offset = [], np.linalg.norm(self.centre)
        for start in range(0, len(vectors), _BATCH_ROWS):
            unit_vectors = normalize_rows(vectors[start : start + _BATCH_ROWS])
            min_cosines = _min_cosines(
                unit_vectors @ self.centre / (offset or 1), offset, self.cosine
            )
            centred = normalize_rows(unit_vectors - self.centre)
            heights = np.interp(min_cosines, *self.calibration)
            for code_idx, code in enumerate(self.codes):
                rows, filter_ids = code.list_decode(centred, heights)
                matches.append((start + rows, filter_ids * len(self.codes) + code_idx))
        return tuple(map(np.concatenate, zip(*matches)))


def _compute_centre(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return the median projection onto the mean direction, clipped to limit link angles."""
    mean = unit_vectors.mean(axis=0)
    direction = mean / (np.linalg.norm(mean) or 1)
    # At this offset, centring widens a threshold link of the mean direction vector to 60 degrees.
    max_offset = max(0.0, cosine - math.sqrt((1 - cosine**2) / 3))
    return direction * np.clip(np.median(unit_vectors @ direction), 0, max_offset)


def _min_cosines(projections: np.ndarray, offset: float, cosine: float) -> np.ndarray:
    """Return each vector's worst-case link cosine after centring on a point at ``offset``.

    ``projections`` holds each unit vector's projection onto the centre's direction.
    """
    projection = np.clip(projections, -1, 1)[:, None]
    azimuth_cosines = np.linspace(-1, 1, 21)
    other_projection = (
        cosine * projection
        + math.sqrt(1 - cosine**2) * np.sqrt(1 - projection**2) * azimuth_cosines
    )
    sq_norm, other_sq_norm = (
        1 - 2 * offset * x + offset**2 for x in (projection, other_projection)
    )
    dot_product = cosine - offset * (projection + other_projection) + offset**2
    return (dot_product / np.sqrt(sq_norm * other_sq_norm)).min(axis=1)


@dataclass(frozen=True)
class ProductCode:
    """``rotation`` spreads a vector over blocks; ``codebooks`` has shape (block, dim, codeword)."""

    rotation: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, n_filters: int, rng: np.random.Generator
    ) -> "ProductCode":
        n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
        block_width = math.ceil(max(dimensions, _MIN_WIDTH) / n_blocks)
        shape = n_blocks, math.ceil(n_filters ** (1 / n_blocks)), block_width
        codebooks = normalize_rows(rng.normal(size=shape)).transpose(
            0, 2, 1
        ) / math.sqrt(n_blocks)
        rotation = np.linalg.qr(
            rng.normal(size=(n_blocks * block_width, dimensions))
        ).Q.T
        return cls(rotation, np.ascontiguousarray(codebooks, np.float32))

    def list_decode(
        self, unit_vectors: np.ndarray, heights: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the filters they pass, falling back to a row's best filter.

        Codewords are chosen block by block, pruning paths whose cumulative loss against the best
        score exceeds the margin above the cap height.
        """
        scores = self._scores(unit_vectors @ self.rotation)
        max_scores = scores.max(axis=2)
        n_codewords = scores.shape[2]
        loss_budget = np.maximum(max_scores.sum(axis=0) - heights, 0)
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        remaining_budget = loss_budget
        for block_scores, block_max in zip(scores, max_scores):
            candidates = np.flatnonzero(
                block_scores >= (block_max - loss_budget)[:, None]
            )
            candidate_rows, codewords = np.divmod(candidates, n_codewords)
            losses = block_max[candidate_rows] - block_scores[candidate_rows, codewords]
            n_candidates = np.bincount(candidate_rows)
            path_indices = get_segment_ids(sizes_to_offsets(n_candidates[rows]))
            candidate_indices = concat_ranges(
                sizes_to_offsets(n_candidates)[rows], n_candidates[rows]
            )
            within_budget = losses[candidate_indices] <= remaining_budget[path_indices]
            path_indices = path_indices[within_budget]
            candidate_indices = candidate_indices[within_budget]
            rows = rows[path_indices]
            remaining_budget = (
                remaining_budget[path_indices] - losses[candidate_indices]
            )
            filter_ids = (
                filter_ids[path_indices] * n_codewords + codewords[candidate_indices]
            )
        return rows, filter_ids

    def _scores(self, rotated: np.ndarray) -> np.ndarray:
        blocks = rotated.reshape(len(rotated), len(self.codebooks), -1).transpose(
            1, 0, 2
        )
        return blocks.astype(np.float32) @ self.codebooks

    def meeting_heights(self, cosine: float, rng: np.random.Generator) -> np.ndarray:
        """Sample pairs at ``cosine`` and return a cap height at which each still shares a filter.

        The code is random, so synthetic pairs calibrate it as well as real data would.
        """
        first, orthogonal = normalize_rows(
            rng.normal(size=(2, _BATCH_ROWS, self.rotation.shape[1]))
        )
        orthogonal = normalize_rows(
            orthogonal - first * (orthogonal * first).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        scores = np.stack([self._scores(first), self._scores(second)], axis=1)
        totals = np.zeros((2, _BATCH_ROWS, 1))
        for block_scores in scores:
            top_codewords = np.argpartition(-block_scores.sum(axis=0), 8, axis=1)[
                None, :, :8
            ]
            top_scores = np.take_along_axis(block_scores, top_codewords, axis=2)
            totals = (totals[..., None] + top_scores[:, :, None]).reshape(
                2, _BATCH_ROWS, -1
            )
        return totals.min(axis=0).max(axis=1)
