"""A Huffman-shaped wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Plane *d* stores bit *d* of each token's code. Tokens are stably partitioned between planes, zeros
before ones, so rank and select map positions from one plane to another. Frequent tokens have short
codes that terminate early, which makes the planes as small as a Huffman encoding of the tokens.
Codes are assigned so that tokens terminating at a level always sort last.

In a level with *m* internal nodes, node *i* has children *i* and *m + i*. The lowest-numbered
children of a level are the internal nodes of the next level, and the rest are leaves.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallycast.llm.common.arrays import sizes_to_offsets
from tallycast.llm.token_shards.bit_planes import BitPlane

# Partition tokens in chunks small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class WaveletMatrix:
    """``size`` tokens, with ``inner`` internal nodes per level and leaf token IDs in ``leaves``."""

    size: int
    inner: np.ndarray
    leaves: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(tokens, minlength=2)
        # A Huffman tree needs at least two leaves, even if one or both have zero frequency.
        leaves = np.argsort(-counts, kind="stable")[: max(2, np.count_nonzero(counts))]
        inner = _huffman_levels(counts[leaves])
        matrix = cls(len(tokens), inner, leaves.astype("<u4"), [])
        codebook = np.zeros(len(counts), np.min_scalar_type(2 ** (len(inner) - 1) - 1))
        prefixes = np.zeros(1, int)
        for level in range(len(inner) - 1):
            children = np.append(prefixes, prefixes | 1 << level)
            prefixes, codebook[matrix._leaves_below(level)] = np.split(
                children, [inner[level + 1]]
            )
        codes = codebook[tokens]
        for level in range(len(inner) - 1):
            bits = (codes & 1 << level) != 0
            matrix.planes.append(BitPlane.of(bits))
            n_remaining = len(codes) - counts[matrix._leaves_below(level)].sum()
            reordered = np.empty_like(codes)
            for chunk, indices, dest in _stable_partition_moves(bits):
                codes[chunk].take(indices, out=reordered[dest], mode="clip")
            codes = reordered[:n_remaining]
        return matrix

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting the stable partitions from the last plane to the first."""
        bounds, levels = np.array([0, self.size]), []
        for level, plane in enumerate(self.planes):
            size, ones = bounds[-1], plane.rank(bounds)
            children = np.append(bounds - ones, size - ones[-1] + ones[1:])
            bounds = children[: self.inner[level + 1] + 1]
            levels.append((level, size, np.diff(children[self.inner[level + 1] :])))
        tokens = np.zeros(0, self.leaves.dtype)
        for level, size, counts in reversed(levels):
            reordered = np.append(tokens, np.repeat(self._leaves_below(level), counts))
            tokens = np.empty_like(reordered)
            for chunk, indices, dest in _stable_partition_moves(
                self.planes[level].unpack(size)
            ):
                tokens[chunk][indices] = reordered[dest]
        return tokens

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.zeros(len(positions), self.leaves.dtype)
        pending = np.arange(len(positions))
        nodes = np.zeros(len(positions), int)
        for level, plane in enumerate(self.planes):
            bits = plane.get(positions)
            ones = plane.rank(positions)
            positions = np.where(bits, plane.zeros + ones, positions - ones)
            nodes = nodes + bits * self.inner[level]
            leaf = nodes - self.inner[level + 1]
            tokens[pending[leaf >= 0]] = self._leaves_below(level)[leaf[leaf >= 0]]
            pending = pending[leaf < 0]
            positions = positions[leaf < 0]
            nodes = nodes[leaf < 0]
        return tokens

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        leaf_positions = self._descend(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token`` with the given zero-based ranks."""
        positions = self._descend(token, np.zeros(1, int)) + ranks
        for bit, plane in reversed([*zip(self._code(token), self.planes)]):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def histogram(self, start: int, end: int) -> np.ndarray:
        """Count each token in ``leaves`` over ``[start, end)`` using only rank queries."""
        spans, counts = np.array([[start], [end]]), []
        for level, plane in enumerate(self.planes):
            ones = plane.rank(spans.ravel()).reshape(spans.shape)
            children = np.hstack([spans - ones, plane.zeros + ones])
            spans, (leaf_starts, leaf_ends) = np.hsplit(
                children, [self.inner[level + 1]]
            )
            counts.append(leaf_ends - leaf_starts)
        return np.concatenate(counts)

    def _descend(self, token: int, indices: np.ndarray) -> np.ndarray:
        code = self._code(token)
        for bit, plane in zip(code, self.planes):
            indices = (
                plane.zeros + plane.rank(indices)
                if bit
                else indices - plane.rank(indices)
            )
        return indices if code else np.zeros_like(indices)

    def _code(self, token: int) -> list[int]:
        """Return the token's code bits, or an empty list if it has no leaf."""
        code = []
        for leaf in np.flatnonzero(self.leaves == token):
            bounds = self._leaf_bounds()
            last_level = np.searchsorted(bounds, leaf, "right") - 1
            node = self.inner[last_level + 1] + leaf - bounds[last_level]
            for level in range(last_level, -1, -1):
                bit, node = divmod(node, self.inner[level])
                code.append(int(bit))
        return code[::-1]

    def _leaf_bounds(self) -> np.ndarray:
        return sizes_to_offsets(2 * self.inner[:-1] - self.inner[1:])

    def _leaves_below(self, level: int) -> np.ndarray:
        return self.leaves[slice(*self._leaf_bounds()[level : level + 2])]


def _huffman_levels(counts: np.ndarray) -> np.ndarray:
    """Return the number of internal nodes at each depth of a Huffman tree, followed by a zero."""
    # All leaves share the sentinel node ID -1, whose parent is never read.
    heap = [(count, -1) for count in counts.tolist()]
    heapq.heapify(heap)
    parents = [0] * len(heap)
    for node in range(len(heap) - 1):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = node
        heapq.heappush(heap, (left_count + right_count, node))
    depths = [0] * (len(parents) - 1)
    for node in reversed(range(len(depths) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.append(np.bincount(depths), 0)


def _stable_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source chunk, indices in chunk, destination slice) for a stable partition by bit."""
    offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, indices in enumerate(map(np.flatnonzero, (~bits[chunk], bits[chunk]))):
            yield chunk, indices, slice(offsets[bit], offsets[bit] + len(indices))
            offsets[bit] += len(indices)
