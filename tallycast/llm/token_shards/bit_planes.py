"""A bit vector that supports rank and select queries using a small block index."""

from dataclasses import dataclass

import numpy as np

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# Row n masks the first n bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), 1, "little").view(
    "<u8"
)


@dataclass(frozen=True)
class BitPlane:
    """Bits packed into ``words``, with counts of ``zeros`` and of ones before each 512-bit block."""

    zeros: int
    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _WORDS_PER_BLOCK), "<u8")
        packed = np.packbits(bits, bitorder="little")
        blocks.ravel().view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks).sum(axis=1, dtype=int)
        ones_before = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(len(bits) - int(popcounts.sum()), blocks.ravel(), ones_before)

    def unpack(self, size: int) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self.words.view(np.uint8)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        words = (
            self.words.reshape(-1, _WORDS_PER_BLOCK)[block_indices]
            & _PREFIX_MASKS[bit_offsets]
        )
        return self.ones_before[block_indices] + np.bitwise_count(words).sum(
            axis=1, dtype=int
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        block_starts = np.arange(len(self.ones_before)) * _BLOCK_BITS
        block_ranks = self.ones_before if bit else block_starts - self.ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            positions = positions + step * (
                (ones if bit else positions + step - ones) <= ranks
            )
        return positions
