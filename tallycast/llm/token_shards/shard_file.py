"""The shard file format: document metadata and a wavelet matrix of the documents' tokens.

All numbers are little-endian. A file starts with the 8 magic bytes ``TOKWAVE1``, followed by these
arrays, each with an 8-byte length prefix and padded to a multiple of 8 bytes:

- ``doc_ids`` (int64), ``lacks_id`` (bool) and the documents' token offsets ``bounds`` (int64);
- the matrix's ``inner`` (int64) and ``leaves`` (uint32), and the ``zeros`` of each plane (int64);
- for each plane, its ``words`` (uint64) and its rank index ``ones_before`` (uint32).

Reads are zero-copy, so a query on a memory-mapped file touches only a few pages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallycast.llm.token_shards.bit_planes import BitPlane
from tallycast.llm.token_shards.wavelet import WaveletMatrix

_MAGIC = b"TOKWAVE1"
_HEADER_DTYPES = ("<i8", "?", "<i8", "<i8", "<u4", "<i8")
_PLANE_DTYPES = ("<u8", "<u4")
_OCCURRENCES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Shard:
    """Tokenized documents, where document ``i`` covers tokens ``[bounds[i], bounds[i + 1])``."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        matrix = self.tokens
        zero_counts = [plane.zeros for plane in matrix.planes]
        arrays = [
            self.doc_ids,
            self.lacks_id,
            self.bounds,
            matrix.inner,
            matrix.leaves,
            zero_counts,
        ]
        arrays += [
            array
            for plane in matrix.planes
            for array in (plane.words, plane.ones_before)
        ]
        parts = [_MAGIC]
        for array, dtype in zip(
            arrays, _HEADER_DTYPES + _PLANE_DTYPES * len(zero_counts), strict=True
        ):
            payload = np.asarray(array, dtype).tobytes()
            parts += [
                len(array).to_bytes(8, "little"),
                payload,
                bytes(-len(payload) % 8),
            ]
        return b"".join(parts)

    @classmethod
    def from_buffer(cls, data) -> "Shard":
        """Deserialize a shard from any buffer, such as bytes or a memory map, without copying."""
        remaining = np.frombuffer(data, np.uint8)
        if remaining[: len(_MAGIC)].tobytes() != _MAGIC:
            raise ValueError("not a token shard")
        remaining = remaining[len(_MAGIC) :]

        def read_array(dtype: str) -> np.ndarray:
            nonlocal remaining
            array = np.frombuffer(
                remaining, dtype, int.from_bytes(remaining[:8], "little"), offset=8
            )
            remaining = remaining[8 + array.nbytes + -array.nbytes % 8 :]
            return array

        doc_ids, null_mask, offsets, inner, leaves, zero_counts = map(
            read_array, _HEADER_DTYPES
        )
        planes = [
            BitPlane(int(n_zeros), *map(read_array, _PLANE_DTYPES))
            for n_zeros in zero_counts
        ]
        return cls(
            doc_ids,
            null_mask,
            offsets,
            WaveletMatrix(int(offsets[-1]), inner, leaves, planes),
        )

    def count(self, token: int) -> int:
        return int(self.tokens.rank(token, self.bounds[-1:])[0])

    def find(self, phrase: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of phrase matches as shard-local document indices and start positions.

        Finds the occurrences of the phrase's rarest token first, then checks the tokens around them.
        """
        counts = [self.count(token) for token in phrase]
        rarest_offset, *other_offsets = np.argsort(counts)
        for batch_start in range(0, counts[rarest_offset], _OCCURRENCES_PER_BATCH):
            ranks = np.arange(
                batch_start,
                min(batch_start + _OCCURRENCES_PER_BATCH, counts[rarest_offset]),
            )
            starts = self.tokens.select(phrase[rarest_offset], ranks) - rarest_offset
            starts = starts[starts >= 0]
            starts = starts[
                starts + len(phrase) <= self.bounds[self._documents_at(starts) + 1]
            ]
            for offset in other_offsets:
                starts = starts[self.tokens.access(starts + offset) == phrase[offset]]
            yield self._documents_at(starts), starts

    def _documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1
