"""Vectorized word tokenization of Arrow string arrays, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallycast.llm.common.arrays import sizes_to_offsets, find_true_runs


def make_byte_table(pattern: bytes) -> bytes:
    """Build a translation table mapping bytes that match a character class to 1 and others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = make_byte_table(rb"[^ \t-\r]")
NOT_PUNCTUATION = make_byte_table(rb"[0-9A-Za-z\x80-\xff]")


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of ``encode_utf8``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words. Word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` holds the per-text word offsets and ``byte_bounds`` the per-text byte offsets.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> "Words":
        data, byte_offsets = encode_utf8(texts)
        in_word = translate(data, word_byte_table).view(bool)
        starts, ends = find_true_runs(in_word, byte_offsets)
        return cls(
            data,
            byte_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        words = decode_utf8(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across machines."""
        codes, vocabulary = self.encode()
        return hash_texts(vocabulary)[codes]
