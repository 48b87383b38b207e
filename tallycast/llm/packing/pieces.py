"""Tokenize documents and split only those that exceed the sequence length."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallycast.llm.common.arrays import sizes_to_offsets, get_segment_ids
from tallycast.llm.common.tables import (
    ddl_to_arrow_schema,
    record_batch,
    slices,
    whole_text,
)
from tallycast.llm.packing.encoder import TOKEN_ID_DTYPE, Encoder

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def cut_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document's full ``text`` is tokenized, terminated with ``eos_id`` and split every
    ``max_tokens`` tokens. ``start`` is the piece's token offset in the document, and ``ids`` holds
    its token ids as little-endian unsigned 32-bit integers.

    A null or empty text produces one piece containing only ``eos_id``. Rows with a null ``doc_id``
    and duplicate rows are processed like any other. Other columns are dropped, and empty input
    produces no rows.

    Args:
        tokenizer_file: a ``tokenizers`` JSON file, read on the driver and sent to the executors.
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_chunks, doc_id_chunks = zip(*slices(*batch.columns))
            for tokens, doc_ids in zip(encoder.encode(text_chunks), doc_id_chunks):
                yield record_batch(
                    _split_into_pieces(*tokens, doc_ids, max_tokens, eos_id), schema
                )

    texts_df = docs.select(whole_text().alias("text"), col("doc_id").cast("bigint"))
    return texts_df.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def _split_into_pieces(
    ids: np.ndarray, bounds: np.ndarray, doc_ids: pa.Array, max_tokens: int, eos_id: int
):
    ids = np.insert(ids, bounds[1:], eos_id)
    sizes = np.diff(bounds) + 1
    piece_bounds = sizes_to_offsets(-(-sizes // max_tokens))
    doc_idx = get_segment_ids(piece_bounds)
    piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
    lengths = np.minimum(sizes[doc_idx] - piece_idx * max_tokens, max_tokens)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    binary_ids = pa.Array.from_buffers(pa.large_binary(), len(piece_idx), buffers)
    return doc_ids.take(doc_idx), piece_idx, piece_idx * max_tokens, lengths, binary_ids
