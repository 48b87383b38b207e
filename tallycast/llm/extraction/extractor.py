"""A linear-chain conditional random field that labels a page's blocks as main text or boilerplate.

The model has a fixed size, and extraction is one pass over the pages without a shuffle.
"""

from array import array
from difflib import SequenceMatcher
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tallycast.llm.common.arrays import sizes_to_offsets, get_segment_ids, segment_sums
from tallycast.llm.common.chain import ChainField
from tallycast.llm.common.fitting import SparseBinaryMatrix
from tallycast.llm.common.sampling import SampleLimits, take_texts_within_limits
from tallycast.llm.common.tables import with_arrow_columns, whole_text
from tallycast.llm.extraction.blocks import Block, joined_text, parse_blocks
from tallycast.llm.extraction.features import (
    N_FEATURES,
    get_block_attributes,
    feature_numbers,
)


def fit_extractor(
    labelled_pages: DataFrame,
    sample_limits: SampleLimits = SampleLimits(max_rows=1000),
    ridge: float = 0.3,
) -> ChainField:
    """Fit an extractor on rows of ``html`` and ``main_text`` (one line per block).

    ``sample_limits`` caps the training sample. Rows with a null in either column are dropped.
    With no training rows, the model labels no block as main text.
    """
    training_df = labelled_pages.dropna(subset=["html", "main_text"]).select(
        whole_text("html").alias("text"),
        col("main_text").alias("label"),
        xxhash64("html").alias("draw"),
    )
    return _fit(*take_texts_within_limits(training_df, sample_limits), ridge)


def _fit(htmls: pa.Array, main_texts: list[str], ridge: float) -> ChainField:
    page_blocks, feature_ids, block_offsets = _featurize_pages(htmls)
    page_offsets = sizes_to_offsets([len(blocks) for blocks in page_blocks])
    labels = np.concatenate(
        [np.zeros(0, bool), *map(_label_blocks, page_blocks, main_texts)]
    )
    used_ids, columns = np.unique(feature_ids, return_inverse=True)
    features = SparseBinaryMatrix(
        get_segment_ids(block_offsets), columns, (len(labels), len(used_ids))
    )
    crf = ChainField.fit(features, labels, page_offsets, ridge)
    weights = np.zeros(N_FEATURES)
    weights[used_ids] = crf.weights
    return ChainField(weights, crf.transitions)


def extract_main_text(pages: DataFrame, extractor: ChainField) -> DataFrame:
    """Add ``text``, ``n_chars`` and ``n_blocks`` columns, computed from the full ``html``.

    ``text`` has one line for each block that Viterbi decoding labels as main text, with character
    entities decoded and whitespace collapsed. ``n_blocks`` counts all visible blocks. A null or
    empty page yields an empty string, and malformed or truncated HTML is parsed best-effort.
    Ties are broken by dropping the block. Duplicate rows get identical results, existing columns
    with the same names are overwritten, and an empty input returns an empty DataFrame. Time and
    memory are linear in page length.
    """
    schema = "text string, n_chars bigint, n_blocks bigint"
    return with_arrow_columns(
        pages, partial(_extract, extractor), schema, whole_text("html")
    )


def _label_blocks(blocks: list[Block], main_text: str) -> np.ndarray:
    """Return a mask of the main-text blocks. All insets of a block get the same label."""
    lines = main_text.split("\n")
    labels = np.zeros(len(blocks), bool)
    outer_indices = [idx for idx, block in enumerate(blocks) if not block.inset]
    target_lines, texts, spans = set(lines), [], []
    for start, end in pairwise([*outer_indices, len(blocks)]):
        keep_insets = blocks[start].text in target_lines
        texts.append(
            joined_text(blocks[start:end], [True] + [keep_insets] * (end - start - 1))
        )
        spans.append(slice(start, end if keep_insets else start + 1))
    for first, _, size in SequenceMatcher(
        None, texts, lines, autojunk=False
    ).get_matching_blocks():
        for span in spans[first : first + size]:
            labels[span] = True
    return labels


def _featurize_pages(
    htmls: pa.Array,
) -> tuple[list[list[Block]], np.ndarray, np.ndarray]:
    """Return each page's blocks, a flat array of feature ids, and per-block offsets into it."""
    page_blocks = []
    feature_ids = array("i")
    counts = []
    get_feature_ids = cache(feature_numbers)
    for html in htmls.to_pylist():
        elements, blocks = parse_blocks(html)
        page_blocks.append(blocks)
        for features in map(get_feature_ids, get_block_attributes(elements, blocks)):
            feature_ids.extend(features)
            counts.append(len(features))
    return page_blocks, np.asarray(feature_ids), sizes_to_offsets(counts)


def _extract(extractor: ChainField, htmls: pa.Array):
    page_blocks, feature_ids, block_offsets = _featurize_pages(htmls)
    page_offsets = sizes_to_offsets([len(blocks) for blocks in page_blocks])
    logits = segment_sums(extractor.weights[feature_ids], block_offsets)
    main_texts = list(
        map(
            joined_text,
            page_blocks,
            np.split(extractor.decode(logits, page_offsets), page_offsets[1:-1]),
        )
    )
    return main_texts, [len(text) for text in main_texts], np.diff(page_offsets)
