"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line is classified using its own features and those of the adjacent lines. The length-weighted
mean of the forward-backward marginals gives a document's ``good_share``, and logistic calibration
maps that to the probability of a good label. Scoring is a single pass without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallycast.llm.common.arrays import (
    sizes_to_offsets,
    combine_hashes,
    distinct_per_segment,
    get_segment_ids,
    segment_sums,
    to_list_array,
)
from tallycast.llm.common.chain import ChainField
from tallycast.llm.common.fitting import fit_logistic, sigmoid
from tallycast.llm.common.sampling import SampleLimits, sample_labelled_texts
from tallycast.llm.common.tables import with_arrow_columns, slices, whole_text
from tallycast.llm.common.words import Words, hash_texts, translate

# Byte classes: lowercase, uppercase, digits, whitespace, sentence-ending punctuation,
# mid-sentence punctuation, non-ASCII, other.
_BYTE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"\d",
    rb"\s",
    rb"[.?]",
    rb"[,;:]",
    rb"[\x80-\xff]",
    rb".",
)
_CAPITAL, _STOP = 1, 4
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(_BYTE_CLASSES)
        if re.match(pattern, bytes([value]))
    )
    for value in range(256)
)
_N_COMMON_WORDS = 200
_KNOTS = (-1.0, 1.0)
_SPLICED_FRACTION = 0.15
_BATCH_LINES = 4096


@dataclass(frozen=True)
class _Lines:
    """Per-line features for a batch of texts; ``bounds`` holds each text's line offsets."""

    measures: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, common_words: list[str]) -> "_Lines":
        chunk_results = [
            _extract_line_features(chunk, common_words) for (chunk,) in slices(texts)
        ]
        features, lengths, counts = map(np.concatenate, zip(*chunk_results))
        return cls(features, lengths, sizes_to_offsets(counts))

    def weighted_share(self, line_probs: np.ndarray) -> np.ndarray:
        total_length = np.maximum(segment_sums(self.lengths, self.bounds), 1)
        return segment_sums(line_probs * self.lengths, self.bounds) / total_length

    def features(self, mean: np.ndarray, std: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of line features, extended with the adjacent lines' scaled features."""
        padding = np.zeros((1, len(mean)))
        scaled = np.vstack([(self.measures - mean) / std, padding])
        prev_idx, next_idx = np.arange(len(self.measures)) + np.array([[-1], [1]])
        prev_idx[self.bounds[:-1]] = next_idx[self.bounds[1:] - 1] = -1
        for start in range(0, len(prev_idx), _BATCH_LINES):
            batch = slice(start, min(start + _BATCH_LINES, len(prev_idx)))
            yield np.hstack(
                [
                    _add_hinge_features(scaled[batch]),
                    scaled[prev_idx[batch]],
                    scaled[next_idx[batch]],
                ]
            )

    def chances(self, crf: ChainField, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
        logits = [features @ crf.weights for features in self.features(mean, std)]
        return crf.marginals(np.concatenate(logits), self.bounds)


def _add_hinge_features(scaled: np.ndarray) -> np.ndarray:
    """Add an intercept and hinge terms to standardized features so both tails can be penalized."""
    hinges = [np.maximum((scaled - knot) * np.sign(knot), 0) for knot in _KNOTS]
    return np.column_stack([np.ones(len(scaled)), scaled, *hinges])


@dataclass(frozen=True)
class QualityModel:
    """A fitted line-level CRF with its feature scaling and score calibration parameters."""

    common_words: list[str]
    centre: np.ndarray
    spread: np.ndarray
    field: ChainField
    curve: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's score, ``good_share`` and per-line probabilities of being good."""
        lines = _Lines.of(texts, self.common_words)
        line_probs = lines.chances(self.field, self.centre, self.spread)
        good_share = lines.weighted_share(line_probs)
        return (
            sigmoid(_calibration_features(good_share) @ self.curve),
            good_share,
            to_list_array(line_probs, lines.bounds),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    ridge: float = 1.0,
) -> QualityModel:
    """Fit a model on a sample of the documents labelled 0 or 1 in ``labels(doc_id, quality)``.

    ``sample_limits`` caps the sample size. Null labels are ignored. If there are no labels, the
    model scores every text 0.5.
    """
    labels_df = labels.select("doc_id", (col("quality").cast("int") > 0).alias("label"))
    texts, is_good = sample_labelled_texts(docs, labels_df, sample_limits)
    if not len(texts):
        texts = pa.array(["", ""])
        is_good = np.array([False, True])
    common_words = _most_common_words(texts.filter(is_good))
    lines = _Lines.of(texts, common_words)
    mean = lines.measures.mean(axis=0)
    std = np.maximum(lines.measures.std(axis=0), 0.02)

    line_labels = _infer_line_labels(
        (lines.measures - mean) / std, lines, is_good, ridge
    )
    order = _augmented_line_order(len(line_labels))
    augmented_lines = _Lines(lines.measures[order], lines.lengths[order], lines.bounds)
    features = np.vstack(list(augmented_lines.features(mean, std)))
    crf = ChainField.fit(features, line_labels[order], augmented_lines.bounds, ridge)
    good_share = lines.weighted_share(lines.chances(crf, mean, std))
    calibration_weights = fit_logistic(
        _calibration_features(good_share), is_good.astype(float), ridge=0.01
    )
    return QualityModel(common_words, mean, std, crf, calibration_weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, ``good_share`` and ``line_scores``, computed only from the full ``text``.

    ``line_scores`` holds each line's probability of being good, in text order. A null or empty text
    is treated as one empty line with a ``good_share`` of 0 and scored accordingly. Duplicate rows
    get identical results, and empty input produces no rows. The added columns overwrite existing
    columns of the same name. Time and memory are linear in text length, regardless of line count.
    """
    schema = "score double, good_share double, line_scores array<double>"
    return with_arrow_columns(docs, model.predict, schema, whole_text())


def _infer_line_labels(
    scaled: np.ndarray, lines: _Lines, is_good: np.ndarray, ridge: float
) -> np.ndarray:
    """Propagate document labels to their lines.

    A bad document may also contain good lines. Lines that resemble those in good documents are
    relabelled as good, unless too little bad text would remain to explain the document's label.
    """
    doc_idx = get_segment_ids(lines.bounds)
    features = _add_hinge_features(scaled)
    predicted_good = (
        features @ fit_logistic(features, is_good[doc_idx].astype(float), ridge) > 0
    )
    has_enough_bad_text = lines.weighted_share(~predicted_good) >= 0.1
    return is_good[doc_idx] | (predicted_good & has_enough_bad_text[doc_idx])


def _augmented_line_order(n_lines: int) -> np.ndarray:
    """Return line indices with a random subset permuted across documents.

    Labelled documents are mostly all good or all bad. Without this augmentation, the CRF would
    learn that adjacent lines always have the same label.
    """
    rng = np.random.default_rng(0)
    order = np.arange(n_lines)
    sampled_idx = np.flatnonzero(rng.random(n_lines) < _SPLICED_FRACTION)
    order[sampled_idx] = rng.permutation(sampled_idx)
    return order


def _calibration_features(good_share: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(good_share)), good_share - 0.5])


def _most_common_words(texts: pa.Array) -> list[str]:
    """Return the words with the highest document frequency, which serve as stop words."""
    words = Words.split(texts)
    codes, vocabulary = words.encode()
    doc_freq = np.bincount(distinct_per_segment(codes, words.bounds)[0])
    return vocabulary.take(
        np.argsort(-doc_freq, kind="stable")[:_N_COMMON_WORDS]
    ).to_pylist()


def _extract_line_features(
    texts: pa.Array, common_words: list[str]
) -> tuple[np.ndarray, ...]:
    """Return the features and length of each line, and the line count of each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    lines_per_text = pc.list_value_length(line_lists).to_numpy()
    words = Words.split(lines)
    codes, vocabulary = words.encode()
    hashes = hash_texts(vocabulary)[codes]
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.byte_bounds)
    byte_classes = translate(words.data, _BYTE_TO_CLASS)

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.bounds) / n_words

    def duplicate_fraction(keys: np.ndarray) -> np.ndarray:
        _, bounds = distinct_per_segment(keys >> np.uint64(32), words.bounds)
        return (words.counts - np.diff(bounds)) / n_words

    class_counts = np.bincount(
        get_segment_ids(words.byte_bounds) * len(_BYTE_CLASSES) + byte_classes,
        minlength=len(lines) * len(_BYTE_CLASSES),
    ).reshape(len(lines), -1)
    has_words = words.counts > 0
    first_word = words.bounds[:-1][has_words]
    last_word = words.bounds[1:][has_words] - 1
    starts_uppercase = np.zeros(len(lines))
    ends_sentence = np.zeros(len(lines))
    starts_uppercase[has_words] = byte_classes[words.starts[first_word]] == _CAPITAL
    ends_sentence[has_words] = byte_classes[words.ends[last_word] - 1] == _STOP
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[first_word] = 0
    is_common = pc.is_in(vocabulary, pa.array(common_words, pa.string()))
    line_keys = combine_hashes(
        hash_texts(lines), get_segment_ids(sizes_to_offsets(lines_per_text))
    )
    _, line_codes, line_freq = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    features = [
        class_counts / np.maximum(n_bytes, 1)[:, None],
        np.log1p(n_bytes),
        np.log1p(mean_per_line(words.ends - words.starts)),
        mean_per_line(words.ends - words.starts == 1),
        mean_per_line(is_common.to_numpy(zero_copy_only=False)[codes]),
        mean_per_line(hashes == prev_hashes),
        duplicate_fraction(hashes),
        duplicate_fraction(combine_hashes(prev_hashes, hashes)),
        np.log(line_freq[line_codes]),
        starts_uppercase,
        ends_sentence,
    ]
    return np.column_stack(features), pc.utf8_length(lines).to_numpy(), lines_per_text
