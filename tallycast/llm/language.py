"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

See Joulin et al., "Bag of tricks for efficient text classification", EACL 2017. The model has a
fixed size, so inference is a single pass over the corpus with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallycast.llm.common.arrays import (
    sizes_to_offsets,
    combine_hashes,
    mix64,
    get_segment_ids,
    concat_ranges,
    segment_sums,
)
from tallycast.llm.common.fitting import log_softmax
from tallycast.llm.common.sampling import SampleLimits, sample_labelled_texts
from tallycast.llm.common.tables import with_arrow_columns, whole_text
from tallycast.llm.common.words import NOT_PUNCTUATION, Words, encode_utf8

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BATCH_PHRASES = 128
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier.

    Attributes:
        sample: size limits for the labelled sample, which is balanced across languages.
        buckets: the number of subword hash buckets, each with its own embedding.
        updates: the number of gradient steps.
        precision: the target precision on accepted calibration phrases.
    """

    sample: SampleLimits = SampleLimits(max_rows=2000, max_bytes=4_000_000)
    buckets: int = 1 << 17
    dimensions: int = 16
    updates: int = 400
    learning_rate: float = 1.0
    precision: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class _Subwords:
    """Hashed character n-grams for a batch of texts, computed once per distinct word.

    ``buckets`` has a row per character of the vocabulary and a column per n-gram length, with 0
    where no n-gram starts. ``word_bounds`` holds the row offsets of each word.
    """

    buckets: np.ndarray
    word_bounds: np.ndarray
    codes: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> "_Subwords":
        words = Words.split(texts, NOT_PUNCTUATION)
        codes, vocabulary = words.encode()
        letters = pc.replace_substring_regex(
            pc.utf8_lower(vocabulary), r"[^\pL\pM]+", ""
        )
        padded = pc.if_else(
            pc.equal(letters, ""),
            "",
            pc.binary_join_element_wise(" ", letters, " ", ""),
        )
        word_offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        utf32_bytes = encode_utf8(padded)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
        chars_left = word_offsets[1:][get_segment_ids(word_offsets)] - np.arange(
            len(code_points)
        )

        buckets = np.zeros((len(code_points), _MAX_SUBWORD_LENGTH), np.int32)
        hashes = mix64(code_points)
        for i in range(_MAX_SUBWORD_LENGTH):
            is_valid = chars_left > i if i else code_points != ord(" ")
            buckets[:, i] = np.where(
                is_valid, hashes % np.uint64(n_buckets - 1) + np.uint64(1), 0
            )
            hashes = combine_hashes(hashes, np.roll(code_points, -i - 1))
        return cls(buckets, word_offsets, codes, words.bounds)

    def averages(self, tables: np.ndarray) -> np.ndarray:
        """Average each lookup table's values over the subwords of each text."""

        def sum_per_text(per_subword: np.ndarray) -> np.ndarray:
            per_word = segment_sums(
                per_subword.ravel(), self.word_bounds * _MAX_SUBWORD_LENGTH
            )
            return segment_sums(per_word[self.codes], self.text_bounds)

        sums = np.column_stack(
            [sum_per_text(table.take(self.buckets)) for table in tables]
        )
        return sums / np.maximum(sum_per_text(self.buckets > 0), 1)[:, None]

    def of_phrases(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword buckets of the given word spans and the offsets of each span."""
        codes = self.codes[concat_ranges(starts, sizes)]
        lengths = self.word_bounds[codes + 1] - self.word_bounds[codes]
        buckets = self.buckets[concat_ranges(self.word_bounds[codes], lengths)].ravel()
        offsets = (
            sizes_to_offsets(lengths)[sizes_to_offsets(sizes)] * _MAX_SUBWORD_LENGTH
        )
        return buckets[buckets > 0], sizes_to_offsets(buckets > 0)[offsets]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Averaging and the output layer are both linear, so their product is precomputed as
    ``logits[language, bucket]``. ``familiar`` flags the buckets seen during training.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    familiar: np.ndarray
    min_score: float = 0.5
    min_familiar: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, its probability and a rejection flag for each text."""
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), ~has_letters
        means = _Subwords.of(texts, len(self.familiar)).averages(
            [self.familiar, *self.logits]
        )
        probs = np.exp(log_softmax(means[:, 1:]))
        labels = np.where(
            has_letters, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(has_letters, probs.max(axis=1), 0.0)
        return (
            labels,
            scores,
            (scores < self.min_score) | (means[:, 0] < self.min_familiar),
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` columns; ``doc_id`` is only used for sampling.

    Rows with a null id, a null language or no letters are ignored. A fifth of each language's
    sample is held out to calibrate the scores and rejection thresholds.
    """
    labels_df = docs.select("doc_id", col("lang").cast("string").alias("label"))
    texts, labels = sample_labelled_texts(
        docs, labels_df, settings.sample, balanced=True
    )
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    texts = texts.filter(has_letters)
    languages, targets = np.unique(labels[has_letters], return_inverse=True)
    if not len(languages):
        return LanguageModel((), np.zeros((0, 0)), np.zeros(0))

    is_holdout = np.zeros(len(texts), bool)
    for language in range(len(languages)):
        is_holdout[np.flatnonzero(targets == language)[1::_CALIBRATION_STRIDE]] = True
    rng = np.random.default_rng(settings.seed)
    training = _Subwords.of(texts.filter(~is_holdout), settings.buckets)
    seen_buckets = np.zeros(settings.buckets, np.float32)
    seen_buckets[training.buckets[training.buckets > 0]] = 1
    logits = _descend(training, targets[~is_holdout], len(languages), settings, rng)
    model = LanguageModel(tuple(languages), logits, seen_buckets)
    if not is_holdout.any():
        return model
    holdout = _Subwords.of(texts.filter(is_holdout), settings.buckets)
    return _calibrate(model, holdout, targets[is_holdout], settings.precision, rng)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, computed from the full ``text`` only.

    A text is rejected if its top score is too low, or if too few of its subwords were seen in
    training, as with an unknown script; ``lang_pred`` still holds the top prediction. Ties are
    broken alphabetically. A text that is null or has no letters is labelled ``und``, scores 0 and
    is rejected. A model with no languages labels every text ``und`` and rejects only those that
    are null or have no letters. Duplicate rows get identical results, and empty input gives empty
    output. Existing columns with the same names are overwritten. Time and memory are linear in
    text length.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(docs, model.predict, schema, whole_text())


def _split_phrases(
    subwords: _Subwords, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into phrases of about eight words; return their offsets and text indices."""
    split_points = np.flatnonzero(rng.random(len(subwords.codes)) < 1 / 8)
    offsets = np.union1d(split_points, subwords.text_bounds)
    return (
        offsets,
        np.searchsorted(subwords.text_bounds, offsets[:-1], side="right") - 1,
    )


def _descend(
    subwords: _Subwords,
    targets: np.ndarray,
    n_languages: int,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run stochastic gradient descent on phrases, which are harder to classify than full texts."""
    offsets, text_ids = _split_phrases(subwords, rng)
    targets = targets[text_ids]
    balanced_probs = 1 / (np.bincount(targets)[targets] * n_languages)
    batches = rng.choice(
        len(targets), (settings.updates, _BATCH_PHRASES), p=balanced_probs
    )
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output_weights = rng.normal(size=(settings.dimensions, n_languages))

    for batch, lr in zip(
        batches, np.linspace(settings.learning_rate, 0, settings.updates)
    ):
        buckets, batch_offsets = subwords.of_phrases(
            offsets[batch], offsets[batch + 1] - offsets[batch]
        )
        active_buckets, columns = np.unique(buckets, return_inverse=True)
        freqs = np.zeros((len(batch), len(active_buckets)), np.float32)
        rows = get_segment_ids(batch_offsets)
        np.add.at(
            freqs,
            (rows, columns),
            (1 / np.diff(batch_offsets)[rows]).astype(np.float32),
        )
        hidden = freqs @ embeddings[active_buckets]
        errors = np.exp(log_softmax(hidden @ output_weights))
        errors[np.arange(len(batch)), targets[batch]] -= 1
        embeddings[active_buckets] -= freqs.T @ (lr * errors @ output_weights.T).astype(
            np.float32
        )
        output_weights -= lr * hidden.T @ errors / len(batch)
    return np.ascontiguousarray((embeddings @ output_weights).T, np.float32)


def _calibrate(
    model: LanguageModel,
    holdout: _Subwords,
    targets: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Tune the softmax temperature and both rejection thresholds on the holdout set."""
    offsets, text_ids = _split_phrases(holdout, rng)
    logits = replace(holdout, text_bounds=offsets).averages(model.logits)
    labels = targets[text_ids]
    scale = max(
        np.geomspace(0.25, 4, 33),
        key=lambda scale: log_softmax(scale * logits)[
            np.arange(len(labels)), labels
        ].sum(),
    )
    scores = np.exp(log_softmax(scale * logits)).max(axis=1)
    descending_order = np.argsort(-scores)
    correct = (logits.argmax(axis=1) == labels)[descending_order]
    valid_cutoffs = np.flatnonzero(
        np.cumsum(correct) >= precision * np.arange(1, len(correct) + 1)
    )
    needs_threshold = len(valid_cutoffs) and valid_cutoffs[-1] < len(correct) - 1
    threshold = scores[descending_order[valid_cutoffs[-1]]] if needs_threshold else 0.0
    return replace(
        model,
        logits=model.logits * np.float32(scale),
        min_score=max(model.min_score, float(threshold)),
        min_familiar=float(np.quantile(holdout.averages([model.familiar]), 0.01)) / 2,
    )
