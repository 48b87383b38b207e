"""Logistic regression over sparse word n-grams to predict the licences a paragraph declares.

Each family has a one-vs-rest classifier, so a paragraph can have several labels. An additional
shared classifier separates declarations from mentions and negations. A family's probability is the
product of the two outputs, and the remainder is the unknown class. The vocabulary comes from
synthetic training examples, so the model size does not depend on the corpus.
"""

import random
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from tallycast.llm.common.fitting import SparseBinaryMatrix, fit_logistic, log_loss
from tallycast.llm.licences.ngrams import create_literal_df, word_ngrams
from tallycast.llm.licences.templates import (
    NOTICE_SUFFIXES,
    DECLARATIONS,
    NEGATIONS,
    GRANT_VERBS,
    HARD_NEGATIVES,
    MENTIONS,
    LICENCE_NAMES,
    NOTICE_PREFIXES,
    SUBJECTS,
    TEMPLATES,
    TERMS,
)

UNKNOWN = "unknown"

_RIDGE_PENALTY = 0.05
_CALIBRATION_FOLDS = 4
# Common words in English, German, French and Spanish prose.
_PROSE_WORDS = (
    "the of and to in a is by for with or any this are that it as not no was be on from you we has "
    "have more than which why how 1 2 3 4 0 der die und mit alle de la le les sa tous los el todos"
).split()

TextsByFamily = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier.

    ``weights`` maps each n-gram hash to its declaration weight followed by one weight per family.
    ``templates`` holds the family, text and n-grams of each notice template and licence name.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[int, list[float]]
    templates: list[dict]


@dataclass(frozen=True)
class _Example:
    core: str
    text: str
    families: frozenset[str]
    declares: bool
    wording: int


def fit_licence_model(
    spark: SparkSession,
    templates: TextsByFamily = TEMPLATES,
    names: TextsByFamily = LICENCE_NAMES,
    examples_per_family: int = 300,
    seed: int = 0,
) -> LicenceModel:
    """Fit a classifier on ``templates`` and on declarations, mentions and negations of ``names``.

    Examples are standalone or embedded in filler text, and some are dual-licensed. The declaration
    probability is calibrated by cross-validation, with folds grouped by sentence pattern.
    """
    families = list({**templates, **names})
    family_texts = [*templates.items(), *names.items()]
    references = [(family, text) for family, texts in family_texts for text in texts]
    examples = _generate_examples(
        templates, names, examples_per_family, random.Random(seed)
    )
    ngrams = _collect_ngrams(
        spark, [text for ex in examples for text in (ex.core, ex.text)], True
    )
    ref_ngrams = _collect_ngrams(spark, [text for _, text in references], False)
    counts = Counter(ngram for ex in examples for ngram in ngrams[ex.core])
    vocabulary = sorted(
        {ngram for ngram in counts if counts[ngram] > 2}.union(*ref_ngrams.values())
    )
    feature_index = {ngram: i for i, ngram in enumerate(vocabulary, 1)}

    def build_features(subset: list[_Example]) -> SparseBinaryMatrix:
        active_cols = [
            {0, *filter(None, map(feature_index.get, ngrams[ex.text]))} for ex in subset
        ]
        coords = [
            (row, col) for row, cols in enumerate(active_cols) for col in sorted(cols)
        ]
        return SparseBinaryMatrix(
            *np.array(coords).T.copy(), (len(subset), len(feature_index) + 1)
        )

    def fit_declaration_head(subset: list[_Example]) -> np.ndarray:
        return fit_logistic(
            build_features(subset),
            np.array([ex.declares for ex in subset]),
            _RIDGE_PENALTY,
        )

    logits, labels = [], []
    for fold in range(_CALIBRATION_FOLDS):
        holdout = [ex for ex in examples if ex.wording % _CALIBRATION_FOLDS == fold]
        training = [ex for ex in examples if ex.wording % _CALIBRATION_FOLDS != fold]
        logits += list(build_features(holdout) @ fit_declaration_head(training))
        labels += [ex.declares for ex in holdout]
    scale, shift = _calibrate(np.array(logits), np.array(labels))
    heads = [scale * fit_declaration_head(examples)]
    features = build_features(examples)
    heads[0][0] += shift
    for family in families:
        has_family = np.array([family in ex.families for ex in examples])
        heads.append(fit_logistic(features, has_family, _RIDGE_PENALTY))

    intercepts, *weights = np.column_stack(heads).round(4).tolist()
    template_records = [
        {"family": family, "template": text, "grams": ref_ngrams[text]}
        for family, text in references
    ]
    return LicenceModel(
        families, intercepts, dict(zip(vocabulary, weights)), template_records
    )


def _collect_ngrams(
    spark: SparkSession, texts: list[str], with_edges: bool
) -> dict[str, list[int]]:
    texts_df = create_literal_df(
        spark, [{"text": text} for text in set(texts)], "text string"
    )
    ngrams = word_ngrams(
        texts_df.withColumn("whole", F.col("text")), "whole", with_edges=with_edges
    )
    ngrams_by_text = dict(ngrams.groupBy("whole").agg(collect_set("gram")).collect())
    return {text: sorted(ngrams_by_text.get(text, [])) for text in texts}


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the scale and shift that minimise log loss on the out-of-fold logits."""
    grid = product(np.geomspace(0.25, 2, 13), np.linspace(-2, 2, 17))
    return min(
        grid, key=lambda params: log_loss(params[0] * logits + params[1], labels)[0]
    )


def _generate_examples(
    templates: TextsByFamily, names: TextsByFamily, per_family: int, rng: random.Random
) -> list[_Example]:
    def make_example(
        core: str, families: Sequence[str], declares: bool, pattern_id: int
    ) -> _Example:
        filler = rng.choices(_PROSE_WORDS, k=rng.choice([0, 0, 5, 30]))
        padded = " ".join([*filler[::2], "etcetera", core, "etcetera", *filler])
        # A bare licence name only counts as a declaration when it is the entire paragraph.
        text = padded if filler and pattern_id >= 0 else core
        return _Example(core, text, frozenset(families), declares, pattern_id)

    def make_notice(family: str, index: int) -> _Example:
        words = templates[family][index % len(templates[family])].split()
        if len(words) >= 10:
            size = rng.randint(8, len(words))
            words = words[rng.randint(0, len(words) - size) :][:size]
        if index >= 2 * len(templates[family]) and rng.random() < 0.5:
            words = [rng.choice(NOTICE_PREFIXES), *words, rng.choice(NOTICE_SUFFIXES)]
        return make_example(
            " ".join(words), [family], True, rng.randrange(_CALIBRATION_FOLDS)
        )

    def sample_licences(family: str) -> tuple[list[str], str]:
        families = [family] + [rng.choice(list(names))] * (rng.random() < 0.25)
        conjunction = rng.choice([" or ", " and the "])
        return families, conjunction.join(
            rng.choice(names[licence]) for licence in families
        )

    def make_sentence(family: str, patterns: Sequence[str]) -> _Example:
        (families, phrase), pattern_id = sample_licences(family), rng.randrange(
            len(patterns)
        )
        core = patterns[pattern_id].format(phrase)
        return make_example(
            core,
            families,
            patterns is DECLARATIONS,
            -1 if core == phrase else pattern_id,
        )

    def make_grant(family: str) -> _Example:
        (families, phrase), pattern_id = sample_licences(family), rng.randrange(
            len(GRANT_VERBS)
        )
        negation = rng.choice(NEGATIONS) * (rng.random() < 0.3)
        parts = (
            rng.choice(SUBJECTS),
            negation,
            GRANT_VERBS[pattern_id],
            rng.choice(TERMS),
            phrase,
        )
        return make_example(" ".join(parts), families, not negation, pattern_id)

    examples = [
        make_notice(family, n) for family in templates for n in range(per_family // 4)
    ]
    for family, _ in product(names, range(per_family // 4)):
        examples += [
            make_sentence(family, DECLARATIONS),
            make_sentence(family, MENTIONS),
            make_grant(family),
        ]
    tokens = re.findall(
        r"\w+", " ".join(text for texts in templates.values() for text in texts)
    )
    for index in range(2 * per_family):
        noise = " then ".join(rng.choices(tokens, k=index % 4))
        pattern_id = index % len(HARD_NEGATIVES)
        examples += [
            make_example(text, [], False, pattern_id)
            for text in (noise, HARD_NEGATIVES[pattern_id])
        ]
    return examples
