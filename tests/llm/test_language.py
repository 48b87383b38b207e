"""Language identification tests on synthetic languages."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm.common.arrays import combine_hashes, mix64
from tallycast.llm.common.sampling import SampleLimits
from tallycast.llm.language import (
    _MAX_SUBWORD_LENGTH,
    LanguageSettings,
    fit_language_model,
    identify_language,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)

FAST_SETTINGS = LanguageSettings(updates=150)


def make_labelled_docs(seed, n_words):
    rng = Random(seed)
    return [
        (n, generate_text(rng, n_words, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "x", "xx"),
        (900, None, "yy"),
        (901, "123", "zz"),
        (902, "the the", None),
    ]
    return fit_language_model(
        add_conflicting_columns(
            documents(spark, make_labelled_docs(0, 40) + edge_case_rows)
        ),
        FAST_SETTINGS,
    )


def test_held_out_texts_are_classified_correctly_and_accepted(spark, model):
    rows = identify_language(
        documents(spark, make_labelled_docs(1, 12)), model
    ).collect()
    assert model.languages == ("de", "en", "fr")
    assert all(row.lang_pred == row.lang and not row.rejected for row in rows)


def test_scores_are_calibrated_under_label_noise(spark, draw):
    def add_label_noise(rows):
        return [
            (
                doc_id,
                text,
                draw.choice(list(SYLLABLES)) if draw.random() < 0.3 else lang,
            )
            for doc_id, text, lang in rows
        ]

    training_rows = [
        (n + 1000 * k, *rest)
        for k in range(5)
        for n, *rest in add_label_noise(make_labelled_docs(k, 16))
    ]
    noisy_model = fit_language_model(documents(spark, training_rows), FAST_SETTINGS)
    rows = identify_language(
        documents(spark, add_label_noise(make_labelled_docs(9, 8))), noisy_model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.08)


def test_prediction_uses_full_text(spark, model, draw):
    text = generate_text(draw, 2000, "fr") + generate_text(draw, 200_000, "de")
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_unknown_script_is_rejected_but_still_gets_prediction(spark, model):
    rows = identify_language(
        documents(spark, [(1, "Где твой дом?"), (2, "東京")]), model
    ).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in rows)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — €_"),
        *[(None, "Schungein verlich", "fr")] * 2,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    assert_rows(
        identify_language(docs_df, model).selectExpr(
            "doc_id", "lang_pred", "score > 0", "rejected"
        ),
        [(n, "und", False, True) for n in (1, 2, 3)] + [(None, "de", True, False)] * 2,
    )
    assert identify_language(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "named"), [([], "und"), ([(1, "the end", "en")], "en")]
)
def test_handles_empty_or_single_row_training_set(spark, rows, named):
    model = fit_language_model(documents(spark, rows), FAST_SETTINGS)
    result_df = identify_language(documents(spark, [(5, "some words")]), model)
    assert_rows(result_df.select("lang_pred", "rejected"), [(named, False)])


def test_scores_are_softmax_of_mean_subword_logits(model, draw):
    text = f"{generate_text(draw, 2, 'en')} {generate_text(draw, 2, 'de')}"
    buckets = []
    for word in (f" {token.strip('.')} " for token in text.lower().split()):
        for start in range(len(word)):
            subword_hash = mix64(np.array([ord(word[start])], np.uint64))
            hashes = [subword_hash] * (word[start] != " ")
            for char in word[start + 1 : start + _MAX_SUBWORD_LENGTH]:
                hashes.append(subword_hash := combine_hashes(subword_hash, ord(char)))
            buckets += [int(h[0]) % (len(model.familiar) - 1) + 1 for h in hashes]
    exp_logits = np.exp(model.logits[:, buckets].mean(axis=1, dtype=float))
    (lang_pred,), (score,), _ = model.predict(pa.array([text]))
    assert (lang_pred, score) == (
        model.languages[exp_logits.argmax()],
        pytest.approx(exp_logits.max() / exp_logits.sum()),
    )


def test_ties_resolve_to_first_language(model):
    uniform_model = replace(model, logits=np.zeros_like(model.logits))
    assert uniform_model.predict(pa.array(["the thing"]))[0] == ["de"]


def test_learns_languages_whose_texts_all_exceed_sample_byte_limit(spark):
    rows = make_labelled_docs(2, 300)[:6]
    settings = replace(FAST_SETTINGS, sample=SampleLimits(max_bytes=1000))
    fitted_model = fit_language_model(documents(spark, rows), settings)
    assert list(fitted_model.predict(pa.array([row[1] for row in rows]))[0]) == [
        row[2] for row in rows
    ]
