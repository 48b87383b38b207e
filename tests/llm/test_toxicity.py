"""Test weakly supervised toxicity scoring. The insults and toxic stems are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallycast.llm.toxicity import fit_toxicity_model, label_model, score_toxicity
from tallycast.llm.toxicity.label_model import LabelModel
from tallycast.llm.toxicity.tally import VotePatternCounts
from tallycast.llm.toxicity.voters import LowerWords
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "moron", "stupid", "pathetic", "scum"]


def make_corpus(seed):
    """Generate a corpus where every fifth document is toxic.

    English documents use known insults; German documents use out-of-lexicon words.
    """
    rng, rows = Random(seed), []
    for doc_id in range(400):
        lang = "de" if doc_id % 2 else "en"
        words = generate_text(rng, rng.randint(30, 120), lang).split()
        toxic_words = (
            INSULTS
            if lang == "en"
            else [f"grolz{suffix}" for suffix in SYLLABLES["de"]]
        )
        for word in rng.sample(toxic_words, 3) if doc_id % 5 == 0 else ():
            words.insert(rng.randrange(len(words)), word)
        rows.append((doc_id, " ".join(words), lang))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (5, 0),
        (None, 1),
        (151, None),
    ]
    docs = add_conflicting_columns(documents(spark, make_corpus(0) + [(None, None)]))
    return fit_toxicity_model(
        docs, add_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels))
    )


def test_classifies_held_out_documents_in_both_languages(spark, model):
    scores = collect_by_id(
        score_toxicity(documents(spark, make_corpus(1)), model), "score"
    )
    assert all((score >= 0.3) == (doc_id % 5 == 0) for doc_id, score in scores.items())


def test_trains_on_built_in_labeling_functions_without_labels(spark):
    model = fit_toxicity_model(
        documents(spark, make_corpus(0)), make_df(spark, LABELS_SCHEMA, [])
    )
    scores = collect_by_id(
        score_toxicity(documents(spark, make_corpus(1)), model), "score"
    )
    assert all((score >= 0.3) == (doc_id % 10 == 0) for doc_id, score in scores.items())


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(60_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.1, 0.2], [0.8, 0.7, 0.6, 0.5]])
    votes = rng.random((len(toxic), 4)) < rates[toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(toxic)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.04)
    assert model.accuracies == pytest.approx(
        [toxic[mask].mean() for mask in votes.T], abs=0.08
    )
    assert model.correlations[3, 4] > 0.9 and abs(model.correlations[0, 1]) < 0.15
    assert model.posterior(np.array([[0, 0, 0, 1, 1]]))[0] < 0.1


@pytest.mark.parametrize("max_patterns", [1, 1000])
def test_label_model_fit_matches_for_local_and_distributed_patterns(
    spark, model, monkeypatch, max_patterns
):
    monkeypatch.setattr(label_model, "_STEPS", 3)
    rows = make_corpus(0)
    labels_by_id = {n: n % 5 == 0 for n in range(50)}
    texts = pa.array([text for _, text, _ in rows])
    votes, _ = model.panel.examine(texts, LowerWords.of(texts))
    labels = np.array([labels_by_id.get(n, np.nan) for n in range(len(rows))], float)
    expected = LabelModel.fit(votes, np.ones(len(rows)), labels)

    labels_df = make_df(
        spark, "doc_id bigint, label boolean", list(labels_by_id.items())
    )
    pattern_counts = VotePatternCounts(
        documents(spark, rows), labels_df, model.panel, max_patterns
    )
    actual = LabelModel.fit_to_totals(pattern_counts.total)
    assert actual.prior == pytest.approx(expected.prior)
    assert actual.pair_chances == pytest.approx(expected.pair_chances)


def test_flags_clustered_but_not_scattered_insults_in_long_text(spark, model, draw):
    benign_texts = [generate_text(draw, 5000) for _ in range(3)]
    clustered = f"{benign_texts[0]} What a stupid, pathetic moron. {benign_texts[1]}"
    scattered = " ".join(f"{text} {word}" for text, word in zip(benign_texts, INSULTS))
    result_df = score_toxicity(
        documents(spark, [(1, clustered), (2, scattered)]), model
    )
    assert_rows(result_df.selectExpr("doc_id", "score >= 0.3"), [(1, True), (2, False)])


def test_detects_threats_absent_from_training_corpus(model):
    (scores,) = model.predict(pa.array(["I will kill you.", "I will call you."]))
    assert scores[0] > 0.5 and scores[1] < 0.1


def test_score_without_evidence_matches_logistic_model_on_distinct_words(model, draw):
    text = generate_text(draw, 30, "fr")
    buckets = {
        xxhash.xxh3_64_intdigest(w.encode()) % 2**16 for w in text[:-1].lower().split()
    }
    logit = model.weights[list(buckets)].sum() / len(buckets) ** 0.5 + model.weights[-1]
    assert model.predict(pa.array([text]))[0] == pytest.approx(
        [1 / (1 + np.exp(-logit))]
    )


def test_handles_edge_cases(spark, model, draw):
    toxic_tail_text = generate_text(draw, 200_000) + " Idiot, stupid scum!" * 2000
    rows = [
        (1, None),
        (2, ""),
        (3, toxic_tail_text),
        *[(None, "Stupid IDIOT, moron")] * 2,
    ]
    rows += [(4, generate_text(draw, 900) + " Take out the trash.")]
    docs = add_conflicting_columns(documents(spark, rows))
    result_df = score_toxicity(docs, model).selectExpr("doc_id", "score >= 0.3")
    assert_rows(
        result_df, [(1, False), (2, False), (3, True), (4, False), *[(None, True)] * 2]
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_model_fitted_on_empty_table_can_score(spark):
    model = fit_toxicity_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert (
        0
        < score_toxicity(documents(spark, [(1, "Any text.")]), model).first().score
        < 0.5
    )
