"""Test quality scoring on synthetic text, some of it deliberately corrupted."""

import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tallycast.llm.quality import fit_quality_model, score_quality
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
CORRUPTION_FUNCTIONS = (
    lambda line: line.upper().replace(" ", "!! "),
    lambda line: line.replace(" ", " | "),
    lambda line: " ".join(word for word in line.split()[:3] for _ in range(12)),
    lambda line: line.replace(" ", " 4711 $$ "),
)


def make_corpus(seed):
    """Generate a corpus where every third document is corrupted except for its first line."""
    rng, rows = Random(seed), []
    for doc_id in range(240):
        lines = [
            generate_text(rng, rng.randint(15, 50)) for _ in range(rng.randint(1, 6))
        ]
        if doc_id % 3 == 0:
            lines = [
                generate_text(rng, 6),
                *map(rng.choice(CORRUPTION_FUNCTIONS), lines),
            ]
        rows.append((doc_id, "\n".join(lines)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (1, 1),
        (None, 0),
        (201, None),
        (999, 0),
    ]
    docs = add_conflicting_columns(documents(spark, make_corpus(0) + [(None, None)]))
    return fit_quality_model(
        docs, add_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels))
    )


def test_classifies_held_out_documents(spark, model):
    scores = collect_by_id(
        score_quality(documents(spark, make_corpus(1)), model), "score"
    )
    assert all((score >= 0.3) == (doc_id % 3 > 0) for doc_id, score in scores.items())


def test_lines_are_scored_individually_and_weighted_by_length(spark, model, draw):
    lines = [
        generate_text(draw, 30),
        generate_text(draw, 60),
        CORRUPTION_FUNCTIONS[0](generate_text(draw, 30)),
        generate_text(draw, 20),
    ]
    row = score_quality(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert [score > 0.5 for score in row.line_scores] == [True, True, False, True]
    lengths = [len(line) for line in lines]
    assert row.good_share == pytest.approx(np.average(row.line_scores, weights=lengths))


def reference_line_features(line, lines, common_words):
    data, words = line.encode(), line.encode().split()
    char_classes = [
        rb"[a-z]",
        rb"[A-Z]",
        rb"\d",
        rb"\s",
        rb"[.?]",
        rb"[,;:]",
        rb"[\x80-\xff]",
    ]
    counts = [len(re.findall(pattern, data)) for pattern in char_classes]
    bigrams = list(pairwise([None, *words]))
    n_words = max(len(words), 1)
    return [
        *(count / max(len(data), 1) for count in [*counts, len(data) - sum(counts)]),
        np.log1p(len(data)),
        np.log1p(sum(map(len, words)) / n_words),
        sum(len(word) == 1 for word in words) / n_words,
        sum(word.decode() in common_words for word in words) / n_words,
        sum(previous == word for previous, word in bigrams) / n_words,
        (len(words) - len(set(words))) / n_words,
        (len(bigrams) - len(set(bigrams))) / n_words,
        np.log(lines.count(line)),
        data.strip()[:1].isupper(),
        data.strip().endswith((b".", b"?")),
    ]


def test_scores_match_brute_force_label_enumeration(spark, model, draw):
    repeated = CORRUPTION_FUNCTIONS[2](generate_text(draw, 9))
    lines = [
        generate_text(draw, 30),
        repeated,
        "",
        "Ça va? A 12, b",
        repeated,
        generate_text(draw, 4),
        " x ",
    ]
    features = np.array(
        [reference_line_features(line, lines, model.common_words) for line in lines]
    )
    padded = np.pad((features - model.centre) / model.spread, [(1, 1), (0, 0)])
    logits = [
        np.r_[
            1,
            current,
            (-1 - current).clip(0),
            (current - 1).clip(0),
            previous,
            following,
        ]
        @ model.field.weights
        for previous, current, following in zip(padded, padded[1:], padded[2:])
    ]
    paths = np.array(list(product([0, 1], repeat=len(lines))))
    path_scores = paths @ logits + model.field.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    marginals = np.average(
        paths, axis=0, weights=np.exp(path_scores - path_scores.max())
    )
    good_share = np.average(marginals, weights=[len(line) for line in lines])

    row = score_quality(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert np.log(row.line_scores) == pytest.approx(np.log(marginals), abs=1e-6)
    assert row.score == pytest.approx(
        1 / (1 + np.exp(-model.curve @ [1, good_share - 0.5]))
    )


def test_handles_edge_cases(spark, model, draw):
    corrupted_lines = [
        CORRUPTION_FUNCTIONS[1](generate_text(draw, 30)) for _ in range(6000)
    ]
    corrupted_tail_text = "\n".join([generate_text(draw, 30)] * 5 + corrupted_lines)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, corrupted_tail_text),
        *[(None, generate_text(draw, 40))] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    result_df = score_quality(docs, model).selectExpr(
        "doc_id", "score > 0.5", "size(line_scores)"
    )
    low_quality_rows = [(1, False, 1), (2, False, 1), (3, False, 3), (4, False, 6005)]
    assert_rows(result_df, low_quality_rows + [(None, True, 1)] * 2)
    assert score_quality(docs.limit(0), model).collect() == []


def test_score_is_neutral_without_labels(spark):
    model = fit_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    scored_df = score_quality(documents(spark, [(1, "Any text.")]), model)
    assert scored_df.first().score == pytest.approx(0.5)
