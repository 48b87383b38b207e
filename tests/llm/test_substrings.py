"""Test substring deduplication against a reference that stores every window in a dictionary."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm.common.arrays import mix64
from tallycast.llm.substrings import remove_repeated_passages
from tallycast.llm.substrings.recompression import window_symbols
from tests.helpers import assert_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_substring_dedup(rows, window):
    def enumerate_windows(words):
        return enumerate(zip(*(words[start:] for start in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, passage in enumerate_windows(tokenize_words(text)):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = [
            i
            for i, ngram in enumerate_windows(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_matches_reference(docs, rows, window, **options):
    actual = remove_repeated_passages(docs, window, **options).collect()
    summary = [
        (row.doc_id, row.n_words, row.n_removed, tokenize_words(row.kept_text))
        for row in actual
    ]
    assert sorted(summary, key=repr) == sorted(
        reference_substring_dedup(rows, window), key=repr
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 3, 1000]),
    st.sampled_from([1, 4, 12, 50]),
)
def test_window_symbols_are_independent_of_context(seed, alphabet_size, window):
    rng = np.random.default_rng(seed)

    def generate_hashes(size):
        motif = rng.integers(1, alphabet_size + 1, rng.choice([3, 7, 200]))
        with_runs = motif.repeat(rng.integers(1, 3, len(motif)))
        return mix64(np.resize(with_runs, size).astype(np.uint64))

    passage, prefix, suffix = map(generate_hashes, [120, *rng.integers(60, size=2)])
    standalone = window_symbols(passage, window)
    in_context = window_symbols(np.concatenate([prefix, passage, suffix]), window)
    assert np.array_equal(in_context[len(prefix) :][: len(standalone)], standalone)


def test_consecutive_windows_share_symbols():
    symbols = window_symbols(mix64(np.arange(1, 20_000, dtype=np.uint64)), 50)
    assert symbols.all() and np.count_nonzero(np.diff(symbols)) < len(symbols) / 15


@pytest.mark.parametrize("window", [3, 50])
def test_removal_matches_brute_force(spark, draw, window):
    passages = [generate_text(draw, size) for size in (20, 49, 50, 51, 130)]
    passages += ["ha " * 70, "tick tock " * 40, "a a b " * 30]
    texts = [
        " ".join(
            draw.choice([generate_text(draw, draw.randrange(1, 60)), *passages])
            for _ in range(4)
        )
        for _ in range(120)
    ]
    texts += [apply_random_edits(draw, text, 2) for text in texts[:40]] + texts[:10]
    rows = list(zip(draw.sample(range(-500, 500), len(texts)), texts))
    assert_matches_reference(documents(spark, rows), rows, window)


@pytest.mark.parametrize("max_sieve_bytes", [0, 8, 1024])
def test_bloom_filter_size_does_not_affect_results(spark, draw, max_sieve_bytes):
    passage = generate_text(draw, 80)
    repeated_text = generate_text(draw, 150)
    texts = [
        generate_text(draw, 90) + (f" {passage}" if i % 3 == 0 else "")
        for i in range(90)
    ]
    rows = [
        *enumerate([*texts, f"{repeated_text} {repeated_text}", passage]),
        (None, passage),
    ]
    assert_matches_reference(
        documents(spark, rows), rows, 50, max_sieve_bytes=max_sieve_bytes
    )


def test_corpus_without_repeats_is_unchanged(spark, draw):
    rows = [(doc_id, generate_text(draw, 120)) for doc_id in range(30)]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert_rows(result_df.select("doc_id", "kept_text"), rows)


def test_preserves_text_outside_removed_spans(spark):
    rows = [
        (1, "x a b c x a b c"),
        (2, " Keep\tthis\na  b\nc and\n\nthis, a b c"),
        (3, "A b c "),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert_rows(
        result_df.select("doc_id", "kept_text", "removed_spans"),
        [
            (*rows[0], []),
            (2, " Keep\tthis\nand\n\nthis, ", [(2, 3), (7, 3)]),
            (*rows[2], []),
        ],
    )


def test_handles_edge_cases(spark, draw):
    long_text = generate_text(draw, 200_000)
    passage = generate_text(draw, 60, "fr")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, f"{passage} {long_text[-900:]}"),
    ]
    rows += [
        (5, f"same id {passage}"),
        *[(6, passage)] * 2,
        (None, passage),
        (2**63 - 1, passage),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    assert_matches_reference(docs, rows, 50)
    assert remove_repeated_passages(docs.limit(0)).collect() == []
