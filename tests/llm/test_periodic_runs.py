"""Test periodic run detection against a brute-force reference implementation."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm.periodic_runs import collapse, collapse_periodic_runs, runs
from tallycast.llm.periodic_runs.suffix_array import SuffixArray
from tests.helpers import assert_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)


def reference_runs(words, min_repeats=4, min_words=6):
    """Return each maximal run as (start, length, period), using its smallest period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "=" if a == b else " " for a, b in zip(words, words[period:])
        )
        for match in re.finditer("=+", match_mask):
            if len(match[0]) + period >= max(min_words, min_repeats * period):
                periods.setdefault((match.start(), len(match[0]) + period), period)
    maximal_runs = [
        (start, length, period) for (start, length), period in periods.items()
    ]
    return sorted(maximal_runs, key=lambda run: (run[0], run[2]))


def reference_kept_words(words, maximal_runs):
    dropped = {
        n
        for start, length, period in maximal_runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]


def assert_matches_reference(texts, min_repeats, min_words):
    _, actual_runs, n_dropped, collapsed = collapse._collapse_runs(
        min_repeats, min_words, pa.array(texts)
    )
    for text, text_runs, drop_count, collapsed_text in zip(
        texts, actual_runs.to_pylist(), n_dropped, collapsed.to_pylist()
    ):
        expected = reference_runs(text.split(), min_repeats, min_words)
        assert [tuple(run.values()) for run in text_runs] == expected, text
        assert collapsed_text == " ".join(reference_kept_words(text.split(), expected))
        assert drop_count == len(text.split()) - len(collapsed_text.split())


def fibonacci_word(size):
    word = "a"
    while len(word) < size:
        word = word.translate({ord("a"): "ab", ord("b"): "a"})
    return word[:size]


@pytest.mark.parametrize(("min_repeats", "min_words"), [(2, 2), (3, 5), (4, 6)])
def test_all_short_texts_over_two_word_vocabulary_match_reference(
    min_repeats, min_words
):
    texts = [
        " ".join(words) for size in range(12) for words in product("ab", repeat=size)
    ]
    assert_matches_reference(texts, min_repeats, min_words)


@pytest.mark.parametrize("min_repeats", [2, 4])
def test_nested_and_overlapping_runs(draw, monkeypatch, min_repeats):
    def generate_nested_runs(depth):
        if depth == 0:
            return draw.choices("abc", k=draw.randint(1, 2))
        unit = generate_nested_runs(depth - 1) + generate_nested_runs(
            draw.randrange(depth)
        )
        return (unit * 6)[: draw.randint(len(unit), 5 * len(unit))]

    monkeypatch.setattr(runs, "_SUFFIXES_PER_STEP", 500)
    texts = [" ".join(generate_nested_runs(draw.randint(1, 3))) for _ in range(200)]
    assert_matches_reference([*texts, " ".join(fibonacci_word(700))], min_repeats, 6)
    for text in ["", "a", "a a a a a a", *texts[:20]]:
        assert_matches_reference([text], min_repeats, 6)


def test_suffix_array_matches_naive_sort(draw):
    codes = [*draw.choices([1, 2, 3], k=200), *[1, 2] * 50, 0]
    actual = SuffixArray.of(np.array(codes))
    order = sorted(range(len(codes)), key=lambda start: codes[start:])
    assert actual.order.tolist() == order and actual.rank[order].tolist() == list(
        range(len(codes))
    )
    for previous, current, lcp in zip(order, order[1:], actual.lcp[1:]):
        assert codes[previous : previous + lcp] == codes[current : current + lcp]
        assert codes[previous + lcp] != codes[current + lcp]


def test_preserves_whitespace_and_handles_edge_cases(spark):
    repetitive_text = " Buy\tnow,\n\nbuy it\x0bbuy it buy  it buy it buy\r\nÉnd\xa0É "
    rows = [(1, repetitive_text), (1, repetitive_text), (None, "x " * 6), (2, None)]
    rows += [(3, ""), (4, " \n"), (5, "x " * 5)]
    result_df = collapse_periodic_runs(add_conflicting_columns(documents(spark, rows)))
    assert_rows(
        result_df.select("doc_id", "n_words", "runs", "n_dropped", "collapsed_text"),
        [
            *[(1, 12, [(2, 9, 2)], 7, " Buy\tnow,\n\nbuy it\r\nÉnd\xa0É ")] * 2,
            (None, 6, [(0, 6, 1)], 5, "x "),
            (2, 0, [], 0, ""),
            (3, 0, [], 0, ""),
            (4, 0, [], 0, " \n"),
            (5, 5, [], 0, "x " * 5),
        ],
    )
    assert collapse_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        collapse_periodic_runs(result_df, min_repeats=1)


def test_long_texts_are_not_truncated(spark, draw):
    passage = generate_text(draw, 20_000) + " "
    rows = [
        (1, "la " * 300_000),
        (2, "Intro " + passage * 5 + "Outro"),
        (3, passage * 3),
    ]
    actual = collect_by_id(
        collapse_periodic_runs(documents(spark, rows)), "runs", "collapsed_text"
    )
    assert actual[1] == ([(0, 300_000, 1)], "la ")
    assert actual[2] == ([(1, 100_000, 20_000)], "Intro " + passage + "Outro")
    assert actual[3] == ([], passage * 3)
