"""Decontamination tests against a brute-force n-gram search. Benchmark items are synthetic."""

import re

import pytest

from tallycast.llm.decontamination import find_contamination
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, window=10):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(window, len(tokenize_words(item_text)))
        ngrams = set(zip(*(tokenize_words(item_text)[start:] for start in range(size))))
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_automaton_bytes", [10**6, 900])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, draw, max_automaton_bytes
):
    items = [
        (n, generate_text(draw, draw.choice([3, 9, 10, 11, 30]), "de"))
        for n in range(20)
    ]
    items += [
        (3, "same id"),
        (None, "no id"),
        (30, None),
        (31, "?!"),
        (32, items[0][1]),
        (33, "ä"),
    ]

    def sample_excerpt():
        words = (draw.choice(items)[1] or "").split()
        excerpt = words[draw.choice([0, 0, 1]) : draw.choice([9, 10, 99])]
        return draw.choice([" ", ",\n", "_"]).join(excerpt) + draw.choice(["", "", "x"])

    texts = [
        f"{generate_text(draw, 9)} {sample_excerpt()} {sample_excerpt().upper()} {sample_excerpt()}"
        for _ in range(150)
    ]
    result_df = find_contamination(
        documents(spark, list(enumerate(texts))),
        make_df(spark, ITEMS_SCHEMA, items),
        max_automaton_bytes=max_automaton_bytes,
    )
    expected = [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


@pytest.mark.parametrize("window", [1, 2, 7, 10, 13])
def test_matches_full_window_at_any_offset_but_not_partial_window(spark, window):
    words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(words[start : start + size])
        for start in range(len(words))
        for size in (window - 1, window)
    ]
    items = [(1, " ".join(words))]
    docs_df = documents(spark, list(enumerate(texts)))
    result_df = find_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, items), window)
    expected = [
        (n, *reference_contamination(text, items, window))
        for n, text in enumerate(texts)
    ]
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_automaton_symbol_collisions_do_not_cause_false_positives(spark):
    words = [f"w{i}" for i in range(300)]
    items = [(1, " ".join(words)), (2, "w7"), (3, " ".join(words[20:30]))]
    texts = [
        *words,
        *(" ".join([*words[20:24], word, *words[25:30]]) for word in words),
    ]
    result_df = find_contamination(
        documents(spark, list(enumerate(texts))), make_df(spark, ITEMS_SCHEMA, items)
    )
    expected = [(7, 1, ["2"]), (307, 1, ["2"]), (324, 10, ["1", "3"])]
    assert_rows(
        result_df.filter("n_hit > 0").select("doc_id", "n_hit", "item_ids"), expected
    )


def test_long_text_of_repeated_item_yields_single_span(spark):
    item_text = " ".join(f"w{i}" for i in range(25))
    docs_df = documents(spark, [(1, f"{item_text}. " * 20_000)])
    result_df = find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(4, item_text)])
    )
    assert_rows(
        result_df.selectExpr("n_hit", "item_ids", "size(hit_spans)"),
        [(500_000, ["4"], 1)],
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [("q1", "Wie groß ist Köln?", "A million")]
    benchmark_df = make_df(
        spark, "item_id string, question string, answer string", items
    )
    docs_df = documents(
        spark, [(0, "é"), (1, "東京 𝒜: WIE  groß,\nist Köln... about a MILLION!")]
    )
    result_df = find_contamination(
        docs_df.coalesce(1), benchmark_df, fields=["question", "answer"]
    )
    row = result_df.filter("doc_id = 1").first()
    span_texts = [row.text[span.start : span.end] for span in row.hit_spans]
    assert span_texts == ["WIE  groß,\nist Köln", "a MILLION"] and row.item_ids == [
        "q1"
    ]


def test_handles_edge_case_rows(spark, draw):
    benchmark_df = add_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, [(1, "red fox")] * 2)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "red"),
        (4, "fox"),
        (5, generate_text(draw, 300_000) + "Red fox"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows + [(None, "red fox")] * 2))
    result_df = find_contamination(docs_df.orderBy("doc_id").coalesce(1), benchmark_df)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 0),
        (4, 1, 0),
        (5, 300_002, 2),
        *[(None, 2, 2)] * 2,
    ]
    assert_rows(result_df.select("doc_id", "n_words", "n_hit"), expected)
    assert (
        find_contamination(docs_df, benchmark_df.limit(0)).filter("n_hit = 0").count()
        == 7
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
