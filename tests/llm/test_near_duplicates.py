"""Near-duplicate detection tests against brute-force pairwise edit distance."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import queries
from tallycast.llm.common.arrays import sizes_to_offsets, mix64
from tallycast.llm.near_duplicates import (
    NearDuplicateSettings,
    alignment,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallycast.llm.near_duplicates.alignment import are_similar, within_distance
from tallycast.llm.near_duplicates.sketches import order_min_hashes
from tests.helpers import assert_rows
from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def edit_distance(first, second):
    offsets = row = np.arange(len(second) + 1)
    for word in first:
        costs = np.minimum(row[1:] + 1, row[:-1] + (second != word))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return int(row[-1])


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6))
def test_banded_alignment_matches_exact_edit_distance(seed):
    rng = np.random.default_rng(seed)
    first = second = rng.integers(0, 4, rng.integers(0, 260))
    for _ in range(rng.integers(0, 10)):
        pos, (n_deleted, n_inserted) = rng.integers(0, len(second) + 1), rng.integers(
            0, 40, 2
        )
        second = np.concatenate(
            [second[:pos], rng.integers(0, 4, n_inserted), second[pos + n_deleted :]]
        )
    distance = edit_distance(first, second)
    assert within_distance(first, second, distance) and within_distance(
        first, second, distance + 9
    )
    assert not within_distance(first, second, distance - 1)


def test_similarity_threshold_is_inclusive():
    words = np.arange(10)
    assert are_similar(words, words[2:], 0.8) and not are_similar(words, words[3:], 0.8)


def test_order_min_hash_is_sensitive_to_order_and_repetition():
    halves = mix64(np.arange(1, 401, dtype=np.uint64)).reshape(2, -1)
    texts = [
        halves.ravel(),
        halves.ravel(),
        halves[::-1].ravel(),
        np.tile(halves.ravel(), 2),
    ]
    sketches = order_min_hashes(
        np.concatenate(texts), sizes_to_offsets([400] * 3 + [800]), 5, 2, 2000
    )
    agreement = (sketches[1:] == sketches[0]).mean(axis=1)
    assert agreement == pytest.approx([1, 0.5, 0.25], abs=0.05)


def test_classes_match_brute_force_alignment(spark, draw):
    texts = []
    for _ in range(12):
        chain = [generate_text(draw, draw.randint(100, 200))]
        for _ in range(draw.randrange(5)):
            chain.append(apply_random_edits(draw, chain[-1], 3))
        texts += chain
    boilerplate = generate_text(draw, 70)
    prefixed_texts = [f"{boilerplate} {generate_text(draw, 24)}" for _ in range(30)]
    texts += (
        prefixed_texts
        + [apply_random_edits(draw, text, 1) for text in prefixed_texts[:8]]
        + texts[:5]
    )
    start = generate_text(draw, 60)
    end = generate_text(draw, 60)
    texts += [f"{start} {end}", f"{end} {start}", f"{start.upper()}\n {end}"]
    draw.shuffle(texts)

    word_hashes = [
        np.array([hash(word) for word in text.lower().split()]) for text in texts
    ]
    links = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * edit_distance(word_hashes[a], word_hashes[b])
        <= max(len(word_hashes[a]), len(word_hashes[b]))
    ]
    small_block_settings = NearDuplicateSettings(block_rows=4)
    result_df = near_duplicate_classes(
        documents(spark, list(enumerate(texts))), small_block_settings
    )
    assert collect_by_id(result_df, "class_id") == reference_connected_components(
        range(len(texts)), links
    )
    assert result_df.filter("kept <> (doc_id = class_id)").isEmpty()


def apply_scattered_edits(rng, words, n_edits, edit_types):
    """Return ``words`` with replacements, deletions or insertions at distinct random positions."""
    edited = [[word] for word in words]
    for pos in rng.sample(range(len(words)), n_edits):
        new_word = f"edit{rng.randrange(10**9)}"
        edited[pos] = {"r": [new_word], "d": [], "i": [new_word, words[pos]]}[
            rng.choice(edit_types)
        ]
    return [word for part in edited for word in part]


def test_recall_is_at_least_90_percent_down_to_similarity_threshold(spark, draw):
    texts, ids_by_case = [], {}
    for edit_percent, edit_types, _ in product(
        [22, 20, 15, 10], ["r", "rdi"], range(150)
    ):
        words = generate_text(draw, draw.choice([100, 300])).lower().split()
        pair = words, apply_scattered_edits(
            draw, words, len(words) * edit_percent // 100, edit_types
        )
        distance = edit_distance(
            *(np.array([hash(word) for word in tokens]) for tokens in pair)
        )
        is_link = 5 * distance <= max(map(len, pair))
        ids_by_case.setdefault(
            (edit_percent, edit_types) if is_link else None, []
        ).append(len(texts))
        texts += map(" ".join, pair)
    class_ids = collect_by_id(
        near_duplicate_classes(documents(spark, list(enumerate(texts)))), "class_id"
    )
    merge_rates = {
        case: np.mean([class_ids[n + 1] == n for n in doc_ids])
        for case, doc_ids in ids_by_case.items()
    }
    assert merge_rates.pop(None) == 0
    assert all(n - class_id in (0, n % 2) for n, class_id in class_ids.items())
    assert merge_rates.keys() >= set(product([20, 15, 10], ["r", "rdi"]))
    assert min(merge_rates.values()) >= 0.9, merge_rates


def test_detects_near_duplicates_in_scripts_without_spaces(spark, draw):
    texts = []
    for min_codepoint, max_codepoint in [(0x4E00, 0x5200), (0x0E01, 0x0E3A)] * 10:
        chars = [chr(draw.randint(min_codepoint, max_codepoint)) for _ in range(2000)]
        texts.append("".join(chars))
        for pos in draw.sample(range(2000), 20):
            chars[pos] = chr(min_codepoint)
        texts.append("".join(chars))
    result_df = near_duplicate_classes(documents(spark, list(enumerate(texts))))
    assert collect_by_id(result_df, "class_id") == {
        n: n - n % 2 for n in range(len(texts))
    }


def test_alignment_band_widens_only_as_needed(monkeypatch):
    band_widths, words = [], np.arange(60_000)

    def within_distance_spy(first, second, band):
        band_widths.append(band)
        return within_distance(first, second, band)

    monkeypatch.setattr(alignment, "within_distance", within_distance_spy)
    assert are_similar(
        words, np.where(words % 100 == 0, -1, words), 0.8
    ) and band_widths == [512, 1024]


def test_large_cluster_and_long_chain_each_form_one_class(spark, draw):
    original = generate_text(draw, 120)
    chain = [generate_text(draw, 120)]
    for _ in range(79):
        chain.append(apply_random_edits(draw, chain[-1], 3))
    texts = [apply_random_edits(draw, original, n % 4) for n in range(600)] + chain
    result_df = near_duplicate_classes(documents(spark, list(enumerate(texts))))
    assert_rows(
        result_df.select("class_id", "class_size").distinct(), [(0, 600), (600, 80)]
    )


def test_handles_edge_case_rows(spark, draw):
    long_text = generate_text(draw, 40_000)
    duplicate_text = generate_text(draw, 30)
    null_id_text = generate_text(draw, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two  words"),
        (6, "two others"),
    ]
    rows += [
        (7, long_text),
        (-8, apply_random_edits(draw, long_text, 200)),
        (9, duplicate_text),
        (9, duplicate_text),
        (None, duplicate_text),
    ]
    rows += [(None, null_id_text), (6, "same id")]
    docs_df = add_conflicting_columns(documents(spark, rows))
    expected = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), (4, 4, 2, True)]
    expected += [
        (5, 4, 2, False),
        (7, -8, 2, False),
        (-8, -8, 2, True),
        (None, 9, 3, False),
    ]
    expected += [(9, 9, 3, True), (6, 6, 1, True)] * 2 + [(None, None, 1, True)]
    assert_rows(near_duplicate_classes(docs_df).drop("key"), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"), [(1,), (4,), (6,), (6,), (-8,), (9,), (None,)]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_document_classes_match_brute_force_alignment(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = collect_by_id(
        queries.read_corpus_table(spark, data_dir, "documents"), "text"
    )
    ids = sorted(texts)
    word_hashes = [
        np.array([hash(word) for word in texts[n].lower().split()]) for n in ids
    ]
    word_counts = [Counter(hashes.tolist()) for hashes in word_hashes]

    def are_linked(a, b):
        max_length = max(len(word_hashes[a]), len(word_hashes[b]))
        n_shared = (word_counts[a] & word_counts[b]).total()
        # Each unmatched word costs an edit, so most pairs can be pruned before alignment.
        return (
            5 * n_shared >= 4 * max_length
            and 5 * edit_distance(word_hashes[a], word_hashes[b]) <= max_length
        )

    links = [pair for pair in combinations(range(len(ids)), 2) if are_linked(*pair)]
    expected = reference_connected_components(ids, [(ids[a], ids[b]) for a, b in links])
    assert (
        links
        and collect_by_id(queries.minhash_dedup(spark, data_dir), "class_id")
        == expected
    )
