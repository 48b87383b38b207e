"""Tests of near-duplicate detection when many texts share a passage. All texts are synthetic."""

from itertools import combinations

import numpy as np

from tallycast.llm.common import buckets
from tallycast.llm.near_duplicates import (
    NearDuplicateSettings,
    dedup,
    near_duplicate_classes,
)
from tallycast.llm.near_duplicates.alignment import are_similar
from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    documents,
    generate_text,
)


def test_shared_passage_needs_few_tile_assignments_and_misses_no_duplicates(
    spark, draw, monkeypatch
):
    def generate_words(n_words):
        return [f"word{draw.randrange(10**9)}" for _ in range(n_words)]

    passage, suffixes = generate_text(draw, 70), [
        generate_words(30) for _ in range(160)
    ]
    # Variants: exactly at the similarity threshold, just below it, shorter, and longer at the
    # threshold.
    for suffix in suffixes[:6]:
        suffixes += [suffix[:10] + generate_words(20), generate_words(21) + suffix[21:]]
    suffixes += [suffix[:10] for suffix in suffixes[6:9]]
    suffixes += [suffix + generate_words(25) for suffix in suffixes[9:12]]
    texts = [" ".join([passage, *suffix]) for suffix in suffixes]
    assignment_counts = []

    def spy_seat_in_tiles(nodes, block_rows, *args):
        assignments = buckets.seat_in_tiles(nodes, block_rows, *args)
        assignment_counts.extend(
            [assignments.count(), buckets.seat_in_tiles(nodes, block_rows).count()]
        )
        return assignments

    monkeypatch.setattr(dedup, "seat_in_tiles", spy_seat_in_tiles)
    settings = NearDuplicateSettings(block_rows=4)
    actual = near_duplicate_classes(documents(spark, list(enumerate(texts))), settings)
    word_hashes = [np.array([hash(word) for word in text.split()]) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if are_similar(word_hashes[a], word_hashes[b], 0.8)
    ]
    assert len(edges) >= 12 and collect_by_id(
        actual, "class_id"
    ) == reference_connected_components(range(len(texts)), edges)
    assert assignment_counts[0] < 5 * len(texts) and assignment_counts[1] > 30 * len(
        texts
    )
