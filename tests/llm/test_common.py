"""Tests of the shared operator utilities against brute-force reference implementations."""

import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallycast.llm.common import chain
from tallycast.llm.common.arrays import sizes_to_offsets
from tallycast.llm.common.buckets import (
    TILE_KEYS,
    compare_in_tiles,
    seat_in_tiles,
    find_shared_buckets,
)
from tallycast.llm.common.chain import ChainField
from tallycast.llm.common.linkage import connected_components
from tallycast.llm.common.sampling import SampleLimits, sample_labelled_texts
from tallycast.llm.common.tables import slices, store
from tallycast.llm.common.words import Words
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import reference_connected_components, documents


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \n\té東\xa0", max_size=12), min_size=1, max_size=6))
def test_word_splitting_matches_regex(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    codes, vocabulary = words.encode()
    actual = [
        vocabulary.take(ids).to_pylist() for ids in np.split(codes, words.bounds[1:-1])
    ]
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in texts]


def test_slices_preserve_all_rows_and_have_bounded_size():
    texts = pa.array(["x" * 300_000] * 9 + ["y" * 3_000_000] + [""] * 3000)
    chunks = [chunk for (chunk,) in slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert len(chunks) > 5 and max(map(len, chunks)) <= 1024


def test_crf_inference_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    sizes = [3, 0, 1, 6, 2]
    crf = ChainField(rng.normal(size=4), rng.normal(size=(2, 2)) * 2)
    features = rng.normal(size=(sum(sizes), 4))
    offsets = sizes_to_offsets(sizes)
    marginals, best_labels = [], []
    for scores in filter(len, np.split(features @ crf.weights, offsets[1:-1])):
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            paths @ scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        marginals += list(weights @ paths / weights.sum())
        best_labels += list(paths[weights.argmax()])
    assert crf.marginals(features @ crf.weights, offsets) == pytest.approx(marginals)
    assert crf.decode(features @ crf.weights, offsets).tolist() == best_labels


def test_crf_chunking_bounds_steps_without_changing_results(monkeypatch):
    rng = np.random.default_rng(2)
    offsets = sizes_to_offsets([5, 3001, 0, 257, 256, 1])
    crf = ChainField(np.zeros(0), rng.normal(size=(2, 2)) * 2)
    logits = rng.normal(size=offsets[-1])
    assert len(chain._group_rows_by_position(offsets, chain._MOST_STEPS)) < 256
    marginals = crf.marginals(logits, offsets)
    labels = crf.decode(logits, offsets)
    monkeypatch.setattr(chain, "_MOST_STEPS", 10**6)
    assert crf.marginals(logits, offsets) == pytest.approx(marginals)
    assert np.array_equal(crf.decode(logits, offsets), labels)


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.random(300) < 0.5, 10)
    features = np.column_stack([labels + rng.normal(size=3000) * 0.7, np.ones(3000)])
    crf = ChainField.fit(
        features[:2000], labels[:2000], np.arange(0, 2001, 50), ridge=0.1
    )
    decoded = crf.decode(features[2000:] @ crf.weights, np.arange(0, 1001, 50))
    assert np.mean((features[2000:, 0] > 0.5) == labels[2000:]) < 0.8
    assert np.mean(decoded == labels[2000:]) > 0.88


def test_sampling_respects_limits_without_truncation_and_supports_balancing(spark):
    rows = [(n, f"{n:04d}" * 25, "rare" if n < 60 else "usual") for n in range(900)]
    docs = documents(spark, rows)
    labels = docs.select("doc_id", col("lang").alias("label"))
    texts, sampled_labels = sample_labelled_texts(
        docs, labels, SampleLimits(80, 10**6), balanced=True
    )
    assert len(texts) == 80 and 25 <= Counter(sampled_labels)["rare"] <= 55
    texts, _ = sample_labelled_texts(docs, labels, SampleLimits(80, 1050))
    assert [len(text.as_py()) for text in texts] == [100] * 10
    assert (
        sample_labelled_texts(docs.repartition(5), labels, SampleLimits(80, 1050))[0]
        == texts
    )


@pytest.mark.parametrize("max_links", [10**6, 12])
def test_connected_components_are_independent_of_per_task_edge_limit(
    spark, draw, max_links
):
    edges = [(n, n + 1) for n in range(60) if n % 25] + [
        (200, n) for n in range(201, 230)
    ]
    edges += [(draw.randrange(100, 130), draw.randrange(130, 160)) for _ in range(25)]
    actual = dict(
        connected_components(
            make_df(spark, "a long, b long", edges), max_links
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert reference_connected_components(actual, list(actual.items())) == expected


def test_cross_group_pairs_are_compared_exactly_once_in_bounded_tiles(spark, draw):
    buckets = {n: {0} | set(draw.sample(range(1, 40), 3)) for n in range(150)}
    rows = [(node, node, list(bucket_ids)) for node, bucket_ids in buckets.items()]
    nodes = make_df(spark, "node long, first_id long, buckets array<long>", rows)
    grouped = store(
        find_shared_buckets(nodes).withColumn("group", greatest("node", lit(90)))
    )
    assignments = store(seat_in_tiles(grouped, block_rows=8))

    def list_pairs(rows, pair_mask):
        return [rows["node"].take(indices) for indices in np.nonzero(pair_mask)]

    compared_pairs = compare_in_tiles(
        assignments, grouped, list_pairs, "a long, b long"
    )
    assert_rows(compared_pairs, [(a, b) for a, b in combinations(buckets, 2) if b > 90])
    assert assignments.groupBy(*TILE_KEYS).count().agg(F.max("count")).first()[0] <= 32
