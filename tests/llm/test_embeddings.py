"""Embedding link tests against the full pairwise cosine similarity matrix."""

import math
from itertools import combinations

import numpy as np
import pytest

from tallycast.llm.embeddings import link_embeddings
from tallycast.llm.embeddings.filters import CapFilters, ProductCode, normalize_rows
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    add_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_link_embeddings(spark, vectors, **options):
    return link_embeddings(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))), **options
    )


def reference_links(vectors):
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_list_decode_returns_best_filter_and_all_above_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode(np.eye(12), rng.normal(size=(3, 4, 9)).astype(np.float32))
    unit_vectors = normalize_rows(rng.normal(size=(50, 12)))
    first, second, third = (
        unit_vectors[:, 4 * n : 4 * n + 4] @ code.codebooks[n] for n in range(3)
    )
    scores = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    )
    scores = scores.reshape(50, -1)
    expected = np.argwhere(
        (scores >= 2.0) | (scores == scores.max(axis=1, keepdims=True))
    )
    assert len(expected) > 200
    assert np.array_equal(
        np.column_stack(code.list_decode(unit_vectors, 2.0)), expected
    )


@pytest.mark.parametrize(
    ("dimensions", "n_vectors"), [(3, 100), (64, 10**4), (384, 10**5)]
)
def test_recall_at_threshold_holds_across_dimensions_and_sizes(dimensions, n_vectors):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(dimensions, n_vectors, cosine=0.9, recall=0.98, seed=0)
    unit_vectors = normalize_rows(rng.normal(size=(600, dimensions)))
    neighbours = make_vectors_at_cosine(rng, unit_vectors, 0.9)
    vector_hits, neighbour_hits = (
        set(zip(*filters.passed(batch))) for batch in (unit_vectors, neighbours)
    )
    assert len({row for row, _ in vector_hits & neighbour_hits}) >= 0.95 * len(
        unit_vectors
    )


def make_anisotropic_pairs(rng, n_pairs, mean_cosine, cosine):
    """Return two vector sets with a shared mean direction and row-wise similarity ``cosine``."""
    residuals = normalize_rows(rng.normal(size=(n_pairs, 63)))
    batches = residuals, make_vectors_at_cosine(
        rng, residuals, (cosine - mean_cosine) / (1 - mean_cosine)
    )
    return [
        np.insert(math.sqrt(1 - mean_cosine) * batch, 0, mean_cosine**0.5, 1)
        for batch in batches
    ]


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_centring_anisotropic_vectors_reduces_collisions_and_preserves_recall(
    mean_cosine,
):
    rng = np.random.default_rng(4)
    unit_vectors, neighbours = make_anisotropic_pairs(rng, 300, mean_cosine, 0.9)
    uncentred, centred = (
        CapFilters.design(64, 10**6, 0.9, 0.98, 0, sample)
        for sample in (None, unit_vectors)
    )

    def get_filters_by_row(filters, vectors):
        rows, filter_ids = filters.passed(vectors)
        return [set(filter_ids[rows == row].tolist()) for row in range(len(vectors))]

    def collision_rate(pairs):
        return np.mean([not left.isdisjoint(right) for left, right in pairs])

    centred_hits = get_filters_by_row(centred, unit_vectors)
    uncentred_hits = get_filters_by_row(uncentred, unit_vectors)
    assert (
        collision_rate(combinations(centred_hits, 2))
        < collision_rate(combinations(uncentred_hits, 2)) / 10
    )
    assert (
        collision_rate(zip(centred_hits, get_filters_by_row(centred, neighbours)))
        >= 0.95
    )
    hubs = make_vectors_at_cosine(rng, np.eye(64)[[0] * 60], 0.995)
    hub_neighbours = make_vectors_at_cosine(rng, hubs, 0.9)
    assert (
        collision_rate(
            zip(
                *(
                    get_filters_by_row(centred, batch)
                    for batch in (hubs, hub_neighbours)
                )
            )
        )
        >= 0.9
    )


def test_links_anisotropic_vectors(spark):
    vectors = np.vstack(
        make_anisotropic_pairs(np.random.default_rng(5), 300, 0.7, 0.9001)
    )
    actual = collect_by_id(run_link_embeddings(spark, vectors), "n_links")
    expected = reference_links(vectors).sum(axis=1)
    assert all(actual[row] <= count for row, count in enumerate(expected))
    assert sum(actual.values()) >= 0.95 * expected.sum() > 0


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(800, 64)))
    neighbours = make_vectors_at_cosine(
        rng, unit_vectors, np.resize([0.9001, 0.8999], (800, 1))
    )
    vectors = np.vstack([unit_vectors, 7 * neighbours])
    actual = collect_by_id(run_link_embeddings(spark, vectors), "n_links")
    expected = reference_links(vectors).sum(axis=1)
    assert all(actual[row] <= count for row, count in enumerate(expected))
    assert sum(actual.values()) >= 0.95 * expected.sum() == 760


def test_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.normal(size=(40, 32)))
    tight_cluster = make_vectors_at_cosine(rng, centres[[0] * 150], 0.995)
    loose_cluster = make_vectors_at_cosine(
        rng, centres[[1] * 60], rng.uniform(0.9, 0.999, (60, 1))
    )
    chain = [centres[2:3]]
    for _ in range(25):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                tight_cluster,
                tight_cluster[:20],
                loose_cluster,
                loose_cluster[:9],
                *chain,
            ]
        )
    )
    links = reference_links(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(links).tolist()
    )
    expected = [
        (row, int(links[row].sum()), min_id, row == min_id)
        for row, min_id in components.items()
    ]
    assert_rows(
        run_link_embeddings(spark, vectors, recall=1 - 1e-7, block_rows=16), expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0]),
        (21, [1.0, 0.0]),
        (22, [1e300, 1e299]),
    ]
    rows += [
        (23, [1e-300, -0.0]),
        *[(24, [0.0, 1.0])] * 2,
        (None, [0.0, 2.0]),
        (None, [-1.0, 0.0]),
    ]
    vectors_df = add_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    expected = [(row, 0, row, True) for row in (*range(12), 20, None)]
    expected += [
        (21, 2, 21, True),
        (22, 2, 21, False),
        (23, 2, 21, False),
        (None, 2, 24, False),
    ]
    assert_rows(link_embeddings(vectors_df), expected + [(24, 2, 24, True)] * 2)
    assert link_embeddings(vectors_df.limit(0)).collect() == []
