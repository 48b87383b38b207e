"""Test spelling variant matching and clustering against a brute-force pairwise comparison."""

import itertools
from random import Random

import pytest

from tallycast.operators.components import connected_components
from tallycast.operators.respelling import (
    link_respelled_constituencies,
    unify_spellings,
    unmatched_constituencies,
)
from tests.helpers import assert_rows, make_df


def one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_spelling_candidates(years, name):
    return [
        other
        for other in years
        if not years[other] & years[name] and one_edit_apart(other, name)
    ]


@pytest.fixture(scope="module")
def years():
    """Map names to election years. A small alphabet yields many repeated letters and near matches."""
    rng = Random(3)
    names = [
        "".join(chars)
        for n in range(1, 6)
        for chars in itertools.product("ab 𝒜", repeat=n)
    ]
    long_name = "ab" * 400
    sampled_names = [
        "",
        *names[:10],
        *rng.sample(names, 130),
        long_name,
        long_name + "c",
        "c" + long_name[1:],
    ]
    return {
        name: set(rng.sample([2011, 2016, 2021], rng.choice([1, 1, 2])))
        for name in sampled_names
    }


def make_results_df(spark, years):
    rows = [
        (name, year) for name, name_years in years.items() for year in name_years
    ] * 2
    return make_df(spark, "constituency string, year int", rows)


def test_unmatched_constituencies_counts_each_candidate_once(spark, years):
    recent_years = {
        name: name_years & {2016, 2021} for name, name_years in years.items()
    }
    unmatched = {
        name: name_years
        for name, name_years in recent_years.items()
        if len(name_years) == 1
    }
    expected = [
        (
            name,
            *name_years,
            len(find_spelling_candidates(unmatched, name)),
            min(find_spelling_candidates(unmatched, name), default=None),
        )
        for name, name_years in unmatched.items()
    ]
    assert max(row[2] for row in expected) > 2
    assert_rows(unmatched_constituencies(make_results_df(spark, years)), expected)


def test_spelling_clusters_are_transitive_closure_of_links(spark, years):
    neighbors = {name: find_spelling_candidates(years, name) for name in years}
    expected = []
    for name in years:
        cluster = [name]
        for member in cluster:
            cluster += [
                neighbor for neighbor in neighbors[member] if neighbor not in cluster
            ]
        canonical_name = min(cluster, key=lambda member: (-max(years[member]), member))
        cluster_years = set().union(*(years[member] for member in cluster))
        expected.append((name, canonical_name, len(cluster), len(cluster_years)))
    assert max(row[2] for row in expected) > 5
    assert_rows(link_respelled_constituencies(make_results_df(spark, years)), expected)


def test_unify_spellings_merges_only_unambiguous_variants(spark):
    unambiguous = {"Birch": {2011}, "Berch": {2016}, "Bergh": {2021}}
    ambiguous = {"Oak": {2016}, "Oaks": {2021}, "Yak": {2021}}
    expected = make_results_df(
        spark, {"Bergh": {2011, 2016, 2021}} | ambiguous
    ).collect()
    assert_rows(
        unify_spellings(make_results_df(spark, unambiguous | ambiguous)), expected
    )


def test_counts_large_candidate_sets_without_pairwise_join(spark):
    names = [f"Ward {chr(0x4E00 + i)}" for i in range(20_000)]
    years = {name: {2016 + 5 * (i % 2)} for i, name in enumerate(names)}
    actual_df = (
        unmatched_constituencies(make_results_df(spark, years))
        .drop("constituency")
        .distinct()
    )
    assert_rows(actual_df, [(2016, 10_000, names[1]), (2021, 10_000, names[0])])


def test_connected_components_handles_long_chains_and_stars(spark):
    chain_edges = [(f"chain {i:04}", f"chain {i + 1:04}") for i in range(500)]
    star_edges = [("star", f"star {i}") for i in range(500)]
    edges_df = make_df(
        spark, "a string, b string", [*chain_edges, *star_edges, ("loop", "loop")]
    )
    actual = connected_components(edges_df).collect()
    assert len(actual) == 1002
    assert len({row.component for row in actual}) == 2
    assert all(row.node[:4] == row.component[:4] for row in actual)
