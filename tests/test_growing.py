"""Tests for split finding in large forests, using synthetic data."""

import numpy as np

from tallycast.ml import growing


def test_histograms_count_only_classes_present_in_each_node():
    rng = np.random.default_rng(0)
    node_ids = rng.integers(0, 3, 500)
    labels = np.choose(
        node_ids,
        [rng.choice(classes, 500) for classes in ([1, 7], [0, 2, 7, 8], [2, 3, 8])],
    )
    bins = rng.integers(0, 8, (4, 500), np.uint8)
    counts = rng.integers(1, 4, 500) * 1.0
    sample = {
        "bins": bins,
        "thresholds": np.zeros((4, 8)),
        "labels": labels,
        "weights": np.arange(9),
    }
    has_class = np.bincount(node_ids * 9 + labels, minlength=27).reshape(3, 9) > 0
    candidate_features = np.array([[0, 1], [3, 0], [2, 3]])
    positions = np.array([2, 0, 1])
    histograms = list(
        growing._build_histograms(
            sample,
            np.arange(500),
            counts,
            node_ids,
            has_class,
            candidate_features,
            positions,
        )
    )
    assert [sums.shape for sums, _ in histograms] == [(8, 6), (8, 6), (8, 4), (8, 2)]
    for (node, slot), feature in np.ndenumerate(candidate_features):
        for label, (sums, weights) in zip(np.flatnonzero(has_class[node]), histograms):
            mask = (node_ids == node) & (labels == label)
            column = 2 * positions[node] + slot
            expected = np.bincount(bins[feature, mask], counts[mask], 8).cumsum()
            assert (
                np.array_equal(sums[:, column], expected) and weights[column] == label
            )
