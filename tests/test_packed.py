"""Tests for packed tree traversal, using synthetic trees and rows."""

from types import SimpleNamespace

import numpy as np
import pytest

from tallycast.ml import packed


@pytest.mark.parametrize("n_thresholds", [3, 256, 700])
def test_traversal_by_threshold_rank_matches_traversal_by_raw_value(n_thresholds):
    rng = np.random.default_rng(0)
    nodes = np.arange(2**13 - 1)
    depth = 12
    children = np.where(nodes < 2**depth - 1, [2 * nodes + 1, 2 * nodes + 2], -1).T
    split_feature = rng.integers(0, 2, len(nodes))
    threshold = rng.integers(0, n_thresholds, len(nodes)) - 1.0
    inputs = rng.integers(-4, 2 * n_thresholds, (2000, 3)) / 2
    inputs[:4] = np.array([[np.nan], [np.inf], [-np.inf], [-0.0]])
    expected = np.zeros(len(inputs), int)
    for _ in range(depth):
        goes_left = (
            inputs[np.arange(len(inputs)), split_feature[expected]]
            <= threshold[expected]
        )
        expected = children[expected, 1 - goes_left]

    packed_tree = packed.pack_tree(
        children, split_feature, threshold, np.ones((len(nodes), 2))
    )
    (tree,) = packed._decompress_trees([SimpleNamespace(value=[packed_tree])])
    encoded = packed._encode_nodes(tree, tree["tests"])
    ranks = packed._threshold_ranks(inputs, tree["tests"])
    assert ranks.itemsize <= 2 and np.array_equal(
        packed._traverse_tree(encoded, depth, ranks), expected
    )
