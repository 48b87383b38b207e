"""Compact tree serialization for scoring in executor tasks.

Executors compress each tree, and the driver only broadcasts the bytes. A task unpacks one tree at
a time, so no process ever holds the whole decompressed forest.

A packed tree stores its nodes in level order, so the children of its n-th inner node are nodes
2n + 1 and 2n + 2. Splits are dictionary-encoded, and class weights are stored only for leaves.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, get, lit

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Tree = dict[str, np.ndarray]

# A single Arrow batch is too small to amortize the cost of unpacking the trees.
_BATCHES_PER_CHUNK = 8
_INPUT_BITS, _RANK_BITS = 8, 24


def pack_tree(
    children: np.ndarray, tested: np.ndarray, threshold: np.ndarray, weights: np.ndarray
) -> bytes:
    """Serialize and compress a tree rooted at index 0. Both ``children`` of a leaf are negative."""
    levels = [np.zeros(1, int)]
    is_inner = children[:, 0] >= 0
    while len(parents := levels[-1][is_inner[levels[-1]]]):
        levels.append(children[parents].ravel())
    node_ids = np.concatenate(levels)
    inner_ids = node_ids[is_inner[node_ids]]
    leaf_weights = weights[node_ids[~is_inner[node_ids]]]
    splits, split_codes = np.unique(
        _encode_splits(tested[inner_ids], threshold[inner_ids]), return_inverse=True
    )
    unique_weights, weight_codes = np.unique(
        leaf_weights[leaf_weights > 0], return_inverse=True
    )
    arrays = {
        "level_sizes": np.array([len(level) for level in levels]),
        "is_inner": is_inner[node_ids],
        "tests": splits.view(float),
        "test_codes": split_codes.astype(np.min_scalar_type(len(splits))),
        "is_filled": leaf_weights.ravel() > 0,
        "amounts": unique_weights,
        "amount_codes": weight_codes.astype(np.min_scalar_type(len(unique_weights))),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def broadcast_trees(nodes: DataFrame) -> Broadcast:
    """Broadcast the packed trees of one or more ``Forest.node_tables``, ordered by tree ID.

    Trees fitted in executor tasks already have a ``packed`` value in their root rows.
    """
    if "packed" not in nodes.columns:
        threshold = coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0))
        fields = ["tree", "id", "leftChild", "rightChild", "split.featureIndex"]
        nodes_by_tree = nodes.select(
            *fields, threshold.alias("threshold"), "impurityStats"
        ).groupBy("tree")
        nodes = nodes_by_tree.applyInArrow(_pack, "tree int, packed binary")
    packed_rows = nodes.select("tree", "packed").dropna().collect()
    return nodes.sparkSession.sparkContext.broadcast(
        [bytes(packed) for _, packed in sorted(packed_rows)]
    )


def unpack_trees(groves: Sequence[Broadcast]) -> Iterator[Tree]:
    """Yield unpacked trees one at a time in a task, skipping those with an empty bootstrap sample.

    Each tree has per-node arrays, root first: the split feature (``tested``), ``threshold``, both
    ``children`` and the class distribution (``shares``). A leaf's children point to itself.
    """
    for tree in _decompress_trees(groves):
        is_inner = tree["is_inner"]
        leaf_weights = _leaf_weights(tree)
        left = _left_children(is_inner)
        splits = np.zeros(len(is_inner), complex)
        splits[is_inner] = tree["tests"].take(tree["test_codes"])
        weights = np.zeros((len(left), leaf_weights.shape[1]))
        weights[~is_inner] = leaf_weights
        for level in np.split(np.arange(len(left)), np.cumsum(tree["level_sizes"]))[
            ::-1
        ]:
            parents = level[is_inner[level]]
            weights[parents] = weights[left[parents]] + weights[left[parents] + 1]
        yield {
            "tested": splits.real.astype(int),
            "threshold": splits.imag.copy(),
            "children": np.column_stack([left, left + is_inner]),
            "shares": weights / weights.sum(axis=1, keepdims=True),
        }


def as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(0, matrix.size + 1, matrix.shape[1]), pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def predict_probabilities(groves: Sequence[Broadcast], n_classes: int) -> Column:
    """Predict class probabilities for ``features`` by averaging leaf distributions over the trees.

    Falls back to a uniform distribution if no tree votes.
    """

    @arrow_udf("array<double>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splits = np.unique(
            np.hstack([0j, *(tree["tests"] for tree in _decompress_trees(groves))])
        )
        ranked_batches = (
            _threshold_ranks(as_matrix(batch), splits) for batch in batches
        )
        while chunk := list(islice(ranked_batches, _BATCHES_PER_CHUNK)):
            votes_by_batch = [np.zeros((len(ranks), n_classes)) for ranks in chunk]
            for tree in _decompress_trees(groves):
                encoded_nodes = _encode_nodes(tree, splits)
                depth = len(tree["level_sizes"]) - 1
                node_to_leaf = np.cumsum(~tree["is_inner"]) - 1
                leaf_probabilities = _leaf_weights(tree)
                leaf_probabilities /= leaf_probabilities.sum(axis=1, keepdims=True)
                for ranks, votes in zip(chunk, votes_by_batch):
                    leaf_ids = node_to_leaf.take(
                        _traverse_tree(encoded_nodes, depth, ranks)
                    )
                    votes += leaf_probabilities.take(leaf_ids, axis=0)[:, :n_classes]
            for votes in votes_by_batch:
                votes[~votes.any(axis=1)] = 1
                yield as_lists(votes / votes.sum(axis=1, keepdims=True))

    return predict_batches("features")


def _pack(nodes: pa.Table) -> pa.Table:
    *columns, stats = nodes.sort_by("id").columns
    tree_ids, _, left, right, split_feature, threshold = (
        column.to_numpy() for column in columns
    )
    children = np.column_stack([left, right])
    weights = as_matrix(stats.combine_chunks())
    return pa.table(
        {
            "tree": tree_ids[:1],
            "packed": [pack_tree(children, split_feature, threshold, weights)],
        }
    )


def _encode_splits(tested: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Encode (feature, threshold) pairs as complex numbers, which NumPy sorts lexicographically."""
    return np.column_stack([tested, threshold]).astype(float).view(complex).ravel()


def _decompress_trees(groves: Sequence[Broadcast]) -> Iterator[Tree]:
    """Yield the arrays written by ``pack_tree`` for each tree with a non-empty bootstrap sample."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for packed in (
        tree_bytes for broadcast in groves for tree_bytes in broadcast.value
    ):
        batch = pa.ipc.open_stream(packed, options=options).read_next_batch()
        arrays = [
            column.values.to_numpy(zero_copy_only=False) for column in batch.columns
        ]
        tree = dict(zip(batch.schema.names, arrays))
        if len(tree["amounts"]):
            yield tree | {"tests": tree["tests"].view(complex)}


def _left_children(is_inner: np.ndarray) -> np.ndarray:
    return np.where(is_inner, 2 * np.cumsum(is_inner) - 1, np.arange(len(is_inner)))


def _leaf_weights(tree: Tree) -> np.ndarray:
    weights = np.zeros(len(tree["is_filled"]))
    weights[np.flatnonzero(tree["is_filled"])] = tree["amounts"].take(
        tree["amount_codes"]
    )
    return weights.reshape(np.count_nonzero(~tree["is_inner"]), -1)


def _threshold_ranks(features: np.ndarray, tests: np.ndarray) -> np.ndarray:
    """Count how many of its feature's thresholds each value exceeds. ``tests`` must be sorted."""
    offsets = np.searchsorted(tests.real, np.arange(features.shape[1] + 1))
    ranks = np.empty(features.shape, np.min_scalar_type(np.diff(offsets).max()))
    for feature_index, (start, end) in enumerate(pairwise(offsets)):
        ranks[:, feature_index] = np.searchsorted(
            tests.imag[start:end], features[:, feature_index]
        )
    return ranks


def _encode_nodes(tree: Tree, tests: np.ndarray) -> np.ndarray:
    """Bit-pack each node into an integer: left child, rank bias and split feature, high bits first.

    When a value exceeds the split threshold, adding its rank to the bias carries into the child
    field, which selects the right child.
    """
    split_feature = tree["tests"].real.astype(int)
    max_left_rank = np.searchsorted(tests, tree["tests"]) - np.searchsorted(
        tests.real, split_feature
    )
    rank_bias = (1 << _RANK_BITS) - 1 - max_left_rank
    encoded_nodes = _left_children(tree["is_inner"]) << (_RANK_BITS + _INPUT_BITS)
    encoded_nodes[tree["is_inner"]] += (rank_bias << _INPUT_BITS | split_feature).take(
        tree["test_codes"]
    )
    return encoded_nodes


def _traverse_tree(steps: np.ndarray, depth: int, ranks: np.ndarray) -> np.ndarray:
    """Return each row's leaf node ID. This dominates scoring time, so it uses in-place operations."""
    row_offsets = np.arange(0, ranks.size, ranks.shape[1])
    current_nodes, flat_indices = np.zeros((2, len(ranks)), int)
    for _ in range(depth):
        current_nodes = steps.take(current_nodes, mode="wrap")
        np.bitwise_and(current_nodes, (1 << _INPUT_BITS) - 1, out=flat_indices)
        flat_indices += row_offsets
        current_nodes >>= _INPUT_BITS
        current_nodes += ranks.take(flat_indices, mode="wrap")
        current_nodes >>= _RANK_BITS
    return current_nodes
