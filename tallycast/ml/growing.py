"""Fit large subforests on the executors, with a few complete trees per task.

MLlib builds every node on the driver and shuffles a histogram per node and partition. With
millions of nodes, that takes too much driver memory and time. A subforest's training sample is
bounded, though, and takes one byte per feature value once binned. Spark therefore sends the sample
to each task along with its tree IDs, and the tasks write nodes directly to the subforest's files.

The algorithm follows MLlib's random forest: Poisson bootstrap, thresholds at weighted quantiles, a
random feature subset per node, weighted Gini impurity, and merging of sibling leaves that predict
the same class. MLlib can load the files. Each root row also stores its whole serialized tree in the
``packed`` column, ready for scoring.
"""

import json
import math
import pickle
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, xxhash64

from tallycast.config import ForestSettings
from tallycast.core.frames import create_local_df
from tallycast.core.workspace import materialize, new_scratch_folder
from tallycast.ml.encoding import MODEL_INPUTS
from tallycast.ml.packed import pack_tree
from tallycast.ml.splits import SAMPLE_INDEX, Draws
from tallycast.schemas import CANDIDACY_KEY

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Arrays = dict[str, np.ndarray]

_TREES_PER_TASK = 5
# Smaller gains are floating-point rounding error.
_MIN_GAIN = 1e-12
_GINI = {"impurity": "gini"}
_NODE_SCHEMA = """
    treeID int, decrease double, packed binary,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int
        >
    >
"""


class FittedSubforest(NamedTuple):
    """A fitted subforest's node data folder, node count and feature importances."""

    folder: str
    nodes: int
    importances: list[float]


def bin_samples(samples: Draws, n_classes: int, max_bins: int) -> list[DataFrame]:
    """Weight and bin each bounded training sample, and materialize it as one ``draw`` value."""
    sort_keys = [
        (name, "ascending") for name in (*CANDIDACY_KEY, "target_encoded", "digest")
    ]

    def bin_and_serialize(table: pa.Table) -> pa.Table:
        sample = _bin_features(table.sort_by(sort_keys), max(n_classes, 2), max_bins)
        return pa.table(
            {SAMPLE_INDEX: table[SAMPLE_INDEX][:1], "draw": [pickle.dumps(sample)]}
        )

    columns = [
        SAMPLE_INDEX,
        *CANDIDACY_KEY,
        "target_encoded",
        "class_weight",
        "features",
    ]
    weighted_df = samples.weighted().select(
        *columns, xxhash64("features").alias("digest")
    )
    binned_df = materialize(
        weighted_df.groupBy(SAMPLE_INDEX).applyInArrow(
            bin_and_serialize, f"{SAMPLE_INDEX} int, draw binary"
        )
    )
    return [
        binned_df.filter(col(SAMPLE_INDEX) == i).select("draw")
        for i in range(len(samples.seeds))
    ]


def grow_groves(
    binned: DataFrame, settings: ForestSettings, depths: Sequence[int]
) -> dict[int, FittedSubforest]:
    """Write a fitted subforest to a scratch folder for each of ``depths``, overriding ``max_depth``.

    A tree is a truncation of any deeper tree with the same seed, so each is fitted only once.
    """
    spark, params = binned.sparkSession, vars(settings) | {"max_depth": max(depths)}

    def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_pylist()):
            sample = pickle.loads(task["draw"])
            for tree_id in range(task["first"], params["trees"])[:_TREES_PER_TASK]:
                rng = np.random.default_rng([params["seed"] % 2**64, tree_id])
                full_tree = _grow_tree(sample, params, rng)
                for depth in depths:
                    node_batch = _nodes_to_record_batch(
                        tree_id, _merge_leaves(_top(full_tree, depth))
                    )
                    yield node_batch.append_column(
                        "depth", pa.array(np.full(len(node_batch), depth))
                    )

    first_tree_ids = list(range(0, settings.trees, _TREES_PER_TASK))
    tasks_df = binned.withColumn("first", explode(lit(first_tree_ids))).repartition(
        len(first_tree_ids)
    )
    nodes_df = tasks_df.mapInArrow(fit_trees, f"{_NODE_SCHEMA}, depth bigint")
    folder = new_scratch_folder(spark, "groves")
    paths_by_depth = {depth: f"{folder}/depth={depth}" for depth in depths}
    if len(depths) > 1:
        nodes_df.write.partitionBy("depth").parquet(folder)
    else:
        nodes_df.drop("depth").write.parquet(*paths_by_depth.values())
    return {
        depth: FittedSubforest(
            path,
            *_summarise_nodes(
                spark.read.schema(_NODE_SCHEMA).parquet(path), settings.trees
            ),
        )
        for depth, path in paths_by_depth.items()
    }


def write_metadata(
    spark: SparkSession, folder: str, n_trees: int, n_classes: int
) -> None:
    """Write the metadata that ``RandomForestClassificationModel.load`` needs for a subforest."""

    def build_metadata_json(model_type: str, params: dict) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        }
        header |= {"timestamp": 0, "sparkVersion": spark.version, "uid": model_type}
        sizes = {
            "numFeatures": len(MODEL_INPUTS),
            "numClasses": max(n_classes, 2),
            **params,
        }
        return json.dumps(
            header | sizes | {"paramMap": params, "defaultParamMap": _GINI}
        )

    forest_metadata = [
        {"value": build_metadata_json("RandomForest", {"numTrees": n_trees})}
    ]
    create_local_df(spark, forest_metadata, "value string").write.text(
        f"{folder}/metadata"
    )
    spark.range(n_trees, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata_json("DecisionTree", {})).alias("metadata"),
        lit(1.0).alias("weights"),
    ).write.parquet(f"{folder}/treesMetadata")


def _summarise_nodes(nodes_df: DataFrame, n_trees: int) -> tuple[int, list[float]]:
    # Sum as decimals so the result does not depend on row order.
    decrease = F.sum(col("decrease").cast("decimal(24,12)")).cast("double")
    totals_df = nodes_df.groupBy("treeID", "nodeData.split.featureIndex").agg(
        F.count("*"), decrease
    )
    n_nodes = 0
    decreases = np.zeros((n_trees, len(MODEL_INPUTS)))
    for tree_id, feature_index, count, total in totals_df.collect():
        n_nodes += count
        if feature_index >= 0:
            decreases[tree_id, feature_index] = total
    return n_nodes, _normalise(_normalise(decreases).sum(axis=0)).tolist()


def _normalise(weights: np.ndarray) -> np.ndarray:
    totals = weights.sum(axis=-1, keepdims=True)
    return weights / np.where(totals > 0, totals, 1)


def _bin_features(table: pa.Table, n_classes: int, max_bins: int) -> Arrays:
    """Compute each feature's ``thresholds`` and bin each value at the first threshold >= it."""
    labels = table["target_encoded"].to_numpy()
    weights = table["class_weight"].to_numpy()
    values = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError("model inputs must not be null, NaN or infinite")
    features = values.reshape(len(table), -1).T
    bins = np.zeros(features.shape, np.min_scalar_type(max_bins))
    thresholds = np.zeros((len(features), max_bins))
    ranks = np.arange(1, max_bins)
    for feature_index, column in enumerate(features):
        distinct, codes = np.unique(column, return_inverse=True)
        cuts = ranks - 1
        if len(distinct) > max_bins:
            cumulative_weights = np.cumsum(np.bincount(codes, weights))
            quantiles = np.searchsorted(
                cumulative_weights, cumulative_weights[-1] * ranks / max_bins
            )
            # When several quantiles fall on one frequent value, shift them to the next values.
            cuts = np.maximum.accumulate(quantiles - ranks) + ranks
        cuts = cuts[cuts < len(distinct) - 1]
        thresholds[feature_index, : len(cuts)] = (
            distinct[cuts] + distinct[cuts + 1]
        ) / 2
        bins[feature_index] = np.searchsorted(
            thresholds[feature_index, : len(cuts)], distinct
        )[codes]
    class_weights = np.zeros(n_classes)
    class_weights[labels] = weights
    return {
        "bins": bins,
        "thresholds": thresholds,
        "labels": labels,
        "weights": class_weights,
    }


def _grow_tree(sample: Arrays, params: dict, rng: np.random.Generator) -> Arrays:
    """Fit a tree and return its nodes in level order. A node's right child is at ``left`` + 1."""
    bins = sample["bins"]
    n_classes = len(sample["weights"])
    bootstrap_counts = rng.poisson(params["bootstrap_fraction"], bins.shape[1]).astype(
        float
    )
    leaf_minimums = params["min_leaf_rows"], params["min_leaf_fraction"] * bins.shape[1]
    row_ids = np.flatnonzero(bootstrap_counts)
    node_ids = np.zeros(len(row_ids), int)
    level_size = 1
    n_nodes = 1
    levels = []
    while level_size:
        flat_indices = node_ids * n_classes + sample["labels"].take(row_ids)
        class_counts = np.bincount(
            flat_indices, bootstrap_counts.take(row_ids), level_size * n_classes
        ).reshape(level_size, n_classes)
        node_sizes = class_counts.sum(axis=1)
        can_split = (node_sizes >= 2 * params["min_leaf_rows"]) & (
            class_counts.max(axis=1) < node_sizes
        )
        gain = np.zeros(level_size)
        split_feature = np.zeros(level_size, int)
        split_bin = np.zeros(level_size, int)
        if len(levels) < params["max_depth"] and can_split.any():
            active_rows, active_nodes = _select_node_rows(can_split, row_ids, node_ids)
            best_splits = _find_best_splits(
                sample,
                active_rows,
                bootstrap_counts[active_rows],
                active_nodes,
                class_counts[can_split],
                leaf_minimums,
                rng,
            )
            gain[can_split], split_feature[can_split], split_bin[can_split] = (
                best_splits
            )
        is_split = gain > _MIN_GAIN
        levels.append(
            {
                "weights": class_counts * sample["weights"],
                "depth": np.full(level_size, len(levels)),
                "size": node_sizes,
                "gain": gain,
                "tested": split_feature,
                "threshold": sample["thresholds"][split_feature, split_bin],
                "left": np.where(is_split, n_nodes + 2 * (np.cumsum(is_split) - 1), -1),
            }
        )
        row_ids, node_ids = _select_node_rows(is_split, row_ids, node_ids)
        row_bins = bins.take(
            (split_feature[is_split] * bins.shape[1]).take(node_ids) + row_ids
        )
        node_ids = 2 * node_ids + (row_bins > split_bin[is_split].take(node_ids))
        level_size = 2 * np.count_nonzero(is_split)
        n_nodes += level_size
    return {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }


def _select_node_rows(
    node_mask: np.ndarray, row_ids: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in the selected nodes and their node IDs, reindexed within the selection."""
    if node_mask.all():
        return row_ids, node_ids
    selected = np.flatnonzero(node_mask.take(node_ids))
    return row_ids.take(selected), (np.cumsum(node_mask) - 1).take(
        node_ids.take(selected)
    )


def _find_best_splits(
    sample: Arrays,
    row_ids: np.ndarray,
    bootstrap_counts: np.ndarray,
    node_ids: np.ndarray,
    class_counts: np.ndarray,
    leaf_minimums: tuple[int, float],
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split on a random feature subset, as (gain, feature, last left bin).

    Both children must meet the minimum row count and weight in ``leaf_minimums``.
    """
    (n_features, n_bins), n_nodes = sample["thresholds"].shape, len(class_counts)
    feature_subsets = rng.random((n_nodes, n_features)).argsort(axis=1)[
        :, : math.isqrt(n_features)
    ]
    node_positions = np.argsort(
        -np.count_nonzero(class_counts, axis=1), kind="stable"
    ).argsort()
    left_size, left_weight, left_squares, right_squares = np.zeros(
        (4, n_bins, feature_subsets.size)
    )
    for histogram, class_weights in _build_histograms(
        sample,
        row_ids,
        bootstrap_counts,
        node_ids,
        class_counts > 0,
        feature_subsets,
        node_positions,
    ):
        column_slice = np.s_[:, : len(class_weights)]
        left_size[column_slice] += histogram
        histogram = histogram * class_weights
        left_weight[column_slice] += histogram
        right_squares[column_slice] += (histogram[-1] - histogram) ** 2
        left_squares[column_slice] += np.square(histogram, out=histogram)

    right_weight = left_weight[-1] - left_weight
    tiny = np.finfo(float).tiny
    purity = left_squares / np.maximum(left_weight, tiny) + right_squares / np.maximum(
        right_weight, tiny
    )
    is_valid = np.minimum(left_size, left_size[-1] - left_size) >= leaf_minimums[0]
    is_valid &= np.minimum(left_weight, right_weight) >= leaf_minimums[1]
    gains = ((purity - purity[-1]) / left_weight[-1] * is_valid).T.reshape(n_nodes, -1)
    best = gains.argmax(axis=1)[node_positions]
    return (
        gains[node_positions, best],
        feature_subsets[np.arange(n_nodes), best // n_bins],
        best % n_bins,
    )


def _build_histograms(
    sample: Arrays,
    row_ids: np.ndarray,
    bootstrap_counts: np.ndarray,
    node_ids: np.ndarray,
    has_class: np.ndarray,
    feature_subsets: np.ndarray,
    node_positions: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield cumulative bin counts and class weights for every node's n-th class.

    There is one column per node and candidate feature. ``node_positions`` orders nodes by descending
    number of classes, so those with an n-th class fill the leading columns and absent classes use
    no memory.
    """
    n_bins = sample["thresholds"].shape[1]
    n_rows = len(sample["labels"])
    subset_size = feature_subsets.shape[1]
    class_ranks = np.cumsum(has_class, axis=1) - 1
    offsets = np.append(0, np.cumsum(np.bincount(class_ranks[has_class]))) * subset_size
    columns = offsets[class_ranks] + node_positions[:, None] * subset_size
    classes = np.nonzero(has_class)[1][columns[has_class].argsort()]
    class_weights = np.repeat(sample["weights"][classes], subset_size)

    column_by_row = columns.take(
        node_ids * has_class.shape[1] + sample["labels"].take(row_ids)
    )
    histograms = np.zeros((n_bins, offsets[-1]))
    for subset_index, feature_indices in enumerate(feature_subsets.T):
        flat_indices = (feature_indices * n_rows).take(node_ids)
        flat_indices += row_ids
        np.multiply(
            sample["bins"].take(flat_indices),
            offsets[-1],
            out=flat_indices,
            dtype=flat_indices.dtype,
        )
        flat_indices += column_by_row
        np.add.at(histograms.ravel()[subset_index:], flat_indices, bootstrap_counts)
    for previous_bin, current_bin in pairwise(histograms):
        current_bin += previous_bin
    for start, end in pairwise(offsets):
        yield histograms[:, start:end], class_weights[start:end]


def _top(nodes: Arrays, depth: int) -> Arrays:
    """Truncate the tree to ``depth``."""
    truncated = nodes | {"left": np.where(nodes["depth"] < depth, nodes["left"], -1)}
    return {name: column[nodes["depth"] <= depth] for name, column in truncated.items()}


def _merge_leaves(nodes: Arrays) -> Arrays:
    """Repeatedly merge sibling leaves that predict the same class into their parent."""
    left = nodes["left"].copy()
    predictions = nodes["weights"].argmax(axis=1)
    keep_mask = np.ones(len(left), bool)
    while True:
        inner_ids = np.flatnonzero(left >= 0)
        left_ids = left[inner_ids]
        right_ids = left[inner_ids] + 1
        can_merge = (
            (left[left_ids] < 0)
            & (left[right_ids] < 0)
            & (predictions[left_ids] == predictions[right_ids])
        )
        if not can_merge.any():
            break
        keep_mask[left_ids[can_merge]] = keep_mask[right_ids[can_merge]] = False
        left[inner_ids[can_merge]] = -1
    reindexed_left = np.where(left >= 0, (np.cumsum(keep_mask) - 1)[left], -1)
    return {
        name: column[keep_mask]
        for name, column in (nodes | {"left": reindexed_left}).items()
    }


def _nodes_to_record_batch(tree_id: int, nodes: Arrays) -> pa.RecordBatch:
    weights = nodes["weights"]
    is_inner = nodes["left"] >= 0
    totals = weights.sum(axis=1)

    def mask_leaves(values: np.ndarray | int) -> np.ndarray:
        return np.where(is_inner, values, -1).astype(np.int32)

    def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype(np.int32), values
        )

    def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    node_data = to_struct_array(
        id=np.arange(len(weights), dtype=np.int32),
        prediction=weights.argmax(axis=1).astype(float),
        impurity=np.where(totals > 0, 1 - (_normalise(weights) ** 2).sum(axis=1), 0),
        impurityStats=to_list_array(
            weights.ravel(), np.full(len(weights), weights.shape[1])
        ),
        rawCount=nodes["size"].astype(np.int64),
        gain=np.where(is_inner, nodes["gain"], -1),
        leftChild=mask_leaves(nodes["left"]),
        rightChild=mask_leaves(nodes["left"] + 1),
        split=to_struct_array(
            featureIndex=mask_leaves(nodes["tested"]),
            leftCategoriesOrThreshold=to_list_array(
                nodes["threshold"][is_inner], is_inner
            ),
            numCategories=mask_leaves(-1),
        ),
    )
    tree_ids = np.full(len(weights), tree_id, np.int32)
    decrease = is_inner * nodes["gain"] * totals
    children = np.column_stack(
        [mask_leaves(nodes["left"]), mask_leaves(nodes["left"] + 1)]
    )
    tree_bytes = pack_tree(children, nodes["tested"], nodes["threshold"], weights)
    packed = pa.concat_arrays(
        [pa.array([tree_bytes]), pa.nulls(len(weights) - 1, pa.binary())]
    )
    columns = {
        "treeID": tree_ids,
        "decrease": decrease,
        "packed": packed,
        "nodeData": node_data,
    }
    return pa.record_batch(columns)
