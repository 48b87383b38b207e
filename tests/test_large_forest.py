"""Tests for forests too large for driver memory, using synthetic data."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector

from tallycast.config import ForestSettings
from tallycast.core.workspace import materialize
from tallycast.ml import forest, growing
from tallycast.ml.encoding import MODEL_INPUTS
from tallycast.ml.packed import as_lists, broadcast_trees
from tests.helpers import counted_jobs

N_CLASSES = 4
SETTINGS = ForestSettings(trees=12, trees_per_grove=7, max_depth=8)


def make_noisy_examples(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.choice(N_CLASSES, n_rows, p=[0.6, 0.25, 0.1, 0.05])
    inputs = rng.normal(size=(n_rows, len(MODEL_INPUTS))).round(1)
    inputs[:, :4] += labels[:, None]
    inputs[:, -1] = 1
    return pa.table(
        {
            "constituency": [str(n) for n in range(n_rows)],
            "party": ["p"] * n_rows,
            "winning_party": labels.astype(str),
            "target_encoded": labels,
            "features": as_lists(inputs),
        }
    )


def refuse(*_):
    raise AssertionError("the nodes were brought to the driver")


def fit_distributed(examples, settings=SETTINGS, n_classes=N_CLASSES):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "_MOST_DRIVER_BYTES", 0)
        return forest.fit_forest(examples, n_classes, settings)


def collect_scores(fitted, examples):
    rows = (
        fitted.with_probabilities(examples)
        .select("constituency", "probabilities")
        .collect()
    )
    return np.array([row[1] for row in sorted(rows, key=lambda row: int(row[0]))])


@pytest.fixture(scope="module")
def examples(spark):
    return materialize(spark.createDataFrame(make_noisy_examples(2000)))


@pytest.fixture(scope="module")
def large(examples):
    return fit_distributed(examples)


def test_default_forest_on_large_input_is_not_collected_to_driver(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(forest, "_grow", refuse)
    monkeypatch.setattr(forest.Forest, "models", refuse)
    train_df = materialize(spark.createDataFrame(make_noisy_examples(12_000)))
    saved = forest.fit_forest(train_df, N_CLASSES, ForestSettings()).save(str(tmp_path))
    assert sum(grove.trees for grove in saved.groves) == 200
    assert collect_scores(saved, train_df.coalesce(1)).sum(axis=1) == pytest.approx(
        np.ones(12_000)
    )


def test_large_forest_loads_in_mllib_with_matching_scores(large, examples, tmp_path):
    vectors = examples.withColumn("features", array_to_vector("features"))
    votes = np.zeros((2000, N_CLASSES))
    for grove in large.save(str(tmp_path)).groves:
        loaded = RandomForestClassificationModel.load(f"{tmp_path}/{grove.name}")
        for row in loaded.transform(vectors).collect():
            votes[int(row.constituency)] += row.rawPrediction.toArray()
    assert np.allclose(
        collect_scores(large, examples), votes / SETTINGS.trees, rtol=0, atol=1e-12
    )


def test_distributed_training_matches_mllib_recall_and_node_count(spark, examples):
    holdout = make_noisy_examples(4000, seed=1)
    settings = replace(SETTINGS, trees=35)
    labels = holdout["target_encoded"].to_numpy()
    recalls = []
    node_counts = []
    for fitted in fit_distributed(examples, settings), forest.fit_forest(
        examples, N_CLASSES, settings
    ):
        is_correct = (
            collect_scores(fitted, spark.createDataFrame(holdout)).argmax(axis=1)
            == labels
        )
        recalls.append(np.mean(np.bincount(labels, is_correct) / np.bincount(labels)))
        node_counts.append(sum(grove.nodes for grove in fitted.groves))
    assert recalls[0] == pytest.approx(recalls[1], abs=0.03)
    assert node_counts[0] == pytest.approx(node_counts[1], rel=0.1)


def test_large_forest_is_independent_of_input_partitioning(examples):
    capped = replace(SETTINGS, max_training_rows=600)
    first, second = (
        fit_distributed(df, capped) for df in (examples, examples.repartition(5))
    )
    assert first.groves == second.groves
    assert np.array_equal(
        collect_scores(first, examples), collect_scores(second, examples)
    )


def test_each_split_minimizes_impurity_for_its_feature():
    table = make_noisy_examples(400)
    labels = table["target_encoded"].to_numpy()
    inputs = np.array(table["features"].to_pylist())
    weights = (100 / np.bincount(labels))[labels]
    sample = growing._bin_features(
        table.append_column("class_weight", [weights]), N_CLASSES, 32
    )
    nodes = growing._grow_tree(sample, vars(SETTINGS), np.random.default_rng(3))
    rows_by_node = {
        0: np.repeat(np.arange(400), np.random.default_rng(3).poisson(1, 400))
    }

    def impurity(rows):
        sums = np.bincount(labels[rows], weights[rows])
        return sums.sum() - (sums**2).sum() / sums.sum()

    for node, left in enumerate(nodes["left"]):
        rows, feature = rows_by_node[node], nodes["tested"][node]
        assert nodes["size"][node] == len(rows) >= SETTINGS.min_leaf_rows
        assert np.allclose(
            nodes["weights"][node], np.bincount(labels[rows], weights[rows], 4)
        )
        if left >= 0:
            masks = [
                inputs[rows, feature] <= edge
                for edge in sample["thresholds"][feature, :-1]
            ]
            valid_masks = [mask for mask in masks if 5 <= mask.sum() <= len(rows) - 5]
            best = min(
                impurity(rows[mask]) + impurity(rows[~mask]) for mask in valid_masks
            )
            mask = inputs[rows, feature] <= nodes["threshold"][node]
            rows_by_node[left], rows_by_node[left + 1] = rows[mask], rows[~mask]
            assert impurity(rows[mask]) + impurity(rows[~mask]) == pytest.approx(best)
    assert len(rows_by_node) > 20


def test_probabilities_sum_to_one_with_single_class_and_empty_trees(examples):
    single_row_df = materialize(examples.filter("target_encoded = 0").limit(1))
    fitted = fit_distributed(single_row_df, n_classes=1)
    assert not fitted.shape().filter("n_rows_drawn = 0").isEmpty()
    assert collect_scores(fitted, single_row_df).tolist() == [[1.0]]
    assert fitted.with_probabilities(examples.limit(0)).isEmpty()


def test_trees_packed_during_training_match_trees_packed_from_saved_nodes(
    large, tmp_path
):
    for nodes in large.save(str(tmp_path)).node_tables():
        assert (
            nodes.filter("packed IS NOT NULL").count() == nodes.filter("id = 0").count()
        )
        assert (
            broadcast_trees(nodes).value == broadcast_trees(nodes.drop("packed")).value
        )


def test_forests_of_different_depths_train_once_and_match_separate_fits(
    large, examples, monkeypatch
):
    shallow = replace(SETTINGS, max_depth=3)
    separate_fits = [fit_distributed(examples, shallow), large]
    monkeypatch.setattr(forest, "_MOST_DRIVER_BYTES", 0)
    monkeypatch.setattr(forest, "grow_groves", Mock(wraps=growing.grow_groves))
    joint_fits = forest.fit_forests(examples, N_CLASSES, [shallow, SETTINGS])
    assert len(forest.grow_groves.call_args_list) == len(large.groves)
    for actual, expected in zip(joint_fits, separate_fits, strict=True):
        assert actual.groves == expected.groves
        assert np.array_equal(
            collect_scores(actual, examples), collect_scores(expected, examples)
        )


def test_saved_groves_load_in_one_job_with_matching_scores(
    spark, large, examples, tmp_path
):
    loaded = forest.Forest(
        spark, large.groves, N_CLASSES, large.save(str(tmp_path)).folder
    )
    with counted_jobs(spark) as jobs:
        assert len(loaded.packed_trees()) == 1
    # One job reads the schema and the other fetches the groves.
    assert len(jobs) == 2
    assert np.array_equal(
        collect_scores(loaded, examples), collect_scores(large, examples)
    )
