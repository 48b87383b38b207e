"""The class-balanced random forest.

With deep trees, MLlib's bottleneck is its cost per node rather than per row, and more partitions
only multiply it. The forest is therefore fitted as several smaller *subforests* in parallel. Trees
are independent, so the subforests combine into the requested forest. Each subforest trains on its
own bounded sample of the rows, which caps model size and fitting time as the data grows.

MLlib fits and scores forests that fit in driver memory. Larger ones are fitted and scored in
executor tasks and stay on disk; see ``growing`` and ``packed``.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from itertools import cycle, groupby
from threading import Lock
from typing import TypeVar

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallycast.config import ForestSettings
from tallycast.core.files import copy_folder
from tallycast.core.frames import with_columns_evaluated_once, union_all
from tallycast.core.session import run_concurrently, side_by_side
from tallycast.core.workspace import new_scratch_folder
from tallycast.ml.encoding import MODEL_INPUTS
from tallycast.ml.growing import (
    FittedSubforest,
    bin_samples,
    grow_groves,
    write_metadata,
)
from tallycast.ml.packed import broadcast_trees, predict_probabilities
from tallycast.ml.scoring import (
    partition_for_scoring,
    prepare_scoring_input,
    with_raw_predictions,
    with_vote_shares,
)
from tallycast.ml.splits import Draws, with_class_weights
from tallycast.schemas import CANDIDACY_KEY

Result = TypeVar("Result")

_MAX_CONCURRENT_FITS = 8
# MLlib seeds partition p with seed + p, so subforest seeds are spaced far apart to avoid overlap.
_SEED_STRIDE = 1_000_003
# Driver heap budget for MLlib's nodes. Saving and scoring make several copies of them.
_MOST_DRIVER_BYTES = 128 << 20
_BYTES_PER_NODE, _BYTES_PER_CLASS = 160, 8
# Larger samples do not fit in a single task, so they fall back to MLlib's distributed fit.
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Subforest:
    """Metadata for one subforest in MLlib format: its subfolder, size and feature importances."""

    name: str
    trees: int
    nodes: int
    importances: list[float]
    grown_in_tasks: bool = False


@dataclass
class Forest:
    """A fitted forest. Once saved, its subforests are stored in ``folder`` and loaded lazily.

    Until then, nodes fitted in executor tasks are stored in the ``unsaved`` scratch folders.
    """

    spark: SparkSession
    groves: list[Subforest]
    n_classes: int
    folder: str | None = None
    loaded: list[RandomForestClassificationModel] = field(
        default_factory=list, repr=False
    )
    unsaved: list[str] = field(default_factory=list, repr=False)
    _packed: list[Broadcast] = field(default_factory=list, repr=False, compare=False)
    _packing: Lock = field(default_factory=Lock, repr=False, compare=False)
    _loading: Lock = field(default_factory=Lock, repr=False, compare=False)

    def is_large(self) -> bool:
        """Return whether the forest exceeds the driver memory budget or was fitted in tasks."""
        exceeds_memory = _exceeds_driver_memory(
            sum(subforest.nodes for subforest in self.groves), self.n_classes
        )
        return exceeds_memory or any(
            subforest.grown_in_tasks for subforest in self.groves
        )

    def models(self) -> list[RandomForestClassificationModel]:
        with self._loading:
            if not self.loaded:
                paths = self._saved_paths()
                self.loaded = run_concurrently(
                    self.spark, RandomForestClassificationModel.load, paths
                )
        return self.loaded

    def packed_trees(self) -> list[Broadcast]:
        with self._packing:
            if not self._packed:
                self._packed = [broadcast_trees(union_all(*self.node_tables()))]
        return self._packed

    def while_loading(self, func: Callable[[], Result]) -> Result:
        """Run ``func`` while loading the subforests concurrently, and return its result."""
        load = self.packed_trees if self.is_large() else self.models
        return side_by_side(self.spark, func, load)[0]

    def save(self, folder: str) -> "Forest":
        """Write the subforests in MLlib format to ``folder``, which must not exist yet."""

        def write_subforest(number: int) -> None:
            subforest = self.groves[number]
            path = f"{folder}/{subforest.name}"
            if self.loaded:
                self.loaded[number].save(path)
            elif self.unsaved:
                copy_folder(self.spark, self.unsaved[number], f"{path}/data")
                write_metadata(self.spark, path, subforest.trees, self.n_classes)
            else:
                copy_folder(self.spark, f"{self.folder}/{subforest.name}", path)

        run_concurrently(self.spark, write_subforest, range(len(self.groves)))
        return replace(self, folder=folder, unsaved=[])

    def _saved_paths(self) -> list[str]:
        folder = (
            self.folder or self.save(new_scratch_folder(self.spark, "forest")).folder
        )
        return [f"{folder}/{subforest.name}" for subforest in self.groves]

    def importances(self) -> list[float]:
        """Return each feature's share of the decrease in Gini impurity, averaged over the trees."""
        weighted_sum = sum(
            subforest.trees * np.array(subforest.importances)
            for subforest in self.groves
        )
        return (weighted_sum / (weighted_sum.sum() or 1.0)).tolist()

    def node_tables(self) -> list[DataFrame]:
        """Return each subforest's nodes in MLlib's saved format, with a forest-wide ``tree`` ID."""
        node_dfs, tree_offset = [], 0
        paths = self.unsaved or [f"{path}/data" for path in self._saved_paths()]
        reader = self.spark.read.schema(self.spark.read.parquet(paths[0]).schema)
        for subforest, saved_df in zip(self.groves, map(reader.parquet, paths)):
            tree_id = (col("treeID") + tree_offset).alias("tree")
            node_dfs.append(
                saved_df.select(
                    tree_id, "nodeData.*", *{"packed"}.intersection(saved_df.columns)
                )
            )
            tree_offset += subforest.trees
        return node_dfs

    def shape(self) -> DataFrame:
        """Return size statistics for each tree, to show what limits its growth."""
        leaf_size = when(col("leftChild") < 0, col("rawCount"))
        nodes_by_tree = union_all(*self.node_tables()).groupBy("tree")
        return nodes_by_tree.agg(
            count("*").alias("n_nodes"),
            count(leaf_size).alias("n_leaves"),
            F.max("rawCount").alias("n_rows_drawn"),
            F.min(leaf_size).alias("smallest_leaf"),
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``: each row's leaf class distributions, averaged over the trees.

        A large forest scores rows in the tasks that produce them. Otherwise, input that is not
        file-backed yet is materialized first, while the subforests load. Trees with an empty
        bootstrap sample do not vote.
        """
        if self.is_large():
            partitioned_df = self.while_loading(lambda: partition_for_scoring(df))
            probabilities = predict_probabilities(self.packed_trees(), self.n_classes)
            return with_columns_evaluated_once(
                partitioned_df, probabilities=probabilities
            )
        node_counts = [subforest.nodes for subforest in self.groves]
        input_df = self.while_loading(lambda: prepare_scoring_input(df, node_counts))
        scored_df = with_vote_shares(
            with_raw_predictions(input_df, self.models(), node_counts), self.n_classes
        )
        return scored_df.select(*df.columns, "probabilities")


def _exceeds_driver_memory(n_nodes: float, n_classes: int) -> bool:
    return (
        n_nodes * (_BYTES_PER_NODE + _BYTES_PER_CLASS * n_classes) > _MOST_DRIVER_BYTES
    )


def _estimate_max_nodes(n_rows: int, settings: ForestSettings) -> float:
    max_leaves = n_rows * settings.bootstrap_fraction / settings.min_leaf_rows
    return settings.trees * 2 * min(max_leaves, 2**settings.max_depth)


def _num_partitions(n_rows: int, rows_per_partition: int) -> int:
    return max(1, math.ceil(n_rows / rows_per_partition))


def fit_parallelism(spark: SparkSession, n_rows: int, settings: ForestSettings) -> int:
    """Return how many concurrent fits keep all cores busy. This does not affect the model."""
    tasks_per_fit = _num_partitions(
        min(n_rows, settings.max_training_rows), settings.rows_per_partition
    )
    return max(
        1,
        min(
            _MAX_CONCURRENT_FITS,
            math.ceil(spark.sparkContext.defaultParallelism / tasks_per_fit),
        ),
    )


def to_mllib_examples(
    train_df: DataFrame, n_classes: int, rows_per_partition: int
) -> DataFrame:
    """Convert training rows to MLlib's features, label and class-balanced weight columns.

    MLlib samples by position within a partition, so rows are partitioned and sorted by key to be
    deterministic. The label metadata declares all classes, so probability indices stay stable when
    a class has no training rows.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    return (
        with_class_weights(train_df)
        .repartition(
            _num_partitions(train_df.count(), rows_per_partition), *CANDIDACY_KEY
        )
        .sortWithinPartitions(*CANDIDACY_KEY)
        .select(
            array_to_vector("features").alias("features"),
            col("target_encoded")
            .cast("double")
            .alias("label", metadata=label_metadata),
            col("class_weight").alias("weight"),
        )
    )


def _subforest_settings(settings: ForestSettings) -> list[ForestSettings]:
    size = settings.trees_per_grove
    return [
        replace(
            settings, trees=min(size, remaining), seed=settings.seed + i * _SEED_STRIDE
        )
        for i, remaining in enumerate(range(settings.trees, 0, -size))
    ]


def _grow(
    examples: DataFrame, settings: ForestSettings
) -> RandomForestClassificationModel:
    return RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        minWeightFractionPerNode=settings.min_leaf_fraction,
        subsamplingRate=settings.bootstrap_fraction,
        maxBins=settings.max_bins,
        seed=settings.seed,
        featureSubsetStrategy=str(math.isqrt(len(MODEL_INPUTS))),
        weightCol="weight",
        cacheNodeIds=True,
    ).fit(examples)


def _fit_on_same_rows(
    train_df: DataFrame, n_classes: int, candidates: list[ForestSettings]
) -> list[Forest]:
    spark = train_df.sparkSession
    shared_settings = candidates[0]
    # Deduplicate: forests that differ only in their number of trees share their first subforests.
    subforest_configs = list(
        dict.fromkeys(
            config
            for candidate in candidates
            for config in _subforest_settings(candidate)
        )
    )
    seeds = list(dict.fromkeys(config.seed for config in subforest_configs))
    samples = Draws.of(train_df, shared_settings.max_training_rows, seeds)
    n_rows = samples.n_rows
    if n_rows == 0:
        raise ValueError("there are no training rows to learn from")
    max_nodes = max(_estimate_max_nodes(n_rows, candidate) for candidate in candidates)
    if n_rows <= _MAX_ROWS_PER_TASK and _exceeds_driver_memory(max_nodes, n_classes):
        return _fit_in_tasks(samples, seeds, n_classes, subforest_configs, candidates)

    sample_dfs = samples.tables()
    example_dfs = run_concurrently(
        spark,
        lambda df: to_mllib_examples(df, n_classes, shared_settings.rows_per_partition),
        sample_dfs,
    )
    examples_by_seed = dict(zip(seeds, cycle(example_dfs)))
    try:
        # Populate the caches first, or each concurrent fit would recompute the examples.
        run_concurrently(spark, lambda df: df.persist().count(), example_dfs)
        parallelism = fit_parallelism(spark, n_rows, shared_settings)
        fitted = run_concurrently(
            spark,
            lambda config: _grow(examples_by_seed[config.seed], config),
            subforest_configs,
            parallelism,
        )
    finally:
        for df in example_dfs:
            df.unpersist()
    models_by_config = dict(zip(subforest_configs, fitted))

    def build_forest(settings: ForestSettings) -> Forest:
        models = [models_by_config[config] for config in _subforest_settings(settings)]
        subforests = [
            _describe_subforest(number, model) for number, model in enumerate(models)
        ]
        return Forest(spark, subforests, n_classes, loaded=models)

    return [build_forest(settings) for settings in candidates]


def _fit_in_tasks(
    samples: Draws,
    seeds: list[int],
    n_classes: int,
    wanted: list[ForestSettings],
    candidates: list[ForestSettings],
) -> list[Forest]:
    """Fit each subforest in ``wanted`` on its seed's sample, then build the candidate forests."""
    spark = samples.rows.sparkSession
    binned_dfs = {
        (seed, max_bins): df
        for max_bins in {config.max_bins for config in wanted}
        for seed, df in zip(seeds, cycle(bin_samples(samples, n_classes, max_bins)))
    }
    depths_by_config: dict[ForestSettings, list[int]] = {}
    for config in wanted:
        depths_by_config.setdefault(replace(config, max_depth=1), []).append(
            config.max_depth
        )

    def fit_all_depths(base_config: ForestSettings) -> dict[int, FittedSubforest]:
        return grow_groves(
            binned_dfs[base_config.seed, base_config.max_bins],
            base_config,
            depths_by_config[base_config],
        )

    fitted_by_config = {
        replace(base_config, max_depth=depth): subforest
        for base_config, by_depth in zip(
            depths_by_config, run_concurrently(spark, fit_all_depths, depths_by_config)
        )
        for depth, subforest in by_depth.items()
    }

    def build_forest(settings: ForestSettings) -> Forest:
        parts = [
            (config.trees, fitted_by_config[config])
            for config in _subforest_settings(settings)
        ]
        subforests = [
            Subforest(
                _subforest_name(number),
                n_trees,
                fitted.nodes,
                fitted.importances,
                grown_in_tasks=True,
            )
            for number, (n_trees, fitted) in enumerate(parts)
        ]
        return Forest(
            spark, subforests, n_classes, unsaved=[fitted.folder for _, fitted in parts]
        )

    return [build_forest(settings) for settings in candidates]


def _subforest_name(number: int) -> str:
    return f"grove-{number:04d}"


def _describe_subforest(
    number: int, model: RandomForestClassificationModel
) -> Subforest:
    importances = model.featureImportances.toArray().tolist()
    return Subforest(
        _subforest_name(number), model.getNumTrees, model.totalNumNodes, importances
    )


def fit_forests(
    train_df: DataFrame, n_classes: int, candidates: Sequence[ForestSettings]
) -> list[Forest]:
    """Fit one forest per candidate on the same assembled examples, with balanced class weights."""
    sampling_groups = groupby(
        candidates, lambda s: (s.max_training_rows, s.rows_per_partition, s.seed)
    )
    return [
        forest
        for _, group in sampling_groups
        for forest in _fit_on_same_rows(train_df, n_classes, list(group))
    ]


def fit_forest(train_df: DataFrame, n_classes: int, settings: ForestSettings) -> Forest:
    """Fit a forest on assembled examples, with balanced class weights."""
    return fit_forests(train_df, n_classes, [settings])[0]
