"""Tests for training, scoring, saving and loading small forests on edge-case data."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallycast.config import ForestSettings, Periods, TrainingSettings
from tallycast.ml import forest, scoring
from tallycast.ml.baseline import logistic_baseline
from tallycast.ml.encoding import MODEL_INPUTS
from tallycast.ml.model import WinnerModel, predict, training_features
from tallycast.ml.splits import capped_samples, class_sizes
from tallycast.operators.features import build_features
from tallycast.plans.evaluation import evaluate
from tallycast.plans.forecast import explain, forecast, forecast_from_projection
from tallycast.queries import features_sql, models, projection_sql
from tallycast.schemas import RESULTS_SCHEMA
from tallycast.skew import MAX_BROADCAST_BYTES
from tallycast.sources.tables import read_archive, read_table
from tests.helpers import (
    assert_rows,
    reference_forecast,
    counted_jobs,
    make_df,
    run_sql,
    settings,
)

SMALL_SETTINGS = TrainingSettings(
    forest=ForestSettings(trees=30, max_depth=6, min_leaf_rows=2)
)


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    groups = read_table(spark, odd_dir, "party_groups")
    return training_features(read_archive(spark, odd_dir), groups, SMALL_SETTINGS)


@pytest.fixture(scope="module")
def model(features):
    return WinnerModel.train(features, SMALL_SETTINGS)


def probabilities(model, features):
    return {row[:2]: row.probabilities for row in model.score(features).collect()}


def test_scores_match_averaged_votes_of_saved_groves(model, features, tmp_path):
    vectors = model.examples(features).select(
        "constituency", "party", array_to_vector("features").alias("features")
    )
    votes = {}
    for grove in model.forest.save(str(tmp_path)).groves:
        loaded = RandomForestClassificationModel.load(f"{tmp_path}/{grove.name}")
        for row in loaded.transform(vectors).collect():
            votes[row[:2]] = votes.get(row[:2], 0) + row.rawPrediction.toArray()
    actual = probabilities(model, features)
    assert [grove.trees for grove in model.forest.groves] == [25, 5]
    assert actual.keys() == votes.keys()
    assert all(
        np.allclose(actual[key], votes[key] / 30, rtol=0, atol=1e-12) for key in votes
    )


def with_forest_settings(**overrides):
    return replace(SMALL_SETTINGS, forest=replace(SMALL_SETTINGS.forest, **overrides))


def test_scoring_uses_single_scan_without_python_udfs(model, features, capsys):
    model.score(features).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Python" not in plan


def test_materialized_rows_are_scored_at_configured_split_size_without_shuffle(
    spark, model, features, capsys
):
    copies = explode(sequence(lit(1), lit(70_000 // features.count())))
    replicated_df = model.examples(features).coalesce(1).withColumn("copy", copies)
    with settings(spark, {scoring.SCORING_SPLIT_BYTES: 2048}):
        stored = scoring.stored_for_scoring(replicated_df)
    with counted_jobs(spark) as jobs:
        scored = predict(model.forest, model.classes, stored)
    scored.explain()
    assert not jobs and "Exchange" not in capsys.readouterr().out
    assert scored.inputFiles() == stored.inputFiles() and len(stored.inputFiles()) == 1
    tasks = (
        scored.groupBy(spark_partition_id()).agg(count("predicted_winner")).collect()
    )
    assert len(tasks) == 4 and sum(row[1] for row in tasks) == replicated_df.count()
    assert scored.sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_per_grove_scoring_of_large_forest_matches_single_pass(
    model, features, monkeypatch
):
    with_duplicates = features.union(features.limit(3))
    expected = model.score(with_duplicates).collect()
    monkeypatch.setattr(scoring, "_LIGHT_FOREST_NODES", 0)
    monkeypatch.setattr(scoring, "_BYTES_PER_NODE", 10**6)
    scored_by_grove = model.score(with_duplicates)
    folders = {path.rpartition("/")[0] for path in scored_by_grove.inputFiles()}
    assert len(folders) == 1 + len(model.forest.groves)
    assert sorted(scored_by_grove.collect()) == sorted(expected)
    assert model.score(features.limit(0)).isEmpty()


def test_model_is_independent_of_session_config(spark, model, features):
    with settings(spark, {MAX_BROADCAST_BYTES: 1, "spark.sql.shuffle.partitions": 3}):
        actual = probabilities(WinnerModel.train(features, SMALL_SETTINGS), features)
    assert actual == probabilities(model, features)


def test_multi_partition_training_is_accurate_and_deterministic(model, features):
    partitioned_settings = with_forest_settings(
        rows_per_partition=features.count() // 4
    )
    first = WinnerModel.train(features, partitioned_settings)
    second = WinnerModel.train(features.repartition(3), partitioned_settings)
    assert probabilities(first, features) == probabilities(second, features)
    correct_counts = [
        fitted.score(features).filter("predicted_winner = winning_party").count()
        for fitted in (first, model)
    ]
    assert correct_counts[0] >= 0.85 * correct_counts[1]


def test_training_row_cap_limits_forest_size_but_not_scored_rows(features):
    capped = with_forest_settings(trees=10, max_depth=20, max_training_rows=600)
    node_counts = []
    for copies in (20, 200):
        constituency = concat_ws(" ", "constituency", "copy")
        label = pmod(xxhash64(constituency), lit(3)).cast("string")
        df = features.withColumn("copy", explode(sequence(lit(1), lit(copies))))
        df = df.withColumns({"constituency": constituency, "winning_party": label})
        model = WinnerModel.train(df, capped)
        node_counts.append(sum(grove.nodes for grove in model.forest.groves))
        assert model.forest.shape().agg(avg("n_rows_drawn")).first()[
            0
        ] == pytest.approx(600, 0.1)
        assert (
            model.score(df).filter("predicted_winner IS NOT NULL").count() == df.count()
        )
    assert node_counts[1] == pytest.approx(node_counts[0], rel=0.2)


def test_row_cap_downsamples_large_classes_evenly_and_preserves_small_classes(spark):
    sizes = {"rare": 3, "middling": 80, "large": 500}
    rows = [(str(n), "p", label) for label, size in sizes.items() for n in range(size)]
    df = make_df(spark, "constituency string, party string, winning_party string", rows)
    samples = capped_samples(df, 100, seeds=[1, 2])
    for sample in samples:
        assert_rows(class_sizes(sample), [("rare", 3), ("middling", 48), ("large", 48)])
    assert (
        samples[0].intersect(samples[1]).filter("winning_party = 'large'").count() < 15
    )
    assert_rows(
        capped_samples(df.repartition(5), 100, seeds=[2])[0], samples[1].collect()
    )
    assert [sample.count() for sample in capped_samples(df, 583, seeds=[1, 2])] == [583]


def test_each_grove_trains_on_separate_sample_above_row_cap(features, monkeypatch):
    samples_by_seed, original_grow = {}, forest._grow

    def spy_grow(examples, grove):
        samples_by_seed[grove.seed] = {
            tuple(row.features[:2]) for row in examples.collect()
        }
        return original_grow(examples, grove)

    monkeypatch.setattr(forest, "_grow", spy_grow)
    capped = with_forest_settings(
        trees=6, trees_per_grove=2, max_training_rows=features.count() // 3
    )
    model = WinnerModel.train(features, capped)
    first, second, third = samples_by_seed.values()
    assert len(first) == len(second) == len(third) <= capped.forest.max_training_rows
    assert len(first | second | third) > 1.3 * len(first)
    retrained = WinnerModel.train(features.repartition(5), capped)
    assert probabilities(retrained, features) == probabilities(model, features)


def test_too_many_classes_raises_error_naming_max_classes(features):
    with pytest.raises(ValueError, match="max_classes"):
        WinnerModel.train(features, with_forest_settings(max_classes=2))


def test_row_score_is_independent_of_other_rows(model, features):
    subset_scores = probabilities(
        model, features.filter("party = 'Red'").repartition(7)
    )
    assert (
        subset_scores
        and subset_scores.items() <= probabilities(model, features).items()
    )


def test_training_is_independent_of_partitioning_and_row_order(model, features):
    retrained = WinnerModel.train(
        features.repartition(5).sortWithinPartitions("votes_cur"), SMALL_SETTINGS
    )
    assert probabilities(retrained, features) == probabilities(model, features)


def test_save_replaces_model_without_breaking_pinned_readers(
    spark, model, features, tmp_path
):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        WinnerModel.load(spark, folder)
    model.save(folder)
    pinned = WinnerModel.load(spark, folder, pin=f"{folder}/pin")
    one_class = features.withColumn("winning_party", lit("Red"))
    WinnerModel.train(one_class, TrainingSettings(forest=ForestSettings(trees=1))).save(
        folder
    )

    replacement = WinnerModel.load(spark, folder)
    assert replacement.classes == ["Red"]
    assert {
        tuple(probs) for probs in probabilities(replacement, features).values()
    } == {(1.0,)}
    assert (
        WinnerModel.load(spark, folder, pin=f"{folder}/pin").settings
        == pinned.settings
        == SMALL_SETTINGS
    )
    assert probabilities(pinned, features) == probabilities(model, features)


def test_probabilities_sum_to_one_with_empty_bootstrap_samples(features):
    two_rows = features.filter("constituency = 'Hot' AND party IN ('Red', 'Blue')")
    labelled = two_rows.withColumn("winning_party", col("party"))
    model = WinnerModel.train(labelled, SMALL_SETTINGS)
    assert not model.forest.shape().filter("n_rows_drawn = 0").isEmpty()
    assert [
        sum(probs) for probs in probabilities(model, labelled).values()
    ] == pytest.approx([1, 1])


def test_training_on_empty_input_raises(features):
    with pytest.raises(ValueError, match="no labelled rows"):
        WinnerModel.train(features.limit(0), SMALL_SETTINGS)


def test_model_roundtrip_preserves_scores_and_encodings(spark, odd_dir):
    rows = sorted(models.model_roundtrip(spark, odd_dir).collect())
    _, vectors = run_sql(odd_dir, features_sql.INPUT_VECTORS)
    codes = sorted(
        (constituency, party, *inputs[:2], label)
        for constituency, party, inputs, label in vectors
    )
    assert [row[:5] for row in rows] == codes
    assert all(row.predicted_before == row.predicted_after is not None for row in rows)
    assert all(row.confidence_before == row.confidence_after for row in rows)


def test_job_outputs_match_scores_on_edge_case_names(
    spark, odd_dir, model, features, tmp_path
):
    inputs = read_archive(spark, odd_dir), read_table(spark, odd_dir, "party_groups")
    scored = model.score(features).collect()
    model.save(f"{tmp_path}/model")
    forecast_df = forecast(*inputs, f"{tmp_path}/model", f"{tmp_path}/forecast").table
    assert_rows(forecast_df, reference_forecast(scored))
    first_rows = {row.constituency: row for row in sorted(scored, reverse=True)}
    evaluation_df = evaluate(
        *inputs, f"{tmp_path}/model", f"{tmp_path}/evaluation"
    ).table
    assert_rows(
        evaluation_df.select("constituency", "actual_winner", "predicted_winner"),
        [
            (name, row.winning_party, row.predicted_winner)
            for name, row in first_rows.items()
        ],
    )


def reference_feature_contributions(trees, inputs, class_index):
    def probability(node):
        return node.impurityStats[class_index] / sum(node.impurityStats)

    contributions = [0.0] * len(inputs)
    for nodes in trees:
        node = nodes[0]
        while node.leftChild >= 0:
            feature, (threshold,) = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            child = nodes[
                node.leftChild if inputs[feature] <= threshold else node.rightChild
            ]
            contributions[feature] += (probability(child) - probability(node)) / len(
                trees
            )
            node = child
    return sum(probability(nodes[0]) for nodes in trees) / len(trees), contributions


def test_explanation_matches_decision_path_contributions(
    spark, odd_dir, model, features, tmp_path
):
    inputs = read_archive(spark, odd_dir), read_table(spark, odd_dir, "party_groups")
    model.save(f"{tmp_path}/model")
    output = explain(*inputs, f"{tmp_path}/model", f"{tmp_path}/why")
    trees, explanations = {}, {}
    for node in (
        row for table in model.forest.node_tables() for row in table.collect()
    ):
        trees.setdefault(node.tree, {})[node.id] = node
    for row in output.table.collect():
        explanations.setdefault(row.constituency, {})[row.feature_name] = row
    examples = model.examples(features).collect()
    vectors = {(row.constituency, row.party): row.features for row in examples}

    predictions = reference_forecast(model.score(features).collect())
    assert len(explanations) == len(predictions)
    for constituency, winner, confidence, *_ in predictions:
        rows = [explanations[constituency][name] for name in MODEL_INPUTS]
        vector = vectors[constituency, rows[0].party]
        baseline, contributions = reference_feature_contributions(
            trees.values(), vector, model.classes.index(winner)
        )
        assert {row[3:5] for row in rows} == {(winner, confidence)}
        assert [row.feature_value for row in rows] == vector
        assert [row.contribution for row in rows] == pytest.approx(
            contributions, abs=1e-12
        )
        assert (
            rows[0].baseline
            == pytest.approx(baseline)
            == confidence - sum(contributions)
        )
        by_magnitude = sorted(rows, key=lambda row: -abs(row.contribution))
        assert [row.contribution_rank for row in by_magnitude] == list(range(1, 28))
    assert output.reports["deciding_inputs"].agg(F.sum("n_calls_led")).first()[
        0
    ] == len(predictions)


def test_forecast_from_projection_scores_extended_archive(spark, odd_dir, model):
    groups = read_table(spark, odd_dir, "party_groups")
    _, extended = run_sql(odd_dir, projection_sql.ARCHIVE_WITH_PROJECTION)
    projected = build_features(
        make_df(spark, RESULTS_SCHEMA, extended), groups, Periods(2021, 2026)
    )
    actual = forecast_from_projection(read_archive(spark, odd_dir), groups, model)
    assert_rows(
        actual.drop("trend_winner"),
        reference_forecast(model.score(projected).collect()),
    )


def test_logistic_baseline_fits_on_train_split_only(spark):
    rng, classes = Random(2), ["", "Red", "𝒜"]
    rows = [
        (
            str(n),
            "p",
            classes[label],
            split,
            [50.0 * (n % 3) + rng.random(), 1.0],
            label,
        )
        for n in range(90)
        for split, label in [("train", n % 3) if n < 30 else ("test", 0)]
    ]
    schema = """constituency string, party string, winning_party string, data_split string,
                 features array<double>, target_encoded bigint"""
    scored = logistic_baseline(make_df(spark, schema, rows), classes)
    expected = [(str(n), classes[n % 3]) for n in range(90)]
    assert_rows(scored.select("constituency", "predicted_winner"), expected)
