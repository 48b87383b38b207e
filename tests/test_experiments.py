"""Tests that holdout scores beat chance and that held-out data does not leak into training."""

import itertools
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, when

from tallycast.config import ForestSettings, TrainingSettings
from tallycast.ml.model import WinnerModel
from tallycast.plans import experiments
from tallycast.queries import standings_sql
from tallycast.schemas import PARTY_GROUPS_SCHEMA, RESULTS_SCHEMA
from tallycast.sources.tables import read_archive, read_table
from tests.helpers import make_df, mean_recall, run_sql

SMALL_SETTINGS = TrainingSettings(
    forest=ForestSettings(trees=20, max_depth=6, min_leaf_rows=1)
)


def read_inputs(spark, data_dir):
    return read_archive(spark, data_dir), read_table(spark, data_dir, "party_groups")


def test_backtest_beats_chance_without_data_leakage(spark, supplied_dir, tmp_path):
    results, party_groups = read_inputs(spark, supplied_dir)
    output = experiments.backtest(results, party_groups, str(tmp_path))
    rows = sorted(output.table.collect())
    report = output.reports["backtest_accuracy"].first()
    _, swings = run_sql(supplied_dir, standings_sql.CONSTITUENCY_SWINGS)
    assert [row[:3] for row in rows] == sorted((row[0], *row[2:4]) for row in swings)
    recall, n_classes = mean_recall(rows, "actual_winner")
    assert recall >= 2 / n_classes
    incumbent_wins = sum(row.incumbent == row.actual_winner for row in rows)
    assert report.incumbent_accuracy == incumbent_wins / len(rows)

    negated_votes = when(col("year") == 2021, -col("votes")).otherwise(col("votes"))
    perturbed = experiments.backtest(
        results.withColumn("votes", negated_votes), party_groups, str(tmp_path)
    )
    assert [row[3:] for row in sorted(perturbed.table.collect())] == [
        row[3:] for row in rows
    ]


def test_cross_validation_holds_out_whole_constituencies(spark, supplied_dir, tmp_path):
    output = experiments.cross_validate(
        *read_inputs(spark, supplied_dir), str(tmp_path)
    )
    rows = output.table.collect()
    fold_assignments = {(row.constituency, row.fold) for row in rows}
    assert len(fold_assignments) == len(dict(fold_assignments))
    fold_sizes = Counter(fold for _, fold in fold_assignments)
    assert (
        sorted(fold_sizes) == [0, 1, 2, 3, 4]
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )
    for fold in fold_sizes:
        training_labels = {row.winning_party for row in rows if row.fold != fold}
        assert {
            row.predicted_winner for row in rows if row.fold == fold
        } <= training_labels
    recall, n_classes = mean_recall(rows)
    assert recall >= 2 / n_classes
    fold_metrics = output.reports["fold_row_accuracy"].collect()
    assert len(fold_metrics) == 5 and sum(row.n_rows for row in fold_metrics) == len(
        rows
    )


def test_tuning_saves_model_with_best_hyperparameters(spark, supplied_dir, tmp_path):
    stump = ForestSettings(trees=1, max_depth=1)
    deep_forest = ForestSettings(trees=15, max_depth=8)
    output = experiments.tune(
        *read_inputs(spark, supplied_dir),
        str(tmp_path),
        candidates=[stump, deep_forest],
    )
    best, worst = output.table.collect()
    assert (best.trees, best.is_best, worst.is_best) == (15, 1, 0)
    assert best.balanced_accuracy > worst.balanced_accuracy
    assert WinnerModel.load(spark, str(tmp_path)).settings.forest == deep_forest


@pytest.fixture(scope="module")
def strongholds(spark):
    """Build a synthetic archive with a fixed winner per constituency, plus some edge-case rows."""
    rng = Random(5)
    parties = ["Red", "", 'The "Gold", Ltd']
    rows = []
    for constituency_id, year in itertools.product(range(60), (2006, 2011, 2016, 2021)):
        winner = Random(constituency_id).choice(parties)
        for party in parties:
            votes = rng.randrange(500, 600) if party == winner else rng.randrange(200)
            rows.append(
                (
                    f"東 {constituency_id}",
                    year,
                    party,
                    votes,
                    1000 + parties.index(winner),
                    winner,
                )
            )
    rows += rows[:30] + [
        ("Void", 2021, "Red", None, 0, None),
        ("New", 2021, "Red", 0, 0, "Rare"),
    ]
    return make_df(spark, RESULTS_SCHEMA, rows), make_df(spark, PARTY_GROUPS_SCHEMA, [])


def test_backtest_predicts_stronghold_winners(strongholds, tmp_path):
    rows = experiments.backtest(
        *strongholds, str(tmp_path), SMALL_SETTINGS
    ).table.collect()
    assert len(rows) == 60
    assert mean_recall(rows, "actual_winner")[0] > 0.95


def test_cross_validation_cannot_predict_class_unique_to_one_constituency(
    strongholds, tmp_path
):
    rows = experiments.cross_validate(
        *strongholds, str(tmp_path), SMALL_SETTINGS, folds=2
    ).table.collect()
    assert [row.predicted_winner for row in rows if row.winning_party == "Rare"] != [
        "Rare"
    ]
    assert len(rows) == 181
    assert mean_recall(row for row in rows if row.winning_party != "Rare")[0] > 0.9
