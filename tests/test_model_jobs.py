"""Tests for training, evaluation and forecasting with the default model on the supplied tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql.functions import concat, lit

from tallycast.ml.encoding import MODEL_INPUTS
from tallycast.ml.model import WinnerModel
from tallycast.plans.evaluation import evaluate
from tallycast.plans.forecast import forecast
from tallycast.queries import models, projection_sql, standings_sql
from tallycast.sources.tables import read_archive, read_table
from tests.helpers import assert_rows, reference_forecast, mean_recall, run_sql


@pytest.fixture(scope="module")
def trained(spark, supplied_dir):
    return models.run_training(spark, supplied_dir).collect()


@pytest.fixture(scope="module")
def model_folder(spark, supplied_dir, trained):
    return models.saved_model_folder(spark, supplied_dir)


@pytest.fixture(scope="module")
def scored(spark, supplied_dir, trained):
    return models.score_rows(spark, supplied_dir).collect()


@pytest.fixture
def inputs(spark, supplied_dir):
    return read_archive(spark, supplied_dir), read_table(
        spark, supplied_dir, "party_groups"
    )


def test_training_meets_recall_threshold_and_report_matches_output(
    spark, trained, model_folder
):
    report = spark.read.csv(
        f"{model_folder}/reports/split_accuracy", header=True
    ).collect()
    reported = {row.data_split: (int(row.n_rows), int(row.n_correct)) for row in report}
    for split in ("train", "test"):
        rows = [row for row in trained if row.data_split == split]
        assert mean_recall(rows)[0] >= 0.8
        n_correct = sum(row.predicted_winner == row.winning_party for row in rows)
        assert reported[split] == (len(rows), n_correct)


def test_saved_forest_matches_default_hyperparameters(
    spark, supplied_dir, model_folder
):
    shape = models.forest_shape(spark, supplied_dir).collect()
    assert sorted(row.tree for row in shape) == list(range(200))
    assert min(row.smallest_leaf for row in shape) == 5
    assert all(row.n_nodes == 2 * row.n_leaves - 1 for row in shape)
    forest = WinnerModel.load(spark, model_folder).forest
    grove = RandomForestClassificationModel.load(
        f"{forest.folder}/{forest.groves[0].name}"
    )
    assert max(tree.depth for tree in grove.trees) == 20
    assert len({tuple(g.importances) for g in forest.groves}) == len(forest.groves)


def test_scores_are_probabilities_over_sorted_classes(scored, trained):
    classes = sorted({row.winning_party for row in scored})
    for row in scored:
        assert len(row.probabilities) == len(classes) and min(row.probabilities) >= 0
        assert sum(row.probabilities) == pytest.approx(1)
        assert row.predicted_code == np.argmax(row.probabilities)
        assert row.predicted_winner == classes[row.predicted_code]
        assert row.prediction_confidence == max(row.probabilities)
    assert sorted((*row[:2], row.predicted_winner) for row in scored) == sorted(
        (*row[:2], row.predicted_winner) for row in trained
    )


def test_importances_sum_to_one_and_are_zero_for_constant_feature(
    spark, supplied_dir, trained
):
    rows = sorted(
        models.feature_importance(spark, supplied_dir).collect(), key=lambda r: r.slot
    )
    assert tuple(row.feature_name for row in rows) == MODEL_INPUTS
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert rows[MODEL_INPUTS.index("contested_cur")].importance == 0
    ranked = sorted(rows, key=lambda row: -row.importance)
    assert [row[3:] for row in ranked] == [(rank, rank <= 10) for rank in range(1, 28)]


def test_evaluation_matches_scored_rows(inputs, model_folder, scored, tmp_path):
    first_rows = {row.constituency: row for row in sorted(scored, reverse=True)}
    n_rows = Counter(row.constituency for row in scored)
    n_correct = Counter(
        row.constituency for row in scored if row.predicted_winner == row.winning_party
    )
    expected = [
        (
            name,
            actual,
            predicted,
            int(actual == predicted),
            n_rows[name],
            n_correct[name],
        )
        for name, _, actual, _, predicted, *_ in first_rows.values()
    ]
    output = evaluate(*inputs, model_folder, str(tmp_path))
    assert_rows(output.table, expected)
    reports = output.reports
    assert (
        reports["row_accuracy"].filter("data_split = 'all'").first().n_correct
        == n_correct.total()
    )
    by_first_row = reports["contest_accuracy"].filter("pick = 'first'").first()
    assert by_first_row.n_correct == sum(row[3] for row in expected)
    assert_class_reports(reports, scored)
    samples = [
        (correct, rank, *row[:3])
        for correct in (0, 1)
        for rank, row in enumerate(
            sorted(r for r in expected if r[3] == correct)[:10], 1
        )
    ]
    assert_rows(reports["outcome_samples"].drop("model_name"), samples)


def assert_class_reports(reports, scored):
    def compute_metrics(tp, predicted, support):
        return tp / max(predicted, 1), tp / support, 2 * tp / (predicted + support)

    confusion = Counter((row.winning_party, row.predicted_winner) for row in scored)
    actual = Counter(row.winning_party for row in scored)
    predicted = Counter(row.predicted_winner for row in scored)
    top = sorted(actual, key=lambda name: (-actual[name], name))[:10]
    matrix = reports["confusion_matrix"].select(
        "actual_party", "predicted_party", "n_rows"
    )
    assert_rows(
        matrix, [(label, pred, confusion[label, pred]) for label in top for pred in top]
    )

    counts = np.array(
        [(confusion[name, name], predicted[name], actual[name]) for name in top]
    )
    per_class = [compute_metrics(*class_counts) for class_counts in counts]
    support = counts[:, 2]
    assert_rows(
        reports["class_report"].drop("model_name"),
        [(name, n + 1, *per_class[n], support[n]) for n, name in enumerate(top)],
    )
    averages = {
        "micro": compute_metrics(*counts.sum(axis=0)),
        "macro": np.mean(per_class, axis=0),
        "weighted": np.average(per_class, axis=0, weights=support),
    }
    assert_rows(
        reports["class_averages"].drop("model_name"),
        [(kind, *values, support.sum()) for kind, values in averages.items()],
    )


def test_forecast_matches_scored_rows(inputs, model_folder, scored, tmp_path):
    output = forecast(*inputs, model_folder, str(tmp_path))
    expected = reference_forecast(scored)
    assert_rows(output.table, expected)
    seats = output.reports["seats"].select("predicted_winning_party", "seats")
    assert_rows(seats, Counter(row[1] for row in expected).items())
    confidences = [row[2] for row in expected]
    summary = len(confidences), np.mean(confidences), min(confidences), max(confidences)
    assert_rows(output.reports["confidence"].drop("model_name"), [summary])
    extremes = [
        (name, rank, *row[:3])
        for name, sign in (("most", -1), ("least", 1))
        for rank, row in enumerate(
            sorted(expected, key=lambda r: (sign * r[2], r[0]))[:10], 1
        )
    ]
    assert_rows(output.reports["confidence_extremes"].drop("model_name"), extremes)


def test_review_contains_saved_model_forecast_and_actual_winners(
    spark, supplied_dir, scored
):
    review_df = models.run_forecast_review(spark, supplied_dir)
    forecast_df = review_df.filter("review_status <> 'not_forecast'")
    assert_rows(
        forecast_df.select("constituency", "predicted_winning_party", "confidence"),
        [row[:3] for row in reference_forecast(scored)],
    )
    _, winners = run_sql(supplied_dir, standings_sql.COUNTED_WINNERS)
    counted_df = review_df.filter("review_status <> 'not_counted'")
    expected = [(row[0], row[2]) for row in winners if row[1] == 2026]
    assert_rows(counted_df.select("constituency", "actual_winner"), expected)


def test_expected_seats_sum_to_total_seats(spark, supplied_dir, scored):
    odds = models.seat_odds(spark, supplied_dir).collect()
    predictions = reference_forecast(scored)
    predicted_seats = Counter(row[1] for row in predictions)
    assert {row.party for row in odds} == {row.winning_party for row in scored}
    assert all(row.seats_called == predicted_seats[row.party] for row in odds)
    assert sum(row.expected_seats for row in odds) == pytest.approx(len(predictions))
    assert all(
        row.seats_low <= row.expected_seats <= row.seats_high + 1 for row in odds
    )


def test_tuning_includes_production_settings_and_saves_best_model(spark, odd_dir):
    trials = models.tune_forest(spark, odd_dir).collect()
    assert (200, 20, 5) in [row[:3] for row in trials]
    (best,) = [row for row in trials if row.is_best]
    assert best.balanced_accuracy == max(row.balanced_accuracy for row in trials)
    saved = WinnerModel.load(
        spark, models.get_tuned_model_folder(spark, odd_dir)
    ).settings.forest
    assert (saved.trees, saved.max_depth, saved.min_leaf_rows) == best[:3]


@pytest.mark.parametrize("job", [evaluate, forecast])
def test_jobs_fail_on_unseen_constituency_before_writing(
    inputs, model_folder, tmp_path, job
):
    results, groups = inputs
    renamed = results.withColumn("constituency", concat("constituency", lit("!")))
    with pytest.raises(PySparkException, match="constituency encoder has not seen"):
        job(renamed, groups, model_folder, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_forecast_from_projection_includes_trend_winner(spark, supplied_dir, scored):
    predictions = models.forecast_from_projection(spark, supplied_dir).collect()
    _, trend = run_sql(
        supplied_dir,
        f"""SELECT constituency, count(*), winning_party
            FROM ({projection_sql.ARCHIVE_WITH_PROJECTION}) WHERE year = 2026 GROUP BY ALL""",
    )
    assert sorted((row.constituency, *row[4:]) for row in predictions) == sorted(trend)
    classes = {row.winning_party for row in scored}
    assert all(row.predicted_winning_party in classes for row in predictions)
    assert all(1 / len(classes) <= row.confidence <= 1 for row in predictions)
    assert (
        np.mean(
            [row.predicted_winning_party == row.trend_winner for row in predictions]
        )
        > 0.5
    )


def test_logistic_baseline_beats_chance_but_not_forest(spark, supplied_dir, trained):
    rows = models.logistic_baseline(spark, supplied_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(row[:4] for row in trained)
    baseline_recall, n_classes = mean_recall(
        row for row in rows if row.data_split == "test"
    )
    forest_recall, _ = mean_recall(row for row in trained if row.data_split == "test")
    assert 2 / n_classes <= baseline_recall < forest_recall
