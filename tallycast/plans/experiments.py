"""Model validation jobs: backtesting, cross-validation, a linear baseline and tuning."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, format_string, lit

from tallycast.config import ForestSettings, TrainingSettings
from tallycast.core.frames import create_local_df
from tallycast.core.workspace import materialize, releases_scratch
from tallycast.functions.measures import flag
from tallycast.ml import validation
from tallycast.ml.baseline import logistic_baseline
from tallycast.ml.model import WinnerModel, training_features
from tallycast.operators.evaluation import (
    contest_accuracy,
    contest_outcomes,
    row_accuracy,
)
from tallycast.plans.output import JobOutput, Report, publish_reports
from tallycast.plans.training import materialize_predictions

# Smaller than the production forest, because these models are fitted only for evaluation.
HELD_OUT_SETTINGS = TrainingSettings(forest=ForestSettings(trees=50, max_depth=10))
# Ranges from cheap forests to the production configuration, which comes last.
TUNING_GRID = tuple(
    ForestSettings(trees=trees, max_depth=depth, min_leaf_rows=min_leaf_rows)
    for trees, depth, min_leaf_rows in product((50, 200), (10, 20), (25, 5))
)
FOLDS = 5


def backtest(
    results: DataFrame,
    party_groups: DataFrame,
    output: str,
    settings: TrainingSettings = HELD_OUT_SETTINGS,
) -> JobOutput:
    """Predict the current election from earlier ones and compare with an incumbent baseline."""
    predictions = materialize(
        validation.forward_backtest(results, party_groups, settings)
    )
    actual = col("actual_winner")
    accuracy = predictions.agg(
        count("*").alias("n_contests"),
        avg(flag(col("predicted_winner") == actual)).alias("model_accuracy"),
        avg(flag(col("incumbent") == actual)).alias("incumbent_accuracy"),
    )
    return JobOutput(
        predictions, publish_reports(output, backtest_accuracy=Report(accuracy))
    )


def cross_validate(
    results: DataFrame,
    party_groups: DataFrame,
    output: str,
    settings: TrainingSettings = HELD_OUT_SETTINGS,
    folds: int = FOLDS,
) -> JobOutput:
    """Run cross-validation grouped by constituency and report row and contest accuracy per fold."""
    features = training_features(results, party_groups, settings)
    scored = validation.grouped_cross_validation(features, settings.forest, folds)
    per_fold = scored.withColumn("model_name", format_string("fold %d", "fold"))
    reports = publish_reports(
        output,
        fold_row_accuracy=Report(
            row_accuracy(per_fold.withColumn("data_split", lit("")))
        ),
        fold_contest_accuracy=Report(contest_accuracy(contest_outcomes(per_fold))),
    )
    return JobOutput(scored, reports)


def compare_with_logistic(
    results: DataFrame, party_groups: DataFrame, model: WinnerModel, output: str
) -> JobOutput:
    """Fit the logistic baseline on the forest's data split and report both models' accuracy."""
    features = training_features(results, party_groups, model.settings)
    baseline = logistic_baseline(model.examples(features), model.classes)
    scored = materialize_predictions(baseline, "logistic")
    combined = scored.unionByName(
        materialize_predictions(model.score_labelled(features))
    )
    reports = publish_reports(
        output, split_accuracy=Report(row_accuracy(combined), ["data_split"])
    )
    return JobOutput(scored.drop("model_name"), reports)


@releases_scratch
def tune(
    results: DataFrame,
    party_groups: DataFrame,
    model_folder: str,
    settings: TrainingSettings = TrainingSettings(),
    candidates: Sequence[ForestSettings] = TUNING_GRID,
) -> JobOutput:
    """Evaluate hyperparameters on held-out constituencies, then train and save the best model.

    Selects the candidate with the highest balanced accuracy; ties go to the earlier candidate.
    """
    features = training_features(results, party_groups, settings)
    scores = validation.score_settings(features, candidates, FOLDS, settings.split.seed)
    best_index = max(
        range(len(scores)), key=lambda index: scores[index]["balanced_accuracy"]
    )
    WinnerModel.train(features, replace(settings, forest=candidates[best_index])).save(
        model_folder
    )
    scores_df = create_local_df(
        results.sparkSession,
        [
            score | {"is_best": int(index == best_index)}
            for index, score in enumerate(scores)
        ],
        "trees int, max_depth int, min_leaf_rows int, n_held_out bigint, accuracy double, "
        "balanced_accuracy double, is_best int",
    )
    reports = publish_reports(
        model_folder, tuning=Report(scores_df, ["-balanced_accuracy"])
    )
    return JobOutput(reports["tuning"], reports)
