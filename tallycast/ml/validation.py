"""Model validation that guards against data leakage.

The standard split puts rows from one contest in both train and test, and the features describe the
result being predicted. These checks hold out whole constituencies, or a whole election, instead.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tallycast.config import ForestSettings, TrainingSettings
from tallycast.core.frames import union_all
from tallycast.core.session import run_concurrently
from tallycast.core.workspace import materialize
from tallycast.functions.measures import safe_divide
from tallycast.functions.ordering import CONFIDENCE_ORDER, first_row
from tallycast.ml.encoding import (
    assemble_examples,
    assemble_features,
    class_names,
    fit_encoders,
)
from tallycast.ml.forest import Forest, fit_forest, fit_forests, fit_parallelism
from tallycast.ml.model import predict
from tallycast.ml.scoring import stored_for_scoring
from tallycast.ml.splits import LABEL, with_folds
from tallycast.operators.evaluation import is_correct
from tallycast.operators.features import build_features
from tallycast.operators.results import period_slice
from tallycast.operators.standings import contest_leaders
from tallycast.schemas import CANDIDACY_KEY
from tallycast.skew import lookup


def _examples_with_folds(
    features: DataFrame, n_folds: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    encoders = materialize(fit_encoders(features))
    examples = assemble_examples(with_folds(features, n_folds, seed), encoders)
    return stored_for_scoring(examples), encoders


def grouped_cross_validation(
    features: DataFrame, settings: ForestSettings, n_folds: int
) -> DataFrame:
    """Return out-of-fold predictions for every row, with folds grouped by constituency."""
    spark = features.sparkSession
    examples, encoders = _examples_with_folds(features, n_folds, settings.seed)
    classes = class_names(encoders, settings.max_classes)

    def predict_fold(fold: int) -> DataFrame:
        forest = fit_forest(
            examples.filter(col("fold") != fold), len(classes), settings
        )
        scored = predict(forest, classes, examples.filter(col("fold") == fold))
        return materialize(scored.drop("probabilities"))

    parallelism = fit_parallelism(spark, examples.count(), settings)
    return union_all(
        *run_concurrently(spark, predict_fold, range(n_folds), parallelism)
    )


def score_settings(
    features: DataFrame, candidates: Sequence[ForestSettings], n_folds: int, seed: int
) -> list[dict]:
    """Return each hyperparameter set with its metrics on one held-out fold of constituencies.

    ``balanced_accuracy`` is macro-averaged recall, the metric that the class weights target.
    """
    examples, encoders = _examples_with_folds(features, n_folds, seed)
    classes = class_names(
        encoders, min(settings.max_classes for settings in candidates)
    )
    is_held_out = col("fold") == 0

    def evaluate_forest(forest: Forest) -> dict:
        per_class = (
            predict(forest, classes, examples.filter(is_held_out))
            .groupBy(LABEL)
            .agg(count("*").alias("rows"), count_if(is_correct()).alias("hits"))
        )
        overall = per_class.agg(
            F.sum("rows").alias("n_held_out"),
            safe_divide(F.sum("hits"), F.sum("rows")).alias("accuracy"),
            avg(safe_divide("hits", "rows")).alias("balanced_accuracy"),
        )
        return overall.first().asDict()

    forests = fit_forests(examples.filter(~is_held_out), len(classes), candidates)
    scores = run_concurrently(features.sparkSession, evaluate_forest, forests)
    return [asdict(settings) | metrics for settings, metrics in zip(candidates, scores)]


def forward_backtest(
    results: DataFrame, party_groups: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Predict the current election from earlier data, returning predicted and actual winners.

    The forest is trained to predict the previous election's leaders from the two elections before
    it, then applied one election later. The current election is used only as ground truth.
    """
    periods = settings.periods

    def get_leaders(year: int, output_col: str) -> DataFrame:
        leaders = contest_leaders(period_slice(results, year))
        return leaders.select("constituency", col("leader").alias(output_col))

    def build_lagged_features(elections_ago: int) -> DataFrame:
        lagged_periods = periods.shifted(-elections_ago)
        return materialize(
            build_features(
                results, party_groups, lagged_periods, settings.features
            ).drop(LABEL)
        )

    incumbents = materialize(get_leaders(periods.prev, LABEL))
    train_features, test_features = run_concurrently(
        results.sparkSession, build_lagged_features, [2, 1]
    )
    train = lookup(train_features, incumbents, ["constituency"], "inner")
    encoder_input = train.select(*CANDIDACY_KEY, LABEL).unionByName(
        test_features.select(*CANDIDACY_KEY), allowMissingColumns=True
    )
    encoders = materialize(fit_encoders(encoder_input))
    classes = class_names(encoders, settings.forest.max_classes)
    examples = materialize(assemble_examples(train, encoders))
    forest = fit_forest(examples, len(classes), settings.forest)
    predictions = (
        predict(forest, classes, assemble_features(test_features, encoders))
        .groupBy("constituency")
        .agg(first_row([*CONFIDENCE_ORDER, "predicted_winner"]).alias("call"))
    )
    return (
        predictions.join(incumbents, "constituency")
        .join(get_leaders(periods.cur, "actual_winner"), "constituency")
        .select(
            "constituency",
            col(LABEL).alias("incumbent"),
            "actual_winner",
            "call.predicted_winner",
            col("call.prediction_confidence").alias("confidence"),
        )
    )
