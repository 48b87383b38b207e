"""Queries that train, score and inspect the winner model.

``run_training`` always fits and saves a model. Queries that need the saved model load the one
this application last trained on the same input files, training it first if none exists.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.config import TrainingSettings
from tallycast.core.files import CommitLog, fingerprint
from tallycast.core.workspace import (
    get_application_folder,
    keeps_only_result,
    materialize,
    new_output_folder,
    releases_scratch,
    new_scratch_folder,
)
from tallycast.ml.encoding import ENCODED_COLUMNS, encode
from tallycast.ml.model import WinnerModel, training_features
from tallycast.operators import odds
from tallycast.operators.features import build_features
from tallycast.plans import (
    end_to_end,
    evaluation,
    experiments,
    forecast,
    review,
    training,
)
from tallycast.schemas import CANDIDACY_KEY
from tallycast.sources.tables import read_archive, read_sheets, read_table, table_path

_LABELLED_COLUMNS = (*CANDIDACY_KEY, "winning_party")


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_archive(spark, data_dir), read_table(spark, data_dir, "party_groups")


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(*_inputs(spark, data_dir))


def _get_model_folder(spark: SparkSession, data_dir: str) -> str:
    table_paths = [
        table_path(data_dir, name) for name in ("contest_results", "party_groups")
    ]
    version = sha256(
        repr([fingerprint(spark, path) for path in table_paths]).encode()
    ).hexdigest()
    return f"{get_application_folder(spark)}/model-{version}"


@releases_scratch
def saved_model_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the default model's folder for ``data_dir``, training the model if it is missing."""
    folder = _get_model_folder(spark, data_dir)
    if CommitLog(spark, folder).latest() is None:
        settings = TrainingSettings()
        features_df = training_features(*_inputs(spark, data_dir), settings)
        WinnerModel.train(features_df, settings).save(folder)
    return folder


def get_tuned_model_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the folder where ``tune_forest`` saves its best model, for ``WinnerModel.load``."""
    return f"{_get_model_folder(spark, data_dir)}-tuned"


def _load_saved_model(spark: SparkSession, data_dir: str) -> WinnerModel:
    return WinnerModel.load(spark, saved_model_folder(spark, data_dir))


@keeps_only_result
def run_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the winner model, and return each feature row's split and prediction."""
    output = training.train(
        *_inputs(spark, data_dir), _get_model_folder(spark, data_dir)
    )
    return output.table.select(*_LABELLED_COLUMNS, "data_split", "predicted_winner")


def run_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model and return the actual and predicted winner per constituency."""
    model_dir = saved_model_folder(spark, data_dir)
    output_dir = new_output_folder(spark, "evaluation")
    return evaluation.evaluate(*_inputs(spark, data_dir), model_dir, output_dir).table


def run_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's forecast per constituency, read back from the published CSV."""
    model_dir = saved_model_folder(spark, data_dir)
    output_dir = new_output_folder(spark, "forecast")
    return forecast.forecast(*_inputs(spark, data_dir), model_dir, output_dir).table


@keeps_only_result
def explain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions to the predicted winner's probability per constituency."""
    return forecast.explain_calls(
        *_inputs(spark, data_dir), _load_saved_model(spark, data_dir)
    )


def run_forecast_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published forecast and the trend and incumbent baselines against the count."""
    model_dir = saved_model_folder(spark, data_dir)
    forecast_dir = new_output_folder(spark, "forecast")
    forecast.forecast(*_inputs(spark, data_dir), model_dir, forecast_dir)
    return review.review_forecast(
        read_archive(spark, data_dir),
        read_table(spark, data_dir, "count_updates"),
        f"{forecast_dir}/forecast",
        new_output_folder(spark, "review"),
    ).table


@keeps_only_result
def seat_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's expected seats, likely range and majority probability per party."""
    model = _load_saved_model(spark, data_dir)
    return odds.seat_odds(model.score(_load_features(spark, data_dir)), model.classes)


@keeps_only_result
def run_sheets_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs from the raw sheets and return the forecast with previous winners."""
    return end_to_end.sheets_to_forecast(
        lambda: read_sheets(spark, data_dir),
        read_table(spark, data_dir, "party_groups"),
        new_output_folder(spark, "end-to-end"),
    )


@keeps_only_result
def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's class probabilities and prediction for each current candidacy."""
    scored_df = _load_saved_model(spark, data_dir).score(
        _load_features(spark, data_dir)
    )
    return scored_df.select(
        *_LABELLED_COLUMNS,
        "predicted_code",
        "predicted_winner",
        "prediction_confidence",
        "probabilities",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's features ranked by importance."""
    return _load_saved_model(spark, data_dir).feature_importance()


def forest_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return node, leaf and training row counts and the smallest leaf size per saved tree."""
    return _load_saved_model(spark, data_dir).forest.shape()


@keeps_only_result
def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and return each candidacy's prediction before and after a save and reload."""
    features_df = materialize(_load_features(spark, data_dir))
    folder = new_scratch_folder(spark, "model")
    fitted_model = WinnerModel.train(features_df, TrainingSettings())
    fitted_model.save(folder)
    loaded_model = WinnerModel.load(spark, folder)
    before_df, after_df = (
        model.score(features_df).select(
            *_LABELLED_COLUMNS,
            col("predicted_winner").alias(f"predicted_{suffix}"),
            col("prediction_confidence").alias(f"confidence_{suffix}"),
        )
        for suffix, model in (("before", fitted_model), ("after", loaded_model))
    )
    encoded_df = encode(
        features_df.select(*_LABELLED_COLUMNS),
        loaded_model.encoders,
        list(ENCODED_COLUMNS),
    )
    return (
        encoded_df.join(before_df, list(_LABELLED_COLUMNS))
        .join(after_df, list(_LABELLED_COLUMNS))
        .select(
            *CANDIDACY_KEY,
            *[f"{name}_encoded" for name in ENCODED_COLUMNS],
            "predicted_before",
            "predicted_after",
            "confidence_before",
            "confidence_after",
        )
    )


@keeps_only_result
def forecast_from_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's predictions on projected votes with the trend baseline's winners."""
    model = _load_saved_model(spark, data_dir)
    return forecast.forecast_from_projection(*_inputs(spark, data_dir), model)


@keeps_only_result
def forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the current election from earlier ones only and compare with the actual results."""
    return experiments.backtest(
        *_inputs(spark, data_dir), new_output_folder(spark, "backtest")
    ).table


@keeps_only_result
def grouped_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidacy's out-of-fold prediction, with folds grouped by constituency."""
    output = experiments.cross_validate(
        *_inputs(spark, data_dir), new_output_folder(spark, "folds")
    )
    return output.table.select(*_LABELLED_COLUMNS, "fold", "predicted_winner")


@keeps_only_result
def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidacy with a logistic regression fitted on the forest's training rows."""
    model = _load_saved_model(spark, data_dir)
    folder = new_output_folder(spark, "baseline")
    output = experiments.compare_with_logistic(*_inputs(spark, data_dir), model, folder)
    return output.table.select(
        *_LABELLED_COLUMNS, "data_split", "predicted_winner", "prediction_confidence"
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest and return the holdout accuracy of each hyperparameter combination.

    The best model is saved to the path returned by ``get_tuned_model_folder``.
    """
    return experiments.tune(
        *_inputs(spark, data_dir), get_tuned_model_folder(spark, data_dir)
    ).table
