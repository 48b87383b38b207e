"""The winner model: a forest with its encoders, holdout cutoffs and training settings."""

from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, get, lit

from tallycast.config import TrainingSettings
from tallycast.core.files import CommitLog
from tallycast.core.frames import create_local_df
from tallycast.core.session import side_by_side
from tallycast.core.workspace import materialize, materialize_without_dictionary
from tallycast.ml.encoding import (
    MODEL_INPUTS,
    assemble_examples,
    assemble_features,
    class_names,
    fit_encoders,
    restrict_constituencies,
)
from tallycast.ml.forest import Forest, Subforest, fit_forest
from tallycast.ml.scoring import stored_for_scoring
from tallycast.ml.splits import holdout_cutoffs, with_split
from tallycast.operators.features import build_features
from tallycast.sources.keyed import write_sorted


def with_prediction(df: DataFrame, classes: list[str]) -> DataFrame:
    """Add the code, name and probability of the most likely class in ``probabilities``."""
    confidence = array_max("probabilities")
    class_index = array_position("probabilities", confidence) - 1
    return df.withColumns(
        {
            "predicted_code": class_index,
            "predicted_winner": get(lit(classes), class_index.cast("int")),
            "prediction_confidence": confidence,
        }
    )


def predict(forest: Forest, classes: list[str], assembled_df: DataFrame) -> DataFrame:
    """Add the forest's probabilities and prediction to assembled rows, and drop ``features``."""
    return with_prediction(forest.with_probabilities(assembled_df), classes).drop(
        "features"
    )


def training_features(
    results: DataFrame, party_groups: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Build the labelled feature table for ``settings`` and materialize it for reuse."""
    features = build_features(
        results, party_groups, settings.periods, settings.features
    )
    return materialize_without_dictionary(features)


@dataclass(frozen=True)
class WinnerModel:
    """Predicts the winner of a candidacy's contest from the candidacy's features."""

    forest: Forest
    encoders: DataFrame
    classes: list[str]
    cutoffs: DataFrame
    settings: TrainingSettings

    @classmethod
    def train(cls, features: DataFrame, settings: TrainingSettings) -> "WinnerModel":
        """Fit the encoders on all rows, and the forest on the train rows of a stratified split."""
        return cls.train_on_examples(features, settings)[0]

    @classmethod
    def train_on_examples(
        cls, features: DataFrame, settings: TrainingSettings
    ) -> tuple["WinnerModel", DataFrame]:
        """Like ``train``, but also return the materialized ``examples`` of both splits."""

        def encode_features() -> tuple[DataFrame, list[str], DataFrame]:
            encoders = materialize(fit_encoders(features))
            classes = class_names(encoders, settings.forest.max_classes)
            return (
                encoders,
                classes,
                stored_for_scoring(assemble_examples(features, encoders)),
            )

        # Run concurrently: the cutoffs take a long chain of small jobs that leave most cores idle.
        (encoders, classes, assembled_df), cutoffs = side_by_side(
            features.sparkSession,
            encode_features,
            lambda: materialize(holdout_cutoffs(features, settings.split)),
        )
        examples_df = with_split(assembled_df, cutoffs, settings.split)
        train_df = examples_df.filter(col("data_split") == "train")
        forest = fit_forest(train_df, len(classes), settings.forest)
        return cls(forest, encoders, classes, cutoffs, settings), examples_df

    def limited_to(self, df: DataFrame) -> "WinnerModel":
        """Return a copy with encoders filtered to the constituencies in ``df``, for small batches."""
        return replace(
            self, encoders=materialize(restrict_constituencies(self.encoders, df))
        )

    def examples(self, features: DataFrame) -> DataFrame:
        """Assemble labelled rows and add the ``data_split`` they were assigned in training."""
        split_df = with_split(features, self.cutoffs, self.settings.split)
        return assemble_examples(split_df, self.encoders)

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with predictions. Fails on an unseen location or party."""
        return predict(
            self.forest, self.classes, assemble_features(features, self.encoders)
        )

    def score_labelled(self, features: DataFrame) -> DataFrame:
        """Like ``score``, but adds ``data_split`` and also fails on an unseen winner label."""
        return predict(self.forest, self.classes, self.examples(features))

    def feature_importance(self) -> DataFrame:
        """Return each feature with its position, importance and importance rank."""
        importance = dict(zip(MODEL_INPUTS, self.forest.importances(), strict=True))
        ranked_features = sorted(MODEL_INPUTS, key=lambda name: -importance[name])
        records = [
            {
                "feature_name": name,
                "slot": MODEL_INPUTS.index(name) + 1,
                "importance": importance[name],
                "importance_rank": rank,
                "in_top_ten": int(rank <= 10),
            }
            for rank, name in enumerate(ranked_features, start=1)
        ]
        return create_local_df(
            self.forest.spark,
            records,
            "feature_name string, slot int, importance double, importance_rank int, in_top_ten int",
        )

    def save(self, folder: str) -> None:
        """Save this model as the latest version in ``folder``.

        The previous version stays loadable until the new one is committed, and its files are left
        in place for jobs that are still scoring with it.
        """
        version = f"version-{uuid4().hex}"
        version_path = f"{folder}/{version}"
        sort_keys = ["encoder_name", "label_text"]
        side_by_side(
            self.forest.spark,
            lambda: self.forest.save(f"{version_path}/forest"),
            lambda: write_sorted(self.encoders, sort_keys, f"{version_path}/encoders"),
            lambda: self.cutoffs.write.parquet(f"{version_path}/cutoffs"),
        )
        CommitLog(self.forest.spark, folder).append(
            {
                "version": version,
                "classes": self.classes,
                "settings": asdict(self.settings),
                "groves": [asdict(subforest) for subforest in self.forest.groves],
            }
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, pin: str | None = None
    ) -> "WinnerModel":
        """Load the latest model saved in ``folder``. The training data is not required.

        Args:
            pin: a folder in which to record the loaded version. Later loads with the same pin
                return that version, even if a newer one has been saved since.
        """
        pinned_commit = CommitLog(spark, pin).latest() if pin else None
        commit = pinned_commit or CommitLog(spark, folder).latest()
        if commit is None:
            raise FileNotFoundError(f"no model has been saved in {folder}")
        if pin and not pinned_commit:
            CommitLog(spark, pin).append(commit)
        version_path = f"{folder}/{commit['version']}"
        subforests = [Subforest(**metadata) for metadata in commit["groves"]]
        return cls(
            Forest(spark, subforests, len(commit["classes"]), f"{version_path}/forest"),
            spark.read.parquet(f"{version_path}/encoders"),
            commit["classes"],
            spark.read.parquet(f"{version_path}/cutoffs"),
            TrainingSettings.from_dict(commit["settings"]),
        )
