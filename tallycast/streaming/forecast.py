"""Streaming job that updates each constituency's forecast as nominations are filed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallycast.core.session import side_by_side
from tallycast.core.workspace import materialize
from tallycast.ml.encoding import encode, encoding_status
from tallycast.ml.model import WinnerModel
from tallycast.operators.calls import call_constituencies
from tallycast.operators.features import build_scoring_features
from tallycast.operators.parties import party_profiles
from tallycast.operators.results import period_slice
from tallycast.schemas import (
    CANDIDACY_KEY,
    CONSTITUENCY_KEY,
    FORECAST_SCHEMA,
    RESULT_KEY,
)
from tallycast.sources.keyed import matching, materialize_sorted
from tallycast.streaming.job import StreamJob

_SCORED_SCHEMA = """
    constituency string, party string, predicted_winner string, prediction_confidence double
"""
_REJECTED_SCHEMA = (
    "nomination_id bigint, constituency string, party string, reason string"
)


class LiveForecast(StreamJob):
    """Scores nominated candidacies with a saved model and maintains one call per constituency.

    Candidacies are scored independently, so each batch scores only its own keys and then
    recomputes the calls for their constituencies. Nominations whose constituency or party is null
    or unseen by the model are quarantined in ``set_aside``. The model version is pinned across
    restarts so that all of a stream's scores stay comparable.
    """

    def __init__(
        self,
        results: DataFrame,
        party_groups: DataFrame,
        model_folder: str,
        folder: str,
    ):
        super().__init__(results.sparkSession, folder)
        self._model = WinnerModel.load(self.spark, model_folder, pin=f"{folder}/model")
        periods = self._model.settings.periods
        self._history, self._profiles = self._model.forest.while_loading(
            lambda: side_by_side(
                self.spark,
                lambda: materialize_sorted(
                    period_slice(results, periods.prev, periods.cur), RESULT_KEY
                ),
                lambda: materialize(party_profiles(results, party_groups, periods.cur)),
            )
        )
        self.scored = self.table("scored", _SCORED_SCHEMA, CANDIDACY_KEY)
        self.forecast = self.table("forecast", FORECAST_SCHEMA, CONSTITUENCY_KEY)
        self.set_aside = self.table("set_aside", _REJECTED_SCHEMA, ["nomination_id"])

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("nomination_id", *CANDIDACY_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        constituencies = materialize(batch.select(*CONSTITUENCY_KEY).distinct())
        (model, validated), history, previous_scores = side_by_side(
            self.spark,
            lambda: self._check_names(batch, constituencies),
            lambda: materialize(
                matching(self._history, constituencies, CONSTITUENCY_KEY)
            ),
            lambda: self.scored.read_matching(constituencies, CONSTITUENCY_KEY),
        )
        valid_keys = validated.filter(col("reason") == "known")

        features = build_scoring_features(
            valid_keys,
            history,
            self._profiles,
            model.settings.periods,
            model.settings.features,
        )
        new_scores = materialize(model.score(features).select(previous_scores.columns))
        unchanged_scores = previous_scores.join(
            new_scores, list(CANDIDACY_KEY), "left_anti"
        )
        _, calls = side_by_side(
            self.spark,
            lambda: self.scored.upsert(new_scores, batch_id),
            lambda: materialize(
                call_constituencies(new_scores.unionByName(unchanged_scores))
            ),
        )
        self.forecast.upsert(calls, batch_id)
        self.set_aside.upsert(validated.filter(col("reason") != "known"), batch_id)

    def result(self) -> DataFrame:
        return self.forecast.read()

    def _check_names(
        self, batch: DataFrame, constituencies: DataFrame
    ) -> tuple[WinnerModel, DataFrame]:
        """Return the model restricted to ``constituencies`` and the batch with a ``reason`` column.

        ``reason`` is ``known`` for valid nominations and the rejection reason otherwise.
        """
        model = self._model.limited_to(constituencies)
        is_missing_name = col("constituency").isNull() | col("party").isNull()
        reason = when(is_missing_name, "missing_name").otherwise(encoding_status())
        encoded = encode(batch, model.encoders, CANDIDACY_KEY, strict=False)
        return model, materialize(
            encoded.select(*batch.columns, reason.alias("reason"))
        )
