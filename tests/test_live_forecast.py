"""Tests for live forecast micro-batch processing, using synthetic nominations."""

from tallycast.ml.model import WinnerModel, training_features
from tallycast.sources.stored_table import StoredTable
from tallycast.streaming import forecast
from tests.helpers import assert_rows, reference_forecast, make_df
from tests.test_overlap import patch_with_barrier
from tests.test_training_steps import TINY_SETTINGS

BATCHES = [
    [(1, "Alpha", "Red"), (2, "Alpha", "Blue"), (3, "Beta", "Red"), (4, None, "Red")],
    [
        (5, "Alpha", "Red"),
        (6, "Alpha", "Green"),
        (7, "Beta", "New"),
        (8, "Nowhere", "Red"),
    ],
]


def test_batch_runs_lookups_concurrently_and_deduplicates_nominations(
    spark, results, party_groups, tmp_path, monkeypatch
):
    features = training_features(results, party_groups, TINY_SETTINGS)
    model = WinnerModel.train(features, TINY_SETTINGS)
    model.save(f"{tmp_path}/model")
    job = forecast.LiveForecast(
        results, party_groups, f"{tmp_path}/model", f"{tmp_path}/job"
    )
    lookups = (
        (forecast, "matching"),
        (WinnerModel, "limited_to"),
        (StoredTable, "read_matching"),
    )
    patch_with_barrier(monkeypatch, *lookups)
    for batch_id, rows in enumerate(BATCHES):
        batch_df = make_df(
            spark, "nomination_id bigint, constituency string, party string", rows
        )
        job.process(batch_df, batch_id)
    valid_df = features.filter(
        "constituency = 'Alpha' OR constituency = 'Beta' AND party = 'Red'"
    )
    assert_rows(job.result(), reference_forecast(model.score(valid_df).collect()))
    assert_rows(job.set_aside.read().select("nomination_id"), [(4,), (7,), (8,)])
