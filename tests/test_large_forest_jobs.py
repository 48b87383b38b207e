"""Tests for model queries when the forest is treated as too large for driver memory."""

import pytest

from tallycast.ml import forest, packed
from tallycast.queries import models, streams
from tests.helpers import write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.test_large_forest import refuse

OUTPUT_KEYS = {
    "forest_shape": ["tree"],
    "score_rows": ["constituency", "party"],
    "explain_forecast": ["constituency", "feature_name"],
    "logistic_baseline": ["constituency", "party"],
    "model_roundtrip": ["constituency", "party"],
    "run_training": ["constituency", "party"],
    "run_evaluation": ["constituency"],
    "run_forecast": ["constituency"],
    "run_forecast_review": ["constituency"],
    "forecast_from_projection": ["constituency"],
    "seat_odds": ["party"],
    "stream_forecast": ["constituency"],
    "run_sheets_to_forecast": ["constituency"],
    "tune_forest": ["trees", "max_depth", "min_leaf_rows"],
}


@pytest.fixture(scope="module")
def own_dir(tmp_path_factory):
    """Write tables to an isolated directory so models saved by other tests are not reused."""
    return write_tables(
        tmp_path_factory.mktemp("large"), generate_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("name", OUTPUT_KEYS)
def test_query_does_not_collect_tree_nodes_to_driver(spark, own_dir, monkeypatch, name):
    monkeypatch.setattr(forest, "_MOST_DRIVER_BYTES", 0)
    monkeypatch.setattr(forest, "_grow", refuse)
    monkeypatch.setattr(forest.Forest, "models", refuse)
    monkeypatch.setattr(packed, "_pack", refuse)
    monkeypatch.setattr(type(spark.range(0)), "toArrow", refuse)
    query = getattr(streams if name.startswith("stream_") else models, name)
    keys = [
        tuple(row[key] for key in OUTPUT_KEYS[name])
        for row in query(spark, own_dir).collect()
    ]
    assert len(keys) == len(set(keys)) > 0
