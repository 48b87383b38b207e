"""Tests that settings are validated on construction and round-trip when saved with a model."""

import json
from dataclasses import asdict

import pytest

from tallycast import (
    FeatureOptions,
    ForestSettings,
    Periods,
    SplitSettings,
    TrainingSettings,
)


def test_periods_shift_by_election_interval():
    assert Periods(2020, 2024).next == 2028
    assert Periods(2020, 2024).shifted(-2) == Periods(2012, 2016)


def test_training_settings_json_round_trip():
    settings = TrainingSettings(
        Periods(1, 2),
        FeatureOptions(3, "contest"),
        SplitSettings(10, 7),
        ForestSettings(trees=9),
    )
    assert (
        TrainingSettings.from_dict(json.loads(json.dumps(asdict(settings)))) == settings
    )


@pytest.mark.parametrize(
    ("kind", "field", "value"),
    [
        (Periods, "prev", 2021),
        (FeatureOptions, "strength_scope", "local"),
        (FeatureOptions, "unopposed_margin", "none"),
        (SplitSettings, "test_percent", 80),
        (ForestSettings, "trees", 0),
    ],
)
def test_invalid_settings_raise_value_error(kind, field, value):
    with pytest.raises(ValueError, match=field):
        kind(**{field: value})
