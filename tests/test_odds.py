"""Tests for seat odds against the exact distribution, convolved one constituency at a time."""

import math

import numpy as np
import pytest

from tallycast.ml.model import with_prediction
from tallycast.operators.odds import _deterministic_sum, seat_odds
from tests.helpers import assert_rows, make_df

CLASSES = ["Blue", "Never", "Rare", "Red"]
PROBABILITIES_SCHEMA = "constituency string, party string, probabilities array<double>"


def scored(spark, rows):
    return with_prediction(make_df(spark, PROBABILITIES_SCHEMA, rows), CLASSES)


@pytest.mark.parametrize("n_places", [1, 6, 45, 4000])
def test_odds_match_exact_distribution(spark, n_places):
    samples = np.random.default_rng(n_places).dirichlet([1, 0.004, 1], n_places)
    probs = np.insert(samples, 1, 0.0, axis=1)
    rows = [(str(i), "p", row_probs.tolist()) for i, row_probs in enumerate(probs)]
    for actual, win_probs in zip(
        sorted(seat_odds(scored(spark, rows), CLASSES).collect()), probs.T
    ):
        pmf = np.ones(1)
        for prob in win_probs:
            pmf = np.convolve(pmf, [1 - prob, prob])
        assert actual.expected_seats == pytest.approx(win_probs.sum())
        assert actual.seats_stddev == pytest.approx(
            (win_probs @ (1 - win_probs)) ** 0.5, abs=1e-7
        )
        assert actual[4:6] == tuple(np.searchsorted(pmf.cumsum(), [0.05, 0.95]))
        assert actual.majority_chance == pytest.approx(
            pmf[n_places // 2 + 1 :].sum(), abs=1e-5
        )


def test_odds_use_highest_confidence_row_and_break_ties_by_party_name(spark):
    rows = [
        ("Ash", "b", [1.0, 0.0, 0.0, 0.0]),
        ("Ash", "a", [0.0, 0.0, 0.0, 1.0]),
        ("Ash", "c", [0.0, 0.0, 0.6, 0.4]),
    ]
    zero_seat_rows = [(name, 0, 0.0, 0.0, 0, 0, 0.0) for name in CLASSES]
    odds = seat_odds(scored(spark, rows), CLASSES)
    assert_rows(odds, [*zero_seat_rows[:3], ("Red", 1, 1.0, 0.0, 1, 1, 1.0)])
    assert_rows(seat_odds(scored(spark, []), CLASSES), zero_seat_rows)


def test_sum_is_order_independent_without_decimal_casts(spark, capsys):
    values = (
        np.random.default_rng(0).uniform(-40, 7, 3000) * np.logspace(-12, 0, 3000)
    ).tolist()
    df = make_df(spark, "value double", [(value,) for value in values])
    sums = [df.repartition(n).agg(_deterministic_sum(df.value)) for n in (1, 7)]
    sums[0].explain(extended=True)
    assert "decimal" not in capsys.readouterr().out
    assert (
        sums[0].first()[0]
        == sums[1].first()[0]
        == pytest.approx(math.fsum(values), rel=1e-14)
    )
