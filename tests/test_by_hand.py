"""Tests that compare operator output with hand-computed rows, without reference SQL.

All names and figures are synthetic.
"""

from datetime import datetime
from statistics import fmean, pstdev

import pytest
from pyspark.errors import PySparkException

from tallycast.ml.drift import feature_drift
from tallycast.operators import (
    calls,
    count_feed,
    evaluation,
    parties,
    projection,
    quality,
)
from tallycast.operators.features import FEATURE_COLUMNS
from tallycast.operators.standings import swing_constituencies
from tallycast.operators.swing import uniform_swing_seats
from tallycast.operators.tallies import name_collisions
from tallycast.plans.review import review_forecast
from tallycast.queries.ingest import tallies_to_results
from tallycast.queries.projection import append_projected_period
from tallycast.schemas import (
    COUNT_UPDATES_SCHEMA,
    FORECAST_SCHEMA,
    RAW_TALLIES_SCHEMA,
    RESULTS_SCHEMA,
)
from tallycast.sources.csv_tables import write_forecast
from tests.helpers import assert_rows, make_df, write_tables

# Red's votes halve at each election. Blue's double in 2016 and stay flat in 2021.
ALTERNATING_WINNER_RESULTS = [
    ("Ash", 2011, "Red", 800, 1000, "Red"),
    ("Ash", 2011, "Blue", 150, 1000, "Red"),
    ("Ash", 2016, "Red", 400, 1000, "Red"),
    ("Ash", 2016, "Blue", 300, 1000, "Red"),
    ("Ash", 2021, "Red", 200, 1000, "Blue"),
    ("Ash", 2021, "Blue", 300, 1000, "Blue"),
]


def feed(spark, *messages):
    """Build hourly count updates from (constituency, year, party, machine votes, postal votes)."""
    timestamps = [datetime(2026, 6, 1, hour) for hour in range(len(messages))]
    rows = [
        (n, *message, 9999, timestamps[n], timestamps[n])
        for n, message in enumerate(messages)
    ]
    return make_df(spark, COUNT_UPDATES_SCHEMA, rows + rows[:1])


def test_contest_audit(spark, results):
    invalid_rows = [
        ("Elm", 2021, "Red", 60, 100, "Blue"),
        ("Elm", 2021, "Red", 30, 110, "Red"),
        ("Elm", 2021, "Blue", 50, 100, "Blue"),
        ("Elm", 2021, "Gold", None, 100, "Red"),
    ]
    audit = quality.contest_audit(
        results.union(make_df(spark, RESULTS_SCHEMA, invalid_rows))
    )
    assert_rows(audit, [("Elm", 2021, 1, 1, 2, 30, 2)])


def test_party_trends(results):
    def vote_share(votes, year):
        return 100 * votes / {2016: 1367, 2021: 2275}[year]

    null_changes = (None,) * 4
    blue_change = vote_share(915, 2021) - vote_share(709, 2016)
    assert_rows(
        parties.party_trends(results, gap=5).filter(
            "party IN ('Blue', 'Gold', 'Green')"
        ),
        [
            (2016, "Blue", 3, 2, 709, vote_share(709, 2016), *null_changes),
            (2016, "Gold", 1, 0, 50, vote_share(50, 2016), *null_changes),
            (2016, "Green", 1, 0, 0, 0.0, *null_changes),
            (2021, "Blue", 3, 3, 915, vote_share(915, 2021), 1, blue_change, 1, 1),
            (
                2021,
                "Green",
                1,
                0,
                120,
                vote_share(120, 2021),
                0,
                vote_share(120, 2021),
                0,
                0,
            ),
        ],
    )


def test_projection_backtest(spark):
    # The trend gives Red 200 and Blue 600, which are rescaled to 250 and 750 to match turnout.
    assert_rows(
        projection.projection_backtest(
            make_df(spark, RESULTS_SCHEMA, ALTERNATING_WINNER_RESULTS), gap=5
        ),
        [
            (2021, "Red", 1, 50.0, 50.0, 0, 0, 0),
            (2021, "Blue", 1, 450.0, 450.0, 1, 1, 1),
        ],
    )


def test_project_many_periods(spark):
    # 100 and 300 rescale to 250 and 750; then 312 and 1875 (capped at 1000) rescale to 237 and 762.
    assert_rows(
        projection.project_many_periods(
            make_df(spark, RESULTS_SCHEMA, ALTERNATING_WINNER_RESULTS), elections=2
        ),
        [
            ("Ash", 2026, "Red", 250, 1000, "Blue"),
            ("Ash", 2026, "Blue", 750, 1000, "Blue"),
            ("Ash", 2031, "Red", 237, 1000, "Blue"),
            ("Ash", 2031, "Blue", 762, 1000, "Blue"),
        ],
    )


def test_projected_seats(spark):
    declining_incumbent_rows = [
        ("Yew", year + 5, *rest) for _, year, *rest in ALTERNATING_WINNER_RESULTS[:4]
    ]
    seats = projection.projected_seats(
        make_df(
            spark, RESULTS_SCHEMA, ALTERNATING_WINNER_RESULTS + declining_incumbent_rows
        )
    )
    assert_rows(seats, [("Blue", 1, 2, 1, 0), ("Red", 1, 0, 0, 1)])


def test_projection_handles_vote_sum_exceeding_int64(spark, tmp_path):
    rows = [("Big", 2016, party, 1, 10, "A") for party in "ABCD"]
    rows += [
        ("Big", 2021, party, 1_600_000_000, 6_400_000_000, "A") for party in "ABCD"
    ]
    total = int(6.4e9 * (1 + (6.4e9 - 10) / 10))
    capped_votes = int(1.6e9 * (1 + (1.6e9 - 1)))
    votes = int(capped_votes * (total / float(4 * capped_votes)))
    results = make_df(spark, RESULTS_SCHEMA, rows)
    expected = [("Big", 2026, party, votes, total) for party in "ABCD"]
    assert_rows(projection.project_next_period(results).drop("winning_party"), expected)
    assert_rows(projection.projected_seats(results), [("A", 1, 1, 0, 0)])
    stored = append_projected_period(
        spark, write_tables(tmp_path, {"contest_results": rows})
    )
    assert_rows(stored, rows + [(*row, "A") for row in expected])


def test_rescaling_handles_vote_sum_exceeding_int64(spark):
    results = make_df(
        spark,
        RESULTS_SCHEMA,
        [("Big", 2021, party, 2**62, 400, "A") for party in "ABCD"],
    )
    assert_rows(
        projection.rescale_to_total(results).select("rescaled_votes"), [(100,)] * 4
    )


def test_overflowing_trend_is_capped_but_raises_when_returned_as_count(spark):
    def make_results(latest_total):
        rows = [
            ("Far", 2016, "A", 1, 1, "A"),
            ("Far", 2021, "A", 9 * 10**9, latest_total, "A"),
        ]
        return make_df(spark, RESULTS_SCHEMA, rows)

    assert projection.project_next_period(make_results(10)).first()[3:5] == (100, 100)
    assert projection.project_many_periods(
        make_results(9 * 10**9), elections=3
    ).isEmpty()
    for project, total in (
        (projection.project_votes, 10),
        (projection.project_turnout, 10**10),
    ):
        with pytest.raises(PySparkException, match="'Far' are too many to count"):
            project(make_results(total)).collect()


def test_swing_constituencies(results):
    assert_rows(
        swing_constituencies(results),
        [
            ("Alpha", (10 + 5 + 10 + 12.5) / 2, "Red", "Blue", 1),
            ("Gamma", (75 + 71) / 2, "Blue", "Red", 1),
            ("Delta", (15 + 0) / 2, "Blue", "Blue", 0),
        ],
    )


def test_uniform_swing(results):
    # Red needs 6.99 points in Alpha, any gain in Beta, and more than 10 in Delta (10 is a tie).
    seats = uniform_swing_seats(results, 2021, swings=[-10, 0, 1, 6, 7, 10])
    expected_red = [(-10, 1, 0), (0, 1, 0), (1, 2, 1), (6, 2, 1), (7, 3, 2), (10, 3, 2)]
    assert_rows(seats.filter("party = 'Red'").drop("party"), expected_red)
    assert_rows(
        seats.filter("party = 'Blue' AND swing_points < 0"), [("Blue", -10, 1, -2)]
    )


def test_postal_vote_upsets_and_downward_revisions(spark):
    updates = feed(
        spark,
        ("Ash", 2026, "Red", 130, 5),
        ("Ash", 2026, "Red", 100, None),
        ("Ash", 2026, "Blue", 90, 25),
        ("Yew", 2026, "Red", 50, 0),
        ("Yew", 2026, "Blue", 40, 9),
    )
    assert_rows(
        count_feed.postal_vote_upsets(updates), [("Ash", 2026, "Red", "Blue", 10, 15)]
    )
    assert_rows(
        count_feed.downward_revisions(updates), [("Ash", 2026, "Red", 135, 100, 35)]
    )


def test_name_collisions_and_tallies_to_results(spark, tmp_path):
    tallies = [
        (1, 2021, "triplet", 7, " new  town", "Red,", "a", "40", "2", "100"),
        (2, 2021, "triplet", 9, "NEW TOWN", "Blue", "b", "42.9", None, "100"),
        (3, 2021, "triplet", 9, "NEW TOWN", "Nota", None, "5", "0", "100"),
        (4, 2021, "triplet", 8, "Old Town", "Red", "c", "0", "0", "50"),
        (5, 2016, "pair", None, "New Town", "Red", "d", "0", None, "80"),
        (6, 2016, "pair", None, "New Town", "Blue", "e", "withdrew", None, "80"),
    ]
    collisions = name_collisions(make_df(spark, RAW_TALLIES_SCHEMA, tallies))
    assert_rows(collisions, [(2021, "New Town", 2, 7, 2, 3)])
    assert_rows(
        tallies_to_results(spark, write_tables(tmp_path, {"raw_tallies": tallies})),
        [
            (1, "New Town", 2021, "Red", 42, 100, "Red"),
            (2, "New Town", 2021, "Blue", 42, 100, "Red"),
            (5, "New Town", 2016, "Red", 0, 80, "Red"),
        ],
    )


def test_confidence_calibration_and_consensus(spark):
    predictions = make_df(
        spark,
        """model_name string, constituency string, party string, winning_party string,
           predicted_winner string, prediction_confidence double""",
        [
            ("m", "Ash", "Red", "Red", "Red", 1.0),
            ("m", "Ash", "Blue", "Red", "Blue", 0.2),
            ("m", "Elm", "Red", "Blue", "Red", 0.92),
            ("m", "Yew", "Red", None, "Red", 0.5),
            ("n", "Ash", "Red", "Red", "Blue", 0.35),
            ("n", "Elm", "Red", "Blue", "Blue", 0.31),
            ("o", "Ash", "Red", "Red", "Blue", 0.0),
        ],
    )
    assert_rows(
        evaluation.confidence_calibration(predictions),
        [("m", 9, 2, 0.96, 0.5), ("n", 3, 2, 0.33, 0.5), ("o", 0, 1, 0.0, 0.0)],
    )
    assert_rows(
        calls.model_consensus(calls.call_winners(predictions)),
        [
            ("Ash", "Blue", 0.35, 2, 3),
            ("Elm", "Red", 0.92, 1, 2),
            ("Yew", "Red", 0.5, 1, 1),
        ],
    )


def test_feature_drift(spark):
    def make_features(values):
        schema = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
        return make_df(
            spark, schema, [(v, *[1.0] * (len(FEATURE_COLUMNS) - 1)) for v in values]
        )

    baseline, current = [2.0, 6.0], [5.0, 7.0, 9.0]
    drift = feature_drift(make_features(baseline), make_features(current))
    drifted_row = ("votes_prev", 4.0, 2.0, fmean(current), pstdev(current), 1.5)
    constant_rows = [(name, 1.0, 0.0, 1.0, 0.0, None) for name in FEATURE_COLUMNS[1:]]
    assert_rows(drift, [drifted_row, *constant_rows])


def test_forecast_review(spark, results, tmp_path):
    predictions = [("Alpha", "Red", 0.7), ("Beta", "Blue", 0.6), ("Gamma", "Blue", 0.5)]
    write_forecast(
        make_df(spark, FORECAST_SCHEMA, [(*row, "None", 1) for row in predictions]),
        f"{tmp_path}/in",
    )
    updates = feed(
        spark,
        ("Alpha", 2026, "Blue", 900, 0),
        ("Alpha", 2026, "Blue", 400, 0),
        ("Alpha", 2026, "Red", 390, 20),
        ("Beta", 2021, "Red", 999, 0),
        ("Gamma", 2026, "Red", 5, 0),
        ("Omega", 2026, "Gold", 1, 0),
    )
    output = review_forecast(results, updates, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows(
        output.table,
        [
            ("Alpha", "compared", "Red", "Red", 0.7, "Blue", "Blue", 1, 0, 0),
            (
                "Beta",
                "not_counted",
                None,
                "Blue",
                0.6,
                "Blue",
                "Blue",
                None,
                None,
                None,
            ),
            ("Gamma", "compared", "Red", "Blue", 0.5, "Red", "Red", 0, 1, 1),
            ("Omega", "not_forecast", "Gold", *[None] * 7),
        ],
    )
    expected_accuracy = [
        (method, 2, 1, 0.5) for method in ("model", "trend", "incumbent")
    ]
    assert_rows(output.reports["accuracy"], expected_accuracy)
    assert_rows(output.reports["seats"], [("Red", 2, 1, 1, 1), ("Blue", 0, 1, 1, 1)])
