"""Test the operators on a small election with hand-computed expected values."""

import pytest
from pyspark.errors import PySparkException

from tallycast.config import FeatureOptions, GrowthRates, Periods
from tallycast.ml.encoding import apply_encoders, fit_encoders
from tallycast.operators import calls, evaluation, projection
from tallycast.operators.features import build_features, build_scoring_features
from tallycast.operators.parties import party_profiles, party_strength
from tallycast.operators.standings import seat_flows, winning_margins
from tallycast.operators.tallies import parse_counts
from tests.helpers import assert_rows, make_df

KEY_SCHEMA = "constituency string, party string"


@pytest.fixture
def scored(spark):
    rows = [
        ("Alpha", "Blue", "Blue", "Red", 0.55),
        ("Alpha", "Green", "Blue", "Blue", 0.60),
        ("Alpha", "Red", "Blue", "Blue", 0.90),
        ("Beta", "Blue", "Blue", "Blue", 0.50),
        ("Beta", "Red", "Blue", "Red", 0.50),
        ("Delta", "Blue", "Blue", "Blue", 0.70),
        ("Delta", "Red", "Blue", "Blue", 0.80),
        ("Gamma", "Red", "Red", "Red", 0.95),
    ]
    schema = f"{KEY_SCHEMA}, winning_party string, predicted_winner string, prediction_confidence double"
    return make_df(spark, f"model_name string, {schema}", [("m", *row) for row in rows])


def test_winning_margins(results):
    assert_rows(
        winning_margins(results, 2021),
        [
            ("Alpha", "Blue", 600, 50.0, "Red", 150),
            ("Beta", "Blue", 300, 48.0, "Red", 0),
            ("Delta", "Blue", 15, 60.0, "Red", 5),
            ("Gamma", "Red", 480, 96.0, None, 480),
        ],
    )


def test_seat_flows(results):
    assert_rows(
        seat_flows(results, 5),
        [
            (2021, "Red", "Blue", 1, 100.0),
            (2021, "Blue", "Blue", 1, 50.0),
            (2021, "Blue", "Red", 1, 50.0),
        ],
    )


def test_party_strength(results):
    assert_rows(
        party_strength(results, 2021),
        [("Blue", 3, 3, 158 / 3), ("Green", 0, 1, 10.0), ("Red", 1, 4, 55.375)],
    )


def test_build_features(results, party_groups):
    features_df = build_features(
        results, party_groups, options=FeatureOptions(major_party_seats=3)
    )
    column_names = """constituency party contested_prev vote_change_abs vote_change_pct vote_share_change
        consecutive_wins num_parties_cur winner_vote_share_cur turnout_change rank_cur margin_votes
        is_major_party is_national_party is_regional_party"""
    assert_rows(
        features_df.select(column_names.split()),
        [
            ("Alpha", "Blue", 1, 200, 50.0, 10.0, 1, 3, 50.0, 20.0, 1, 150, 1, 1, 0),
            ("Alpha", "Green", 1, 120, 100.0, 10.0, 0, 3, 50.0, 20.0, 3, -480, 0, 0, 1),
            ("Alpha", "Red", 1, -50, -10.0, -12.5, 1, 3, 50.0, 20.0, 2, -150, 0, 0, 0),
            ("Beta", "Blue", 0, 300, 100.0, 48.0, 1, 2, 48.0, 0.0, 1, 0, 1, 1, 0),
            ("Beta", "Red", 0, 300, 100.0, 48.0, 0, 2, 48.0, 0.0, 2, 0, 0, 0, 0),
            ("Delta", "Blue", 1, 6, 200 / 3, 15.0, 2, 2, 60.0, 25.0, 1, 5, 1, 1, 0),
            ("Delta", "Red", 1, 2, 25.0, 0.0, 0, 2, 60.0, 25.0, 2, -5, 0, 0, 0),
            ("Gamma", "Red", 1, 380, 380.0, 71.0, 1, 1, 96.0, 25.0, 1, 480, 0, 0, 0),
        ],
    )


def test_scoring_features_match_training_features_for_same_keys(results, party_groups):
    training_df = build_features(results, party_groups).drop("winning_party")
    scoring_df = build_scoring_features(
        training_df, results, party_profiles(results, party_groups, 2021)
    )
    assert scoring_df.dtypes == training_df.dtypes
    assert_rows(scoring_df, training_df.collect())


def test_scoring_features_for_keys_missing_from_current_period(
    spark, results, party_groups
):
    keys_df = make_df(
        spark, KEY_SCHEMA, [("Alpha", "Gold"), ("Omega", "Violet"), ("Alpha", None)] * 2
    )
    features_df = build_scoring_features(
        keys_df, results, party_profiles(results, party_groups, 2021)
    )
    assert_rows(
        features_df.select(
            "party", "votes_prev", "rank_cur", "margin_votes", "is_regional_party"
        ),
        [("Gold", 50, 4, -600, 0), ("Violet", 0, 99, 0, 1)],
    )


def test_contest_strength_scope_and_zero_unopposed_margin(spark, results, party_groups):
    features = build_scoring_features(
        make_df(spark, KEY_SCHEMA, [("Gamma", "Red")]),
        results,
        party_profiles(results, party_groups, 2021),
        options=FeatureOptions(strength_scope="contest", unopposed_margin="zero"),
    ).first()
    assert features.party_contested_constituencies_cur == 1
    assert features.party_avg_vote_share_cur == 96.0
    assert features.margin_votes == 0


def test_projection_clamps_then_rescales_votes(results):
    clamped_df = projection.project_votes(results).select(
        "constituency", "party", "projected_votes"
    )
    rescaled_df = projection.project_next_period(results).drop("year", "winning_party")
    assert_rows(
        clamped_df.join(rescaled_df, ["constituency", "party"]),
        [
            ("Alpha", "Blue", 900, 901, 1440),
            ("Alpha", "Green", 132, 132, 1440),
            ("Alpha", "Red", 405, 405, 1440),
            ("Beta", "Blue", 315, 318, 637),
            ("Beta", "Red", 315, 318, 637),
            ("Delta", "Blue", 24, 20, 31),
            ("Delta", "Red", 12, 10, 31),
            ("Gamma", "Red", 625, 625, 625),
        ],
    )


def test_periods_and_growth_rates_are_configurable(results):
    turnout_df = projection.project_turnout(
        results, Periods(2012, 2016), GrowthRates(turnout=1.5)
    )
    assert_rows(turnout_df, [("Alpha", 1500), ("Gamma", 600), ("Delta", 30)])


def test_call_contests(scored):
    assert_rows(
        calls.call_contests(scored).drop("model_name"),
        [
            ("Alpha", "Blue", 0.90, "Green", 3),
            ("Beta", "Blue", 0.50, "Red", 2),
            ("Delta", "Blue", 0.80, "Blue", 2),
            ("Gamma", "Red", 0.95, "None", 1),
        ],
    )


def test_class_report_and_averages(scored):
    confusion_df = evaluation.confusion_counts(scored)
    assert_rows(
        evaluation.class_report(confusion_df).drop("model_name"),
        [("Blue", 1, 1.0, 5 / 7, 5 / 6, 7), ("Red", 2, 1 / 3, 1.0, 0.5, 1)],
    )
    assert_rows(
        evaluation.class_report_averages(confusion_df).drop("model_name"),
        [
            ("micro", 0.75, 0.75, 0.75, 8),
            ("macro", 2 / 3, 6 / 7, 2 / 3, 8),
            ("weighted", 11 / 12, 0.75, 19 / 24, 8),
        ],
    )


def test_contest_accuracy_depends_on_selection_strategy(scored):
    assert_rows(
        evaluation.contest_accuracy(evaluation.contest_outcomes(scored)).drop(
            "model_name"
        ),
        [("first", 4, 3, 1, 0.75), ("confident", 4, 4, 0, 1.0)],
    )


def test_strict_encoding_raises_on_unseen_category(spark, results):
    encoders = fit_encoders(results)
    known_df = make_df(spark, KEY_SCHEMA, [("Beta", "Gold")])
    assert_rows(
        apply_encoders(known_df, encoders, strict=True),
        [("Beta", "Gold", 1, 1, "known")],
    )
    with pytest.raises(PySparkException, match="party encoder has not seen 'Violet'"):
        apply_encoders(
            make_df(spark, KEY_SCHEMA, [("Beta", "Violet")]), encoders, strict=True
        ).count()


def test_strict_parsing_raises_on_malformed_count(spark):
    schema = "tally_id bigint, votes_cell string, postal_cell string, total_cell string"
    valid_row = (1, "4", None, "9")
    malformed_row = (2, "4", "lost", "9")
    assert parse_counts(make_df(spark, schema, [valid_row]), strict=True).count() == 1
    with pytest.raises(PySparkException, match="junk postal_cell 'lost' in tally 2"):
        parse_counts(
            make_df(spark, schema, [valid_row, malformed_row]), strict=True
        ).count()
