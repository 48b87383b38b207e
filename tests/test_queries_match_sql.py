"""Tests that each exact query matches its independent DuckDB reference SQL on four input types."""

import pytest

from tallycast.queries import (
    archive,
    archive_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    predictions,
    predictions_sql,
    projection,
    projection_sql,
    standings,
    standings_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql

# Queries that select an execution plan based on group and lookup table sizes.
SIZE_AWARE_QUERY_SQL = {
    ingest.run_preprocess: ingest_sql.SHEET_RESULTS,
    ingest.read_wide_csv: ingest_sql.NON_EMPTY_CELLS,
    ingest.tallies_to_results: ingest_sql.TALLY_RESULTS,
    archive.contest_audit: archive_sql.CONTEST_AUDIT,
    archive.link_respelled_constituencies: archive_sql.NAME_CLUSTERS,
    archive.merge_count_updates: archive_sql.MERGED_RESULTS,
    archive.bucketed_features: features_sql.LABELLED_FEATURES,
    archive.bucketed_scoring_features: features_sql.NOMINEE_FEATURES,
    archive.bucketed_projection: projection_sql.NEXT_ELECTION,
    standings.contest_winners: standings_sql.COUNTED_WINNERS,
    standings.attach_winner: standings_sql.COUNTED_RESULTS,
    standings.postal_vote_upsets: standings_sql.POSTAL_UPSETS,
    standings.contest_standings: standings_sql.STANDINGS,
    standings.winning_margins: standings_sql.WINNING_MARGINS,
    standings.swing_constituencies: standings_sql.CONSTITUENCY_SWINGS,
    standings.uniform_swing_seats: standings_sql.SEATS_UNDER_SWING,
    standings.party_trends: standings_sql.PARTY_TRENDS,
    features.attach_party_strength: features_sql.CANDIDACY_STRENGTH,
    features.flag_parties: features_sql.PARTY_FLAGS,
    features.build_features: features_sql.LABELLED_FEATURES,
    features.build_scoring_features: features_sql.NOMINEE_FEATURES,
    features.fit_encoders: features_sql.LABEL_CODES,
    features.apply_encoders: features_sql.NOMINEE_CODES,
    projection.project_votes: projection_sql.PROJECTED_VOTES,
    projection.rescale_to_total: projection_sql.RESCALED_VOTES,
    projection.project_next_period: projection_sql.NEXT_ELECTION,
    projection.project_many_periods: projection_sql.NEXT_THREE_ELECTIONS,
    projection.projected_seats: projection_sql.PROJECTED_SEATS,
    projection.projection_backtest: projection_sql.PROJECTION_ERRORS,
    predictions.confusion_matrix: predictions_sql.CONFUSION_MATRIX,
    predictions.call_contests: predictions_sql.PREDICTED_WINNERS,
    streams.stream_sheet_ingest: ingest_sql.TALLIES_WITH_WINNERS,
}

ALL_QUERY_SQL = SIZE_AWARE_QUERY_SQL | {
    ingest.unpivot_pairs: ingest_sql.PAIR_TALLIES,
    ingest.unpivot_triplets: ingest_sql.TRIPLET_TALLIES,
    ingest.sheet_line_audit: ingest_sql.LINE_AUDIT,
    ingest.dropped_lines: ingest_sql.DROPPED_LINES,
    ingest.clean_constituency_names: ingest_sql.CLEAN_CONSTITUENCIES,
    ingest.clean_party_names: ingest_sql.CLEAN_PARTIES,
    ingest.parse_counts: ingest_sql.PARSED_COUNTS,
    ingest.sum_vote_channels: ingest_sql.CHANNEL_SUMS,
    ingest.screen_tallies: ingest_sql.TALLY_VALIDATION,
    ingest.name_collisions: ingest_sql.NAME_COLLISIONS,
    archive.table_profile: archive_sql.TABLE_PROFILE,
    archive.period_profile: archive_sql.PERIOD_PROFILE,
    archive.preview_results: archive_sql.FIRST_ROWS,
    archive.votes_exceed_total: archive_sql.EXCESS_VOTES,
    archive.first_per_key: archive_sql.DEDUPLICATED_RESULTS,
    archive.unmatched_constituencies: archive_sql.UNMATCHED_NAMES,
    archive.unify_spellings: archive_sql.RESULTS_WITH_CANONICAL_NAMES,
    archive.results_csv_roundtrip: archive_sql.RESULTS_AFTER_CSV,
    standings.withdrawn_votes: standings_sql.WITHDRAWN_VOTES,
    standings.seat_flows: standings_sql.SEAT_FLOWS,
    standings.party_strength: standings_sql.PARTY_STRENGTH,
    features.align_periods: features_sql.ALIGNED_PERIODS,
    features.vote_swing: features_sql.VOTE_SWING,
    features.turnout_change: features_sql.TURNOUT_CHANGE,
    features.attach_history: features_sql.NOMINEE_HISTORY,
    features.local_scoring_features: features_sql.NOMINEE_LOCAL_FEATURES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.class_distribution: features_sql.CLASS_DISTRIBUTION,
    features.decode_labels: features_sql.ENCODED_LABELS,
    features.assemble_features: features_sql.INPUT_VECTORS,
    features.balanced_weights: features_sql.CLASS_WEIGHTS,
    projection.project_turnout: projection_sql.PROJECTED_TURNOUT,
    projection.append_projected_period: projection_sql.ARCHIVE_WITH_PROJECTION,
    predictions.row_accuracy: predictions_sql.ROW_ACCURACY,
    predictions.top_classes: predictions_sql.LARGEST_CLASSES,
    predictions.top_confusion_matrix: predictions_sql.TOP_CONFUSION_MATRIX,
    predictions.class_report: predictions_sql.CLASS_REPORT,
    predictions.class_report_averages: predictions_sql.CLASS_AVERAGES,
    predictions.contest_outcomes: predictions_sql.CONTEST_OUTCOMES,
    predictions.contest_accuracy: predictions_sql.CONTEST_ACCURACY,
    predictions.outcome_samples: predictions_sql.OUTCOME_SAMPLES,
    predictions.confidence_calibration: predictions_sql.CALIBRATION_BANDS,
    predictions.model_consensus: predictions_sql.CONSENSUS_PREDICTIONS,
    predictions.seat_distribution: predictions_sql.SEAT_DISTRIBUTION,
    predictions.confidence_summary: predictions_sql.CONFIDENCE_SUMMARY,
    predictions.confidence_extremes: predictions_sql.CONFIDENCE_EXTREMES,
    streams.stream_latest_counts: streams_sql.LATEST_COUNTS,
    streams.stream_seat_tally: streams_sql.SEAT_TALLY,
    streams.stream_count_audit: streams_sql.HOURLY_AUDIT,
    streams.stream_class_accuracy: predictions_sql.CLASS_SCORES,
}


@pytest.mark.parametrize("tables", ["supplied_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", ALL_QUERY_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    rows = assert_matches_sql(query(spark, data_dir), data_dir, ALL_QUERY_SQL[query])
    assert rows or tables == "empty_dir"


@pytest.mark.parametrize("query", SIZE_AWARE_QUERY_SQL)
def test_hot_key_plan_matches_reference_sql(spark, odd_dir, tight_limits, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, ALL_QUERY_SQL[query])
