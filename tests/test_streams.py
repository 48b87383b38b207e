"""Test that streaming results match batch results regardless of batching, order and restarts."""

import itertools
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tallycast import streaming
from tallycast.config import ForestSettings, TrainingSettings
from tallycast.core.files import CommitLog
from tallycast.ml.encoding import apply_encoders
from tallycast.ml.model import WinnerModel, training_features
from tallycast.queries import features, ingest_sql, predictions_sql, streams_sql
from tallycast.sources.tables import read_archive, read_table, stream_table
from tests.helpers import add_file, assert_matches_sql, assert_rows, reference_forecast
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture
def feed_with_stops(spark, tmp_path, monkeypatch):
    """Stream a table in three batches, failing and restarting after each commit of the second."""
    original_append = CommitLog.append

    def commit_then_fail(log, entry):
        original_append(log, entry)
        raise InterruptedError("stopped by the test")

    def feed_batches(job_factory, table_name):
        rows = generate_edge_case_tables(seed=1)[table_name][::-1]
        batch_size = len(rows) // 3

        def run_job():
            job = job_factory(str(tmp_path / "job"))
            job.catch_up(stream_table(spark, str(tmp_path), table_name))
            return job

        add_file(tmp_path, table_name, rows[:batch_size])
        run_job()
        add_file(tmp_path, table_name, rows[-batch_size:])
        with monkeypatch.context() as patch:
            patch.setattr(CommitLog, "append", commit_then_fail)
            for n_restarts in itertools.count():
                try:
                    run_job()
                    break
                except StreamingQueryException as error:
                    assert "stopped by the test" in str(error) and n_restarts < 5
        assert n_restarts > 0
        add_file(tmp_path, table_name, rows[batch_size:-batch_size])
        return run_job()

    return feed_batches


def test_latest_counts(spark, odd_dir, feed_with_stops):
    job = feed_with_stops(
        lambda job_dir: streaming.LatestCounts(spark, job_dir), "count_updates"
    )
    assert_matches_sql(job.result(), odd_dir, streams_sql.LATEST_COUNTS)


def test_seat_tally(spark, odd_dir, feed_with_stops):
    results_df = read_archive(spark, odd_dir)
    job = feed_with_stops(
        lambda job_dir: streaming.SeatTally(results_df, job_dir), "count_updates"
    )
    assert_matches_sql(job.result(), odd_dir, streams_sql.SEAT_TALLY)


def test_count_audit(spark, odd_dir, feed_with_stops):
    job = feed_with_stops(
        lambda job_dir: streaming.CountAudit(spark, job_dir), "count_updates"
    )
    assert_matches_sql(job.result(), odd_dir, streams_sql.HOURLY_AUDIT)
    invalid_counts_sql = """SELECT DISTINCT * FROM count_updates
                    WHERE coalesce(evm_votes, 0) + coalesce(postal_votes, 0) > total_votes"""
    assert assert_matches_sql(job.warnings.read(), odd_dir, invalid_counts_sql)


def test_class_accuracy(spark, odd_dir, feed_with_stops):
    job = feed_with_stops(
        lambda job_dir: streaming.ClassAccuracy(spark, job_dir), "logged_predictions"
    )
    assert_matches_sql(job.result(), odd_dir, predictions_sql.CLASS_SCORES)


def test_sheet_ingest(spark, odd_dir, feed_with_stops):
    sheets_df = read_table(spark, odd_dir, "sheets")
    job = feed_with_stops(
        lambda job_dir: streaming.SheetIngest(sheets_df, job_dir), "sheet_lines"
    )
    assert_matches_sql(job.result(), odd_dir, ingest_sql.TALLIES_WITH_WINNERS)
    assert_matches_sql(job.dropped.read(), odd_dir, ingest_sql.DROPPED_LINES)


def test_live_forecast_matches_batch_scoring(spark, odd_dir, tmp_path, feed_with_stops):
    inputs = read_archive(spark, odd_dir), read_table(spark, odd_dir, "party_groups")
    settings = TrainingSettings(forest=ForestSettings(trees=5, max_depth=4))
    model = WinnerModel.train(training_features(*inputs, settings), settings)
    model_path = f"{tmp_path}/model"
    model.save(model_path)
    job = feed_with_stops(
        lambda job_dir: streaming.LiveForecast(*inputs, model_path, job_dir),
        "nominations",
    )

    nominations_df = read_table(spark, odd_dir, "nominations")
    join_keys = ["constituency", "party"]
    known_df = apply_encoders(nominations_df, model.encoders).filter(
        "encoding_status = 'known'"
    )
    scored_df = model.score(
        features.build_scoring_features(spark, odd_dir).join(
            known_df, join_keys, "semi"
        )
    )
    assert_rows(job.result(), reference_forecast(scored_df.collect()))
    unknown_ids = (
        nominations_df.join(known_df, join_keys, "anti")
        .select("nomination_id")
        .collect()
    )
    assert unknown_ids
    assert_rows(job.set_aside.read().select("nomination_id"), unknown_ids)


def test_backlog_is_processed_in_multiple_micro_batches(spark, odd_dir, tmp_path):
    job = streaming.ClassAccuracy(spark, str(tmp_path))
    actual_df = job.catch_up(
        stream_table(spark, odd_dir, "logged_predictions", batch_bytes=1)
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3
    assert_matches_sql(actual_df, odd_dir, predictions_sql.CLASS_SCORES)


def test_late_arriving_file_with_old_mtime_is_processed(spark, odd_dir, tmp_path):
    rows = generate_edge_case_tables(seed=1)["count_updates"]
    job = streaming.LatestCounts(spark, str(tmp_path / "job"))
    for file_index, age_in_days in enumerate([0, 4000]):
        add_file(tmp_path, "count_updates", rows[file_index::2])
        mtime = time.time() - age_in_days * 86_400
        os.utime(
            tmp_path / f"count_updates.parquet/part-{file_index}.parquet",
            (mtime, mtime),
        )
        query = job.start(
            stream_table(spark, str(tmp_path), "count_updates"), "1 second"
        )
        query.processAllAvailable()
        query.stop()
    assert_matches_sql(job.result(), odd_dir, streams_sql.LATEST_COUNTS)


def test_state_store_uses_rocksdb_keyed_by_update_id(spark, odd_dir, tmp_path):
    job = streaming.CountAudit(spark, str(tmp_path))
    job.catch_up(stream_table(spark, odd_dir, "count_updates"))
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert state_df.schema["key"].dataType.names == ["update_id"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
