"""Test the forecast review steps and upstream lookups using synthetic calls and counts."""

from tallycast.core.workspace import materialize
from tallycast.plans import review
from tallycast.schemas import FORECAST_SCHEMA, TABLE_SCHEMAS
from tallycast.skew import lookup
from tallycast.sources.csv_tables import write_forecast
from tests.helpers import assert_rows, counted_jobs, make_df
from tests.test_overlap import patch_with_barrier


def test_review_projects_trend_and_reads_counts_concurrently(
    spark, results, tmp_path, monkeypatch
):
    patch_with_barrier(
        monkeypatch, (review, "trend_leaders"), (review, "contest_winners")
    )
    write_forecast(
        make_df(spark, FORECAST_SCHEMA, [("Gamma", "Blue", 0.5, "None", 1)]),
        f"{tmp_path}/calls",
    )
    updates_df = make_df(spark, TABLE_SCHEMAS["count_updates"], [])
    output = review.review_forecast(
        results, updates_df, f"{tmp_path}/calls", f"{tmp_path}/review"
    )
    uncounted_row = (
        "Gamma",
        "not_counted",
        None,
        "Blue",
        0.5,
        "Red",
        "Red",
        None,
        None,
        None,
    )
    assert_rows(output.table, [uncounted_row])


def test_small_lookup_table_size_check_runs_one_job(spark):
    lookup_df = materialize(spark.range(0, 100, 2, numPartitions=4))
    with counted_jobs(spark) as jobs:
        joined_df = lookup(spark.range(5), lookup_df, ["id"], "inner")
    assert len(jobs) == 1
    assert_rows(joined_df, [(0,), (2,), (4,)])
