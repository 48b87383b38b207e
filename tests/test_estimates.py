"""Tests that the sketch-based queries stay within their error bounds."""

import math

import pytest
from pyspark.sql.functions import col, lit

from tallycast.operators import parties, quality
from tallycast.queries import archive, standings
from tests.helpers import assert_rows, run_sql


@pytest.fixture(params=["sf0.1", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT constituency),
                  count(DISTINCT party), count(DISTINCT (constituency, party))
           FROM contest_results GROUP BY ROLLUP (year)""",
    )
    estimated = archive.approx_period_profile(spark, data_dir).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_empty_archive_profile_has_zero_counts(results):
    assert_rows(quality.approx_period_profile(results.limit(0)), [("all", 0, 0, 0, 0)])


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT year, party, list_sort(list((votes / total_votes) * 100)) FROM contest_results
           WHERE total_votes > 0 AND votes IS NOT NULL AND winning_party IS NOT NULL
           GROUP BY ALL""",
    )
    estimated = standings.approx_share_quantiles(spark, data_dir).collect()
    for actual, (year, party, shares) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        n = len(shares)
        assert actual[:3] == (year, party, n)
        for quantile, estimate in zip((0.1, 0.5, 0.9), actual[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.01) * n))
            max_rank = min(n, math.ceil((quantile + 0.01) * n) + 1)
            assert shares[min_rank - 1] <= estimate <= shares[max_rank - 1]


def test_quantiles_stay_accurate_when_many_partial_sketches_merge(spark):
    n = 200_000
    results = spark.range(n, numPartitions=100).select(
        lit("Hot").alias("constituency"),
        lit(2021).alias("year"),
        lit("Red").alias("party"),
        (col("id") * 7919 % n).alias("votes"),
        lit(n).alias("total_votes"),
        lit("Red").alias("winning_party"),
    )
    assert parties.approx_share_quantiles(results).first()[3:] == pytest.approx(
        (10, 50, 90), abs=0.3
    )
