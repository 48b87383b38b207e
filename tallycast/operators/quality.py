"""Read-only profiling and data quality checks for the long-format results table."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    when,
    xxhash64,
)

from tallycast.core.frames import explode_records, make_struct
from tallycast.functions.measures import zero_if_null
from tallycast.schemas import (
    CANDIDACY_KEY,
    CONSTITUENCY_KEY,
    CONTEST_KEY,
    RESULTS_SCHEMA,
)
from tallycast.skew import Groups, by_group

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = {
    "approx_constituencies": CONSTITUENCY_KEY,
    "approx_parties": ("party",),
    "approx_candidacies": CANDIDACY_KEY,
}


def _count_null_cells() -> Column:
    return sum(col(name).isNull().cast("int") for name in RESULTS_SCHEMA.names)


def with_audit_metrics(results: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the rows unchanged, with an observation that collects metrics during the write.

    After the write, the observation holds ``n_rows``, ``n_null_cells`` and ``n_excess_rows``
    (rows with more votes than were cast). Retried tasks are counted only once.
    """
    observation = Observation()
    observed_df = results.observe(
        observation,
        count("*").alias("n_rows"),
        zero_if_null(F.sum(_count_null_cells())).alias("n_null_cells"),
        count(when(col("votes") > col("total_votes"), 1)).alias("n_excess_rows"),
    )
    return observed_df, observation


def table_profile(results: DataFrame) -> DataFrame:
    """Return one row with the years and exact row, null, constituency and party counts."""
    group_cols = ["year", "constituency", "party"]
    counts_df = (
        results.withColumn("null_cells", _count_null_cells())
        .groupingSets([[name] for name in group_cols], *group_cols)
        .agg(
            (grouping("year") == 0).alias("is_year"),
            count("*").alias("rows"),
            F.sum("null_cells").alias("null_cells"),
        )
    )
    is_year = col("is_year")
    years = sort_array(collect_list("year")).cast("array<string>")
    return counts_df.agg(
        zero_if_null(F.sum(when(is_year, col("rows")))).alias("n_rows"),
        zero_if_null(F.sum(when(is_year, col("null_cells")))).alias("n_null_cells"),
        array_join(years, ",").alias("year_list"),
        count("constituency").alias("n_constituencies"),
        count("party").alias("n_parties"),
    )


def period_profile(results: DataFrame) -> DataFrame:
    """Return each year's row count and exact distinct counts of constituencies and parties."""
    return results.groupBy("year").agg(
        count("*").alias("n_rows"),
        count_distinct("constituency").alias("n_constituencies"),
        count_distinct("party").alias("n_parties"),
    )


def approx_period_profile(results: DataFrame) -> DataFrame:
    """Count rows and estimate distinct constituencies, parties and candidacies per year.

    Only fixed-size sketches are shuffled. An additional ``all`` row merges the yearly sketches.
    """
    yearly_df = results.groupBy("year").agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(xxhash64(*keys), _SKETCH_BITS).alias(name)
            for name, keys in _SKETCH_COLUMNS.items()
        ],
    )
    overall_df = yearly_df.agg(
        lit("all").alias("period_name"),
        zero_if_null(F.sum("n_rows")).alias("n_rows"),
        *[hll_union_agg(name, True).alias(name) for name in _SKETCH_COLUMNS],
    )
    labeled_df = yearly_df.withColumn("period_name", col("year").cast("string")).drop(
        "year"
    )
    return overall_df.unionByName(labeled_df).withColumns(
        {name: hll_sketch_estimate(name) for name in _SKETCH_COLUMNS}
    )


def votes_exceed_total(results: DataFrame) -> DataFrame:
    """Return the rows where a party has more votes than were cast, with the excess."""
    votes = col("votes")
    total = col("total_votes")
    return results.filter(votes > total).withColumn("excess_votes", votes - total)


def preview_results(results: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows ordered by year, constituency and party, for inspection."""
    return results.orderBy(
        "year", *[name for name in RESULTS_SCHEMA.names if name != "year"]
    ).limit(n)


def contest_audit(results: DataFrame) -> DataFrame:
    """Return the contests that fail consistency checks, with a count per violation type.

    The checks cover rows with nulls, duplicate parties, conflicting totals, more votes than were
    cast, and rows whose declared winner did not have the most votes.
    """
    audit_df = by_group(results, CONTEST_KEY, _audit_contests)
    violation_cols = [
        "n_null_rows",
        "n_repeated_rows",
        "excess_votes",
        "n_wrong_winner_rows",
    ]
    return audit_df.filter((col("n_totals") > 1) | (greatest(*violation_cols) > 0))


def _audit_contests(rows: DataFrame, groups: Groups) -> DataFrame:
    # Unpivot each row into party votes, declared winner and total records. Grouping by name
    # then aligns each party's votes with its winner declarations, avoiding a self-join.
    party, votes, total, winner = (
        when(col("is_complete"), col(name))
        for name in ("party", "votes", "total_votes", "winning_party")
    )
    unpivoted_df = rows.withColumn("is_complete", _count_null_cells() == 0).select(
        *CONTEST_KEY,
        explode_records(
            make_struct(name=party, total=None, votes=votes, claim=0),
            make_struct(name=winner, total=None, votes=None, claim=1),
            make_struct(name=None, total=total, votes=None, claim=0),
        ),
    )
    aggregated_df = unpivoted_df.groupBy(*CONTEST_KEY, "name", "total").agg(
        count("votes").alias("rows"),
        F.sum("votes").alias("votes"),
        F.max("votes").alias("best"),
        F.sum("claim").alias("claims"),
    )
    has_name = col("name").isNotNull()
    n_declarations = col("claims")
    is_not_leader = ~col("best").eqNullSafe(col("top"))
    return (
        groups.attach(aggregated_df, CONTEST_KEY, top=F.max("best"))
        .groupBy(*CONTEST_KEY)
        .agg(
            zero_if_null(F.sum(when(~has_name, n_declarations))).alias("n_null_rows"),
            (F.sum("rows") - count("best")).alias("n_repeated_rows"),
            count("total").alias("n_totals"),
            greatest(F.sum("votes") - F.max("total"), lit(0)).alias("excess_votes"),
            zero_if_null(F.sum(when(has_name & is_not_leader, n_declarations))).alias(
                "n_wrong_winner_rows"
            ),
        )
    )
