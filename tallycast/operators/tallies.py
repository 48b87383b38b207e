"""Clean and validate raw long-format tallies (one row per constituency, year and party)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, format_string, when

from tallycast.core.frames import with_columns_evaluated_once, assert_rows
from tallycast.functions.counts import (
    count_or_zero,
    count_status,
    parse_count,
    party_votes,
    is_contesting,
)
from tallycast.functions.names import (
    clean_constituency,
    clean_party,
    is_blank,
    is_party,
)

# (raw cell column, parsed count column, parse status column)
_COUNT_COLUMNS = (
    ("votes_cell", "votes", "votes_status"),
    ("postal_cell", "postal_votes", "postal_status"),
    ("total_cell", "total_votes", "total_status"),
)


def clean_constituency_names(tallies: DataFrame) -> DataFrame:
    """Add ``constituency_clean``, the normalized name used to match constituencies across files."""
    return tallies.withColumn(
        "constituency_clean", clean_constituency(col("constituency"))
    )


def clean_party_names(tallies: DataFrame) -> DataFrame:
    """Add ``party_clean``, the normalized name used to match parties across files."""
    return tallies.withColumn("party_clean", clean_party(col("party")))


def parse_counts(tallies: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each count cell into a number and a status. ``strict`` fails on unparseable cells."""
    columns = []
    for cell_col, count_col, status_col in _COUNT_COLUMNS:
        tallies = tallies.withColumn(count_col, parse_count(col(cell_col)))
        tallies = tallies.withColumn(
            status_col, count_status(col(cell_col), col(count_col))
        )
        if strict:
            message = format_string(
                f"junk {cell_col} '%s' in tally %d", cell_col, "tally_id"
            )
            tallies = assert_rows(tallies, col(status_col) != "junk", message)
        columns += [count_col, status_col]
    return tallies.select("tally_id", *columns)


def sum_vote_channels(tallies: DataFrame) -> DataFrame:
    """Return the EVM votes, postal votes and their sum for each triplet tally.

    Blank cells become 0 and unparseable cells become null.
    """
    return (
        tallies.filter(col("layout") == "triplet")
        .select(
            "tally_id",
            count_or_zero(col("votes_cell")).alias("evm_votes"),
            count_or_zero(col("postal_cell")).alias("postal_votes"),
        )
        .withColumn("votes", col("evm_votes") + col("postal_votes"))
    )


def validate_tallies(tallies: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` to each tally, and the parsed counts to valid ones.

    The verdict is the first match among ``incomplete`` (missing constituency or total),
    ``junk_total``, ``not_a_party``, ``junk_count``, ``uncontested`` and ``kept``.
    """
    is_pair = col("layout") == "pair"
    votes = col("votes")
    total = col("total_votes")
    parsed = with_columns_evaluated_once(
        tallies,
        party_clean=clean_party(col("party")),
        votes=party_votes(is_pair, col("votes_cell"), col("postal_cell")),
        total_votes=parse_count(col("total_cell")),
    )
    is_total_missing = total.isNull() & is_blank(col("total_cell"))
    verdict = (
        when(col("constituency").isNull() | is_total_missing, "incomplete")
        .when(total.isNull(), "junk_total")
        .when(~is_party(col("party_clean"), is_pair), "not_a_party")
        .when(votes.isNull() & ~(is_pair & is_blank(col("votes_cell"))), "junk_count")
        .when(~is_contesting(is_pair, votes), "uncontested")
        .otherwise("kept")
    )
    is_valid = col("verdict") == "kept"
    return parsed.withColumn("verdict", verdict).withColumns(
        {"votes": when(is_valid, votes), "total_votes": when(is_valid, total)}
    )


def valid_tallies(tallies: DataFrame) -> DataFrame:
    """Return the tallies that pass validation, with normalized names and integer counts."""
    return (
        validate_tallies(tallies)
        .filter(col("verdict") == "kept")
        .select(
            "tally_id",
            clean_constituency(col("constituency")).alias("constituency"),
            "year",
            col("party_clean").alias("party"),
            "votes",
            "total_votes",
        )
    )


def name_collisions(tallies: DataFrame) -> DataFrame:
    """Find normalized names that map to multiple source ids within a year.

    These collisions merge distinct constituencies.
    """
    spellings = (
        tallies.filter(
            col("constituency").isNotNull() & col("constituency_id").isNotNull()
        )
        .groupBy("year", col("constituency").alias("spelling"), "constituency_id")
        .count()
    )
    return (
        spellings.withColumn("constituency", clean_constituency(col("spelling")))
        .groupBy("year", "constituency")
        .agg(
            count_distinct("constituency_id").alias("n_ids"),
            F.min("constituency_id").alias("smallest_id"),
            count_distinct("spelling").alias("n_spellings"),
            F.sum("count").alias("n_rows"),
        )
        .filter(col("n_ids") > 1)
    )
