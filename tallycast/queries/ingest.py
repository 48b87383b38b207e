"""Queries that ingest wide-format sheets and raw tallies."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.core.workspace import keeps_only_result, materialize, new_output_folder
from tallycast.operators import sheets, tallies
from tallycast.operators.standings import attach_winner
from tallycast.plans.preprocess import preprocess
from tallycast.schemas import RESULTS_SCHEMA
from tallycast.sources.tables import read_sheets, read_table


def _read_raw_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_tallies")


def run_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all sheets and return the audited results with winners, read from the output CSV."""
    output_dir = new_output_folder(spark, "preprocess")
    return preprocess(*read_sheets(spark, data_dir), output_dir).table


def read_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty sheet cell with its position and column header."""
    return sheets.read_wide_csv(*read_sheets(spark, data_dir))


def unpivot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sheets with one count per party into one cleaned row per line and party."""
    return sheets.unpivot_pairs(*read_sheets(spark, data_dir))


def unpivot_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sheets with machine and postal counts into one cleaned row per line and party."""
    return sheets.unpivot_triplets(*read_sheets(spark, data_dir))


def sheet_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines, rejected lines by reason, and output rows for each sheet."""
    headers, lines = read_sheets(spark, data_dir)
    return sheets.sheet_line_audit(headers, sheets.parse_lines(headers, lines))


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected sheet lines with their rejection reasons, for correction at the source."""
    return sheets.rejected_lines(sheets.parse_lines(*read_sheets(spark, data_dir)))


def clean_constituency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the constituency name of each raw tally."""
    cleaned = tallies.clean_constituency_names(_read_raw_tallies(spark, data_dir))
    return cleaned.select("tally_id", "constituency_clean")


def clean_party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the party name of each raw tally."""
    return tallies.clean_party_names(_read_raw_tallies(spark, data_dir)).select(
        "tally_id", "party_clean"
    )


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw tally's three count cells, distinguishing blank from malformed values."""
    return tallies.parse_counts(_read_raw_tallies(spark, data_dir))


def sum_vote_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machine votes, postal votes and their sum for each triplet-layout raw tally."""
    return tallies.sum_vote_channels(_read_raw_tallies(spark, data_dir))


def screen_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw tally and report whether it was accepted or why it was rejected."""
    validated = tallies.validate_tallies(_read_raw_tallies(spark, data_dir))
    return validated.select("tally_id", "verdict", "votes", "total_votes")


@keeps_only_result
def tallies_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid raw tallies from all years into a cleaned results table with winners."""
    valid_tallies = tallies.valid_tallies(_read_raw_tallies(spark, data_dir))
    return attach_winner(materialize(valid_tallies), ["tally_id"]).select(
        "tally_id", *RESULTS_SCHEMA.names
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constituencies that would merge into one contest because their normalized names collide."""
    return tallies.name_collisions(_read_raw_tallies(spark, data_dir))
