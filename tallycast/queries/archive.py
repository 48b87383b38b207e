"""Queries that profile, audit, publish and update the results archive."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.config import Periods
from tallycast.core.workspace import (
    keeps_only_result,
    new_output_folder,
    releases_scratch,
)
from tallycast.operators import (
    features,
    parties,
    projection,
    quality,
    respelling,
    results,
)
from tallycast.plans.archive import MergedResults
from tallycast.sources.bucketed_archive import BucketedArchive
from tallycast.sources.csv_tables import read_results, write_results
from tallycast.sources.tables import read_archive, read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's years and count its rows, nulls, and distinct constituencies and parties."""
    return quality.table_profile(read_archive(spark, data_dir))


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, constituencies and parties per election to check load completeness."""
    return quality.period_profile(read_archive(spark, data_dir))


def approx_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per election and overall using sketches, for very large archives."""
    return quality.approx_period_profile(read_archive(spark, data_dir))


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten archive rows, ordered by year, constituency and party."""
    return quality.preview_results(read_archive(spark, data_dir))


def votes_exceed_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where a party's votes exceed the total votes cast."""
    return quality.votes_exceed_total(read_archive(spark, data_dir))


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate results deterministically by constituency, year and party."""
    return results.deduplicate_results(read_archive(spark, data_dir))


def contest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contests with inconsistent rows, with counts for each type of violation."""
    return quality.contest_audit(read_archive(spark, data_dir))


def unmatched_constituencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constituencies in only one of the last two elections and suggest fuzzy name matches."""
    return respelling.unmatched_constituencies(read_archive(spark, data_dir))


@keeps_only_result
def link_respelled_constituencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical name to each cluster of spelling variants across all elections."""
    return respelling.link_respelled_constituencies(read_archive(spark, data_dir))


@keeps_only_result
def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize constituency names to their latest spelling so results join across elections."""
    return respelling.unify_spellings(read_archive(spark, data_dir))


def results_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to CSV and read it back, treating empty cells as null."""
    output_dir = new_output_folder(spark, "results")
    write_results(read_archive(spark, data_dir), output_dir)
    return read_results(spark, output_dir, keep_empty_text=False)


@releases_scratch
def merge_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the count feed into a copy of the archive and recompute winners of affected contests."""
    store = MergedResults(spark, new_output_folder(spark, "merged"))
    store.start_from(read_archive(spark, data_dir))
    store.merge(read_table(spark, data_dir, "count_updates"))
    return store.read()


def _load_bucketed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    store = BucketedArchive(spark, new_output_folder(spark, "bucketed"))
    store.load(read_archive(spark, data_dir))
    return store.read()


def bucketed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the archive, then build the labelled features from it without a shuffle."""
    party_groups = read_table(spark, data_dir, "party_groups")
    return features.build_features(
        _load_bucketed_results(spark, data_dir), party_groups
    )


def bucketed_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the archive, then build the scoring features, shuffling only the nominations."""
    archive = _load_bucketed_results(spark, data_dir)
    nominees = read_table(spark, data_dir, "nominations")
    party_groups = read_table(spark, data_dir, "party_groups")
    profiles = parties.party_profiles(archive, party_groups, Periods().cur)
    return features.build_scoring_features(nominees, archive, profiles)


def bucketed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the archive, then project the next election from it without a shuffle."""
    return projection.project_next_period(_load_bucketed_results(spark, data_dir))
