"""Fuzzy matching of constituency names whose spelling changed between elections.

Two names match if they share no year and differ by one insertion, deletion or substitution. To
avoid pairwise comparison, each name is indexed by its *deletion variants*: the name itself and
every single-character deletion of it. Names at edit distance 1 always share a variant.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    overlay,
    posexplode,
    sequence,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
)

from tallycast.config import Periods
from tallycast.core.frames import explode_records, make_struct
from tallycast.core.workspace import materialize
from tallycast.functions.measures import zero_if_null
from tallycast.functions.ordering import first_row
from tallycast.operators.components import connected_components
from tallycast.skew import lookup

# Sentinel roles in the variant index. Any other role is a 1-based deletion position.
_NO_DELETION = 0
_LONGER_NAME = -1


def _name_years(results: DataFrame) -> DataFrame:
    years = sort_array(collect_set("year"))
    return results.groupBy("constituency").agg(years.alias("years"))


def _deletion_variant() -> Column:
    name, pos = col("constituency"), col("cut")
    return when(pos == _NO_DELETION, name).otherwise(overlay(name, lit(""), pos, 1))


def _is_distinct_variant() -> Column:
    """Return false if a repeated character makes this variant a duplicate of the previous one."""
    name, pos = col("constituency"), col("cut")
    return (pos <= 1) | (substring(name, pos, 1) != substring(name, pos - 1, 1))


def _shared_variants(names_df: DataFrame) -> DataFrame:
    """Return a row per name and deletion position (``cut``) whose variant another name may share.

    Variants are shuffled as hashes, so the cost per variant does not depend on name length. A
    hash collision only adds a false positive, which the later exact comparison removes.
    Group size is bounded by variant length times alphabet size, regardless of table size.
    """
    name_hash = xxhash64("constituency").alias("name_hash")
    positions = explode(sequence(lit(_NO_DELETION), length("constituency"))).alias(
        "cut"
    )
    shared_df = (
        names_df.select("constituency", name_hash)
        .select("*", positions)
        .select(
            "name_hash",
            "cut",
            xxhash64(_deletion_variant()).alias("stem"),
            _is_distinct_variant().alias("new"),
        )
        .withColumn(
            "names", count(when(col("new"), 1)).over(Window.partitionBy("stem"))
        )
        .filter(col("names") > 1)
        .groupBy("name_hash")
        .agg(collect_set("cut").alias("cuts"))
    )
    return (
        names_df.select("*", name_hash)
        .join(shared_df, "name_hash")
        .select("constituency", "years", explode("cuts").alias("cut"))
        .filter(col("cut") <= length("constituency"))
    )


def _find_respellings(names_df: DataFrame) -> DataFrame:
    """Find each name's matches as disjoint groups, each with ``n_names`` and its ``smallest`` name.

    Names sharing a variant at the same position differ by a substitution; a name that equals
    another's variant differs from it by an insertion. Names with the same variant, role and years
    are interchangeable, so they are pre-aggregated to one row per set of years before the join.
    """
    pos = col("cut")
    roles = explode_records(
        make_struct(
            role=pos, matches=when(pos == _NO_DELETION, _LONGER_NAME).otherwise(pos)
        ),
        when(
            (pos != _NO_DELETION) & _is_distinct_variant(),
            make_struct(role=_LONGER_NAME, matches=_NO_DELETION),
        ),
    )
    variants_df = materialize(
        _shared_variants(names_df)
        .select("constituency", "years", _deletion_variant().alias("stem"), roles)
        .filter(col("role").isNotNull())
    )
    match_groups_df = variants_df.groupBy(
        "stem", col("role").alias("matches"), col("years").alias("their_years")
    ).agg(count("*").alias("n_names"), F.min("constituency").alias("smallest"))
    return (
        variants_df.join(match_groups_df, ["stem", "matches"])
        .filter(~arrays_overlap("years", "their_years"))
        .select("constituency", "n_names", "smallest")
    )


def unmatched_constituencies(
    results: DataFrame, periods: Periods = Periods()
) -> DataFrame:
    """Return names found in only one of two elections, with a suggested match from the other."""
    period_df = results.filter(col("year").isin(periods.prev, periods.cur))
    unmatched_df = materialize(_name_years(period_df).filter(size("years") == 1))
    suggestions_df = (
        _find_respellings(unmatched_df)
        .groupBy("constituency")
        .agg(
            F.sum("n_names").alias("n_names"), F.min("smallest").alias("suggested_name")
        )
    )
    return unmatched_df.join(suggestions_df, "constituency", "left").select(
        "constituency",
        get("years", 0).alias("only_in_year"),
        zero_if_null("n_names").alias("n_candidates"),
        "suggested_name",
    )


def _name_clusters(results: DataFrame) -> DataFrame:
    """Return each name with the statistics of its cluster, a connected component of matches."""
    names_df = materialize(_name_years(results))
    edges_df = _find_respellings(names_df).select(
        col("constituency").alias("a"), col("smallest").alias("b")
    )
    members_df = connected_components(edges_df).withColumnRenamed(
        "node", "constituency"
    )
    clusters_df = (
        members_df.join(names_df, "constituency")
        .select(
            "component", "constituency", posexplode("years").alias("nth_year", "year")
        )
        .groupBy("component")
        .agg(
            first_row(["-year", "constituency"])["constituency"].alias(
                "canonical_name"
            ),
            count_if(col("nth_year") == 0).alias("n_spellings"),
            count_distinct("year").alias("n_years"),
            count("year").alias("n_contests"),
        )
    )
    return names_df.join(
        lookup(members_df, clusters_df, ["component"]), "constituency", "left"
    ).select(
        "constituency",
        coalesce("canonical_name", "constituency").alias("canonical_name"),
        coalesce("n_spellings", lit(1)).alias("n_spellings"),
        *[
            coalesce(name, size("years")).alias(name)
            for name in ("n_years", "n_contests")
        ],
    )


def link_respelled_constituencies(results: DataFrame) -> DataFrame:
    """Map each name to its cluster's latest spelling, spelling count and year count."""
    return _name_clusters(results).drop("n_contests")


def unify_spellings(results: DataFrame) -> DataFrame:
    """Replace constituency names with their latest spelling so they match across elections.

    A cluster with two names in the same year spans different constituencies and is left unchanged.
    """
    is_unambiguous = col("n_contests") == col("n_years")
    mapping_df = _name_clusters(results).filter(
        is_unambiguous & (col("n_spellings") > 1)
    )
    joined_df = lookup(
        results, mapping_df.select("constituency", "canonical_name"), ["constituency"]
    )
    unified_df = joined_df.withColumn(
        "constituency", coalesce("canonical_name", "constituency")
    )
    return unified_df.select(results.columns)
