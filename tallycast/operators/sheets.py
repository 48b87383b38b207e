"""Unpivot wide result sheets into one row per line and party.

A *pair* sheet has a name, a (candidate, ``Votes``) pair per party and a summary that contains
``Total``. A *triplet* sheet has an id, a name, the total and a (candidate, ``EVM Votes``,
``PostalVotes``) triplet per party. Party names are in the header, and their order varies by sheet.

Each header is resolved once, and lines are then parsed within their partitions, with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from tallycast.core.frames import with_columns_evaluated_once, make_struct
from tallycast.functions.counts import parse_count, party_votes, is_contesting
from tallycast.functions.csv_cells import (
    cell_at,
    is_missing,
    opens_quoted_cell,
    split_record,
)
from tallycast.functions.measures import zero_if_null
from tallycast.functions.names import (
    clean_constituency,
    clean_party,
    is_blank,
    is_party,
)
from tallycast.schemas import LAYOUTS
from tallycast.skew import lookup
from tallycast.sources.keyed import matching

FILE_ORDER = ("line_id", "cell_index")
# Verdicts for lines that are malformed, as opposed to incomplete.
MALFORMED = ("unclosed_quote", "junk_total", "junk_count")

# Header labels that define the structure of the two layouts.
_PAIR_COUNT_HEADERS = ["Votes"]
_PAIR_SUMMARY_HEADER = "Ind Vote"
_PAIR_TOTAL_HEADER = "Total"
_TRIPLET_COUNT_HEADERS = ["EVM Votes", "PostalVotes"]
_TRIPLET_SUMMARY_HEADER = "ALL IND"


def read_wide_csv(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per non-missing cell, with its position and column header."""
    headers = sheets.select(
        "sheet_id", split_record(col("header_line")).alias("header")
    )
    cells = lookup(lines, headers, ["sheet_id"], "inner").withColumn(
        "cells", split_record(col("line_text"))
    )
    return (
        cells.select("*", posexplode_outer("cells").alias("cell_index", "cell_text"))
        .filter(~is_missing(col("cell_text")) & (col("cell_index") < size("header")))
        .select(
            *FILE_ORDER,
            "sheet_id",
            get("header", "cell_index").alias("header_name"),
            "cell_text",
        )
    )


def _party_positions(
    header: Column,
    start: int,
    count_headers: list[str],
    is_block_end: Callable[[Column], Column],
) -> Column:
    """Return the positions in the party block that directly precede the layout's count headers."""
    width = len(count_headers)
    positions = F.filter(transform(header, lambda _, i: i), lambda i: i >= start)
    ends = F.filter(positions, lambda i: is_block_end(get(header, i)))
    block = F.slice(positions, 1, coalesce(get(ends, 0) - start, size(positions)))
    matches = F.filter(
        block, lambda i: F.slice(header, i + 2, width) == lit(count_headers)
    )

    def append_if_no_overlap(acc: Column, i: Column) -> Column:
        return when(i <= array_max(acc) + width, acc).otherwise(array_append(acc, i))

    return aggregate(matches, array().cast("array<int>"), append_if_no_overlap)


def resolve_headers(sheets: DataFrame) -> DataFrame:
    """Return the name, total and party column positions for each sheet with a known layout."""
    header = col("header")
    is_pair = col("layout") == "pair"
    pair_positions = _party_positions(
        header, 1, _PAIR_COUNT_HEADERS, lambda cell: cell.contains(_PAIR_SUMMARY_HEADER)
    )
    triplet_positions = _party_positions(
        header,
        3,
        _TRIPLET_COUNT_HEADERS,
        lambda cell: is_blank(cell)
        | clean_party(cell).contains(_TRIPLET_SUMMARY_HEADER),
    )
    entries = transform(
        when(is_pair, pair_positions).otherwise(triplet_positions),
        lambda i: make_struct(cell_index=i, party=clean_party(get(header, i))),
    )
    pair_total_index = array_position(header, _PAIR_TOTAL_HEADER).cast("int") - 1
    known_sheets = sheets.filter(col("layout").isin(*LAYOUTS))
    return with_columns_evaluated_once(
        known_sheets, header=split_record(col("header_line"))
    ).select(
        "sheet_id",
        "year",
        is_pair.alias("is_pair"),
        when(is_pair, 0).when(size(header) > 1, 1).alias("name_at"),
        when(is_pair, pair_total_index).when(size(header) > 2, 2).alias("total_at"),
        F.filter(entries, lambda entry: is_party(entry["party"], is_pair)).alias(
            "parties"
        ),
    )


def parse_lines(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each line using its sheet's header, returning one row per line.

    ``verdict`` is ``accepted`` or the rejection reason: ``unknown_sheet``, ``unclosed_quote``,
    ``no_name``, ``no_total``, ``junk_total`` or ``junk_count``. Accepted lines have ``tallies``,
    an array of (cell_index, party, votes); rejected lines keep their ``line_text``. An unparseable
    count drops only that party from a pair line, but rejects a triplet line entirely.
    """
    cells, is_pair = col("cells"), col("is_pair")

    def has_counts(entry: Column) -> Column:
        first, second = (get(cells, entry["cell_index"] + offset) for offset in (1, 2))
        return (first != "") | (~is_pair & (second != ""))

    def with_votes(entry: Column) -> Column:
        first, second = (
            cell_at(cells, entry["cell_index"] + offset) for offset in (1, 2)
        )
        return entry.withField("votes", party_votes(is_pair, first, second))

    joined = lookup(lines, resolve_headers(sheets), ["sheet_id"])
    split_lines = with_columns_evaluated_once(
        joined, cells=when(is_pair.isNotNull(), split_record(col("line_text")))
    )
    total_cell = cell_at(cells, col("total_at"))
    parsed = with_columns_evaluated_once(
        split_lines,
        constituency=clean_constituency(cell_at(cells, col("name_at"))),
        no_total=is_blank(total_cell),
        total_votes=parse_count(total_cell),
        counted=transform(F.filter("parties", has_counts), with_votes),
    )
    verdict = (
        when(is_pair.isNull(), "unknown_sheet")
        .when(opens_quoted_cell(col("line_text")), "unclosed_quote")
        .when(col("constituency").isNull(), "no_name")
        .when(col("no_total"), "no_total")
        .when(col("total_votes").isNull(), "junk_total")
        .when(
            ~is_pair & exists("counted", lambda tally: tally["votes"].isNull()),
            "junk_count",
        )
        .otherwise("accepted")
    )
    is_accepted = col("verdict") == "accepted"
    tallies = F.filter("counted", lambda tally: is_contesting(is_pair, tally["votes"]))
    return parsed.withColumn("verdict", verdict).select(
        "line_id",
        "sheet_id",
        "verdict",
        "constituency",
        "year",
        "total_votes",
        when(is_accepted, tallies).alias("tallies"),
        when(~is_accepted, col("line_text")).alias("line_text"),
    )


def explode_tallies(parsed: DataFrame) -> DataFrame:
    """Explode parsed lines to long format: one row per accepted line and contesting party."""
    # inline_outer keeps the optimizer from re-evaluating the array in an inferred size filter.
    return (
        parsed.select("*", inline_outer("tallies"))
        .filter(col("cell_index").isNotNull())
        .select(*FILE_ORDER, "constituency", "year", "party", "votes", "total_votes")
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason and original text."""
    return parsed.filter(col("verdict") != "accepted").select(
        "line_id", "sheet_id", col("verdict").alias("reason"), "line_text"
    )


def unpivot_pairs(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Unpivot the pair sheets. A party with a zero or negative count is still a contestant."""
    return _unpivot(sheets, lines, "pair")


def unpivot_triplets(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Unpivot the triplet sheets, keeping parties whose two counts have a positive sum."""
    return _unpivot(sheets, lines, "triplet")


def _unpivot(sheets: DataFrame, lines: DataFrame, layout: str) -> DataFrame:
    layout_sheets = sheets.filter(col("layout") == layout)
    return explode_tallies(
        parse_lines(layout_sheets, matching(lines, layout_sheets, ["sheet_id"]))
    )


def sheet_line_audit(sheets: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count each sheet's lines by verdict and its result rows. Empty sheets get zero counts."""
    verdict = col("verdict")
    lines = parsed.select(
        "sheet_id", "verdict", array_size("tallies").alias("n_tallies")
    )
    known_sheets = sheets.filter(col("layout").isin(*LAYOUTS)).select("sheet_id")
    return (
        lines.filter(verdict != "unknown_sheet")
        .unionByName(known_sheets, allowMissingColumns=True)
        .groupBy("sheet_id")
        .agg(
            count(verdict).alias("n_lines"),
            count_if(verdict == "no_name").alias("n_no_name"),
            count_if(verdict == "no_total").alias("n_no_total"),
            count_if(verdict.isin(*MALFORMED)).alias("n_junk"),
            count_if(verdict == "accepted").alias("n_accepted"),
            zero_if_null(F.sum("n_tallies")).alias("n_result_rows"),
        )
    )
