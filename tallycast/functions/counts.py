"""Parse vote counts from sheet cells."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_extract_all, when

from tallycast.functions.names import WHITE_SPACE, is_blank

# At most 18 digits, so that two counts can be added without overflow. Decimals are truncated.
_COUNT_PATTERN = (
    rf"\A{WHITE_SPACE}*+([+-]?[0-9]{{1,18}})(?:\.[0-9]*+)?{WHITE_SPACE}*+\z"
)


def parse_count(cell: Column) -> Column:
    """Parse a cell as an integer, returning null if it is blank or malformed."""
    return get(regexp_extract_all(cell, lit(_COUNT_PATTERN), 1), 0).cast("bigint")


def count_status(cell: Column, count: Column) -> Column:
    """Classify a cell as ``valid``, ``blank`` or ``junk``, given its parsed count."""
    return (
        when(count.isNotNull(), "valid").when(is_blank(cell), "blank").otherwise("junk")
    )


def count_or_zero(cell: Column) -> Column:
    """Parse a cell as an integer, returning 0 if it is blank and null if it is malformed."""
    return coalesce(parse_count(cell), when(is_blank(cell), 0))


def party_votes(is_pair: Column, votes_cell: Column, postal_cell: Column) -> Column:
    """Return a party's votes: the single count of a pair, or machine plus postal for a triplet."""
    combined_votes = count_or_zero(votes_cell) + count_or_zero(postal_cell)
    return when(is_pair, parse_count(votes_cell)).otherwise(combined_votes)


def is_contesting(is_pair: Column, votes: Column) -> Column:
    """Check whether the party ran. Pair sheets leave absent parties blank; triplets may use 0."""
    return votes.isNotNull() & (is_pair | (votes > 0))
