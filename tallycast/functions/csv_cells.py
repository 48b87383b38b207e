"""Parse CSV records into cells accessed by position.

Sheets have varying column counts and duplicate headers, so no single ``from_csv`` schema fits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_CELL = rf'"{_QUOTED_TEXT}"[^,]*+'
# Match up to the next quote that follows a comma; any other quote is literal text.
_PLAIN_CELLS = r'(?:[^"]*+(?<!,)")*+[^"]*'


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of cells, with quoting removed.

    Most cells are unquoted and empty, so the regex only separates quoted cells from the unquoted
    segments between them. Those segments are then split on commas, which is much faster.
    """

    def parse_segment(segment: Column) -> Column:
        content, suffix = (
            regexp_extract(segment, rf'(?s)"({_QUOTED_TEXT})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = array(concat(replace(content, lit('""'), lit('"')), suffix))
        return when(segment.startswith('"'), unescaped).otherwise(split(segment, ","))

    pattern = lit(f"({_QUOTED_CELL}|{_PLAIN_CELLS}),")
    segments = regexp_extract_all(concat(record, lit(",")), pattern, 1)
    return flatten(transform(segments, parse_segment))


def opens_quoted_cell(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    balanced_prefix = rf'(?:[^"]++|(?<=[^,])"|"{_QUOTED_TEXT}")*+'
    return line.contains('"') & line.rlike(rf'\A{balanced_prefix}"{_QUOTED_TEXT}\z')


def stays_in_quoted_cell(line: Column) -> Column:
    """Check whether a line that starts inside a quoted cell also ends inside one."""
    return opens_quoted_cell(concat(lit('"'), line))


def closes_mid_cell(line: Column) -> Column:
    """Check whether a quoted cell continued on this line has text after its closing quote."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"[^,\r\n]')


def is_missing(cell: Column) -> Column:
    """Check whether the cell is empty or a null marker."""
    return cell.isin(*NULL_MARKERS)


def cell_at(cells: Column, index: Column) -> Column:
    """Return the cell at a zero-based index, or null if it is missing or out of bounds."""
    cell = get(cells, index)
    return when(~is_missing(cell), cell)
