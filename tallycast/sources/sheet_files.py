"""Load wide-format CSV files into the ``sheets`` and ``sheet_lines`` tables.

Even a single large sheet is split across tasks, and malformed data in one file cannot affect others.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallycast.core.files import get_hadoop_path
from tallycast.core.frames import create_local_df
from tallycast.core.workspace import materialize
from tallycast.functions.csv_cells import opens_quoted_cell
from tallycast.schemas import LAYOUTS, SHEETS_SCHEMA
from tallycast.skew import lookup
from tallycast.sources.records import MAX_RECORD_LINES, read_records, split_headers

# line_id is sheet_id * LINES_PER_SHEET + the 1-based line number within the file.
LINES_PER_SHEET = 10**12


@dataclass(frozen=True)
class SheetFile:
    """The path, election year and layout of a wide-format CSV file."""

    path: str
    year: int
    layout: str

    def __post_init__(self) -> None:
        if self.layout not in LAYOUTS:
            raise ValueError(
                f"layout of {self.path} must be one of {LAYOUTS}: {self.layout!r}"
            )


def read_sheet_files(
    spark: SparkSession,
    files: Sequence[SheetFile],
    max_record_lines: int = MAX_RECORD_LINES,
    isolate_stray_quotes: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``sheets`` and ``sheet_lines`` tables, with IDs increasing in file and line order.

    A file's header is its first non-empty record. A line with an unclosed quote is emitted on its
    own for ``parse_lines`` to drop, and subsequent lines are read normally. If that line is the
    header, it is included in ``sheet_lines`` and its sheet gets an empty header.

    Args:
        max_record_lines: a quote that spans more lines is treated as unclosed. Set this to 1 if no
            cell contains a line break, so that a stray quote cannot consume other lines.
        isolate_stray_quotes: allow a multiline cell only if its closing quote precedes a comma or
            line end. A stray quote then affects only its own line, even if later cells are quoted.
    """
    uris = [_file_uri(spark, file.path) for file in files]
    if not uris or len(set(uris)) < len(uris):
        raise ValueError("name at least one sheet file, and none of them twice")
    manifest_df = create_local_df(
        spark,
        [
            {"sheet_id": sheet_id, "file_name": file.path, "file": uri, **vars(file)}
            for sheet_id, (file, uri) in enumerate(zip(files, uris), start=1)
        ],
        "sheet_id bigint, file_name string, year int, layout string, file string",
    )
    paths = [file.path for file in files]
    records_df = read_records(spark, paths, max_record_lines, isolate_stray_quotes)
    headers_df, data_df = split_headers(records_df)
    has_unclosed_quote = opens_quoted_cell(col("text"))
    sheets_df = manifest_df.join(
        headers_df.filter(~has_unclosed_quote), "file", "left"
    ).withColumn("header_line", coalesce("text", lit("")))
    body_df = data_df.unionByName(headers_df.filter(has_unclosed_quote))
    lines_df = lookup(
        body_df, manifest_df.select("file", "sheet_id"), ["file"], "inner"
    ).select(
        (col("sheet_id") * LINES_PER_SHEET + col("line_no")).alias("line_id"),
        "sheet_id",
        col("text").alias("line_text"),
    )
    return materialize(sheets_df.select(SHEETS_SCHEMA.names)), lines_df


def _file_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(f"not a sheet file: {path}")
    return re.sub(
        r"\A(\w+):/+", r"\1:/", fs.makeQualified(hadoop_path).toUri().toString()
    )
