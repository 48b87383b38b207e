"""Read CSV files in parallel as one row per record, even when cells contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted cell, so files are first read
as lines. Each line's final quote state is computed for both possible initial states, unquoted and
quoted. Windows over bounded chunks (the ``stretch`` column) propagate these two flags through the
file. Only the lines of multiline records are then merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    when,
)

from tallycast.core.files import read_first_bytes, escape_glob_path
from tallycast.core.frames import make_struct, union_all
from tallycast.core.workspace import materialize
from tallycast.functions.csv_cells import (
    closes_mid_cell,
    opens_quoted_cell,
    stays_in_quoted_cell,
)
from tallycast.skew import lookup, number_slices

MAX_RECORD_LINES = 100_000

_LINE_KEY = ["file", "line_no"]
_CHUNK_KEY = ["file", "stretch"]
_LINES_PER_STRETCH = 100_000
_SNIFFED_BYTES = 256 * 1024


def file_uri() -> Column:
    """Return the normalized URI of each row's source file."""
    return regexp_replace("_metadata.file_path", r"\A(\w+):/+", "$1:/")


def read_records(
    spark: SparkSession,
    files: Sequence[str],
    max_record_lines: int = MAX_RECORD_LINES,
    isolate_stray_quotes: bool = False,
) -> DataFrame:
    """Return one row per CSV record with its ``file``, starting ``line_no`` and ``text``.

    A quote opens a quoted cell only at the start of the cell, and embedded line breaks are
    preserved. If a record does not end within its file and ``max_record_lines``, its first line is
    emitted as a separate record with the quote unclosed, and parsing resumes at the next line.

    Args:
        isolate_stray_quotes: do the same when a multiline cell's closing quote is followed by more
            text. RFC 4180 forbids this, and such a quote usually opens a cell of another record.
    """
    lines_df = _read_numbered_lines(spark, files)
    text = col("text")
    quoting = materialize(
        lines_df.filter(text.contains('"')).select(
            *_LINE_KEY,
            F.expr(f"line_no div {_LINES_PER_STRETCH}").alias("stretch"),
            opens_quoted_cell(text).alias("opens"),
            stays_in_quoted_cell(text).alias("from_quoted"),
            (lit(isolate_stray_quotes) & closes_mid_cell(text)).alias("misfits"),
        )
    )
    if not quoting.filter("opens").isEmpty():
        lines_df = _merge_record_lines(
            lines_df, _find_multiline_records(quoting, max_record_lines)
        )
    return lines_df.select(*_LINE_KEY, rtrim(text, lit("\r\n")).alias("text"))


def _read_numbered_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read lines with 1-based numbers per file, preserving line endings (CRLF, LF or CR)."""
    paths_by_separator: dict[str, list[str]] = {}
    for file in files:
        head = read_first_bytes(spark, file, _SNIFFED_BYTES)
        separator = "\r" if b"\r" in head and b"\n" not in head else "\n"
        paths_by_separator.setdefault(separator, []).append(escape_glob_path(file))

    def scan_lines(separator: str, paths: list[str]) -> DataFrame:
        raw_text = concat("value", lit(separator))
        inner_text = left("value", length("value") - 1)
        has_mixed_endings = inner_text.contains("\r") | col("value").contains("\n")
        split_lines = regexp_extract_all(raw_text, lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)
        return spark.read.text(paths, lineSep=separator).select(
            file_uri().alias("file"),
            col("_metadata.file_block_start").alias("block_start"),
            explode(
                when(has_mixed_endings, split_lines).otherwise(array(raw_text))
            ).alias("text"),
        )

    lines_df = union_all(*[scan_lines(*item) for item in paths_by_separator.items()])
    return number_slices(lines_df, ["file"], col("block_start"), "line_no").drop(
        "block_start"
    )


def _find_multiline_records(quoting: DataFrame, max_lines: int) -> DataFrame:
    """Return the first (``line_no``) and last (``last_no``) line of each multiline record."""
    lookahead_df = _add_next_matching_line_numbers(
        quoting, last_no=~col("from_quoted"), misfit_no=col("misfits")
    )
    closes_within_limit = coalesce(
        col("last_no") - col("line_no") < max_lines, lit(False)
    )
    has_valid_close = coalesce(col("last_no") < col("misfit_no"), lit(True))
    transitions_df = lookahead_df.withColumn(
        "from_plain", col("opens") & closes_within_limit & has_valid_close
    )
    line_window = Window.partitionBy(*_CHUNK_KEY).orderBy("line_no")
    chunk_window = Window.partitionBy("file").orderBy("stretch")
    line_states_df = _propagate_quote_states(transitions_df, line_window)
    final_states = [
        max_by(name, "line_no").alias(name) for name in ("from_plain", "from_quoted")
    ]
    entry_states_df = _propagate_quote_states(
        line_states_df.groupBy(*_CHUNK_KEY).agg(*final_states), chunk_window
    ).select(
        *_CHUNK_KEY,
        lag("from_plain", 1, False).over(chunk_window).alias("entered_quoted"),
    )
    quoted_after = when(col("entered_quoted"), col("from_quoted")).otherwise(
        col("from_plain")
    )
    quoted_before = coalesce(lag(quoted_after).over(line_window), "entered_quoted")
    flagged_df = line_states_df.join(entry_states_df, _CHUNK_KEY).withColumn(
        "starts", ~quoted_before & quoted_after
    )
    return flagged_df.filter("starts").select(*_LINE_KEY, "last_no")


def _add_next_matching_line_numbers(
    quoting: DataFrame, **conditions: Column
) -> DataFrame:
    """Add a column per named condition with the number of the next matching line in the file."""

    def lookahead_window(keys: list[str], order_col: str) -> WindowSpec:
        descending_window = Window.partitionBy(*keys).orderBy(desc(order_col))
        return descending_window.rowsBetween(Window.unboundedPreceding, -1)

    first_matches = {
        name: F.min(when(condition, col("line_no")))
        for name, condition in conditions.items()
    }
    chunk_window = lookahead_window(["file"], "stretch")
    line_window = lookahead_window(_CHUNK_KEY, "line_no")
    later_chunks_df = (
        quoting.groupBy(*_CHUNK_KEY)
        .agg(*(expr.alias(name) for name, expr in first_matches.items()))
        .withColumn(
            "beyond",
            make_struct(
                **{name: F.min(name).over(chunk_window) for name in conditions}
            ),
        )
        .select(*_CHUNK_KEY, "beyond")
    )
    same_chunk_df = quoting.withColumns(
        {name: expr.over(line_window) for name, expr in first_matches.items()}
    )
    return same_chunk_df.join(later_chunks_df, _CHUNK_KEY).withColumns(
        {name: coalesce(name, f"beyond.{name}") for name in conditions}
    )


def _propagate_quote_states(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions cumulatively over ``window``.

    On input, ``from_plain`` and ``from_quoted`` indicate whether a step ends inside quotes for each
    initial state. On output, they cover all steps up to the current row. A step sets, preserves or
    toggles the state, so the result depends on the last state set and the number of toggles since.
    """
    from_plain = col("from_plain")
    from_quoted = col("from_quoted")
    parity_df = steps.withColumn(
        "swapped", count_if(from_plain & ~from_quoted).over(window) % 2 == 1
    )
    base_state = last(
        when(from_plain == from_quoted, from_plain != col("swapped")), ignorenulls=True
    ).over(window)
    return parity_df.withColumns(
        {
            name: coalesce(base_state, lit(initial_state)) != col("swapped")
            for name, initial_state in (("from_plain", False), ("from_quoted", True))
        }
    )


def _merge_record_lines(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Concatenate each multiline record into one row, keyed by its first line number."""
    line_numbers = explode(sequence("line_no", "last_no")).alias("line_no")
    line_map_df = materialize(
        spans_df.select("file", col("line_no").alias("first_no"), line_numbers)
    )
    sorted_texts = sort_array(collect_list(struct("line_no", "text")))["text"]
    merged_df = (
        lookup(lines_df, line_map_df, _LINE_KEY, "inner")
        .groupBy("file", "first_no")
        .agg(array_join(sorted_texts, "").alias("text"))
        .withColumnRenamed("first_no", "line_no")
    )
    return lookup(lines_df, line_map_df, _LINE_KEY, "left_anti").unionByName(merged_df)


def split_headers(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into headers (each file's first non-empty record) and the rows after them."""
    non_empty_df = records_df.filter(col("text") != "")
    header_numbers_df = non_empty_df.groupBy("file").agg(
        F.min("line_no").alias("header_no")
    )
    joined_df = lookup(records_df, header_numbers_df, ["file"], "inner")
    headers_df = joined_df.filter("line_no = header_no")
    data_df = joined_df.filter("line_no > header_no")
    return materialize(headers_df.drop("header_no")), data_df.drop("header_no")
