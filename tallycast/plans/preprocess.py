"""Preprocess wide result sheets into the published long-format results table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tallycast.core.frames import create_local_df
from tallycast.core.session import side_by_side
from tallycast.core.workspace import materialize, releases_scratch
from tallycast.operators import quality
from tallycast.operators.sheets import (
    FILE_ORDER,
    MALFORMED,
    rejected_lines,
    parse_lines,
    sheet_line_audit,
    explode_tallies,
)
from tallycast.operators.standings import attach_winner
from tallycast.plans.output import JobOutput, Report, publish_reports
from tallycast.schemas import RESULTS_SCHEMA
from tallycast.sources.csv_tables import read_csv, write_csv, write_results
from tallycast.sources.records import MAX_RECORD_LINES
from tallycast.sources.sheet_files import SheetFile, read_sheet_files

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 10


class JunkCountError(ValueError):
    """Raised in strict mode when a total or a triplet count is not a number."""


class UnclosedQuoteError(ValueError):
    """Raised in strict mode when a quoted cell has no closing quote."""


@releases_scratch
def preprocess_files(
    spark: SparkSession,
    files: Sequence[SheetFile],
    output: str,
    strict: bool = False,
    max_record_lines: int = MAX_RECORD_LINES,
    isolate_stray_quotes: bool = False,
) -> JobOutput:
    """Run ``preprocess`` on sheets read from CSV files, each with its year and layout."""
    sheets, lines = read_sheet_files(
        spark, files, max_record_lines, isolate_stray_quotes
    )
    return preprocess(sheets, lines, output, strict)


@releases_scratch
def preprocess(
    sheets: DataFrame, lines: DataFrame, output: str, strict: bool = False
) -> JobOutput:
    """Clean and unpivot all sheets, add each contest's winner, then audit and publish the results.

    Lines with the same normalized name form one contest, and ties for first place are broken by
    file order. The results are written once, with audit metrics collected during the write.
    Overwrites ``results``, ``dropped_lines`` and ``reports`` under ``output``.

    Args:
        strict: raise on a line with an unparseable number or an unclosed quote, before anything
            is written, instead of quarantining the line.
    """
    parsed = materialize(parse_lines(sheets, lines))
    rejected = rejected_lines(parsed)
    if strict and (
        bad_line := rejected.filter(col("reason").isin(*MALFORMED))
        .sort("line_id")
        .first()
    ):
        error_cls = (
            UnclosedQuoteError
            if bad_line.reason == "unclosed_quote"
            else JunkCountError
        )
        raise error_cls(
            f"{bad_line.reason} in sheet {bad_line.sheet_id}, line {bad_line.line_id}"
        )

    spark = lines.sparkSession
    tallies = explode_tallies(parsed)
    profile_input = tallies.withColumn("winning_party", lit(None).cast("string"))

    def publish_results() -> dict[str, int]:
        results, observation = quality.with_audit_metrics(_with_winners(tallies))
        write_results(results, f"{output}/results")
        return observation.get

    # Reports are computed concurrently with the results, but published only after them.
    metrics, preview, table_profile, period_profile, line_audit, _ = side_by_side(
        spark,
        publish_results,
        lambda: quality.preview_results(
            _with_winners(_preview_tallies(parsed)), _PREVIEW_ROWS
        ),
        lambda: materialize(quality.table_profile(profile_input)),
        lambda: materialize(quality.period_profile(profile_input)),
        lambda: materialize(sheet_line_audit(sheets, parsed)),
        lambda: write_csv(rejected, f"{output}/dropped_lines"),
    )
    if n_excess_rows := metrics["n_excess_rows"]:
        log.warning(
            "%d result rows have more votes than their contest's total", n_excess_rows
        )
    excess_summary = create_local_df(
        spark, [{"n_rows": n_excess_rows}], "n_rows bigint"
    )
    totals = {
        name: lit(metrics[name]).cast("bigint") for name in ("n_rows", "n_null_cells")
    }
    reports = publish_reports(
        output,
        table_profile=Report(table_profile.withColumns(totals)),
        period_profile=Report(period_profile),
        line_audit=Report(line_audit),
        votes_exceed_total=Report(excess_summary),
        preview=Report(preview, ["year"]),
    )
    return JobOutput(read_csv(spark, f"{output}/results", RESULTS_SCHEMA), reports)


def _with_winners(tallies: DataFrame) -> DataFrame:
    return attach_winner(tallies, FILE_ORDER).select(RESULTS_SCHEMA.names)


def _preview_tallies(parsed: DataFrame) -> DataFrame:
    """Return all tallies for the first few contests, enough to fill the preview."""
    nonempty_contests = parsed.filter(size("tallies.votes") > 0).select(
        "year", "constituency"
    )
    preview_keys = nonempty_contests.orderBy("year", "constituency").take(_PREVIEW_ROWS)
    years, constituencies = ([row[i] for row in preview_keys] for i in range(2))
    return explode_tallies(
        parsed.filter(
            col("year").isin(years) & col("constituency").isin(constituencies)
        )
    )
