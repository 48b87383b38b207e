"""Read and write CSV with a header row, the exchange format for results, forecasts and reports."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    from_csv,
    lit,
    lower,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tallycast.core.files import check_safe_to_overwrite
from tallycast.core.frames import explode_records
from tallycast.functions.csv_cells import opens_quoted_cell, split_record
from tallycast.schemas import FORECAST_SCHEMA, PARTY_GROUPS_SCHEMA, RESULTS_SCHEMA
from tallycast.sources.records import read_records, split_headers

# Cap the output file size, because ``read_csv`` reads each file in a single task.
_ROWS_PER_FILE = 1_000_000
# Spark reads a quoted empty cell as null unless ``nullValue`` is set to something else.
_NULL_SENTINEL = chr(0xFFFE) * 2


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with RFC 4180 CSV. Nulls become empty cells and empty strings ``""``."""
    check_safe_to_overwrite(df.sparkSession, folder)
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = True
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or a malformed row.

    Files are not split, which suits small files and ``write_csv`` output. For large files, see
    ``scan_csv``.

    Args:
        keep_empty_text: read ``""`` as an empty string; otherwise it is null, like an empty cell.
    """
    return _read(
        spark, path, schema, multiLine="true", **_get_csv_options(keep_empty_text)
    )


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = True
) -> DataFrame:
    """Read CSV like ``read_csv``, but split files of any size or origin across tasks.

    A lightweight first pass finds the files with multiline records. Their records are reassembled
    via a scratch table; all other files are read directly.
    """
    csv_options = _get_csv_options(keep_empty_text)
    file_path = col("_metadata.file_path")
    single_line_df = _read(spark, path, schema, **csv_options)
    open_quote_df = spark.read.text(path).filter(opens_quoted_cell(col("value")))
    multiline_uris = [
        uri for (uri,) in open_quote_df.select(file_path).distinct().collect()
    ]
    if not multiline_uris:
        return single_line_df

    headers_df, records_df = split_headers(
        read_records(spark, [unquote(uri) for uri in multiline_uris])
    )
    text = col("text")
    expected_header = [name.lower() for name in schema.names]
    if invalid_header := headers_df.filter(
        split_record(lower(text)) != lit(expected_header)
    ).first():
        raise ValueError(
            f"CSV header does not conform to {schema.names} in {invalid_header.file}"
        )
    error_message = format_string(
        "the quote in line %d of %s never closes", "line_no", "file"
    )
    validated_text = when(
        opens_quoted_cell(text), raise_error(error_message)
    ).otherwise(text)
    parsed_df = records_df.filter(trim(text) != "").select(
        explode_records(from_csv(validated_text, schema.toDDL(), csv_options))
    )
    return (
        single_line_df.filter(~file_path.isin(multiline_uris))
        .select(schema.names)
        .union(parsed_df)
    )


def _get_csv_options(keep_empty_text: bool) -> dict[str, str]:
    null_value = _NULL_SENTINEL if keep_empty_text else ""
    return {"mode": "FAILFAST", "escape": '"', "nullValue": null_value}


def _read(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    return spark.read.options(**options).csv(
        path, schema, header=True, enforceSchema=False
    )


def write_results(results: DataFrame, folder: str) -> None:
    """Write the six columns of the long-format results table as CSV."""
    write_csv(results.select(RESULTS_SCHEMA.names), folder)


def read_results(
    spark: SparkSession, path: str, keep_empty_text: bool = True
) -> DataFrame:
    """Read the long-format results table from CSV written by any tool."""
    return scan_csv(spark, path, RESULTS_SCHEMA, keep_empty_text)


def write_forecast(forecast: DataFrame, folder: str) -> None:
    """Write the five forecast columns as CSV."""
    write_csv(forecast.select(FORECAST_SCHEMA.names), folder)


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Read a published forecast. A runner-up of ``None`` is read as a string, not as null."""
    return read_csv(spark, path, FORECAST_SCHEMA)


def read_party_groups(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``party,group_name`` mapping used to derive the national and regional flags."""
    return read_csv(spark, path, PARTY_GROUPS_SCHEMA)
