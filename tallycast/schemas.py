"""Explicit table schemas and key columns. No job infers a schema from its input."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LAYOUTS = ("pair", "triplet")

CONSTITUENCY_KEY = ("constituency",)
CONTEST_KEY = ("constituency", "year")
CANDIDACY_KEY = ("constituency", "party")
RESULT_KEY = ("constituency", "year", "party")


def _schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


SHEETS_SCHEMA = _schema(
    sheet_id=LongType,
    file_name=StringType,
    year=IntegerType,
    layout=StringType,
    header_line=StringType,
)

SHEET_LINES_SCHEMA = _schema(line_id=LongType, sheet_id=LongType, line_text=StringType)

RAW_TALLIES_SCHEMA = _schema(
    tally_id=LongType,
    year=IntegerType,
    layout=StringType,
    constituency_id=LongType,
    constituency=StringType,
    party=StringType,
    candidate=StringType,
    votes_cell=StringType,
    postal_cell=StringType,
    total_cell=StringType,
)

RESULTS_SCHEMA = _schema(
    constituency=StringType,
    year=IntegerType,
    party=StringType,
    votes=LongType,
    total_votes=LongType,
    winning_party=StringType,
)

PARTY_GROUPS_SCHEMA = _schema(party=StringType, group_name=StringType)

NOMINATIONS_SCHEMA = _schema(
    nomination_id=LongType,
    constituency=StringType,
    party=StringType,
    candidate=StringType,
    filed_at=TimestampNTZType,
)

COUNT_UPDATES_SCHEMA = _schema(
    update_id=LongType,
    constituency=StringType,
    year=IntegerType,
    party=StringType,
    evm_votes=LongType,
    postal_votes=LongType,
    total_votes=LongType,
    reported_at=TimestampNTZType,
    received_at=TimestampNTZType,
)

LOGGED_PREDICTIONS_SCHEMA = _schema(
    model_name=StringType,
    constituency=StringType,
    party=StringType,
    data_split=StringType,
    winning_party=StringType,
    predicted_winner=StringType,
    prediction_confidence=DoubleType,
    scored_at=TimestampNTZType,
)

FORECAST_SCHEMA = _schema(
    constituency=StringType,
    predicted_winning_party=StringType,
    confidence=DoubleType,
    runner_up_party=StringType,
    num_parties_contested=LongType,
)

TABLE_SCHEMAS = {
    "sheets": SHEETS_SCHEMA,
    "sheet_lines": SHEET_LINES_SCHEMA,
    "raw_tallies": RAW_TALLIES_SCHEMA,
    "contest_results": RESULTS_SCHEMA,
    "party_groups": PARTY_GROUPS_SCHEMA,
    "nominations": NOMINATIONS_SCHEMA,
    "count_updates": COUNT_UPDATES_SCHEMA,
    "logged_predictions": LOGGED_PREDICTIONS_SCHEMA,
}
