"""Label encoding for categorical columns and feature vector assembly.

All encoders share one table of (encoder_name, label_text, label_code). Constituency cardinality
grows with the data, so unlike ``StringIndexer`` the mappings stay distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string, when

from tallycast.core.frames import explode_records, make_struct, assert_rows
from tallycast.core.workspace import materialize
from tallycast.operators.features import FEATURE_COLUMNS
from tallycast.schemas import CANDIDACY_KEY
from tallycast.skew import lookup, number_rows
from tallycast.sources.keyed import matching

# Input column for each encoder. A party's "party" and "target" codes are independent.
ENCODED_COLUMNS = {
    "constituency": "constituency",
    "party": "party",
    "target": "winning_party",
}
MODEL_INPUTS = ("constituency_encoded", "party_encoded", *FEATURE_COLUMNS)


def fit_encoders(
    df: DataFrame, names: Sequence[str] = tuple(ENCODED_COLUMNS)
) -> DataFrame:
    """Assign zero-based codes to each encoder's distinct values, in code point order."""
    labels = [
        make_struct(encoder_name=name, label_text=col(ENCODED_COLUMNS[name]))
        for name in names
    ]
    distinct_labels = materialize(
        df.select(explode_records(*labels)).dropna().distinct()
    )
    return number_rows(
        distinct_labels, ["encoder_name"], ["label_text"], "position"
    ).select("encoder_name", "label_text", (col("position") - 1).alias("label_code"))


def restrict_constituencies(encoders: DataFrame, df: DataFrame) -> DataFrame:
    """Drop encoder entries for constituencies that do not occur in ``df``."""
    is_constituency = col("encoder_name") == "constituency"
    keys = df.select(col("constituency").alias("label_text"))
    constituencies = matching(encoders.filter(is_constituency), keys, ["label_text"])
    return encoders.filter(~is_constituency).unionByName(constituencies)


def _encoder_lookup(
    encoders: DataFrame, name: str, label_col: str, code_col: str
) -> DataFrame:
    return encoders.filter(col("encoder_name") == name).select(
        col("label_text").alias(label_col), col("label_code").alias(code_col)
    )


def encode(
    df: DataFrame, encoders: DataFrame, names: Sequence[str], strict: bool = True
) -> DataFrame:
    """Add ``<name>_encoded`` per encoder. Unseen labels fail the job if ``strict``, or get null."""
    for name in names:
        label_col = ENCODED_COLUMNS[name]
        code_col = f"{name}_encoded"
        df = lookup(
            df, _encoder_lookup(encoders, name, label_col, code_col), [label_col]
        )
        if strict:
            message = format_string(f"the {name} encoder has not seen '%s'", label_col)
            df = assert_rows(df, col(code_col).isNotNull(), message)
    return df


def decode_labels(
    df: DataFrame, encoders: DataFrame, name: str, code_col: str, label_col: str
) -> DataFrame:
    """Add ``label_col`` by decoding ``code_col`` with the named encoder."""
    mapping = _encoder_lookup(encoders, name, label_col, "label_code")
    keyed = df.withColumn("label_code", col(code_col).cast("bigint"))
    return lookup(keyed, mapping, ["label_code"]).select(*df.columns, label_col)


def encoding_status() -> Column:
    """Return ``known``, or which candidacy key values were unseen during non-strict encoding."""
    unseen_constituency, unseen_party = (
        col(f"{name}_encoded").isNull() for name in CANDIDACY_KEY
    )
    return (
        when(unseen_constituency & unseen_party, "unseen_both")
        .when(unseen_constituency, "unseen_constituency")
        .when(unseen_party, "unseen_party")
        .otherwise("known")
    )


def apply_encoders(
    keys: DataFrame, encoders: DataFrame, strict: bool = False
) -> DataFrame:
    """Return distinct, non-null candidacy keys with both codes and their ``encoding_status``."""
    candidacies = keys.select(*CANDIDACY_KEY).dropna().distinct()
    return encode(candidacies, encoders, CANDIDACY_KEY, strict).select(
        *CANDIDACY_KEY,
        "constituency_encoded",
        "party_encoded",
        encoding_status().alias("encoding_status"),
    )


def assemble_features(features: DataFrame, encoders: DataFrame) -> DataFrame:
    """Replace the feature columns with ``features``, an array of the 27 model inputs."""
    vector = array(*[col(name).cast("double") for name in MODEL_INPUTS])
    other_cols = [name for name in features.columns if name not in FEATURE_COLUMNS]
    return encode(features, encoders, CANDIDACY_KEY).select(
        *other_cols, vector.alias("features")
    )


def assemble_examples(features: DataFrame, encoders: DataFrame) -> DataFrame:
    """Assemble features for labelled rows and add the encoded label as ``target_encoded``."""
    return encode(assemble_features(features, encoders), encoders, ["target"])


def class_names(encoders: DataFrame, max_classes: int) -> list[str]:
    """Return target class names in code order. Raise if there are none or over ``max_classes``."""
    classes = (
        _encoder_lookup(encoders, "target", "name", "code")
        .orderBy("code")
        .take(max_classes + 1)
    )
    if not classes:
        raise ValueError("there are no labelled rows to learn from")
    if len(classes) > max_classes:
        raise ValueError(f"more than {max_classes} different winners; see max_classes")
    return [row.name for row in classes]
