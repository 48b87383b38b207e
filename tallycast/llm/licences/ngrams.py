"""Paragraph splitting and word n-gram extraction using built-in Spark expressions."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    replace,
    split,
    when,
    xxhash64,
)

from tallycast.llm.common.tables import whole_text

# A newline after the end of a sentence or an empty line. Other newlines are just line wrapping.
_PARAGRAPH_END_PATTERN = r"\n(?<=[.!?\n]\r?\n)"


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def split_paragraphs(docs: DataFrame, *keys: str) -> DataFrame:
    """Return one row per paragraph with ``keys``, the ``paragraph`` index and its ``text``."""
    paragraphs = split(whole_text(), _PARAGRAPH_END_PATTERN)
    return docs.select(*keys, posexplode(paragraphs).alias("paragraph", "text"))


def word_ngrams(texts: DataFrame, *keys: str, with_edges: bool = True) -> DataFrame:
    """Return one row per word unigram and bigram in ``text``, with ``keys`` and the hash ``gram``.

    Case, punctuation and the two spellings of "licence" are normalised. If ``with_edges`` is set,
    the first and last words also form bigrams with a text boundary marker.
    """
    normalised = replace(lower("text"), lit("licence"), lit("license"))
    # Explode a single-element array so Spark evaluates the split once instead of once per word.
    tokens = explode(array(split(normalised, r"[^\p{L}\p{N}]+")))
    words = texts.select(*keys, tokens.alias("words"))
    exploded = words.select(*keys, "words", posexplode("words").alias("place", "word"))
    position = col("place")
    boundary = lit("" if with_edges else None).cast("string")
    next_word = coalesce(nullif(get("words", position + 1), lit("")), boundary)
    ngrams = array(xxhash64("word"), xxhash64("word", next_word))
    is_first = coalesce(get("words", position - 1), lit("")) == ""
    ngrams = when(is_first, array_append(ngrams, xxhash64(boundary, "word"))).otherwise(
        ngrams
    )
    return exploded.filter(col("word") != "").select(
        *keys, explode(ngrams).alias("gram")
    )
