"""Paragraph-level licence classification using only built-in Spark operators.

N-grams are filtered map-side against the broadcast vocabulary. Only the few in-vocabulary n-grams
are shuffled, as one set per paragraph; the text itself is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallycast.core.frames import explode_records, make_struct
from tallycast.llm.common.tables import whole_text
from tallycast.llm.licences.model import UNKNOWN, LicenceModel
from tallycast.llm.licences.ngrams import (
    create_literal_df,
    split_paragraphs,
    word_ngrams,
)
from tallycast.llm.licences.templates import ALL_RIGHTS_RESERVED

_DOCUMENT_KEY = "document"
_PARAGRAPH_KEYS = (_DOCUMENT_KEY, "paragraph")


def find_licence_notices(
    docs: DataFrame,
    model: LicenceModel,
    min_chance: float = 0.5,
    min_overlap: float = 0.8,
) -> DataFrame:
    """Return one row for each licence ``family`` that a paragraph is predicted to declare.

    The other columns are ``doc_id``, the zero-based ``paragraph`` index, ``chance`` (the family's
    probability), the best-matching ``template``, ``overlap`` (the fraction of that template's
    n-grams found in the paragraph) and ``confirmed`` (whether it is at least ``min_overlap``).
    Notices from duplicate rows are returned once.
    """
    notices = _find_notices(_with_document_key(docs), model, min_chance, min_overlap)
    return notices.select(f"{_DOCUMENT_KEY}.doc_id", *notices.columns[1:])


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_chance: float = 0.5,
    min_overlap: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``chance``, ``licences`` and ``n_notices`` per document.

    Only confirmed notices count, and ``licences`` lists all their families. ``licence`` is the
    most probable one, except that any licence takes precedence over "all rights reserved"; ties
    are broken by paragraph index, then by family name. A document with no notice, including null
    or empty text, is ``unknown`` with a null ``chance``. Rows with null ids and duplicate rows are
    preserved. Runtime is linear in text length, and only in-vocabulary n-grams are shuffled. Other
    input columns are dropped regardless of name, and empty input gives empty output.
    """
    keyed_docs = _with_document_key(docs)
    confirmed = _find_notices(keyed_docs, model, min_chance, min_overlap).filter(
        "confirmed"
    )
    precedence = struct(
        col("family") == ALL_RIGHTS_RESERVED, -col("chance"), "paragraph", "family"
    )
    doc_licences = confirmed.groupBy(_DOCUMENT_KEY).agg(
        min_by("family", precedence).alias("licence"),
        min_by("chance", precedence).alias("chance"),
        sort_array(collect_set("family")).alias("licences"),
        count("*").alias("n_notices"),
    )
    return keyed_docs.join(doc_licences, _DOCUMENT_KEY, "left").select(
        f"{_DOCUMENT_KEY}.doc_id",
        coalesce("licence", lit(UNKNOWN)).alias("licence"),
        "chance",
        coalesce("licences", array()).alias("licences"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Select ``text`` with a non-null join key that distinguishes different texts sharing an id."""
    key = struct("doc_id", xxhash64(whole_text()).alias("variant"))
    return docs.select(key.alias(_DOCUMENT_KEY), "text")


def _find_notices(
    docs: DataFrame, model: LicenceModel, min_chance: float, min_overlap: float
):
    predictions = _classify_paragraphs(
        split_paragraphs(docs, _DOCUMENT_KEY), model, min_chance
    )
    schema = "family string, template string, grams array<bigint>"
    templates = create_literal_df(docs.sparkSession, model.templates, schema)
    overlap = size(array_intersect("grams", "present")) / size("grams")
    return (
        predictions.join(broadcast(templates), "family")
        .groupBy(*_PARAGRAPH_KEYS, "family", "chance")
        .agg(F.max(struct(overlap.alias("overlap"), "template")).alias("closest"))
        .select(
            *_PARAGRAPH_KEYS, "family", "chance", "closest.template", "closest.overlap"
        )
        .withColumn("confirmed", col("overlap") >= min_overlap)
    )


def _classify_paragraphs(
    texts: DataFrame, model: LicenceModel, min_chance: float
) -> DataFrame:
    """Return one row per paragraph and ``family`` with a probability of at least ``min_chance``.

    ``chance`` holds the probability and ``present`` the paragraph's in-vocabulary n-grams.
    """
    records = [
        {"gram": ngram, "weights": weights} for ngram, weights in model.weights.items()
    ]
    weights = create_literal_df(
        texts.sparkSession, records, "gram bigint, weights array<double>"
    )
    ngram_sets = (
        word_ngrams(texts, *_PARAGRAPH_KEYS)
        .join(broadcast(weights.select("gram")), "gram", "left_semi")
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(sort_array(collect_set("gram")).alias("present"))
    )
    logits = [
        F.sum(col("weights")[i]) + bias for i, bias in enumerate(model.intercepts)
    ]
    scored = (
        ngram_sets.select(*_PARAGRAPH_KEYS, explode("present").alias("gram"))
        .join(broadcast(weights), "gram")
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(array(*logits).alias("logits"), collect_list("gram").alias("present"))
    )

    def get_probability(head: int) -> Column:
        return 1 / (1 + exp(-col("logits")[head]))

    family_scores = [
        make_struct(family=family, chance=get_probability(0) * get_probability(head))
        for head, family in enumerate(model.families, 1)
    ]
    declarations = scored.filter(get_probability(0) >= min_chance)
    predictions = declarations.select(
        *_PARAGRAPH_KEYS, "present", explode_records(*family_scores)
    )
    return predictions.filter(col("chance") >= min_chance)
