"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Intermediate results are written to Parquet on shared storage, so an executor failure recomputes at
most part of one stage. Every stage returns empty output for empty input. Texts are processed
without truncation, and extra columns pass through unchanged regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from tallycast.core.session import session_defaults
from tallycast.core.workspace import (
    keeps_only_result,
    new_output_folder,
    releases_scratch,
)
from tallycast.llm.decontamination import find_contamination
from tallycast.llm.language import fit_language_model, identify_language
from tallycast.llm.near_duplicates import drop_near_duplicates
from tallycast.llm.packing import assemble_sequences, cut_into_pieces
from tallycast.llm.queries import packing_manifest, read_corpus_table, tokenizer_file
from tallycast.llm.substrings import remove_repeated_passages
from tallycast.sources.tables import table_path

# Keep Arrow batches small: each is copied off-heap several times between the JVM and Python.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier fitted on their own ``lang`` labels.

    Rows are classified independently by text, so duplicates get the same result. Null texts are
    rejected; a null id or ``lang`` does not cause a row to be dropped.
    """
    classified_df = identify_language(_with_row_struct(docs), fit_language_model(docs))
    return classified_df.filter(~col("rejected")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Identical rows collapse to one, null and blank texts count as duplicates, and null ids sort last.
    """
    with session_defaults(spark, _SMALL_BATCHES):
        return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in an earlier document, dropping documents with no words left.

    ``n_chars`` is recomputed for modified texts. Documents with nothing removed, a null id or a
    null text are unchanged. Rows that share an id, even identical ones, are not deduplicated
    against each other. The result is materialized because the Arrow batch size only takes effect
    at execution time.
    """
    with session_defaults(spark, _SMALL_BATCHES):
        return _remove_duplicate_passages(docs)


@keeps_only_result
def _remove_duplicate_passages(docs: DataFrame) -> DataFrame:
    cleaned_df = remove_repeated_passages(_with_row_struct(docs))
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = col("n_removed") == 0
    filtered_df = cleaned_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a ``benchmark`` item; null texts never match.

    Rows are checked independently by text, so duplicates get the same result and null ids are
    allowed.
    """
    hits_df = find_contamination(
        _with_row_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return hits_df.filter(col("n_hit") == 0).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a 2048-token sequence.

    A null text yields only the end-of-text token, and a long text spans multiple pieces. Duplicate
    rows and rows with null ids each get their own positions. Extra columns are dropped.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sequence_packing", pack_into_sequences),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Writes the cleaned ``documents`` and the ``pieces`` table, which together are all that
    ``read_training_sequences`` needs.

    Args:
        output: a new folder for both tables; defaults to one under ``spark.checkpoint.dir``.
    """
    output = output or new_output_folder(spark, "corpus")
    *early_filters, last_filter, pack = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage in early_filters:
        materializing_stage = (
            stage if stage is cut_repeated_passages else keeps_only_result(stage)
        )
        docs = materializing_stage(spark, docs, sf_dir)
    for name, stage in (("documents", last_filter), ("pieces", pack)):
        stage(spark, docs, sf_dir).write.parquet(table_path(output, name))
        docs = read_corpus_table(spark, output, name)
    return docs


def read_training_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Rebuild the token ids of each sequence from the tables that ``run`` wrote to ``output``."""
    pieces_df = cut_into_pieces(
        read_corpus_table(spark, output, "documents"), tokenizer_file()
    )
    join_key = (
        struct("doc_id", "piece", "length", "ids_crc32").cast("string").alias("which")
    )
    ids_df = (
        pieces_df.withColumn("ids_crc32", crc32("ids"))
        .select(join_key, "ids")
        .dropDuplicates(["which"])
    )
    manifest_df = read_corpus_table(spark, output, "pieces").select("*", join_key)
    return assemble_sequences(manifest_df.join(ids_df, "which"))


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting all columns in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
