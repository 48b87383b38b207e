"""Queries that run the corpus operators with default settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallycast.core.workspace import new_output_folder, releases_scratch
from tallycast.llm.decontamination import find_contamination
from tallycast.llm.embeddings import link_embeddings
from tallycast.llm.extraction import extract_main_text, fit_extractor, starter_pages
from tallycast.llm.language import fit_language_model, identify_language
from tallycast.llm.licences import fit_licence_model, scan_licences
from tallycast.llm.near_duplicates import near_duplicate_classes
from tallycast.llm.packing import cut_into_pieces, pack_pieces
from tallycast.llm.quality import fit_quality_model, score_quality
from tallycast.llm.substrings import remove_repeated_passages
from tallycast.llm.token_shards import TokenStore
from tallycast.llm.toxicity import fit_toxicity_model, score_toxicity
from tallycast.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
POSITIVE_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(starter_pages(spark)))
    return extracted.select("page_id", "url", "text", "n_chars", "n_blocks")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training without the labels of the 20% marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(docs, fit_quality_model(docs, train_labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(), "good_share"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the placement of each chunk."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed chunks with their token ids replaced by a CRC32 checksum."""
    chunks = cut_into_pieces(docs, tokenizer_file(tokenizer_dir))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents")).drop(
        "key"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(
        read_corpus_table(spark, data_dir, "documents"), fit_licence_model(spark)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the kept text."""
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matched item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the 25% marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, fit_toxicity_model(docs, train_labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label()
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity >= 0.9 and assign each to a connected component."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


@releases_scratch
def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    token_store = TokenStore(spark, new_output_folder(spark, "tokens"))
    token_store.write(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file(), end_id=1
    )
    return token_store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, so splits match across machines and tools."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predicted_label() -> Column:
    return (col("score") >= POSITIVE_THRESHOLD).cast("int").alias("predicted")
