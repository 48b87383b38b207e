"""Test the corpus queries on the sample tables."""

import html
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from tallycast.llm import queries, queries_sql
from tallycast.llm.queries import read_corpus_table
from tests.helpers import assert_matches_sql, assert_rows, make_df
from tests.llm.corpus import collect_by_id, documents, generate_text

EXACT_QUERY_SQL = {
    queries.substring_dedup: queries_sql.WORDS_KEPT_AFTER_DEDUP,
    queries.benchmark_decontamination: queries_sql.BENCHMARK_HITS,
}


@pytest.mark.parametrize("query", EXACT_QUERY_SQL)
def test_query_matches_reference_sql(spark, supplied_dir, query):
    rows = assert_matches_sql(
        query(spark, supplied_dir), supplied_dir, EXACT_QUERY_SQL[query]
    )
    assert any(row[2] for row in rows)


@pytest.mark.parametrize("query", EXACT_QUERY_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, draw, tmp_path, query):
    passage = generate_text(draw, 55, "fr")
    texts = [
        None,
        "",
        f"\t{passage}\x0b\xa0 ",
        f"É\r\n{passage}  \x1cend\x0c",
        passage.upper(),
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = [(10, passage), (9, "END"), (9, "é"), (2, None)]
    benchmark_df = make_df(spark, "item_id bigint, text string", rows)
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert_matches_sql(query(spark, str(tmp_path)), tmp_path, EXACT_QUERY_SQL[query])


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "fold", "least_accuracy"),
    [
        (queries.language_id, "documents", "lang", "lang_pred", (4, 2), 0.99),
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0), 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (4, 2), 0.95),
    ],
)
def test_classifier_is_accurate_on_held_out_rows_without_label_leakage(
    spark, supplied_dir, tmp_path, query, table, label, prediction, fold, least_accuracy
):
    scored = query(spark, supplied_dir).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in scored
    )
    held_out = {row.doc_id: row[prediction] for row in scored if row.held_out}
    ground_truth = (
        read_corpus_table(spark, supplied_dir, table).select("doc_id", label).collect()
    )
    assert (
        np.mean(
            [held_out[n] == expected for n, expected in ground_truth if n in held_out]
        )
        >= least_accuracy
    )

    masked_label = when(
        col("doc_id").isin(list(held_out)), ground_truth[0][1]
    ).otherwise(col(label))
    for name in ("documents", "labels"):
        df = read_corpus_table(spark, supplied_dir, name).repartition(3)
        df = df.withColumn(label, masked_label) if name == table else df
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_rows(query(spark, str(tmp_path)), scored)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.html_extraction, "pages"),
        (queries.sequence_packing, "documents"),
        (queries.minhash_dedup, "documents"),
        (queries.licence_scan, "documents"),
        (queries.embedding_dedup, "embeddings"),
    ],
)
def test_query_returns_all_input_ids(spark, data_root, tokenizer_dir, query, table):
    data_dir = str(data_root / "sf0.001")
    expected = {row[0] for row in read_corpus_table(spark, data_dir, table).collect()}
    assert {row[0] for row in query(spark, data_dir).collect()} == expected


def test_extracts_article_text_from_sample_pages(spark, supplied_dir):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1].replace(
            "<br>", " "
        )
        blocks = [
            html.unescape(re.sub("<.*?>", "", fragment))
            for fragment in re.split("<p>", inner_html)
        ]
        return "\n".join(" ".join(block.split()) for block in blocks if block.split())

    pages = collect_by_id(read_corpus_table(spark, supplied_dir, "pages"), "html")
    actual = collect_by_id(queries.html_extraction(spark, supplied_dir), "text")
    assert actual == {page_id: extract_article(page) for page_id, page in pages.items()}


def test_packed_chunk_checksums_match_tokenizer_output(spark, data_root, tokenizer_dir):
    data_dir = str(data_root / "sf0.001")
    expected = []
    encode = Tokenizer.from_file(queries.tokenizer_file()).encode
    for doc_id, text in collect_by_id(
        read_corpus_table(spark, data_dir, "documents"), "text"
    ).items():
        ids = np.array(encode(text, add_special_tokens=False).ids + [0], "<u4")
        expected += [
            (doc_id, start, crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    chunks_df = queries.sequence_packing(spark, data_dir)
    assert_rows(chunks_df.select("doc_id", "start", "ids_crc32"), expected)


def test_embedding_link_counts_match_full_similarity_matrix(spark, supplied_dir):
    vectors = collect_by_id(
        read_corpus_table(spark, supplied_dir, "embeddings"), "embedding"
    )
    matrix = np.array(list(vectors.values()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = dict(
        zip(vectors, (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1)
    )
    assert (
        collect_by_id(queries.embedding_dedup(spark, supplied_dir), "n_links")
        == expected
    )
