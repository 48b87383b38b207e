"""Test the pipeline on synthetic documents with duplicates, shared passages and benchmark text."""

from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallycast.core.workspace import materialize
from tallycast.llm.common import tables
from tallycast.llm.queries import tokenizer_file
from tests.helpers import make_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)

RNG = Random(11)
PASSAGE = generate_text(RNG, 70)
QUESTION = generate_text(RNG, 14)
OWN = generate_text(RNG, 90)
CLEAN_DOCS = [
    (n, generate_text(RNG, 80, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 15)
]
INJECTED_DOCS = [
    (100, None, "en"),
    (101, "", None),
    (102, "Где твой дом, скажи мне?", None),
    (110, *CLEAN_DOCS[0][1:]),
    (111, apply_random_edits(RNG, CLEAN_DOCS[1][1], 1), "de"),
    CLEAN_DOCS[2],
    (120, f"{generate_text(RNG, 90)} {PASSAGE}", "en"),
    (121, f"{PASSAGE}\n{OWN}", "en"),
    (122, PASSAGE, "en"),
    (130, f"{generate_text(RNG, 60)} {QUESTION.upper()}", "en"),
    (140, generate_text(RNG, 30_000), None),
    (None, generate_text(RNG, 60), "en"),
]


@pytest.fixture
def data_dir(spark, tmp_path, tokenizer_dir):
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(1, QUESTION), (2, None)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    docs = source_df = add_conflicting_columns(
        documents(spark, CLEAN_DOCS + INJECTED_DOCS)
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = set(collect_by_id(docs, "text"))
    expected_removals = [{100, 101, 102}, {110, 111}, {122}, {130}]
    for (_, stage), removed_ids in zip(filters, expected_removals, strict=True):
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids = remaining_ids - removed_ids
        assert docs.dtypes == source_df.dtypes
        assert set(collect_by_id(docs, "text")) == remaining_ids

    assert docs.count() == len(remaining_ids)
    (changed_row,) = set(docs.collect()) - set(source_df.collect())
    assert changed_row[:5] == (121, OWN, "en", "web", len(OWN))
    chunks = pack(spark, docs, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == remaining_ids
    assert max(chunk.offset + chunk.length for chunk in chunks) == 2048


@pytest.mark.parametrize(
    ("rows", "packed"), [([], []), (CLEAN_DOCS + INJECTED_DOCS[:6], range(45))]
)
def test_pipeline_end_to_end(spark, data_dir, rows, packed):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == list(packed)


def test_sequences_can_be_reconstructed_from_output(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    documents(spark, CLEAN_DOCS + INJECTED_DOCS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    chunks = corpus_pipeline.run(spark, data_dir, output_dir).collect()
    sequences = collect_by_id(
        corpus_pipeline.read_training_sequences(spark, output_dir), "ids"
    )
    assert sum(map(len, sequences.values())) == 4 * sum(
        chunk.length for chunk in chunks
    )

    tokens_by_doc = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[chunk.offset :][
            : chunk.length
        ]
        assert crc32(ids) == chunk.ids_crc32
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(ids.tolist())
    cleaned = collect_by_id(
        spark.read.parquet(f"{output_dir}/documents.parquet"), "text"
    )
    encode = Tokenizer.from_file(tokenizer_file()).encode
    assert cleaned[121] == OWN
    assert tokens_by_doc == {
        doc_id: encode(text, add_special_tokens=False).ids + [0]
        for doc_id, text in cleaned.items()
    }


def test_passage_removal_limits_batch_size_and_restores_session_config(
    spark, monkeypatch
):
    original_slices = tables.slices

    def slice_with_size_limit(*columns):
        if columns[0].nbytes > 5 << 20:
            raise MemoryError("too large a batch")
        return original_slices(*columns)

    monkeypatch.setattr(tables, "slices", slice_with_size_limit)
    docs = spark.range(120, numPartitions=1).selectExpr(
        "id doc_id", "repeat('x', 100000) text"
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert result_df.filter("length(text) = 100000").count() == 120
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
