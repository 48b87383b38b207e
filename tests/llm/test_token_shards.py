"""Test token shards against NumPy arrays and direct tokenizer output."""

import shutil
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from tallycast.llm import queries
from tallycast.llm.token_shards import TokenStore
from tallycast.llm.token_shards.shard_file import Shard
from tallycast.llm.token_shards.wavelet import WaveletMatrix
from tests.helpers import assert_rows, make_df, settings
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

RNG = np.random.default_rng(3)
SEQUENCES = {
    "empty": [],
    "one token": [7],
    "one kind, filling whole blocks": [0] * 1024,
    "even": RNG.integers(0, 50_000, 3000),
    "skewed": RNG.zipf(1.3, 100_000) % 70_000,
    "deep": RNG.permutation(np.repeat(np.arange(18), 2 ** np.arange(18))),
}


def serialize_shard(tokens):
    bounds = np.array([0, len(tokens)])
    return Shard(
        np.array([1]), np.array([False]), bounds, WaveletMatrix.of(tokens)
    ).to_bytes()


@pytest.mark.parametrize("name", SEQUENCES)
def test_deserialized_wavelet_matrix_matches_array(name):
    tokens = np.array(SEQUENCES[name], np.uint32)
    matrix = Shard.from_buffer(serialize_shard(tokens)).tokens
    positions = np.arange(0, len(tokens), 1 + len(tokens) // 2000)
    assert np.array_equal(matrix.decode(), tokens)
    assert np.array_equal(matrix.access(positions), tokens[positions])
    ends = np.append(positions, len(tokens))
    for token in {0, 1, 999_999, *tokens[:5].tolist()}:
        occurrences = np.flatnonzero(tokens == token)
        ranks = np.arange(len(occurrences))[:: -1 - len(occurrences) // 2000]
        assert np.array_equal(
            matrix.rank(token, ends), np.searchsorted(occurrences, ends)
        )
        assert np.array_equal(matrix.select(token, ranks), occurrences[ranks])


@pytest.mark.parametrize("name", SEQUENCES)
def test_range_histogram_matches_direct_count(name):
    tokens = np.array(SEQUENCES[name], np.uint32)
    matrix = Shard.from_buffer(serialize_shard(tokens)).tokens
    size = len(tokens)
    for start, end in [(0, size), (size // 3, size // 2), (size, size)]:
        actual = Counter(
            dict(zip(matrix.leaves.tolist(), matrix.histogram(start, end)))
        )
        assert actual == Counter(tokens[start:end].tolist())


def test_shard_size_is_close_to_entropy_bound():
    tokens = (RNG.zipf(1.2, 400_000) % 1000).astype(np.uint32)
    probs = np.bincount(tokens) / len(tokens)
    assert (
        8 * len(serialize_shard(tokens)) / len(tokens)
        < 1.1 * -(probs * np.log2(probs)).sum()
    )


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_dir))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def read_stored_tokens(store):
    rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_edge_case_rows_round_trip_in_order_and_support_count_and_search(
    spark, draw, encode, tokenizer_dir, tmp_path
):
    rows = [
        (None, "No id."),
        (-5, None),
        (0, ""),
        *[(1, "la la la 東京 <|endoftext|>")] * 2,
    ]
    rows += [(n, generate_text(draw, 40, "fr")) for n in range(2, 40)] + [
        (2**62, generate_text(draw, 30_000))
    ]
    store = TokenStore(spark, f"{tmp_path}/my tokens é")
    docs = add_conflicting_columns(documents(spark, rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        store.write(
            docs, queries.tokenizer_file(tokenizer_dir), end_id=1, shard_tokens=300
        )
    expected = [(doc_id, encode(text)) for doc_id, text in rows]
    assert read_stored_tokens(store) == expected
    assert store.shards().count() == len(list(tmp_path.glob("*/*/*.tokens"))) > 12

    corpus = [token for _, ids in expected for token in ids]
    counts = Counter(corpus)
    query_tokens = [1, 1, corpus[-2], corpus[9], 49_000]
    doc_freqs = Counter(token for _, ids in expected for token in set(ids))
    expected_counts = [
        (token, counts[token], doc_freqs[token])
        for token in set(query_tokens)
        if counts[token]
    ]
    assert_rows(store.count_tokens(query_tokens), expected_counts)

    starts = [0, *accumulate(len(ids) for _, ids in expected)]
    for phrase in (encode("la la")[:-1], corpus[-3:], [1, 1]):
        expected_matches = [
            (doc_id, offset, start + offset)
            for (doc_id, ids), start in zip(expected, starts)
            for offset in range(len(ids))
            if ids[offset : offset + len(phrase)] == phrase
        ]
        assert_rows(store.find(phrase), expected_matches)

    valid_positions = [*range(0, len(corpus) - 1, 97), len(corpus) - 1]
    positions_df = make_df(
        spark,
        "position bigint",
        [(n,) for n in [*valid_positions, 0, -1, None, len(corpus)]],
    )
    assert_rows(
        store.tokens_at(positions_df), [(n, corpus[n]) for n in valid_positions]
    )


def test_sequences_and_frequencies_span_shard_boundaries(
    spark, draw, encode, tokenizer_dir, tmp_path
):
    rows = [
        (n, generate_text(draw, draw.choice([1, 3, 60])) if n % 7 else None)
        for n in range(30)
    ]
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = queries.tokenizer_file(tokenizer_dir)
    store.write(documents(spark, rows), tokenizer_path, end_id=1, shard_tokens=5)
    corpus = np.array([token for _, text in rows for token in encode(text)], "<u4")
    for length in (1, 32, len(corpus) + 1):
        expected = [
            corpus[start : start + length].tobytes()
            for start in range(0, len(corpus), length)
        ]
        assert_rows(store.sequences(length), list(enumerate(expected)))
    assert_rows(store.token_frequencies(), list(Counter(corpus.tolist()).items()))
    assert_rows(
        store.token_frequencies(37, 301), list(Counter(corpus[37:301].tolist()).items())
    )
    with pytest.raises(ValueError, match="at least one token"):
        store.sequences(0)


def test_ignores_uncommitted_shards_and_raises_on_corruption(
    spark, encode, tokenizer_dir, tmp_path
):
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = queries.tokenizer_file(tokenizer_dir)
    with pytest.raises(FileNotFoundError):
        store.documents()
    store.write(documents(spark, []), tokenizer_path, end_id=1)
    assert read_stored_tokens(store) == store.sequences(8).collect() == []
    docs = documents(spark, [(1, "One."), (2, "Two.")])
    store.write(docs, tokenizer_path, end_id=1)
    shard_path = next(tmp_path.glob("*/*.tokens"))
    shutil.copy(shard_path, shard_path.with_stem("left-by-a-lost-executor"))
    with pytest.raises(PySparkException):
        store.write(
            docs.withColumn("text", raise_error("text")), tokenizer_path, end_id=1
        )
    assert read_stored_tokens(store) == [(1, encode("One.")), (2, encode("Two."))]

    shard_path.write_bytes(shard_path.read_bytes()[:-1] + b"\x01")
    with pytest.raises(PySparkException, match="is damaged"):
        store.documents().collect()


def test_duplicate_rows_are_distributed_across_tasks(
    spark, encode, tokenizer_dir, tmp_path
):
    store = TokenStore(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        docs = documents(spark, [(7, "Same.")] * 900)
        store.write(docs, queries.tokenizer_file(tokenizer_dir), end_id=1)
    assert read_stored_tokens(store) == [(7, encode("Same."))] * 900
    assert store.shards().agg(F.max("n_docs")).first()[0] < 400


def test_token_shards_query_matches_tokenizer_output(spark, data_root, encode):
    data_dir = str(data_root / "sf0.001")
    docs = sorted(queries.read_corpus_table(spark, data_dir, "documents").collect())
    ids = [np.array(encode(row.text), "<u4") for row in docs]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row.doc_id, start, len(tokens), crc32(tokens))
        for row, tokens, start in zip(docs, ids, starts)
    ]
    assert_rows(queries.token_shards(spark, data_dir), expected)
