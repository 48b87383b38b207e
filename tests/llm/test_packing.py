"""Sequence packing tests for exact token round trips and plan size relative to the lower bound."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallycast.llm.packing import assemble_sequences, cut_into_pieces, pack_pieces
from tallycast.llm.packing.encoder import Encoder
from tallycast.llm.packing.patterns import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_packing,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def histogram(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def count_sequences(plan):
    return sum(repeats for _, repeats in plan)


@settings(deadline=None, database=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**10) | st.integers(1, 5)))
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    slot_counts = Counter()
    for lengths, repeats in plan_packing(histogram(counts, 24)):
        assert repeats > 0 and 0 < sum(lengths) <= 24
        for length in lengths:
            slot_counts[length] += repeats
    assert slot_counts == counts


def test_least_squares_finds_the_patterns_that_best_fit_misses():
    counts = histogram({40: 10**6, 30: 2 * 10**6}, 100)
    patterns = enumerate_full_patterns(counts)
    assert patterns.T.tolist() == [[40, 30, 30]]
    assert fit_repeats(patterns, counts) == pytest.approx([10**6])
    assert (
        count_sequences(plan_packing(counts))
        == 10**6
        < count_sequences(best_fit_decreasing(counts)) / 1.15
    )


def test_lognormal_lengths_pack_close_to_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(4.3, 0.8, 50_000).astype(int).clip(1, 256)
    )
    assert (
        count_sequences(plan_packing(np.bincount(lengths)))
        <= 1.001 * lengths.sum() / 256
    )


@pytest.mark.parametrize("added", [[], ["the.", "ing"]])
def test_per_word_encoding_matches_full_text_tokenization(draw, tokenizer_dir, added):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    tokenizer.add_tokens(added)
    parts = [*"aZs'.,;:!?-7é\n   ", "The", "ing", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(3000)]
    encoder = Encoder(tokenizer.to_str())
    for batch in (texts, [""]):
        [(ids, offsets)] = encoder.encode((pa.array(batch),))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_fast_path_matches_tokenizer_for_accented_words(draw, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    # Synthetic mix of Latin letters, punctuation, control characters and a combining accent.
    characters = [*map(chr, range(0x190)), *" .,; 'Σ\N{COMBINING ACUTE ACCENT}" * 20]
    texts = ["".join(draw.choices(characters, k=200)) for _ in range(500)]
    [(ids, offsets)] = Encoder(tokenizer.to_str()).encode((pa.array(texts),))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trip_preserves_token_ids(spark, draw, tokenizer_dir, file):
    accent = "\N{COMBINING ACUTE ACCENT}"
    edge_case_text = f"ΟΔΟΣ İz e{accent} {accent}it's\xa0x\x1c\x00 <|endoftext|>𝒜"
    rows = [(n, generate_text(draw, draw.randint(1, 30), "de")) for n in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, edge_case_text),
        (204, generate_text(draw, 30_000)),
    ]
    rows += [(205, "a " * 63), (206, "a " * 64), (None, "no id"), *[(207, "twice")] * 2]
    path = str(tokenizer_dir / file)
    pieces_df = cut_into_pieces(
        add_conflicting_columns(documents(spark, rows)), path, max_tokens=64
    )
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), max_tokens=64)

    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    actual = Counter(
        (*row[:3], *sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    )
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert actual == expected
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) == sum(
        len(piece) - 3 for piece in expected.elements()
    )


def test_equal_length_pieces_get_distinct_slots(spark):
    packed_df = pack_pieces(
        make_df(spark, PIECES_SCHEMA, [(None, 0, 5)] * 600), max_tokens=16
    )
    expected = [
        (sequence_id, offset) for sequence_id in range(200) for offset in (0, 5, 10)
    ]
    assert_rows(packed_df.select("sequence_id", "offset"), expected)


def test_handles_empty_input_and_null_text(spark, tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    assert pack_pieces(cut_into_pieces(documents(spark, []), path)).collect() == []
    packed_df = pack_pieces(cut_into_pieces(documents(spark, [(1, None)]), path))
    assert_rows(packed_df, [(1, 0, 0, 1, bytes(4), 0, 0)])


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), max_tokens=16)
