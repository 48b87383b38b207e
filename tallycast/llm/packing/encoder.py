"""Batch tokenization that minimizes tokenizer calls.

The token ids always match those from encoding each text in full. If the tokenizer ignores
whitespace, only the distinct words in a batch are encoded. If it also lowercases and splits on
punctuation, *plain* words (Latin letters with at most one trailing punctuation mark) are passed
directly to the tokenizer's model.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallycast.llm.common.arrays import sizes_to_offsets, from_list_array, to_list_array
from tallycast.llm.common.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_SPACING_PROBE = " Two  words,\tthen\n\nit's 42 . "
_TRAILING_PUNCTUATION = ".,;:!?"
# Letters that never combine with the preceding letter under any Unicode normalization form.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))


class Encoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids_by_word = _encode_each(self._tokenizer, pa.array(_SPACING_PROBE.split()))
        self._ignores_spacing = (
            ids_by_word.values == self._encode_texts([_SPACING_PROBE]).values
        )
        self._spellings = (
            _build_char_map(self._tokenizer) if self._ignores_spacing else {}
        )

    def encode(
        self, chunks: tuple[pa.Array, ...]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each chunk of a batch."""
        if not self._ignores_spacing:
            yield from (
                from_list_array(self._encode_texts(texts.to_pylist()))
                for texts in chunks
            )
            return
        encoded_chunks = [
            (*words.encode(), words.bounds) for words in map(Words.split, chunks)
        ]
        distinct = pa.concat_arrays(
            [vocabulary for _, vocabulary, _ in encoded_chunks]
        ).dictionary_encode()
        tokens = self._encode_words(distinct.dictionary)
        vocab_offset = 0
        for codes, vocabulary, bounds in encoded_chunks:
            ids, word_bounds = from_list_array(
                tokens.take(distinct.indices[vocab_offset:].take(codes))
            )
            yield ids, word_bounds[bounds]
            vocab_offset += len(vocabulary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._spellings:
            return _encode_each(self._tokenizer, words)
        letters = "".join(filter(str.isalpha, self._spellings))
        is_plain = pc.match_substring_regex(
            words, f"^[{letters}]+[{_TRAILING_PUNCTUATION}]?$"
        )
        plain_words = pc.ascii_lower(pc.if_else(is_plain, words, ""))
        return _concat_list_columns(
            self._encode_by_model(pc.ascii_rtrim(plain_words, _TRAILING_PUNCTUATION)),
            self._encode_by_model(pc.utf8_ltrim(plain_words, letters)),
            _encode_each(self._tokenizer, pc.if_else(is_plain, "", words)),
        )

    def _encode_by_model(self, pre_tokens: pa.Array) -> pa.Array:
        distinct = pre_tokens.dictionary_encode()
        ids = []
        bounds = [0]
        tokenize = self._tokenizer.model.tokenize
        translation_table = str.maketrans(self._spellings)
        for pre_token in distinct.dictionary.to_numpy(zero_copy_only=False):
            if pre_token:
                ids += [
                    token.id
                    for token in tokenize(pre_token.translate(translation_table))
                ]
            bounds.append(len(ids))
        return to_list_array(np.array(ids, TOKEN_ID_DTYPE), bounds).take(
            distinct.indices
        )

    def _encode_texts(self, texts: list[str]) -> pa.Array:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _build_char_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map plain-word characters to their normalized forms; return ``{}`` if context-dependent."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        re.fullmatch(f"[{_LATIN_LETTERS}{_TRAILING_PUNCTUATION}]+", token)
        for token in added_tokens
    ):
        return {}
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}

    def pre_tokenize(word: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(word)
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = "".join(
        char for char in _LATIN_LETTERS if len(pre_tokenize(f"a{char}a")) == 1
    )
    char_map = {
        char: "".join(pre_tokenize(char)) for char in letters + _TRAILING_PUNCTUATION
    }
    translated = letters.translate(str.maketrans(char_map))
    folds_case = all(
        char_map.get(char) == char.lower() for char in string.ascii_letters
    )
    is_consistent = all(
        pre_tokenize(letters + punct) == [translated, punct]
        for punct in _TRAILING_PUNCTUATION
    )
    return char_map if folds_case and is_consistent else {}


def _encode_each(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids for each word, encoding each distinct word only once."""
    distinct = words.dictionary_encode()
    ids = [np.zeros(0, TOKEN_ID_DTYPE)]
    sizes = [np.zeros(0, int)]
    for start in range(0, len(distinct.dictionary), _WORDS_PER_CALL):
        batch = distinct.dictionary[start : start + _WORDS_PER_CALL].to_numpy(
            zero_copy_only=False
        )
        encoding = tokenizer.encode(
            batch.tolist(), is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        )
    return to_list_array(
        np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
    ).take(distinct.indices)


def _concat_list_columns(*columns: pa.Array) -> pa.Array:
    """Concatenate list columns into a single list per row."""
    row_major_idx = (
        np.arange(len(columns) * len(columns[0])).reshape(len(columns), -1).T.ravel()
    )
    ids, bounds = from_list_array(pa.concat_arrays(columns).take(row_major_idx))
    return to_list_array(ids, bounds[:: len(columns)])
