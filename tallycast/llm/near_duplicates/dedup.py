"""Near-duplicate clustering using Order MinHash and banded alignment.

Two texts form a candidate pair if enough of their sketches match, and get an edge if word-level
alignment verifies the pair. Each connected component is a class. Exact duplicates are collapsed
before any comparison, and word hashes are only materialised for candidate texts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from tallycast.core.workspace import keeps_only_result
from tallycast.llm.common.arrays import sizes_to_offsets, to_list_array
from tallycast.llm.common.buckets import (
    TILE_ASSIGNMENT_SCHEMA,
    compare_in_tiles,
    seat_in_tiles,
    find_shared_buckets,
    with_leaders,
)
from tallycast.llm.common.linkage import build_distinct_nodes, with_equivalence_classes
from tallycast.llm.common.tables import (
    with_arrow_columns,
    ddl_to_arrow_schema,
    content_hash,
    store,
    whole_text,
)
from tallycast.llm.common.words import Words, encode_utf8
from tallycast.llm.near_duplicates.alignment import allowed_edits, are_similar
from tallycast.llm.near_duplicates.sketches import (
    collision_probability,
    hash_shingles_with_occurrence,
    order_min_hashes,
    required_sketch_count,
)
from tallycast.skew import lookup, top_rows

# Match a Chinese or Japanese character, and a syllable ending in the scripts from Thai to Khmer.
_IDEOGRAPH_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_SYLLABLE_END_PATTERN = r"[\x{0E00}-\x{109F}\x{1780}-\x{17FF}]\p{M}+"
_UNSPACED_SCRIPT_MIN_LEAD_BYTE = 0xE0
_JOIN_KEYS = ["identity_low", "identity_high"]


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection. Text is lowercased and split on whitespace.

    Scripts without spaces are split into characters or syllables, which are treated as words.

    Sketches of five-word shingles detect texts with localised edits. Edits scattered over a fifth
    of the words change two thirds of those shingles, so bigram sketches are added as well: as many
    as are needed to reach ``recall`` for pairs exactly at the threshold.

    Attributes:
        threshold: the minimum word-level edit similarity of a near-duplicate pair.
        recall: the probability of detecting a pair at the threshold, given randomly placed edits.
        n_sketches: the number of sketches built from shingles of ``shingle_words`` words.
        depth: the number of shingles per sketch.
        min_agreeing: the minimum number of matching sketches for a candidate pair.
        block_rows: the block size used to split oversized buckets; does not affect results.
    """

    threshold: float = 0.8
    recall: float = 0.95
    shingle_words: int = 5
    n_sketches: int = 16
    depth: int = 3
    min_agreeing: int = 4
    block_rows: int = 128

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must lie from 0.5 to 1, and recall between 0 and 1"
            )

    def sketches_by_width(self) -> list[tuple[int, int]]:
        """Return ``(shingle width in words, sketch count)`` pairs."""
        collision_prob = collision_probability(self.threshold, 2, self.depth)
        n_bigram_sketches = required_sketch_count(
            collision_prob, self.min_agreeing, self.recall
        )
        return [(self.shingle_words, self.n_sketches), (2, n_bigram_sketches)]


@keeps_only_result
def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``key`` for each document.

    ``class_id`` is the smallest ``doc_id`` in the class, and ``kept`` flags that document. Null,
    empty and blank texts are all duplicates of each other. Null ids sort last, and different texts
    sharing an id are distinguished by ``key``, their content hash. Duplicate rows get identical
    results and all count towards ``class_size``. Other input columns are dropped regardless of
    name, and empty input gives empty output. Texts are aligned without truncation, in time
    proportional to their length times their edit distance.
    """
    keyed_docs = docs.select(
        _build_document_key().alias("identity"), whole_text().alias("text")
    )
    sketched = with_arrow_columns(
        keyed_docs,
        partial(_compute_sketches, settings),
        "buckets array<bigint>",
        col("text"),
    )
    doc_sketches = store(sketched.select("identity.*", "buckets"))
    nodes = store(build_distinct_nodes(doc_sketches, "buckets"))

    representative_key = struct(col("first_id").alias("id"), "key")
    representatives = nodes.select("node", representative_key.alias("identity"))
    candidates = find_shared_buckets(nodes, settings.min_agreeing).join(
        representatives, "node"
    )
    candidates = keyed_docs.join(store(candidates), "identity").dropDuplicates(["node"])
    candidates = with_arrow_columns(
        candidates, _serialize_word_hashes, "words binary", col("text")
    )
    edges = _links(store(candidates.drop("identity", "text")), settings)

    classes = store(with_equivalence_classes(nodes.drop("buckets"), edges))
    is_canonical = col("is_first") & col("id").eqNullSafe(col("first_id"))
    return doc_sketches.join(classes, "key").select(
        col("id").alias("doc_id"),
        "class_id",
        "class_size",
        is_canonical.alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each class.

    That row is returned unchanged and exactly once, even if it is duplicated in the input. Apart
    from computing the classes, the rows are shuffled at most once.
    """
    classes = near_duplicate_classes(docs, settings)
    flagged = classes.select(*_build_join_keys(col("key")), "kept")
    duplicates = store(
        flagged.groupBy(flagged.columns).count().filter("count > 1 OR NOT kept")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), *_build_join_keys(content_hash(whole_text()))
    )
    deduped = lookup(
        keyed_docs, duplicates.select(_JOIN_KEYS), _JOIN_KEYS, "left_anti"
    ).select("row")
    repeated_canonical_keys = duplicates.filter("kept").select(_JOIN_KEYS)
    if not repeated_canonical_keys.isEmpty():
        copies = lookup(keyed_docs, repeated_canonical_keys, _JOIN_KEYS, "left_semi")
        deduped = deduped.union(
            top_rows(copies, _JOIN_KEYS, _JOIN_KEYS, 1, "copy").select("row")
        )
    return deduped.select("row.*")


def _build_join_keys(key: Column) -> list[Column]:
    """Combine ``doc_id`` and a content hash into two non-null numeric join keys needing no cast."""
    id_hash = xxhash64(key["low"], col("doc_id").cast("bigint"))
    return [
        value.alias(name) for value, name in zip((id_hash, key["high"]), _JOIN_KEYS)
    ]


def _build_document_key() -> Column:
    doc_id = col("doc_id").cast("bigint")
    return struct(doc_id.alias("id"), content_hash(whole_text()).alias("key"))


def _links(candidates: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to preserve the full graph's connected components."""
    paired = with_leaders(candidates, "buckets", "words")
    input_cols = map(col, ["words", "buckets", "leader.words", "leader.buckets"])
    paired = with_arrow_columns(
        paired, partial(_matches_leader, settings), "follows boolean", *input_cols
    )
    group = when(col("follows"), col("leader.node")).otherwise(col("node"))
    grouped = store(
        paired.select("node", "buckets", "n_entered", "words", group.alias("group"))
    )

    def with_word_features(rows: DataFrame) -> DataFrame:
        joined = rows.join(grouped.select("node", "words"), "node")
        schema = "traits array<bigint>, n_needed int"
        return with_arrow_columns(
            joined, partial(_extract_word_features, settings), schema, col("words")
        )

    # Prefilter tiles by their sketches so word hashes are only shuffled to tiles that need them.
    assignments = seat_in_tiles(grouped, settings.block_rows, with_word_features)
    min_matches = settings.min_agreeing
    prefilter = partial(
        _filter_assignments_with_candidates,
        ddl_to_arrow_schema(TILE_ASSIGNMENT_SCHEMA).names,
    )
    assignments = store(
        compare_in_tiles(
            assignments,
            grouped.drop("words"),
            prefilter,
            TILE_ASSIGNMENT_SCHEMA,
            min_matches,
        )
    )
    align = partial(_align_candidates, settings)
    cross_group_edges = compare_in_tiles(
        assignments, grouped, align, "a bigint, b bigint", min_matches
    )
    return cross_group_edges.union(grouped.select("node", "group"))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if encode_utf8(texts)[0].max(initial=0) >= _UNSPACED_SCRIPT_MIN_LEAD_BYTE:
        texts = pc.replace_substring_regex(texts, _IDEOGRAPH_PATTERN, r" \0 ")
        texts = pc.replace_substring_regex(texts, _SYLLABLE_END_PATTERN, r"\0 ")
    words = Words.split(pc.utf8_lower(texts))
    return words.hashes(), words.bounds


def _compute_sketches(settings: NearDuplicateSettings, texts: pa.Array):
    hashes, offsets = _word_hashes(texts)
    sketches = np.hstack(
        [
            order_min_hashes(hashes, offsets, width, settings.depth, n_sketches).view(
                np.int64
            )
            for width, n_sketches in settings.sketches_by_width()
        ]
    )
    return [
        to_list_array(sketches.ravel(), np.arange(len(texts) + 1) * sketches.shape[1])
    ]


def _serialize_word_hashes(texts: pa.Array):
    hashes, offsets = _word_hashes(texts)
    return [
        [words.tobytes() for words in np.split(hashes.astype(np.uint32), offsets[1:-1])]
    ]


def _extract_word_features(settings: NearDuplicateSettings, texts: pa.Array):
    """Return each text's occurrence-indexed word hashes and the minimum overlap for a match.

    The bound holds because every unmatched word in the longer text costs an edit.
    """
    words = [np.frombuffer(packed.as_buffer(), np.uint32) for packed in texts]
    hashes, offsets = np.concatenate(words).astype(np.uint64), sizes_to_offsets(
        list(map(len, words))
    )
    features, offsets = hash_shingles_with_occurrence(hashes, offsets, 1)
    min_overlaps = [
        n - allowed_edits(n, settings.threshold) for n in np.diff(offsets).tolist()
    ]
    return [to_list_array(features.view(np.int64), offsets), min_overlaps]


def _is_near_duplicate(
    first: pa.Scalar, second: pa.Scalar, settings: NearDuplicateSettings
) -> bool:
    words = [np.frombuffer(packed.as_buffer(), np.uint32) for packed in (first, second)]
    return first == second or are_similar(*words, settings.threshold)


def _matches_leader(settings: NearDuplicateSettings, *columns: pa.Array):
    matches = [
        len(np.intersect1d(sketches.values, leader_sketches.values))
        >= settings.min_agreeing
        and _is_near_duplicate(words, leader_words, settings)
        for words, sketches, leader_words, leader_sketches in zip(*columns)
    ]
    return [matches]


def _filter_assignments_with_candidates(
    seat: list[str], rows: pa.RecordBatch, pairs: np.ndarray
):
    return rows.select(seat).filter(pairs.any(axis=0) | pairs.any(axis=1)).columns


def _align_candidates(
    settings: NearDuplicateSettings, rows: pa.RecordBatch, pairs: np.ndarray
):
    """Align candidate pairs that are not yet connected, so the resulting edges form a forest."""
    nodes = rows["node"].to_numpy()
    words = rows["words"]
    groups = rows["group"].to_numpy().copy()
    edges = []
    for i, j in np.argwhere(pairs).tolist():
        if groups[i] != groups[j] and _is_near_duplicate(words[i], words[j], settings):
            groups[groups == groups[j]] = groups[i]
            edges.append((nodes[i], nodes[j]))
    return list(np.array(edges, np.int64).reshape(-1, 2).T)
