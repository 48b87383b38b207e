"""Link embeddings by cosine similarity: list-decode to filters, join on them, verify candidates.

Links are counted in the task that finds them and never materialized as pairs. By the triangle
inequality, vectors within half the threshold angle of the same leader are all linked to each
other, so even a very large cluster of near-duplicates costs one comparison per vector.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from tallycast.core.workspace import keeps_only_result
from tallycast.llm.common.arrays import (
    sizes_to_offsets,
    combine_hashes,
    from_list_array,
    get_segment_ids,
    to_list_array,
)
from tallycast.llm.common.buckets import (
    compare_in_tiles,
    seat_in_tiles,
    find_shared_buckets,
    with_leaders,
)
from tallycast.llm.common.linkage import (
    build_distinct_nodes,
    find_local_components,
    with_equivalence_classes,
)
from tallycast.llm.common.tables import with_arrow_columns, content_hash, store
from tallycast.llm.embeddings.filters import CapFilters, normalize_rows


@keeps_only_result
def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    block_rows: int = 128,
    seed: int = 0,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    Pairs with a double-precision cosine similarity below ``threshold`` are never linked.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum id in the
    connected component, and ``kept`` flags the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Identical vectors are always linked, including
    duplicate rows. ``component_id`` is null only if every id in the component is null. Other
    columns are dropped, and empty input produces empty output.

    Args:
        recall: probability of finding a pair exactly at the threshold, at any table size. More
            similar pairs have higher recall.
        block_rows: block size used to split skewed filter buckets. Does not affect the result.
        sample_rows: maximum number of vectors sampled to estimate the mean direction.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        when(is_valid, content_hash(vector)).alias("key"),
        vector.alias("vector"),
    )
    valid_rows = rows.filter(isnotnull("key"))
    invalid_rows = rows.filter(isnull("key"))

    assign_buckets = partial(
        _assign_buckets,
        _build_filters(valid_rows, threshold, recall, seed, sample_rows),
    )
    nodes = build_distinct_nodes(valid_rows, "vector")
    nodes = store(
        with_arrow_columns(
            nodes, assign_buckets, "buckets array<bigint>", col("vector")
        )
    )
    links = store(_find_similarity_links(nodes, threshold, block_rows))

    degrees = links.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    with_degrees = nodes.drop("vector", "buckets").join(degrees, "node", "left")
    components = store(
        with_equivalence_classes(
            with_degrees, links.select("node", "joins").toDF("a", "b")
        )
    )
    n_links = coalesce("n_linked", lit(0)) + col("copies") - 1
    linked = valid_rows.join(components, "key").select("id", n_links, "class_id")
    result = linked.union(invalid_rows.select("id", lit(0), "id")).toDF(
        "vec_id", "n_links", "component_id"
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _build_filters(
    vectors: DataFrame, threshold: float, recall: float, seed: int, sample_rows: int
) -> dict[int, CapFilters]:
    """Build one filter set per bit length of the vector dimension, to limit the number of sets."""
    length = size("vector")
    with_bits = vectors.withColumn("bits", F.length(F.bin(length)))
    group_stats = (
        with_bits.groupBy("bits")
        .agg(F.max(length), count("*").alias("n"))
        .filter("n > 1")
    )
    filters = {}
    for bits, width, n_vectors in group_stats.collect():
        hash_ordered = with_bits.filter(col("bits") == bits).orderBy(
            xxhash64("id", "key")
        )
        sample = (
            hash_ordered.select("vector")
            .limit(sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        padded = _to_padded_matrix(sample, width)
        filters[bits] = CapFilters.design(
            width, n_vectors, threshold, recall, seed, padded
        )
    return filters


def _find_similarity_links(
    nodes: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return rows of ``node``, a partial link count ``n_linked`` and a connected node ``joins``."""
    candidates = find_shared_buckets(nodes).join(
        nodes.select("node", "copies", "vector"), "node"
    )
    leader_pairs = with_leaders(store(candidates), "vector")
    leader_pairs = with_arrow_columns(
        leader_pairs,
        _cosine_similarities,
        "cosine double",
        col("vector"),
        col("leader.vector"),
    )
    within_half_angle = col("cosine") > math.sqrt((1 + threshold) / 2) + 1e-9
    group = when(within_half_angle, col("leader.node")).otherwise(col("node"))
    required_columns = "node", "buckets", "n_entered", "copies", "vector"
    grouped = store(leader_pairs.select(*required_columns, group.alias("group")))

    group_sizes = store(grouped.groupBy("group").agg(F.sum("copies").alias("size")))
    intra_group_links = grouped.join(group_sizes, "group").select(
        "node", col("size") - col("copies"), "group"
    )
    cross_group_links = compare_in_tiles(
        seat_in_tiles(grouped, block_rows),
        grouped,
        partial(_verify_candidates, threshold),
        "node bigint, n_linked bigint, joins bigint",
    )
    return cross_group_links.union(intra_group_links)


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    values, bounds = from_list_array(vectors)
    row_indices = get_segment_ids(bounds)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), width or lengths.max()))
    matrix[row_indices, np.arange(len(values)) - bounds[row_indices]] = values
    return matrix


def _assign_buckets(filters: dict[int, CapFilters], vectors: pa.Array):
    """Compute each vector's bucket keys by hashing its dimension with each filter it passes.

    A vector has no filters, and needs none, if no other vector has a similar dimension.
    """
    lengths = vectors.value_lengths().to_numpy()
    assignments = [np.zeros((2, 0), np.int64)]
    _, bit_lengths = np.frexp(lengths)
    for bits in filters.keys() & set(bit_lengths.tolist()):
        group_indices = np.flatnonzero(bit_lengths == bits)
        rows, filter_ids = filters[bits].passed(
            _to_padded_matrix(vectors.take(group_indices), len(filters[bits].centre))
        )
        buckets = combine_hashes(
            filter_ids.view(np.uint64), lengths[group_indices[rows]]
        )
        assignments.append((group_indices[rows], buckets.view(np.int64)))
    rows, keys = map(np.concatenate, zip(*assignments))
    bounds = sizes_to_offsets(np.bincount(rows, minlength=len(vectors)))
    return [to_list_array(keys[np.argsort(rows, kind="stable")], bounds)]


def _cosine_similarities(vectors: pa.Array, others: pa.Array):
    return [
        (
            normalize_rows(_to_padded_matrix(vectors))
            * normalize_rows(_to_padded_matrix(others))
        ).sum(axis=1)
    ]


def _verify_candidates(threshold: float, rows: pa.RecordBatch, pairs: np.ndarray):
    unit_vectors = normalize_rows(_to_padded_matrix(rows["vector"]))
    left, right = np.nonzero(pairs & (unit_vectors @ unit_vectors.T >= threshold))
    node_ids = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    linked_nodes, component_ids = find_local_components(node_ids[left], node_ids[right])
    n_linked = np.zeros(len(linked_nodes), np.int64)
    np.add.at(n_linked, np.searchsorted(linked_nodes, node_ids[left]), copies[right])
    np.add.at(n_linked, np.searchsorted(linked_nodes, node_ids[right]), copies[left])
    return linked_nodes, n_linked, component_ids
