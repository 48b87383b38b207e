"""Deduplicate rows into nodes and group them into equivalence classes by connected component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tallycast.llm.common.tables import store
from tallycast.operators.components import min_hash_neighbours, simple_edges

MAX_EDGES_PER_TASK = 1_000_000


def build_distinct_nodes(df: DataFrame, payload_col: str) -> DataFrame:
    """Return one row per ``key`` with a ``node`` ID, ``first_id``, ``copies`` and the payload.

    Node IDs are only stable once the result is materialized.
    """
    deduplicated = df.groupBy("key").agg(
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        first(payload_col).alias(payload_col),
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def with_equivalence_classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``class_size`` to materialized nodes, based on edges ``(a, b)``.

    ``class_id`` is the smallest row ID in the class. ``is_first`` flags the one node containing it.
    """
    node_components = store(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    sort_key = struct(isnull("first_id"), "first_id", "key")
    classes = node_components.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by("node", sort_key).alias("first_node"),
    )
    labelled = node_components.join(store(classes), "component")
    is_first = col("node") == col("first_node")
    return labelled.select(
        *nodes.columns, "class_id", "class_size", is_first.alias("is_first")
    )


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-isolated ``node`` in edges ``(a, b)`` to a representative of its ``component``.

    While the edge count exceeds ``max_edges``, each node is contracted into its minimum-hash
    neighbour, which shrinks any graph by a constant factor. The remainder is solved in memory.
    """
    edges = store(simple_edges(edges))
    contractions = []
    while edges.count() > max_edges:
        contractions.append(store(min_hash_neighbours(edges, seed=len(contractions))))
        edges = store(
            simple_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
                )
            )
        )
    components = edges.coalesce(1).mapInArrow(
        _compute_partition_components, "node bigint, component bigint"
    )
    for contraction in reversed(contractions):
        components = _relabel_nodes(contraction, "component", store(components))
    return components


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (
        endpoints := roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return nodes, nodes[roots]


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        components = find_local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch(list(components), ["node", "component"])


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)
