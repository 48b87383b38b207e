"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Every
iteration merges each node into its minimum-hash neighbour, which removes a constant fraction of
the nodes on average. The number of iterations is therefore logarithmic even for long chains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from tallycast.core.frames import make_struct
from tallycast.core.workspace import materialize
from tallycast.skew import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each ``node`` that has a neighbour with its ``component``."""
    edges = materialize(simple_edges(edges))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(min_hash_neighbours(edges, seed=len(mappings)))
        edges = materialize(
            simple_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)

    # Compose the mappings in reverse so each join is only as large as that iteration's graph.
    components = mappings.pop()
    while mappings:
        components = materialize(_relabel(mappings.pop(), "component", components))
    return components


def simple_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, ordering the endpoints so that ``a < b``."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: itself or a neighbour, whichever hashes lowest."""

    def make_sort_key(endpoint: str) -> Column:
        return make_struct(draw=xxhash64(lit(seed), endpoint), name=col(endpoint))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(make_sort_key("a"), make_sort_key("b")).alias("least"),
    )
    return endpoints.groupBy("node").agg(F.min("least")["name"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(
        col("node").alias(column), col("component").alias("target")
    )
    joined = lookup(df, targets, [column])
    return joined.withColumn(column, coalesce("target", column)).select(df.columns)
