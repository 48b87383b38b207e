"""Pairwise comparison of nodes within buckets of any size, without materializing the pairs.

A *node* is a distinct text or vector with a list of ``buckets``. Most large buckets contain near
duplicates of one item, so each node is first compared with a single leader. Nodes that match it
form a *group* and need no comparison with each other. The same near duplicates span many buckets,
so buckets that still contain multiple groups are merged by their largest group (``host``) into
*pools*, identified by the ``venue`` column. Each pool is split into *tiles* of bounded size, which
tasks process as matrices. Candidates are never capped: any two nodes from different groups that
share enough buckets are compared in exactly one tile.

The number of tiles is quadratic in the pool size. If every match requires a known number of shared
features (``traits``), a skewed pool is therefore replaced by one small pool per rare feature. This
prefix filtering only prunes pairs that share too few features to match.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallycast.core.frames import make_struct
from tallycast.llm.common.arrays import (
    sizes_to_offsets,
    from_list_array,
    get_segment_ids,
)
from tallycast.llm.common.tables import ddl_to_arrow_schema, record_batch, store

TILE_KEYS = ("venue", "low_block", "high_block")
# Assigns a node to a tile. ``earlier`` lists the node's preceding pools, to deduplicate pairs.
TILE_ASSIGNMENT_SCHEMA = "venue bigint, low_block int, high_block int, block int, earlier array<bigint>, node bigint"

# Takes the rows of one or more tiles and a boolean matrix of the candidate pairs to compare.
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Sequence]
# Adds each ``node``'s features (``traits``) and the overlap required for a match (``n_needed``).
FeatureFunction = Callable[[DataFrame], DataFrame]

_BATCH_ROWS = 128
# Up to this many blocks, comparing a pool's tiles is cheaper than counting its features.
_SMALL_BLOCK_COUNT = 8


def find_shared_buckets(nodes: DataFrame, min_shared: int | Column = 1) -> DataFrame:
    """Return nodes in at least ``min_shared`` non-singleton buckets, along with those ``buckets``.

    Buckets are sorted by ascending size, in the same order for all nodes, for prefix filtering.
    Two nodes that share ``min_shared`` buckets still share one after each drops its largest
    ``min_shared - 1``, so only the first ``n_entered`` form the prefix. This prunes buckets that
    are large only because of boilerplate. ``centrality`` is the total size of the prefix buckets.
    ``first_id`` is passed through.
    """
    members = nodes.select("node", "first_id", explode("buckets").alias("bucket"))
    bucket_counts = store(members.groupBy("bucket").count().filter(col("count") > 1))
    sorted_buckets = sort_array(collect_list(struct("count", "bucket")))
    shared = (
        members.join(bucket_counts, "bucket")
        .groupBy("node", "first_id")
        .agg(sorted_buckets.alias("all"))
    )
    prefix_length = size("all") - (min_shared - 1)
    sizes = F.slice("all.count", 1, prefix_length)
    return shared.filter(prefix_length > 0).select(
        "node",
        "first_id",
        col("all.bucket").alias("buckets"),
        prefix_length.alias("n_entered"),
        aggregate(sizes, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "centrality"
        ),
    )


def _explode_prefix_buckets() -> Column:
    return explode(F.slice("buckets", 1, "n_entered")).alias("bucket")


def with_leaders(nodes: DataFrame, *columns: str) -> DataFrame:
    """Add ``leader``: the ``node`` and ``columns`` of the most central node in a node's buckets.

    A node can be its own leader. Ties are broken by the smallest ``first_id``.
    """
    rank_key = make_struct(
        centrality=col("centrality"),
        seniority=bitwise_not("first_id"),
        node=col("node"),
    )
    members = nodes.select("node", rank_key.alias("merit"), _explode_prefix_buckets())
    bucket_leaders = store(members.groupBy("bucket").agg(F.max("merit").alias("best")))
    leader_ids = (
        members.join(bucket_leaders, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("led_by"))
    )
    leaders = nodes.select(
        col("node").alias("led_by"), struct("node", *columns).alias("leader")
    )
    return nodes.join(leader_ids, "node").join(leaders, "led_by").drop("led_by")


def seat_in_tiles(
    nodes: DataFrame, block_rows: int, with_features: FeatureFunction | None = None
) -> DataFrame:
    """Assign nodes to tiles, returning rows with ``TILE_ASSIGNMENT_SCHEMA``.

    ``nodes`` is the output of ``find_shared_buckets`` with an added ``group`` column. A large pool
    is split into blocks of about ``block_rows`` rows, with one tile per pair of blocks. Its
    ``host`` group gets separate blocks, which are never paired with each other.
    """
    node_pools = store(_assign_host_groups(nodes)).withColumn("hosts", col("venues"))
    members = _explode_host_groups(
        _split_skewed_groups(node_pools, block_rows, with_features)
        if with_features
        else node_pools
    )
    block_counts = members.groupBy("venue").agg(*_block_counts(block_rows))
    n_regular_blocks = col("n_open")
    n_host_blocks = col("n_closed")
    node_hash = xxhash64("node")
    in_host_block = _is_host_group() & (n_host_blocks > 0)
    block = when(
        in_host_block, n_regular_blocks + pmod(node_hash, n_host_blocks)
    ).otherwise(pmod(node_hash, n_regular_blocks))
    n_paired_blocks = (
        when(in_host_block, n_regular_blocks)
        .otherwise(n_regular_blocks + n_host_blocks)
        .cast("int")
    )
    paired_block = explode(sequence(lit(0), n_paired_blocks - 1))
    return (
        members.join(store(block_counts), "venue")
        .withColumn("earlier", F.slice("venues", 1, "turn"))
        .select("*", block.cast("int").alias("block"), paired_block.alias("partner"))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .select(ddl_to_arrow_schema(TILE_ASSIGNMENT_SCHEMA).names)
    )


def _assign_host_groups(nodes: DataFrame) -> DataFrame:
    """Collect each node's sorted pool IDs: the largest group in each of its multi-group buckets."""
    pool_ids = sort_array(collect_set("host")).alias("venues")
    members = nodes.select("node", "group", _explode_prefix_buckets())
    return _with_host_group(members).groupBy("node", "group").agg(pool_ids)


def _with_host_group(members: DataFrame) -> DataFrame:
    """Keep members of multi-group buckets and add each bucket's largest group as ``host``."""
    largest_group = F.max(struct("count", "group"))["group"]
    hosts = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(when(count("*") > 1, largest_group).alias("host"))
        .dropna()
    )
    return members.join(store(hosts), "bucket")


def _explode_host_groups(node_pools: DataFrame) -> DataFrame:
    members = node_pools.select("*", posexplode("venues").alias("turn", "venue"))
    return members.withColumn("host", get("hosts", "turn"))


def _is_host_group() -> Column:
    return col("group") == col("host")


def _block_counts(block_rows: int) -> list[Column]:
    is_host = _is_host_group()
    needs_split = count("*") > 2 * block_rows
    return [
        when(needs_split, ceil(count_if(~is_host) / block_rows))
        .otherwise(1)
        .alias("n_open"),
        when(needs_split, ceil(count_if(is_host) / block_rows))
        .otherwise(0)
        .alias("n_closed"),
    ]


def _split_skewed_groups(
    node_pools: DataFrame, block_rows: int, with_features: FeatureFunction
) -> DataFrame:
    """Split skewed pools by rare feature wherever that reduces the number of tile assignments."""
    members = _explode_host_groups(node_pools).select("node", "group", "venue", "host")
    n_regular_blocks, n_host_blocks = _block_counts(block_rows)
    n_assignments = (
        count("*") * n_regular_blocks + count_if(~_is_host_group()) * n_host_blocks
    ).alias("n_seats")
    pool_sizes = members.groupBy("venue").agg(n_regular_blocks, n_assignments)
    skewed_pools = store(
        pool_sizes.filter(col("n_open") > _SMALL_BLOCK_COUNT).drop("n_open")
    )
    if skewed_pools.isEmpty():
        return node_pools

    rebucketed = store(
        _rebucket_by_rare_features(
            with_features(members.join(skewed_pools, "venue", "left_semi"))
        )
    )
    negated_costs = (
        rebucketed.groupBy("crowd", "venue")
        .agg(n_assignments)
        .select("crowd", -col("n_seats"))
    )
    savings = (
        skewed_pools.union(negated_costs)
        .groupBy("venue")
        .agg(F.sum("n_seats").alias("saved"))
    )
    pools_to_split = store(savings.filter("saved > 0").select("venue"))
    rebucketed = rebucketed.join(
        pools_to_split.toDF("crowd"), "crowd", "left_semi"
    ).select(members.columns)
    sorted_pools = sort_array(collect_set(struct("venue", "host"))).alias("stops")
    node_pools = (
        members.join(pools_to_split, "venue", "left_anti")
        .union(rebucketed)
        .groupBy("node", "group")
    )
    node_pools = node_pools.agg(sorted_pools).select(
        "node", "group", "stops.venue", "stops.host"
    )
    return store(node_pools.toDF("node", "group", "venues", "hosts"))


def _rebucket_by_rare_features(members: DataFrame) -> DataFrame:
    """Reassign members to rare-feature pools, counting features per original pool (``crowd``)."""
    feature_nodes = members.select(
        struct("node", "group", col("venue").alias("crowd"), "n_needed").alias("node"),
        lit(0).alias("first_id"),
        transform("traits", lambda feature: xxhash64("venue", feature)).alias(
            "buckets"
        ),
    )
    shared = store(find_shared_buckets(store(feature_nodes), col("node.n_needed")))
    return _with_host_group(
        shared.select("node.*", _explode_prefix_buckets())
    ).withColumnRenamed("bucket", "venue")


def compare_in_tiles(
    assignments: DataFrame,
    nodes: DataFrame,
    func: TileFunction,
    schema: str,
    min_shared: int = 1,
) -> DataFrame:
    """Apply ``func`` to all tiles. ``nodes`` needs ``buckets``, ``group`` and ``func``'s inputs."""
    output_schema = ddl_to_arrow_schema(schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield record_batch(
                func(batch, _get_candidate_pairs(batch, min_shared)), output_schema
            )

    # Range partitioning balances row counts; hashing could send several full tiles to one task.
    partitioned = assignments.join(nodes, "node").repartitionByRange(*TILE_KEYS)
    return partitioned.sortWithinPartitions(*TILE_KEYS, "node").mapInArrow(
        compare, schema
    )


def _count_pairwise_overlaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the values shared by each pair of segments. Only off-diagonal entries are valid."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    columns = np.cumsum(counts > 1) - 1
    is_repeated = counts[codes] > 1
    incidence = np.zeros((len(offsets) - 1, np.count_nonzero(counts > 1)), np.float32)
    incidence[get_segment_ids(offsets)[is_repeated], columns[codes[is_repeated]]] = 1
    return incidence @ incidence.T


def _get_tile_ids(batch: pa.RecordBatch) -> np.ndarray:
    keys = [batch[name].to_numpy() for name in TILE_KEYS]
    return sizes_to_offsets(np.any([key[1:] != key[:-1] for key in keys], axis=0))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries, combining small tiles into one batch."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        start = 0
        for end in (np.flatnonzero(np.diff(_get_tile_ids(combined))) + 1).tolist():
            if end - start >= _BATCH_ROWS:
                yield combined[start:end]
                start = end
        remainder = [combined[start:]]
    yield from remainder


def _get_candidate_pairs(batch: pa.RecordBatch, min_shared: int) -> np.ndarray:
    """Flag each tile's candidate pairs once, excluding pairs that share a group or earlier pool."""
    block = batch["block"].to_numpy()
    group = batch["group"].to_numpy()
    tile = _get_tile_ids(batch)
    on_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    in_tile = (tile[:, None] == tile) & ((block[:, None] != block) | on_diagonal)
    is_new = (group[:, None] != group) & (
        _count_pairwise_overlaps(*from_list_array(batch["earlier"])) == 0
    )
    return np.triu(
        in_tile
        & is_new
        & (_count_pairwise_overlaps(*from_list_array(batch["buckets"])) >= min_shared),
        1,
    )
