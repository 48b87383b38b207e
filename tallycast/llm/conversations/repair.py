"""Detect faulty turns, compute a repair for each distinct signature, and apply the edits.

Texts are shuffled once, for sorting. Long conversations are split into blocks, starting from the
end. Each block is repaired for every possible entry and exit state, and only the resulting costs
are sent to a single task to choose the boundary states. This handles arbitrary skew in
conversation length.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lead,
    left,
    length,
    lit,
    posexplode_outer,
    reverse,
    right,
    rtrim,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tallycast.core.frames import with_columns_evaluated_once
from tallycast.llm.common.tables import (
    content_hash,
    store,
    map_partition_records,
    whole_text,
)
from tallycast.llm.conversations.automaton import (
    END,
    FORCED_DELETE,
    OTHER_ROLE,
    START,
    STATES,
    EditCosts,
    SuffixGraph,
)
from tallycast.skew import Groups, by_group, lookup, number_rows

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_BLOCK_KEYS = ["conversation", "block"]
_REPAIR_KEYS = ["signature", "entry", "exit"]
_REPAIRS_SCHEMA = """signature string, entry int, exit int, total bigint,
              steps array<array<struct<edit: string, new_role: string, cost: bigint>>>"""
_BOUNDARY_STATES_SCHEMA = (
    "conversation struct<conv_id: string>, block bigint, entry int, exit int"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = 256
) -> DataFrame:
    """Return the edit log that repairs conversations to an optional system turn and full exchanges.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; roles are matched by first letter.
    The log has one row per input or inserted turn, ordered by ``position`` and ``step``:

    - ``fault``: the first match among ``blank``, ``duplicate`` (same role and text as an earlier
      turn) and ``truncated`` (no closing ``.``, ``!`` or ``?``), or null.
    - ``illegal``: whether the transition from the previous turn's ``old_role`` is invalid.
    - ``edit``: ``K`` keep, ``R`` rerole, ``D`` delete or ``I`` insert, with its ``cost``. Blank and
      duplicate turns are always deleted. Ties between minimum-cost repairs are broken by the ASCII
      order of their edit sequences.
    - ``role`` and ``text`` after the edit. An inserted turn has empty text and a null ``turn``.

    Turns are ordered by ``turn``, nulls first, then by role and text, so a repeated row is a
    duplicate. A null role or text is treated as empty, and rows with a null id form one
    conversation. Each text stays in its own row, regardless of length. All other columns are
    dropped, whatever their names, and empty input produces an empty log.

    Args:
        block_turns: maximum number of turns repaired as one block. Does not affect the result.
    """
    annotated = store(_annotate_turns(turns, block_turns))
    blocks = annotated.filter("offset = 0").select(
        *_BLOCK_KEYS, "signature", "last_initial"
    )
    is_split = (col("block") > 0) | (length("signature") == block_turns)
    exit_states = when(is_split, lit([*STATES, END])).otherwise(lit([END]))
    repairs = store(
        _compute_repairs(
            blocks.select("signature", explode(exit_states).alias("exit")), costs
        )
    )
    with_boundaries = lookup(
        annotated,
        _compute_boundary_states(blocks.filter(is_split), repairs),
        _BLOCK_KEYS,
    )
    with_states = with_boundaries.fillna({"entry": START, "exit": END})
    edits = lookup(with_states, repairs.drop("total"), _REPAIR_KEYS).select(
        "*", posexplode_outer(get("steps", "offset")).alias("step", "change")
    )
    is_original = col("change.edit") != "I"
    role_pair = concat(coalesce("previous_initial", "initial_before_block"), "initial")
    return edits.select(
        "conv_id",
        "position",
        "step",
        when(is_original, col("turn")).alias("turn"),
        when(is_original, col("role")).alias("old_role"),
        when(is_original, col("fault")).alias("fault"),
        coalesce(is_original & ~role_pair.isin(*_VALID_ROLE_PAIRS), lit(False)).alias(
            "illegal"
        ),
        "change.edit",
        "change.cost",
        coalesce("change.new_role", "role").alias("role"),
        when(is_original, col("text")).otherwise("").alias("text"),
    )


def repaired_turns(edit_log: DataFrame) -> DataFrame:
    """Return the repaired conversations from an edit log, with turns renumbered from 0."""
    retained = edit_log.filter("edit <> 'D'").withColumn(
        "conversation", _conversation_key()
    )
    numbered = number_rows(retained, ["conversation"], ["position", "step"], "number")
    return numbered.select("conv_id", (col("number") - 1).alias("turn"), "role", "text")


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to get a non-null join and grouping key."""
    return struct(col("conv_id").cast("string").alias("conv_id"))


def _annotate_turns(turns: DataFrame, block_turns: int) -> DataFrame:
    """Add each turn's fault, its block's signature and its ``offset`` within the block."""
    text = col("text")
    initial = left("role", lit(1))
    normalized = turns.select(
        "conv_id",
        _conversation_key().alias("conversation"),
        col("turn").cast("bigint"),
        whole_text("role").alias("role"),
        whole_text().alias("text"),
    )
    last_character = right(rtrim(text, lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(col("last_character") == "", "blank")
        .when(col("position") > col("first_position"), "duplicate")
        .when(~col("last_character").isin(*".!?"), "truncated")
    )
    symbol = (
        when(col("fault").isNull(), col("initial"))
        .when(col("fault") == "truncated", upper("initial"))
        .otherwise(FORCED_DELETE)
    )

    def annotate(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.number(df, ["conversation"], ["turn", "role", "text"], "position")
        df = groups.attach(df, ["conversation"], n_turns=count("*")).withColumns(
            {
                "utterance": content_hash(struct("role", "text")),
                "last_character": last_character,
                "initial": when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE),
                "block": expr(f"(n_turns - position) div {block_turns:d}"),
            }
        )
        df = groups.attach(
            df, ["conversation", "utterance"], first_position=F.min("position")
        )
        block_symbols = collect_list(
            struct("position", "initial", symbol.alias("symbol"))
        )
        return groups.attach(
            df.withColumn("fault", fault), _BLOCK_KEYS, outline=block_symbols
        )

    annotated = with_columns_evaluated_once(
        by_group(normalized, ["conversation"], annotate), turns=sort_array("outline")
    )
    offset = (col("position") - col("turns")[0]["position"]).cast("int")
    return annotated.select(
        *normalized.columns,
        *["position", "block", "fault", "initial"],
        offset.alias("offset"),
        array_join("turns.symbol", "").alias("signature"),
        get("turns.initial", offset - 1).alias("previous_initial"),
        element_at("turns.initial", -1).alias("last_initial"),
    )


def _compute_repairs(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the optimal repair per distinct signature, exit state and feasible entry state.

    Rows are range-partitioned by reversed signature, so only the path shared across a partition
    boundary is computed twice.
    """

    def repair_partition(rows: Iterator[dict]) -> Iterator[dict]:
        graph = SuffixGraph(costs)
        for row in rows:
            for entry_state, audit in zip(
                STATES, graph.add(row["signature"], row["exit"])
            ):
                if math.isfinite(audit.cost):
                    yield row | {
                        "entry": entry_state,
                        "total": audit.cost,
                        "steps": audit.steps(),
                    }

    sort_keys = ["exit", reverse("signature")]
    sorted_signatures = (
        signatures.distinct()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_partition_records(sorted_signatures, repair_partition, _REPAIRS_SCHEMA)


def _compute_boundary_states(blocks: DataFrame, repairs: DataFrame) -> DataFrame:
    """Compute entry/exit states and the preceding role initial for blocks of long conversations."""
    audit = array_join(flatten("steps")["edit"], "").alias("audit")
    sorted_routes = sort_array(collect_list(struct(audit, "entry", "exit", "total")))
    routes = repairs.join(
        blocks.select("signature").distinct(), "signature", "left_semi"
    )
    routes = routes.groupBy("signature").agg(
        transform(sorted_routes, lambda route: route.dropFields("audit")).alias(
            "routes"
        )
    )
    block_routes = lookup(blocks, routes, ["signature"]).select(*_BLOCK_KEYS, "routes")
    sorted_blocks = block_routes.repartition("conversation").sortWithinPartitions(
        *_BLOCK_KEYS
    )
    previous_initial = lead("last_initial").over(
        Window.partitionBy("conversation").orderBy("block")
    )
    boundary_initials = blocks.select(
        *_BLOCK_KEYS, previous_initial.alias("initial_before_block")
    )
    return map_partition_records(
        sorted_blocks, _backtrack_states, _BOUNDARY_STATES_SCHEMA
    ).join(boundary_initials, _BLOCK_KEYS)


def _backtrack_states(blocks: Iterator[dict]) -> Iterator[dict]:
    """Scan blocks last to first, storing four backpointer bytes each, then trace the best path."""
    for conversation, reversed_blocks in groupby(blocks, itemgetter("conversation")):
        cost_to_go, backpointers = {END: 0}, bytearray()
        for block in reversed_blocks:
            min_costs = dict.fromkeys(STATES, math.inf)
            best_exits = bytearray(len(STATES))
            # Routes are sorted by audit, so the strict comparison breaks ties in ASCII order.
            for route in block["routes"]:
                cost = route["total"] + cost_to_go.get(route["exit"], math.inf)
                if cost < min_costs[route["entry"]]:
                    min_costs[route["entry"]], best_exits[route["entry"]] = (
                        cost,
                        route["exit"],
                    )
            cost_to_go = min_costs
            backpointers += best_exits
        state = START
        for block_idx in reversed(range(len(backpointers) // len(STATES))):
            entry_state = state
            state = backpointers[block_idx * len(STATES) + state]
            yield {
                "conversation": conversation,
                "block": block_idx,
                "entry": entry_state,
                "exit": state,
            }
