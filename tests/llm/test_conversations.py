"""Tests of conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise, product

import pytest

from tallycast.llm.conversations import (
    EditCosts,
    repair_conversations,
    repair_digests,
    repair_report,
    repaired_turns,
)
from tallycast.llm.conversations.automaton import END, START, SuffixGraph
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPEAKERS = ("user", "assistant")


def reference_min_cost_repair(turns, costs=EditCosts()):
    """Find the cheapest valid repair of (role, text, fault) turns; break ties by audit string."""
    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", role_codes) or (pos, role_codes[-1:]) in seen:
            continue
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, repaired
        seen.add((pos, role_codes[-1:]))
        edits = [("I", costs.insert, [(role, "")]) for role in SPEAKERS]
        for role, text, fault in turns[pos : pos + 1]:
            edits.append(("D", costs.delete, []))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                edits.append(("K", penalty, [(role, text)]))
                edits += [
                    ("R", costs.rerole + penalty, [(new_role, text)])
                    for new_role in SPEAKERS
                ]
        for edit, edit_cost, added in edits:
            next_state = (
                cost + edit_cost,
                audit + edit,
                pos + (edit != "I"),
                (*repaired, *added),
            )
            heapq.heappush(queue, next_state)


def reference_report(rows):
    """Return the expected report (including digests) and repaired turns for one conversation.

    ``rows`` contains the conversation's (turn, role, text) tuples.
    """
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    messages, faults = [row[2:] for row in rows], []
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        conditions = [
            not last_char,
            (role, text) in messages[:i],
            last_char not in ".!?",
            True,
        ]
        faults.append(["blank", "duplicate", "truncated", None][conditions.index(True)])
    cost, audit, repaired = reference_min_cost_repair(
        [(*turn, fault) for turn, fault in zip(messages, faults)]
    )
    turn_numbers = {row[1] for row in rows} - {None}
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ["blank", "duplicate", "truncated"]),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
    return report, repaired


def assert_matches_reference(log, rows):
    conv_ids = {row[0] for row in rows}
    expected = {
        n: reference_report([row[1:] for row in rows if row[0] == n]) for n in conv_ids
    }
    assert_rows(
        repair_report(log), [(n, *report[:6]) for n, (report, _) in expected.items()]
    )
    assert_rows(
        repair_digests(log), [(n, *report[6:]) for n, (report, _) in expected.items()]
    )
    return [
        (n, i, *turn)
        for n, (_, turns) in expected.items()
        for i, turn in enumerate(turns)
    ]


def generate_malformed_turns(rng, conv_id, n_turns):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "", None]
    suffixes = [*".!?...", "? \n", "", "\xa0", ".\x1c"]
    return [
        (
            conv_id,
            rng.choice([i, i, i, i, 2 * i, None]),
            rng.choice(roles),
            rng.choice(
                [None, " \t", "Again."] + [f"Turn {i}{suffix}" for suffix in suffixes]
            ),
        )
        for i in range(n_turns)
    ]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(2, 2, 1, 0)])
def test_suffix_graph_finds_optimal_repairs_with_one_node_per_suffix(costs):
    signatures = [
        "".join(chars) for n in (1, 2, 3, 4) for chars in product("suaxSU-", repeat=n)
    ]
    graph = SuffixGraph(costs)
    for signature in sorted(signatures, key=lambda sig: sig[::-1]):
        best = graph.add(signature, END)[START]
        faults = [
            "blank" if s == "-" else "truncated" if s.isupper() else None
            for s in signature
        ]
        turns = [
            (symbol, "", fault) for symbol, fault in zip(signature.lower(), faults)
        ]
        audit = "".join(step["edit"] for turn in best.steps() for step in turn)
        assert (best.cost, audit) == reference_min_cost_repair(turns, costs)[
            :2
        ], signature
    assert graph.n_nodes == len(signatures) + 1


def test_repair_log_records_faults_and_edits(spark):
    rows = [
        ("chat", 0, "system", "Be brief."),
        ("chat", 1, "assistant", "Hello!"),
        ("chat", 4, "user", "Is it"),
        ("chat", 4, "user", "Is it"),
        ("chat", 5, "tool", "Yes."),
    ]
    log = repair_conversations(
        make_df(spark, TURNS_SCHEMA.replace("bigint", "string", 1), rows)
    )
    assert [row[3:] for row in sorted(log.collect())] == [
        (0, "system", None, False, "K", 0, "system", "Be brief."),
        (None, None, None, False, "I", 3, "user", ""),
        (1, "assistant", None, True, "K", 0, "assistant", "Hello!"),
        (4, "user", "truncated", False, "K", 3, "user", "Is it"),
        (4, "user", "duplicate", True, "D", 4, "user", "Is it"),
        (5, "tool", None, True, "R", 3, "assistant", "Yes."),
    ]
    assert_rows(repair_report(log), [("chat", 2, 0, 1, 1, 3, 13)])


@pytest.mark.parametrize("block_turns", [256, 3])
def test_malformed_turn_repair_matches_reference_for_any_block_size(
    spark, draw, block_turns
):
    rows = [
        row
        for n in [None, *range(80)]
        for row in generate_malformed_turns(draw, n, draw.randint(1, 12))
    ]
    rows += (
        rows[:9]
        + generate_malformed_turns(draw, 99, 600)
        + [(100, None, "user", "Long " * 400_000)]
    )
    turns = add_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows).repartition(3))
    log = repair_conversations(
        turns.withColumn("fault", turns.role), block_turns=block_turns
    )
    assert_rows(repaired_turns(log), assert_matches_reference(log, rows))


def test_repair_matches_reference_with_skewed_conversation(spark, draw, tight_limits):
    rows = generate_malformed_turns(draw, None, 150)
    rows += [row for n in range(60) for row in generate_malformed_turns(draw, n, 5)]
    log = repair_conversations(
        make_df(spark, TURNS_SCHEMA, rows).repartition(3), block_turns=8
    )
    assert_matches_reference(log, rows)


def test_empty_input_yields_no_edits_and_zero_edit_cost_is_rejected(spark):
    assert_matches_reference(repair_conversations(make_df(spark, TURNS_SCHEMA, [])), [])
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
