"""Compute minimum-cost conversation repairs on an automaton that shares common suffixes.

A repair depends only on a conversation's *signature*, which encodes each turn's role and fault as
one symbol. Signatures are merged by suffix into an acyclic word graph with one node per distinct
suffix. For every grammar state, a node stores the optimal edit sequence for its suffix and the
cost of that sequence, so each shared suffix is solved only once.
"""

import math
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

# States of the grammar (s?(ua)+)? over role initials. END follows a conversation's last turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# The role assigned to an inserted or reroled turn, indexed by state.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")

# A turn's symbol is its role's initial or OTHER_ROLE, uppercased if its text is truncated.
OTHER_ROLE = "x"
FORCED_DELETE = "-"


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; ``truncated`` is added for retained truncated turns."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and a truncated turn no less than nothing"
            )


class Audit(NamedTuple):
    """An edit sequence, stored as a linked list so that audits can share a common tail.

    Candidate audits for the same node and state start with different edits, so tuple comparison
    selects the lowest cost and breaks ties in ASCII order.
    """

    cost: float
    edit: str = ""
    role: str | None = None
    rest: "Audit | None" = None

    def steps(self) -> list[list[dict]]:
        """Group edits by turn. Inserts attach to the next turn, and trailing ones to the last."""
        edits_by_turn, audit = [[]], self
        while audit.rest is not None:
            cost = audit.cost - audit.rest.cost
            edits_by_turn[-1].append(
                {"edit": audit.edit, "new_role": audit.role, "cost": cost}
            )
            if audit.edit != "I":
                edits_by_turn.append([])
            audit = audit.rest
        trailing_inserts = edits_by_turn.pop()
        edits_by_turn[-1] += trailing_inserts
        return edits_by_turn


# A node holds the optimal audit starting from each of the STATES.
Node = list[Audit]


class SuffixGraph:
    """Builds the graph incrementally from signatures sorted by their reversed strings.

    In that order, signatures with a common suffix are adjacent, so caching only the most recent
    path is enough to avoid building any node twice.
    """

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._word = ""
        self._path: list[Node] = []
        self.n_nodes = 0

    def add(self, signature: str, exit_state: int) -> Node:
        """Add a signature whose repair must end in ``exit_state`` and return its node."""
        word = str(exit_state) + signature[::-1]
        del self._path[len(commonprefix([self._word, word])) :]
        self._word = word
        self.n_nodes += len(word) - len(self._path)
        if not self._path:
            self._path.append(self._sink(exit_state))
        for symbol in word[len(self._path) :]:
            self._path.append(self._before(symbol, self._path[-1]))
        return self._path[-1]

    def _sink(self, exit_state: int) -> Node:
        final_states = _ACCEPTING_STATES if exit_state == END else (exit_state,)
        node = [Audit(0 if state in final_states else math.inf) for state in STATES]
        return self._with_inserts(node) if exit_state == END else node

    def _before(self, symbol: str, next_node: Node) -> Node:
        penalty = self._costs.truncated if symbol.isupper() else 0

        def find_best_audit(state: int) -> Audit:
            candidates = [_extend_audit(next_node[state], "D", self._costs.delete)]
            if symbol != FORCED_DELETE:
                cost = self._costs.rerole + penalty
                candidates.append(
                    _extend_audit(
                        next_node[_next_expected_state(state)],
                        "R",
                        cost,
                        _EXPECTED_ROLES[state],
                    )
                )
            if next_state := _TRANSITIONS.get((state, symbol.lower())):
                candidates.append(_extend_audit(next_node[next_state], "K", penalty))
            return min(candidates)

        return self._with_inserts([find_best_audit(state) for state in STATES])

    def _with_inserts(self, node: Node) -> Node:
        """Add inserts where optimal, first resolving the two alternating states they lead to."""
        for state in reversed(STATES):
            insert_audit = _extend_audit(
                node[_next_expected_state(state)],
                "I",
                self._costs.insert,
                _EXPECTED_ROLES[state],
            )
            node[state] = min(node[state], insert_audit)
        return node


def _next_expected_state(state: int) -> int:
    return _TRANSITIONS[state, _EXPECTED_ROLES[state][0]]


def _extend_audit(rest: Audit, edit: str, cost: int, role: str | None = None) -> Audit:
    return Audit(rest.cost + cost, edit, role, rest)
