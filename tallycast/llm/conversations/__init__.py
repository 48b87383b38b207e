"""Repair the turn structure of conversations using minimum-cost edits."""

from tallycast.llm.conversations.automaton import EditCosts
from tallycast.llm.conversations.repair import repair_conversations, repaired_turns
from tallycast.llm.conversations.reports import repair_digests, repair_report

__all__ = [
    "EditCosts",
    "repair_conversations",
    "repair_digests",
    "repair_report",
    "repaired_turns",
]
