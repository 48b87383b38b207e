"""Substring deduplication: remove passages that already appear in an earlier document."""

from tallycast.llm.substrings.dedup import remove_repeated_passages

__all__ = ["remove_repeated_passages"]
