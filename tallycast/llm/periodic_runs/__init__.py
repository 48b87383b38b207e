"""Detect and collapse periodic runs (consecutive exact repeats of a word sequence) in text."""

from tallycast.llm.periodic_runs.collapse import collapse_periodic_runs

__all__ = ["collapse_periodic_runs"]
