"""Joins and grouped operations that preserve parallelism on skewed keys."""

from tallycast.skew.groups import (
    WHOLE_TABLE,
    Groups,
    as_one_group,
    by_group,
    number_rows,
    number_slices,
    top_rows,
)
from tallycast.skew.joins import MAX_BROADCAST_BYTES, lookup
from tallycast.skew.summary import MAX_GROUP_ROWS, summarized

__all__ = [
    "MAX_BROADCAST_BYTES",
    "MAX_GROUP_ROWS",
    "WHOLE_TABLE",
    "Groups",
    "as_one_group",
    "by_group",
    "lookup",
    "number_rows",
    "number_slices",
    "summarized",
    "top_rows",
]
