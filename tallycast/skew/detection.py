"""Finding the keys that have too many rows for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tallycast.skew.summary import KeySummary, oversized_groups

_MOST_LISTED_KEYS = 4096


@dataclass(frozen=True)
class HotKeys:
    """``is_listed`` marks the rows of the heaviest oversized groups.

    Only so many keys fit in a plan. If ``is_complete`` is false, other groups are oversized too.
    """

    is_listed: Column
    is_complete: bool


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """The oversized groups, or None if there are none.

    Unless a ``KeySummary`` tells, group sizes are estimated from a thin probe of the key columns,
    which runs one light job. The estimate only chooses between two exact plans for a group; it
    never affects a result.
    """
    if summary := KeySummary.known_for(rows):
        if any(summary.heavy.get(key) == [] for key in keys):
            return None
        if len(keys) == 1 and keys[0] in summary.heavy:
            return HotKeys(summary.is_heavy(keys[0]), is_complete=True)
    key_hash = xxhash64(*keys)
    oversized = oversized_groups(rows.select(*keys), key_hash.alias("key_hash"))
    heaviest = oversized.take(_MOST_LISTED_KEYS)
    if not heaviest:
        return None
    is_listed = key_hash.isin([row.key_hash for row in heaviest])
    return HotKeys(is_listed, is_complete=len(heaviest) < _MOST_LISTED_KEYS)


def find_joint_hot_keys(
    rows: DataFrame, added: DataFrame, keys: Sequence[str]
) -> HotKeys | None:
    """``find_hot_keys`` for two tables whose groups are worked on together.

    If a summary speaks for ``rows``, only ``added`` is probed. A group that is oversized in neither
    table can then have up to twice the limit.
    """
    if KeySummary.known_for(rows) is None:
        return find_hot_keys(rows.select(*keys).union(added.select(*keys)), keys)
    own = find_hot_keys(rows, keys)
    other = find_hot_keys(added, keys)
    if own and other:
        return HotKeys(
            own.is_listed | other.is_listed, own.is_complete and other.is_complete
        )
    return own or other
