"""Sort orders given as column names, where a leading ``-`` sorts a numeric column descending.

The same order, such as ``("-votes", "party")``, works for sorts, windows and aggregates. Selecting
the first row with an aggregate instead of a window allows partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, min_by, struct, when

# Selects the leading party in a contest.
LEADER_ORDER = ("-votes", "party")
# Selects the row to keep when deduplicating by constituency, year and party.
REPRESENTATIVE_ORDER = ("-votes", "-total_votes", "winning_party")
# Ranks all rows in a contest, consistently with both orders above.
RANKING_ORDER = ("-votes", "party", "-total_votes", "winning_party")
# Selects the highest-confidence prediction for a constituency.
CONFIDENCE_ORDER = ("-prediction_confidence", "party")


def sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert a sort order to ``orderBy`` arguments."""
    return [desc(term[1:]) if term.startswith("-") else asc(term) for term in order]


def order_key(order: Sequence[str], row: Column | None = None) -> Column:
    """Build an ascending struct sort key. Applying this to the key restores the original values."""
    fields = []
    for term in order:
        name = term.removeprefix("-")
        value = col(name) if row is None else row[name]
        fields.append((value if name == term else -value).alias(name))
    return struct(*fields)


def first_row(order: Sequence[str], where: Column | None = None) -> Column:
    """Aggregate to the sort columns of the first matching row, or null if no row matches."""
    key = order_key(order)
    min_key = F.min(key if where is None else when(where, key))
    return when(min_key.isNotNull(), order_key(order, min_key))


def leading_party(votes_col: str = "votes", ties: Sequence[str] = ("party",)) -> Column:
    """Return the party of the row with the most votes in a group or window, ignoring null votes."""
    return min_by(
        "party", when(col(votes_col).isNotNull(), order_key([f"-{votes_col}", *ties]))
    )
