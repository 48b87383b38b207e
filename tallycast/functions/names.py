"""Normalize constituency and party names.

Neither cleaning function is idempotent, so each name is cleaned exactly once, when it is loaded
into the results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    regexp_replace,
    replace,
    trim,
    when,
)

# Unicode whitespace (including no-break space) and the four ASCII information separators.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"
_CASED_LETTERS = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]++"

# Spellings of the ballot's abstention entry. The first is matched as a substring; the others are
# exact matches for the pair and triplet layouts.
_ABSTENTION = "None of the Above"
_PAIR_ABSTENTION = "None Of The Above"
_TRIPLET_ABSTENTION = "Nota"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{WHITE_SPACE}*+\z")


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, f"{WHITE_SPACE}++", " "))


def clean_party(name: Column) -> Column:
    """Trim and collapse whitespace and strip trailing commas, preserving case."""
    return regexp_replace(_normalize_whitespace(name), r"(?<!,),++\z", "")


def clean_constituency(name: Column) -> Column:
    """Normalize whitespace, remove double quotes, add a space after ``Dr.`` and title-case."""
    unquoted = regexp_replace(
        replace(_normalize_whitespace(name), lit('"')), "  +", " "
    )
    spaced = regexp_replace(unquoted, r"Dr\.(?=[A-Z])", "Dr. ")
    # initcap only treats spaces as word boundaries, so prefix each run of letters with a temporary
    # space. A double quote is a safe removal marker because all quotes were stripped above.
    marked = regexp_replace(spaced, _CASED_LETTERS, '" $0')
    return replace(initcap(marked), lit('" '))


def is_party(cleaned_name: Column, is_pair: Column) -> Column:
    """Return whether a cleaned name is non-empty and not the abstention entry. Never null."""
    abstention = when(is_pair, _PAIR_ABSTENTION).otherwise(_TRIPLET_ABSTENTION)
    return coalesce(
        ~cleaned_name.isin("", abstention) & ~cleaned_name.contains(_ABSTENTION),
        lit(False),
    )
