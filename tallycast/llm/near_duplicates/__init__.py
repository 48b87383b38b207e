"""Near-duplicate document detection based on edit distance."""

from tallycast.llm.near_duplicates.dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)

__all__ = ["NearDuplicateSettings", "drop_near_duplicates", "near_duplicate_classes"]
