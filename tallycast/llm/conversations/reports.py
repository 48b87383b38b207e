"""Per-conversation summaries of an edit log."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    lit,
    when,
)

from tallycast.llm.common.tables import map_partition_records

FAULTS = ("blank", "duplicate", "truncated")


def repair_report(edit_log: DataFrame) -> DataFrame:
    """Aggregate ``gaps``, fault counts, ``illegal`` turns and total ``cost`` per conversation.

    ``gaps`` counts the missing numbers between the minimum and maximum ``turn``. It is 0 if every
    ``turn`` is null, and null if it overflows 64 bits.
    """
    span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
    gaps = coalesce(span - count_distinct("turn"), lit(0))
    return edit_log.groupBy("conv_id").agg(
        gaps.try_cast("bigint").alias("gaps"),
        *[count_if(col("fault") == fault).alias(fault) for fault in FAULTS],
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )


def repair_digests(edit_log: DataFrame) -> DataFrame:
    """Return each conversation's edit sequence (``audit``) and ``repaired_sha256``.

    The digest covers the repaired turns as ``role:text`` lines. It cannot be computed in parallel,
    so each conversation streams through a single task, which holds one byte per edit in memory.
    """
    line = when(col("edit") != "D", concat_ws(":", "role", "text").cast("binary"))
    sorted_log = edit_log.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "step"
    )
    schema = f"conv_id {dict(edit_log.dtypes)['conv_id']}, audit string, repaired_sha256 string"
    return map_partition_records(
        sorted_log.select("conv_id", "edit", line.alias("line")), _hash_edits, schema
    )


def _hash_edits(edits: Iterator[dict]) -> Iterator[dict]:
    for conv_id, rows in groupby(edits, itemgetter("conv_id")):
        audit = bytearray()
        digest = sha256()
        separator = b""
        for row in rows:
            audit += row["edit"].encode()
            if row["line"] is not None:
                digest.update(separator + row["line"])
                separator = b"\n"
        yield {
            "conv_id": conv_id,
            "audit": audit.decode(),
            "repaired_sha256": digest.hexdigest(),
        }
