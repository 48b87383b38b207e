"""Assign each piece to a sequence and an offset within it.

Only the length histogram is collected to the driver. The resulting plan defines a list of slots for
each length, and the n-th piece of a length is assigned to that length's n-th slot. Pieces are
numbered with a range-partitioned sort, so a skewed length (e.g. one shared by a third of all
pieces) is spread across many tasks.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallycast.llm.common.arrays import sizes_to_offsets
from tallycast.llm.common.tables import with_arrow_columns, store
from tallycast.llm.packing.patterns import Plan, plan_packing
from tallycast.skew import number_slices


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, hold at most ``max_tokens`` and have no gaps. Pieces of equal
    length are assigned in ``(doc_id, piece)`` order, and each duplicate row gets its own slot.
    Empty input produces no rows. All columns are shuffled once, so drop unneeded ones first. The
    two added columns overwrite existing columns of the same name.

    Raises:
        ValueError: if a length is null or outside the range 1 to ``max_tokens``.
    """
    input_df = pieces.drop("sequence_id", "offset")
    pieces = store(
        input_df.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    slots = _Slots.of(
        plan_packing(_compute_length_histogram(pieces, max_tokens)), max_tokens
    )
    sort_cols = ["length", "doc_id", "piece"]
    sorted_df = pieces.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered_df = number_slices(sorted_df, ["length"], spark_partition_id(), "number")
    schema = "sequence_id bigint, offset bigint"
    assigned_df = with_arrow_columns(
        numbered_df, slots.place, schema, col("length"), col("number")
    )
    return assigned_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces, which must include ``ids``, into one row per sequence.

    ``ids`` holds the concatenated token ids. ``doc_ids`` and ``lengths`` describe the pieces in
    order, as needed to build an attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    empty_ids = lit(b"")
    return packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        aggregate(
            sorted_pieces["ids"], empty_ids, lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
    )


def _compute_length_histogram(pieces: DataFrame, max_tokens: int) -> np.ndarray:
    length = when(col("length").between(1, max_tokens), col("length")).otherwise(0)
    counts = pieces.groupBy(length.alias("length")).count().toArrow()
    histogram = np.zeros(max_tokens + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {max_tokens}"
        )
    return histogram


@dataclass(frozen=True)
class _Slots:
    """Run-length encoded slots of a packing plan, numbered in order of piece length.

    Run ``i`` starts at slot ``run_bounds[i]``. It has ``side_by_side[i]`` adjacent slots in each
    sequence from ``first_sequence[i]`` onward, starting at token offset ``offset[i]``.
    """

    first_of_length: np.ndarray
    run_bounds: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    side_by_side: np.ndarray

    @classmethod
    def of(cls, plan: Plan, max_tokens: int) -> "_Slots":
        runs, sequence_id = [], 0
        for lengths, repeats in plan:
            offset = 0
            for length, group in groupby(lengths):
                group_size = len(list(group))
                runs.append(
                    (length, group_size * repeats, sequence_id, offset, group_size)
                )
                offset += length * group_size
            sequence_id += repeats
        lengths, sizes, *run_fields = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        bounds = sizes_to_offsets(sizes)
        return cls(
            bounds[np.searchsorted(lengths, np.arange(max_tokens + 1))],
            bounds,
            *run_fields,
        )

    def place(
        self, lengths: pa.Array, row_numbers: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = lengths.to_numpy()
        slot = self.first_of_length[lengths] + row_numbers.to_numpy() - 1
        run = np.searchsorted(self.run_bounds, slot, side="right") - 1
        sequence_idx, position = np.divmod(
            slot - self.run_bounds[run], self.side_by_side[run]
        )
        return (
            self.first_sequence[run] + sequence_idx,
            self.offset[run] + position * lengths,
        )
