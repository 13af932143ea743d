"""Best-fit sequence packing (Ding et al., 2024), planned from a histogram of piece lengths.

The plan uses only the number of pieces of each length, so its size depends on the capacity and not
on the corpus. Pieces are then assigned to the planned slots by rank within their length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.rows import number_rows_per_key


class SlotAllocation(NamedTuple):
    """Slots for ``count`` pieces of one length, ``per_sequence`` each in consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Plan a best-fit-decreasing packing, filling runs of equally full sequences in bulk.

    Sequences are filled exactly as if pieces were placed one at a time. Each length splits at most
    two runs, and all remaining steps halve a run's free space, so the plan has at most about
    ``2 * capacity * log2(capacity)`` entries, regardless of the number of pieces.
    """
    # Runs of sequences as (free space, first id, count); the last one has enough unused sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < num_pieces:
            free_space, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, num_pieces - num_placed)
            num_used = min(num_sequences, (num_pieces - num_placed) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    num_placed,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < num_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def pack_pieces(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and without gaps.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned slots
    in ``order``, nulls first, and duplicate rows each get their own slot. Existing ``sequence_id``
    and ``offset`` columns are replaced; all others are preserved. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset").fillna({"length": 0})
    ranked = number_rows_per_key(pieces, "length", order)
    valid_length_or_zero = F.expr(
        f"if(row.length BETWEEN 1 AND {capacity}, row.length, 0)"
    )
    histogram = dict(ranked.groupBy(valid_length_or_zero).count().collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    schema = pa.schema(dict.fromkeys(SlotAllocation._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [allocation._asdict() for allocation in plan_slots(histogram, capacity)], schema
    )
    join_condition = F.expr(
        "row.length = length AND number >= first_rank AND number < first_rank + count"
    )
    return ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan)), join_condition
    ).selectExpr(
        "row.*",
        "first_sequence + (number - first_rank) div per_sequence AS sequence_id",
        "first_offset + (number - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` rows into one training row per ``sequence_id``.

    ``ids`` holds the concatenated token ids, without padding. ``pieces`` lists each piece's
    ``offset``, ``length``, ``doc_id`` and ``piece`` in order, from which attention masks can be
    derived. No group is larger than one sequence. Other columns are ignored, and empty input gives
    empty output.
    """
    metadata_cols = ["offset", "length", "doc_id", "piece"]
    sorted_parts = F.sort_array(F.collect_list(F.struct(*metadata_cols, "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
