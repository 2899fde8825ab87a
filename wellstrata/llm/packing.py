"""Best-fit bin packing of documents into training sequences, planned on a histogram of their lengths.

The plan applies best-fit decreasing to the whole corpus, but its size depends only on the sequence length: it assigns
counts of equal-length pieces to runs of sequences with equal free space. Pieces are then joined to the planned slots
on their length and their rank within that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from wellstrata.llm.batches import (
    binary_array,
    lengths_to_offsets,
    map_slices,
    concat_ranges,
)
from wellstrata.llm.documents import select_ids_and_texts
from wellstrata.llm.tokenizing import get_shared_encoder
from wellstrata.operators.numbering import number_within_groups
from wellstrata.session import get_shuffle_partitions
from wellstrata.sources.literals import literal_table
from wellstrata.sources.scratch import frees_stages, materialize

# A run can represent billions of slots, so it is expanded in chunks distributed across tasks.
_SLOTS_PER_CHUNK = 4096


class SlotRun(NamedTuple):
    """A run of slots for pieces of one `length` in consecutive sequences, `per_sequence` in each from `offset`."""

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (the piece's token offset in the document), `length`, and `ids` as
    little-endian 32-bit integers. Null or empty text yields one piece containing only `end_id`. Every row with an id
    is a separate document, so a row that occurs twice is trained on twice. Extra columns are ignored.
    """
    encoder = get_shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder.get().encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_index] - piece_index * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * capacity,
                "length": piece_lengths,
                "ids": binary_array(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )

    return map_slices(
        select_ids_and_texts(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


@frees_stages
def pack_pieces(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a `sequence_id` (contiguous from 0) and an `offset` in it, overwriting any such columns.

    Raises `ValueError` if a `length` is null or not between 1 and `capacity`. Pieces of equal length are assigned
    slots in `order`, and duplicate rows each get their own slot. All columns are shuffled twice, so drop unneeded
    ones first. Empty input produces no sequences.
    """
    keyed = pieces.select(
        struct("*").alias("row"),
        col("length").cast("long"),
        struct(*order).alias("key"),
    )
    materialized = materialize(
        keyed.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    ranked = number_within_groups(materialized, ["length"], ["key", "serial"], "rank")
    assigned = ranked.join(
        _slots(pieces.sparkSession, plan_best_fit(histogram, capacity)),
        ["length", "rank"],
    )
    passthrough_columns = (
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    )
    return assigned.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated `ids`, plus the `doc_ids` and `offsets` for an attention mask."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan slots for a histogram of piece lengths using best-fit decreasing. Ranks are 1-based.

    Each length adds at most two groups of sequences with equal free space, and filling a group more than halves its
    free space. The worst case is therefore about `2 * capacity * log2(capacity)` runs, for any number of pieces.
    """
    runs: list[SlotRun] = []
    groups: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, sequence count), least free space first
    next_sequence = 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_sequence, sequence_count = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                sequence_count = max(remaining // (capacity // length), 1)
                next_sequence += sequence_count
            per_sequence = min(free_space // length, remaining)
            filled_count = min(sequence_count, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    count - remaining + 1,
                    filled_count * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= filled_count * per_sequence
            insort(
                groups,
                (free_space - per_sequence * length, first_sequence, filled_count),
            )
            if filled_count < sequence_count:
                insort(
                    groups,
                    (
                        free_space,
                        first_sequence + filled_count,
                        sequence_count - filled_count,
                    ),
                )
    return runs


def _slots(spark: SparkSession, runs: list[SlotRun]) -> DataFrame:
    plan = literal_table(
        spark, runs, ", ".join(f"{field} long" for field in SlotRun._fields)
    )
    chunks = plan.withColumn(
        "chunk", explode(sequence(lit(0), col("slots") - 1, lit(_SLOTS_PER_CHUNK)))
    )
    last_slot = least(col("chunk") + _SLOTS_PER_CHUNK, "slots") - 1
    repartitioned = chunks.repartition(
        get_shuffle_partitions(spark), "length", "first_rank", "chunk"
    )
    return repartitioned.withColumn(
        "slot", explode(sequence("chunk", last_slot))
    ).selectExpr(
        "length",
        "first_rank + slot as rank",
        "first_sequence + slot div per_sequence as sequence_id",
        "offset + slot % per_sequence * length as offset",
    )
