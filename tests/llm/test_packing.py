"""Tests for histogram-based sequence packing against a per-piece best-fit decreasing reference."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, load_reference_tokenizer
from tests.support.comparing import assert_rows
from tests.support.tables import read_input_rows
from wellstrata.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_best_fit,
    tokenize_into_pieces,
)
from wellstrata.llm.queries import TOKENIZER_FILE, packed_sequences
from wellstrata.llm.tokenizing import get_tokenizer_path
from wellstrata.sources.literals import literal_table


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack with best-fit decreasing and return the sequence fill sizes in ascending order."""
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in fill_sizes if size + length <= capacity), default=0
        )
        if best_fit_size:
            fill_sizes.remove(best_fit_size)
        fill_sizes.append(best_fit_size + length)
    return sorted(fill_sizes)


def get_contiguous_fill_sizes(slots) -> list[int]:
    """Return sorted sequence fill sizes from `(sequence_id, offset, length)` slots, asserting contiguous IDs and offsets."""
    fill_sizes = Counter()
    for sequence_id, offset, length in sorted(slots):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


def test_plan_matches_best_fit_decreasing():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))],
            k=rng.randrange(150),
        )
        slots = [
            (
                first_sequence + slot // per_sequence,
                offset + slot % per_sequence * length,
                length,
            )
            for length, _, count, first_sequence, per_sequence, offset in plan_best_fit(
                Counter(lengths), capacity
            )
            for slot in range(count)
        ]
        assert Counter(length for *_, length in slots) == Counter(lengths)
        assert get_contiguous_fill_sizes(slots) == best_fit_decreasing(
            lengths, capacity
        )


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(
            plan_best_fit({length: 10**11 // length for length in range(1, 4097)}, 4096)
        )
        < 20_000
    )


def test_query_packs_every_piece(spark, on_all_corpora, many_partitions):
    def check(data_dir):
        tokenizer = load_reference_tokenizer()
        expected = []
        for row in read_input_rows(data_dir, "documents"):
            ids = np.array(
                [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
                "<u4",
            )
            pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
            expected += [
                (row["doc_id"], n, 4096 * n, len(piece), zlib.crc32(piece))
                for n, piece in pieces
            ]
        packed = packed_sequences(spark, data_dir).collect()
        assert sorted(row[:5] for row in packed) == sorted(expected)
        fill_sizes = get_contiguous_fill_sizes(
            (row.sequence_id, row.offset, row.length) for row in packed
        )
        assert fill_sizes == best_fit_decreasing([row.length for row in packed], 4096)

    on_all_corpora(check)


def test_sequences_contain_token_ids_of_duplicate_and_split_documents(spark):
    docs = documents(spark, [(1, "a a a a a"), (2, None), (2, None), (None, "b")])
    sequences = assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER_FILE), 4, end_id=1),
            4,
        )
    )
    a_id = load_reference_tokenizer().token_to_id("a</w>")
    first, second = (
        np.array(ids, "<u4").tobytes()
        for ids in ([a_id, a_id, a_id, a_id], [a_id, 1, 1, 1])
    )
    assert_rows(sequences, [(0, first, [1], [0]), (1, second, [1, 2, 2], [0, 2, 3])])


def test_packs_many_identical_pieces_across_slot_chunks(spark, many_partitions):
    pieces = spark.range(10_000).selectExpr(
        "1 as doc_id", "0 as piece", "3 as length", "'x' as rank", "'x' as offset"
    )
    packed = pack_pieces(pieces, 10).collect()
    assert (
        get_contiguous_fill_sizes(
            (row.sequence_id, row.offset, row.length) for row in packed
        )
        == [3] + [9] * 3333
    )
    assert {row.rank for row in packed} == {"x"}


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            literal_table(spark, [(0,), (None,), (5,), (4,)], "length int"),
            4,
            order=["length"],
        )
