"""Tests for reference tokenizer parity and range coder round trips. Edge-case texts and corrupt files are synthetic."""

import io
import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.support import documents, load_reference_tokenizer
from tests.support.comparing import assert_rows
from tests.support.tables import read_input_rows
from wellstrata.llm.queries import TOKENIZER_FILE, token_file_round_trip
from wellstrata.llm.range_coder import decode_ids, encode_ids
from wellstrata.llm.task_files import CorruptFileError
from wellstrata.llm.token_files import (
    Block,
    read_blocks,
    read_token_files,
    write_blocks,
    write_token_files,
)
from wellstrata.llm.tokenizing import WordwiseEncoder, build_encoder, get_tokenizer_path

FRAGMENTS = [
    *"aAIJsStzZ 019.,!'<|>=_@[`{\t\n\x00\x0b\x1c\x7f\x85\xa0ÉéßÿÀàÞ×İıΣσ字😀̸́̇̌ K",
    *[
        "'s",
        "'LL",
        "Word",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "longer" * 5,
        "  ",
    ],
]
RNG = np.random.default_rng(0)
ID_BLOCKS = {
    "single": [7],
    "constant": [0] * 5000,
    "uniform": RNG.integers(0, 49_408, 200_001),
    "any 32 bits": [0, 2**32 - 1, *RNG.integers(0, 2**32, 513)],
    "largest alphabet": [*RNG.permutation(1 << 19), *[5, 6] * 50_000],
    "skewed": np.minimum(RNG.zipf(1.2, 300_000), 60_000),
}


def test_cached_word_encoding_matches_reference_tokenizer():
    rng = random.Random(0)
    tokenizer = load_reference_tokenizer()
    encoders = [
        build_encoder(tokenizer.to_str()),
        WordwiseEncoder(tokenizer, slot_bits=4, pool_size=64),
    ]
    assert isinstance(encoders[0], WordwiseEncoder)
    for _ in range(3000):
        texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3)]
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        for encoder in encoders:
            ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:], 2)
            assert [
                ids[start:end].tolist() for start, end in pairwise(offsets)
            ] == expected, texts


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    text = "Two  Words,\nand two words"
    ids, _ = build_encoder(tokenizer.to_str()).encode(pa.array([text]), 2)
    assert tokenizer.decode(ids[:-1].tolist()) == text


@pytest.mark.parametrize("name", ID_BLOCKS)
def test_range_coder_round_trip(name):
    ids = np.array(ID_BLOCKS[name], np.uint32)
    assert np.array_equal(decode_ids(encode_ids(ids)), ids)


def test_range_coder_compresses_patterns_of_each_context_order():
    def bits_per_id(ids) -> float:
        return 8 * len(encode_ids(np.array(ids, np.uint32))) / len(ids)

    assert (
        bits_per_id(RNG.integers(0, np.where(RNG.random(100_000) < 0.9, 16, 256))) < 5.3
    )
    leading_ids = RNG.integers(0, 256, 50_000)
    assert bits_per_id(np.column_stack([leading_ids, leading_ids + 256]).ravel()) < 4.7
    first_ids, second_ids = RNG.integers(0, 16, (2, 40_000))
    assert (
        bits_per_id(
            np.column_stack(
                [first_ids, second_ids + 16, (first_ids + second_ids) % 16 + 32]
            ).ravel()
        )
        < 4
    )


def test_range_coder_adapts_to_ids_first_seen_late_in_a_lane():
    lanes = np.random.default_rng(1).integers(0, 256, (400, 500), np.uint32)
    lanes[:, 260:] += 256
    encoded = encode_ids(lanes.ravel())
    assert np.array_equal(decode_ids(encoded), lanes.ravel())
    assert 8 * len(encoded) / lanes.size < 10


def test_detects_corrupted_bytes_and_truncation():
    stream = io.BytesIO()
    write_blocks(
        [
            Block(
                np.array([-(2**63), 2**63 - 1]),
                np.array([2, 1]),
                np.array([5, 2, 2], np.uint32),
            )
        ],
        stream,
    )
    valid_bytes = stream.getvalue()
    assert next(read_blocks(io.BytesIO(valid_bytes))).doc_ids.tolist() == [
        -(2**63),
        2**63 - 1,
    ]
    bit_flipped = (
        valid_bytes[:i] + bytes([valid_bytes[i] ^ 1]) + valid_bytes[i + 1 :]
        for i in range(len(valid_bytes))
    )
    for corrupt_bytes in (*bit_flipped, valid_bytes[:-1], valid_bytes[:12]):
        with pytest.raises(CorruptFileError):
            list(read_blocks(io.BytesIO(corrupt_bytes)))


def test_token_file_round_trip_matches_reference_tokenizer(
    spark, on_all_corpora, many_partitions
):
    def check(data_dir):
        texts = sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_input_rows(data_dir, "documents")
        )
        encodings = load_reference_tokenizer().encode_batch(
            [text for _, text in texts], add_special_tokens=False
        )
        ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
        offsets = accumulate(map(len, ids), initial=0)
        expected = [
            (doc_id, offset, len(tokens), zlib.crc32(tokens))
            for (doc_id, _), offset, tokens in zip(texts, offsets, ids)
        ]
        assert_rows(token_file_round_trip(spark, data_dir), expected)

    on_all_corpora(check)


def test_writes_duplicate_rows_and_detects_missing_block(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    docs = documents(spark, [(5, "a"), (None, "b"), (5, "a"), (1, None)])
    write_token_files(
        docs, str(tmp_path), get_tokenizer_path(TOKENIZER_FILE), end_id=2, block_ids=1
    )
    assert_rows(
        read_token_files(spark, str(tmp_path)).drop("ids"),
        [(1, 0, 1), (5, 1, 2), (5, 3, 2)],
    )

    token_file = min(tmp_path.glob("*.tokens"))
    token_file.write_bytes(token_file.read_bytes()[:8])
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, str(tmp_path)).collect()
