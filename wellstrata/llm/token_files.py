"""Read and write a corpus as compressed files of token ids, sorted by ascending `doc_id`.

A file consists of the eight magic bytes `WSTOKEN2` followed by a sequence of blocks. Each block contains whole
documents and can be decoded independently. All integers are little-endian:

    uint32  document count
    uint32  table size in bytes
    uint32  size of the encoded ids in bytes
    uint32  CRC-32 of the ids as 32-bit integers
    uint32  CRC-32 of the four fields above, the table and the encoded ids
    table   zlib-compressed int64: delta-encoded doc_ids, then per-document token counts
    encoded see `range_coder`

The folder's manifest lists the files in order, with their document and token counts.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from wellstrata.llm.batches import binary_array, lengths_to_offsets, document_slices
from wellstrata.llm.documents import select_ids_and_texts
from wellstrata.llm.range_coder import decode_ids, encode_ids
from wellstrata.llm.task_files import CorruptFileError, read_manifest, write_task_files
from wellstrata.llm.tokenizing import get_shared_encoder
from wellstrata.sources.task_storage import open_on_executor

_MAGIC = b"WSTOKEN2"
_FIELDS_SIZE, _HEAD_SIZE = 16, 20


class Block(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Write each text's token ids, followed by `end_id`, to a new `folder` with one file per range partition.

    A null or empty text produces only `end_id`. Rows with duplicate doc ids are all written, ordered by text hash;
    rows with a null doc id are dropped. A block is flushed once it has `block_ids` tokens, but may exceed that because
    documents are never split. Extra columns are ignored, and empty input produces an empty manifest.
    """
    encoder = get_shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize(batch: pa.RecordBatch) -> Block:
        ids, offsets = encoder.get().encode(batch["text"], end_id)
        return Block(batch["doc_id"].to_numpy().copy(), np.diff(offsets), ids)

    def write_partition(
        batches: Iterator[pa.RecordBatch], stream: BinaryIO
    ) -> dict[str, int]:
        return write_blocks(
            _coalesce_blocks(map(tokenize, document_slices(batches)), block_ids), stream
        )

    write_task_files(
        select_ids_and_texts(docs).orderBy("doc_id", xxhash64("text")),
        folder,
        ".tokens",
        write_partition,
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32).

    The job fails if a file is corrupt or its token count does not match the manifest.
    """
    manifest = read_manifest(spark, folder)
    file_offsets = list(accumulate((entry["ids"] for entry in manifest), initial=0))

    def read_file(file_index: int) -> Iterator[pa.RecordBatch]:
        token_offset = file_offsets[file_index]
        with open_on_executor(manifest[file_index]["path"]) as stream:
            for doc_ids, lengths, ids in read_blocks(stream):
                doc_offsets = lengths_to_offsets(lengths)
                columns = [
                    doc_ids,
                    token_offset + doc_offsets[:-1],
                    lengths,
                    binary_array(ids, doc_offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                token_offset += len(ids)
        if token_offset != file_offsets[file_index + 1]:
            raise CorruptFileError(
                f"{manifest[file_index]['path']} does not hold the ids that the manifest lists"
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_index in batch["id"].to_pylist():
                yield from read_file(file_index)

    file_indices_df = spark.range(0, len(manifest), 1, max(len(manifest), 1))
    return file_indices_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def write_blocks(blocks: Iterable[Block], stream: BinaryIO) -> dict[str, int]:
    """Write one token file and return its `documents` and `ids` counts."""
    stream.write(_MAGIC)
    totals = {"documents": 0, "ids": 0}
    for doc_ids, lengths, ids in blocks:
        table = zlib.compress(
            np.concatenate([np.diff(doc_ids, prepend=0), lengths])
            .astype("<i8")
            .tobytes()
        )
        encoded = encode_ids(ids)
        header_fields = struct.pack(
            "<4I", len(doc_ids), len(table), len(encoded), zlib.crc32(ids)
        )
        stream.write(
            header_fields
            + struct.pack("<I", zlib.crc32(encoded, zlib.crc32(header_fields + table)))
            + table
        )
        stream.write(encoded)
        totals["documents"] += len(doc_ids)
        totals["ids"] += len(ids)
    return totals


def read_blocks(stream: BinaryIO) -> Iterator[Block]:
    """Yield the blocks of one token file, verifying checksums before and after decoding."""
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise CorruptFileError("Not a token file of this version")
    while header := stream.read(_HEAD_SIZE):
        if len(header) < _HEAD_SIZE:
            raise CorruptFileError("A block is cut off")
        doc_count, table_size, encoded_size, ids_crc32, block_crc32 = struct.unpack(
            "<5I", header
        )
        body = stream.read(table_size + encoded_size)
        if zlib.crc32(body, zlib.crc32(header[:_FIELDS_SIZE])) != block_crc32:
            raise CorruptFileError("A block fails its checksum")
        table = np.frombuffer(zlib.decompress(body[:table_size]), "<i8")
        ids = decode_ids(body[table_size:])
        if zlib.crc32(ids) != ids_crc32:
            raise CorruptFileError("A block decodes to other ids than were written")
        yield Block(np.cumsum(table[:doc_count]), table[doc_count:], ids)


def _coalesce_blocks(input_blocks: Iterable[Block], block_ids: int) -> Iterator[Block]:
    pending = []
    for input_block in input_blocks:
        pending.append(input_block)
        if sum(len(block.ids) for block in pending) >= block_ids:
            yield Block(*map(np.concatenate, zip(*pending)))
            pending = []
    if pending:
        yield Block(*map(np.concatenate, zip(*pending)))
