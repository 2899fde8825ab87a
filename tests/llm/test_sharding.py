"""Tests that shards are contiguous and balanced regardless of input partitioning."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import length

from tests.llm.support import documents
from tests.support.comparing import assert_rows
from tests.support.tables import read_input_rows
from wellstrata.llm.queries import balanced_shards
from wellstrata.llm.sharding import assign_shards, write_shards


def assign_shards_in_order(sizes: list[int], shard_count: int) -> list[tuple[int, int]]:
    assignments = []
    rows_per_shard = Counter()
    offset = 0
    total_size = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * shard_count // (2 * total_size)
        assignments.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        offset += size
    return assignments


def test_query_matches_sequential_assignment(spark, on_all_corpora, many_partitions):
    def check(data_dir):
        texts = sorted(
            (row["doc_id"], (row["text"] or "").encode())
            for row in read_input_rows(data_dir, "documents")
        )
        assignments = assign_shards_in_order([len(text) + 8 for _, text in texts], 24)
        expected = [
            (doc_id, len(text) + 8, zlib.crc32(text), "bytes", *assignment, None)
            for (doc_id, text), assignment in zip(texts, assignments)
        ]
        assert_rows(balanced_shards(spark, data_dir), expected)

    on_all_corpora(check)


def test_distributes_duplicate_rows_evenly_and_preserves_columns(
    spark, many_partitions, tmp_path
):
    docs = documents(spark, [(None, "same")] * 2 + [(7, "same")] * 598)
    sharded = assign_shards(docs, 3, length("text"), ["doc_id"])
    expected = [
        (None if n < 2 else 7, "extra", "extra", n // 200, n % 200) for n in range(600)
    ]
    assert_rows(sharded.select("doc_id", "size", "`a.b`", "shard", "slot"), expected)

    write_shards(sharded, str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    assert [
        slot
        for path in part_files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(200))


def test_assigns_null_and_zero_size_rows_to_first_shard(spark):
    sharded = assign_shards(
        documents(spark, [(2, None), (1, "")]), 4, length("text"), ["doc_id"]
    )
    assert_rows(sharded.select("doc_id", "shard", "slot"), [(1, 0, 0), (2, 0, 1)])
