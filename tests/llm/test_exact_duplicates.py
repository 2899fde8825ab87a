"""Tests for the cuckoo filter, the digest index, and exact deduplication."""

import hashlib

from pyspark.sql.functions import length, sha2, unhex

from tests.llm.support import documents
from tests.support.comparing import assert_matches_sql, assert_rows
from wellstrata.llm import exact_duplicates as module
from wellstrata.llm.cuckoo import CuckooFilter, ResizableCuckooFilter
from wellstrata.llm.duckdb_sql import EXACT_DUPLICATE_GROUPS
from wellstrata.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    find_known_documents,
    text_digest,
)
from wellstrata.llm.queries import exact_duplicate_groups


def make_digests(numbers) -> list[bytes]:
    return [hashlib.sha256(b"%d" % number).digest() for number in numbers]


def test_query_matches_reference_sql(spark, on_all_corpora):
    on_all_corpora(
        lambda data_dir: assert_matches_sql(
            exact_duplicate_groups(spark, data_dir), EXACT_DUPLICATE_GROUPS, data_dir
        )
    )


def test_filter_resizes_and_supports_deletion():
    cuckoo_filter = ResizableCuckooFilter(CuckooFilter(), [])
    keys = make_digests(range(20_000))
    hits = cuckoo_filter.insert(keys + keys[:100])
    assert set(keys[:100]) <= set(hits) and len(hits) < 110
    assert (
        sorted(cuckoo_filter.keys) == sorted(keys)
        and len(cuckoo_filter.seen.to_bytes()) == 2 * 32_768
    )

    assert cuckoo_filter.delete(make_digests(range(10_000, 30_000))) == sorted(
        keys[10_000:]
    )
    reloaded = CuckooFilter(cuckoo_filter.seen.to_bytes())
    assert all(key in reloaded for key in keys[:10_000])
    assert sum(key in reloaded for key in keys[10_000:]) < 5


def test_delete_preserves_key_with_colliding_fingerprint():
    cuckoo_filter = ResizableCuckooFilter(CuckooFilter(), [])
    key = b"same-top-one"
    colliding_key = b"same-top-other"
    assert cuckoo_filter.insert([key, colliding_key]) == [colliding_key]
    assert cuckoo_filter.delete([key, b"same-top-absent"]) == [key]
    assert colliding_key in cuckoo_filter.seen


def test_digest_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        module, "text_digest", lambda: unhex(sha2(length("text").cast("string"), 256))
    )
    groups = module.find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "efg")])
    )
    assert_rows(groups.drop("digest"), [(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1)])


def test_deduplication_keeps_one_full_row_per_text(spark, many_partitions):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, None), (4, ""), (None, "c")]
    rows += [(n, "hot") for n in range(5, 4000)]
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated,
        documents(spark, [(1, "a"), (2, "b"), (4, ""), (3999, "hot")]).collect(),
    )


def test_reloaded_index_excludes_deleted_texts(spark, tmp_path):
    corpus = documents(spark, [(1, "kept"), (2, "withdrawn")]).withColumn(
        "digest", text_digest()
    )
    index, _ = DigestIndex.empty(spark, 2).insert(corpus)
    index, deleted = index.delete(corpus.filter("doc_id = 2"))
    assert deleted.count() == 1
    index.save(str(tmp_path / "index"))
    incoming_docs = documents(spark, [(7, "kept"), (8, "withdrawn"), (9, "new")])
    assert_rows(
        find_known_documents(
            incoming_docs, corpus, DigestIndex.load(spark, str(tmp_path / "index"))
        ),
        [(7, 1)],
    )
