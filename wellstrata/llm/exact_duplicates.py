"""Exact deduplication using a sharded cuckoo-filter index of SHA-256 digests.

A filter miss guarantees that a text is new, so most texts are never compared. Only the hits have their content
fetched, grouped by digest and verified.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sha2, unhex, xxhash64

from wellstrata.llm.cuckoo import CuckooFilter, ResizableCuckooFilter
from wellstrata.llm.documents import (
    select_with_doc_id,
    attach_document_row,
    text_or_empty,
)
from wellstrata.operators.lookup import salted_join, prefilter_by_key
from wellstrata.session import get_shuffle_partitions
from wellstrata.sources import storage
from wellstrata.sources.literals import literal_table
from wellstrata.sources.scratch import materialize, materialize_counted

_DIGESTS_PER_SHARD = 200_000
_SHARD_SCHEMA = "shard int, filter binary, keys array<binary>"
_SETTINGS_FILE = "_index.json"


def text_digest() -> Column:
    """Return the SHA-256 digest of `text`, used as the index key."""
    return unhex(sha2(text_or_empty(), 256))


@dataclass(frozen=True)
class DigestIndex:
    """Sharded index of a corpus's current digests. Each shard stores a cuckoo filter and the keys it was built from.

    Methods accept any DataFrame with a `digest` column. Updates return a new index and leave this one usable.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_digests: int) -> DigestIndex:
        """Create an empty index whose filters grow as needed.

        `expected_digests` determines the number of shards, each of which must fit in a single task.
        """
        shard_count = max(
            expected_digests // _DIGESTS_PER_SHARD + 1, get_shuffle_partitions(spark)
        )
        return cls(literal_table(spark, [], _SHARD_SCHEMA), shard_count)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        settings = json.loads(
            storage.read_small_file(spark, storage.join_path(folder, _SETTINGS_FILE))
        )
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(folder), settings["shard_count"]
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder."""
        self.shards.write.parquet(folder)
        settings = json.dumps({"shard_count": self.shard_count})
        storage.write_small_file(
            self.shards.sparkSession,
            storage.join_path(folder, _SETTINGS_FILE),
            settings,
        )

    def insert(self, rows: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Insert digests and return the updated index and the filter hits.

        Hits are digests that were already indexed or are duplicated in `rows`, plus a few false positives.
        """
        return self._change(rows, ResizableCuckooFilter.insert)

    def delete(self, rows: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Delete digests and return the updated index and the digests that were actually removed."""
        return self._change(rows, ResizableCuckooFilter.delete)

    def probe(self, rows: DataFrame) -> DataFrame:
        """Return the digests that may be in the index. Only the filters are read, not the stored keys."""

        def probe_shard(incoming: pa.Table, stored: pa.Table) -> pa.Table:
            shard_filter = CuckooFilter(*stored["filter"].to_pylist())
            hits = [
                digest
                for digest in incoming["digest"].unique().to_pylist()
                if digest in shard_filter
            ]
            return pa.table({"digest": pa.array(hits, pa.binary())})

        filters = self.shards.select("shard", "filter").groupBy("shard")
        return materialize(
            self._arrivals(rows)
            .cogroup(filters)
            .applyInArrow(probe_shard, "digest binary"),
            "hits",
        )

    def _change(
        self,
        rows: DataFrame,
        update_fn: Callable[[ResizableCuckooFilter, Iterable[bytes]], list[bytes]],
    ) -> tuple[DigestIndex, DataFrame]:
        def update_shard(
            key: tuple[pa.Scalar, ...], incoming: pa.Table, stored: pa.Table
        ) -> pa.Table:
            shard_filter = ResizableCuckooFilter(
                CuckooFilter(*stored["filter"].to_pylist()),
                pc.list_flatten(stored["keys"]).to_pylist(),
            )
            hits = update_fn(shard_filter, incoming["digest"].to_pylist())
            return pa.table(
                {
                    "shard": pa.array(key, pa.int32()),
                    "filter": [shard_filter.seen.to_bytes()],
                    "keys": pa.array([shard_filter.keys], pa.list_(pa.binary())),
                    "hits": pa.array([hits], pa.list_(pa.binary())),
                }
            )

        cogrouped = self._arrivals(rows).cogroup(self.shards.groupBy("shard"))
        updated = materialize(
            cogrouped.applyInArrow(
                update_shard, f"{_SHARD_SCHEMA}, hits array<binary>"
            ),
            "index",
        )
        return DigestIndex(updated.drop("hits"), self.shard_count), updated.select(
            explode("hits").alias("digest")
        )

    def _arrivals(self, rows: DataFrame):
        digests = (
            rows.select("digest")
            .dropna()
            .mapInArrow(_keep_first_two_occurrences, "digest binary")
        )
        return digests.withColumn(
            "shard", pmod(xxhash64("digest"), self.shard_count).cast("int")
        ).groupBy("shard")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `digest` with its duplicate group's `keep_id` (largest id) and `group_size`.

    Texts are compared in full without normalization, and null is treated as empty. Rows with the same id and text
    count as one document, rows that share only the id count separately, and rows with a null id are dropped. Extra
    columns are ignored, and empty input produces no rows.
    """
    texts = select_with_doc_id(docs, text=text_or_empty(), digest=text_digest())
    digests, counts = materialize_counted(texts.drop("text"), "digests")
    _, hits = DigestIndex.empty(docs.sparkSession, counts["rows"]).insert(digests)

    candidates = materialize(
        _lookup_candidate_texts(hits, texts, keys_from=digests).distinct(), "suspects"
    )
    groups = candidates.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified = salted_join(
        candidates, groups, ["digest", "text"], ["doc_id"], "inner"
    ).drop("text")
    unique_docs = salted_join(digests, hits, ["digest"], ["doc_id"], "left_anti")
    singletons = unique_docs.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    return singletons.unionByName(verified).select(
        "doc_id", "digest", "keep_id", "group_size"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping the full row with the largest `doc_id`. See `find_exact_duplicates`."""
    canonical_keys = (
        find_exact_duplicates(docs)
        .filter("doc_id = keep_id")
        .select("doc_id", "digest")
    )
    return attach_document_row(docs, canonical_keys, digest=text_digest()).select(
        "row.*"
    )


def find_known_documents(
    new_docs: DataFrame, corpus: DataFrame, index: DigestIndex
) -> DataFrame:
    """Return the `doc_id` of each new document whose text is in `index`, with its matching `keep_id` in `corpus`."""
    new_texts, corpus_texts = (
        select_with_doc_id(docs, text=text_or_empty(), digest=text_digest())
        for docs in (new_docs, corpus)
    )
    hits = index.probe(new_texts)
    corpus_matches = (
        _lookup_candidate_texts(hits, corpus_texts)
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("keep_id"))
    )
    candidates = materialize(_lookup_candidate_texts(hits, new_texts), "suspects")
    return salted_join(
        candidates, corpus_matches, ["digest", "text"], ["doc_id"], "inner"
    ).select("doc_id", "keep_id")


def _lookup_candidate_texts(
    hits: DataFrame, texts: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    return salted_join(
        prefilter_by_key(texts, "digest", hits),
        hits,
        ["digest"],
        ["doc_id"],
        "left_semi",
        keys_from,
    )


def _keep_first_two_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep at most two occurrences of each digest per batch to limit shard skew. Two are enough to produce a hit."""
    for batch in batches:
        digests, counts = batch["digest"].value_counts().flatten()
        yield pa.record_batch(
            {
                "digest": pa.concat_arrays(
                    [digests, digests.filter(pc.greater(counts, 1))]
                )
            }
        )
