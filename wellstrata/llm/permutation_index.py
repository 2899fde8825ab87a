"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots similarly. Each vector is therefore added to the posting lists of its nearest
pivots, along with the pivot's rank. A query reads the posting lists of its own nearest pivots, accumulates Spearman's
footrule distance between the two rankings, and reranks the closest vectors by exact cosine similarity.

The index is hash-partitioned by id into segments of bounded size, each with its own posting lists, so neither a hot
pivot nor a large number of duplicate vectors can overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wellstrata.llm.batches import lengths_to_offsets, concat_ranges
from wellstrata.sources.scratch import materialize, materialize_counted

_SEGMENT_SCHEMA = (
    "segment long, ids array<long>, vectors array<double>, "
    "file_bounds array<long>, posted_rows array<int>, posted_ranks array<short>"
)
_MATMUL_BATCH_ROWS = 1024
# Below this fraction of the maximum footrule distance, rankings are too similar to distinguish near duplicates.
_NEAR_TIE_THRESHOLD = 0.4


@dataclass(frozen=True)
class PermutationIndex:
    """An index with one row per segment in `segments`. Each vector is represented by its `depth` nearest pivots."""

    pivots: np.ndarray
    depth: int
    segments: DataFrame
    segment_count: int

    def search(
        self,
        queries: DataFrame,
        neighbours: int,
        rerank_share: float = 0.1,
        min_rerank_count: int = 100,
        block_queries: int = 8192,
    ) -> DataFrame:
        """Return `query_id`, `rank` (1-based), `vec_id` and `score` for the nearest neighbours found.

        `queries` has `vec_id` and `embedding`, and is filtered and deduplicated as in `build_index`. A query never
        matches its own id, and ties go to the smaller id. Each segment reranks the closest `rerank_share` of its
        vectors by footrule distance (at least `min_rerank_count`), plus ties at the cutoff and near duplicates of the
        query. A share of 1 gives an exact search. Each block of queries is cogrouped with each segment once.
        """
        valid_queries = _filter_valid_vectors(queries).filter(
            size("vector") == self.pivots.shape[1]
        )
        valid_queries, counts = materialize_counted(
            _deduplicate_by_id(valid_queries), "queries"
        )
        block_count = max(math.ceil(counts["rows"] / block_queries), 1)
        query_blocks = valid_queries.withColumn(
            "block", pmod(xxhash64("vec_id"), block_count)
        )
        query_blocks = query_blocks.withColumn(
            "segment",
            explode(sequence(lit(0).cast("long"), lit(self.segment_count - 1))),
        )
        replicated_segments = self.segments.withColumn(
            "block", explode(sequence(lit(0).cast("long"), lit(block_count - 1)))
        )
        pivots, depth = self.pivots, self.depth

        def search_segment(query_block: pa.Table, segment_table: pa.Table) -> pa.Table:
            matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(query_block) and len(segment_table):
                segment = _Segment(segment_table, pivots, depth)
                rerank_count = max(
                    math.ceil(rerank_share * len(segment.ids)),
                    min_rerank_count,
                    neighbours + 1,
                )
                matches += segment.search(
                    query_block["vec_id"].to_numpy(),
                    _to_matrix(query_block),
                    rerank_count,
                    neighbours,
                )
            return pa.table(
                [np.concatenate(column) for column in zip(*matches)],
                ["query_id", "vec_id", "score"],
            )

        cogrouped = query_blocks.groupBy("segment", "block").cogroup(
            replicated_segments.groupBy("segment", "block")
        )
        matches = cogrouped.applyInArrow(
            search_segment, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= neighbours
        )


def build_index(
    vectors: DataFrame,
    pivot_count: int = 2048,
    depth: int = 128,
    segment_rows: int = 8192,
    seed: int = 0,
) -> PermutationIndex:
    """Build an index over `vec_id` and `embedding`. The pivots are a seeded sample of `pivot_count` distinct vectors.

    Vectors are dropped if they are null or zero, contain a null or non-finite component, have no id, or do not have
    the most common dimension. Rows that share an id are deduplicated to the lexicographically greatest vector. Extra
    columns are ignored, and an index built from empty input returns no matches.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    most_common_size = (
        valid_vectors.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimension, count = most_common_size or (0, 0)
    rows = valid_vectors.filter(size("vector") == dimension)
    pivots = _sample_pivots(rows, pivot_count, dimension, seed)
    depth, segment_count = min(depth, len(pivots)), max(
        math.ceil(count / segment_rows), 1
    )

    def build_segment(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        matrix = _to_matrix(group)
        nearest = _nearest_pivots(matrix, pivots, depth).ravel()
        row, rank = np.divmod(np.argsort(nearest, kind="stable"), depth)
        arrays = {
            "ids": group["vec_id"].to_numpy(),
            "vectors": matrix.ravel(),
            "file_bounds": lengths_to_offsets(
                np.bincount(nearest, minlength=len(pivots))
            ),
            "posted_rows": row.astype(np.int32),
            "posted_ranks": rank.astype(np.int16),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table({"segment": group["segment"][:1], **list_columns})

    partitioned = rows.withColumn(
        "segment", pmod(xxhash64("vec_id"), segment_count)
    ).repartition("segment")
    segments = (
        _deduplicate_by_id(partitioned)
        .groupBy("segment")
        .applyInArrow(build_segment, _SEGMENT_SCHEMA)
    )
    return PermutationIndex(
        pivots, depth, materialize(segments, "permutation-index"), segment_count
    )


class _Segment:
    """An index segment loaded into a task's memory, with rows sorted by id."""

    def __init__(self, segment_table: pa.Table, pivots: np.ndarray, depth: int) -> None:
        def read_array(name: str) -> np.ndarray:
            return pc.list_flatten(segment_table[name]).to_numpy()

        self._pivots, self._depth = pivots, depth
        self.ids = read_array("ids")
        self._vectors = read_array("vectors").reshape(len(self.ids), -1)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._file_bounds = read_array("file_bounds")
        self._rows = read_array("posted_rows")
        self._ranks = read_array("posted_ranks")

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        rerank_count: int,
        neighbours: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        kth = min(rerank_count, len(self.ids)) - 1
        for query_id, query, ranking in zip(
            query_ids, queries, _nearest_pivots(queries, self._pivots, self._depth)
        ):
            distances = self._footrule(ranking)
            cutoff = max(
                np.partition(distances, kth)[kth],
                _NEAR_TIE_THRESHOLD * self._depth * (self._depth + 1),
            )
            candidates = np.flatnonzero((distances <= cutoff) & (self.ids != query_id))
            # Sum row by row so identical vectors get identical scores, which a matrix product does not guarantee.
            scores = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * np.linalg.norm(query)
            )
            top_k = np.argsort(-scores, kind="stable")[:neighbours]
            yield np.full(len(top_k), query_id), self.ids[candidates[top_k]], scores[
                top_k
            ]

    def _footrule(self, ranking: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance from `ranking`: the sum of absolute rank differences over all pivots.

        Pivots beyond the nearest `depth` get the rank `depth`. Rankings with no common pivot are
        `depth * (depth + 1)` apart, and each common pivot reduces that distance.
        """
        starts = self._file_bounds[ranking]
        sizes = self._file_bounds[ranking + 1] - starts
        postings = concat_ranges(starts, sizes)
        max_rank = np.maximum(
            self._ranks[postings],
            np.repeat(np.arange(self._depth, dtype=np.int16), sizes),
        )
        weighted_overlap = np.bincount(
            self._rows[postings], self._depth - max_rank, len(self.ids)
        )
        return self._depth * (self._depth + 1) - 2 * weighted_overlap


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return rows.filter(
        isnotnull("vec_id")
        & is_finite
        & exists("vector", lambda component: component != 0)
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy(*vectors.drop("vector").columns).agg(
        F.max("vector").alias("vector")
    )


def _sample_pivots(
    vectors: DataFrame, count: int, dimension: int, seed: int
) -> np.ndarray:
    """Sample up to `count` distinct vectors and L2-normalize them. Oversamples by 2x to allow for duplicates."""
    sample = (
        vectors.orderBy(xxhash64(lit(seed), "vec_id", "vector"))
        .limit(2 * count)
        .toArrow()
    )
    matrix = _scale_rows(
        pc.list_flatten(sample["vector"]).to_numpy().reshape(len(sample), dimension)
    )
    distinct = matrix[np.sort(np.unique(matrix, axis=0, return_index=True)[1])[:count]]
    return distinct / np.linalg.norm(distinct, axis=1, keepdims=True)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return _scale_rows(
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    )


def _scale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which prevents overflow when squaring and preserves cosines exactly."""
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each row's `depth` nearest pivots, nearest first."""
    rankings = []
    for start in range(0, len(matrix), _MATMUL_BATCH_ROWS):
        neg_similarity = -matrix[start : start + _MATMUL_BATCH_ROWS] @ pivots.T
        nearest = np.argpartition(neg_similarity, depth - 1, axis=1)[:, :depth]
        rankings.append(
            np.take_along_axis(
                nearest, np.argsort(np.take_along_axis(neg_similarity, nearest, 1)), 1
            )
        )
    return np.concatenate(rankings)
