"""Tests for the permutation index against a brute-force nearest-neighbour search."""

import numpy as np
import pytest

from tests.llm.support import write_corpus
from tests.support.comparing import assert_rows
from tests.support.tables import read_input_rows
from wellstrata.llm.permutation_index import build_index
from wellstrata.llm.queries import nearest_neighbours
from wellstrata.sources.literals import literal_table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict[int, list | None]) -> list[tuple]:
    arrays = {
        vec_id: np.array(vector or [0], float) for vec_id, vector in vectors.items()
    }
    unit_vectors = {
        vec_id: vec / np.linalg.norm(vec)
        for vec_id, vec in arrays.items()
        if np.isfinite(vec).all() and vec.any()
    }
    neighbours = []
    for query_id in (vec_id for vec_id in unit_vectors if vec_id % 50 == 0):
        nearest = sorted(
            (-float(unit_vectors[query_id] @ vec), vec_id)
            for vec_id, vec in unit_vectors.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_similarity)
            for rank, (neg_similarity, vec_id) in enumerate(nearest[:5], 1)
        ]
    return neighbours


def check_recall(spark, data_dir: str) -> None:
    expected = brute_force_neighbours(
        {
            row["vec_id"]: row["embedding"]
            for row in read_input_rows(data_dir, "embeddings")
        }
    )
    actual = nearest_neighbours(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    scores = {(row.query_id, row.vec_id): row.score for row in actual}
    hits = sum(
        scores.get((query_id, vec_id)) == pytest.approx(score, abs=1e-12)
        for query_id, _, vec_id, score in expected
    )
    assert hits >= 0.95 * len(expected)


def test_recall_on_small_and_edge_case_tables(spark, on_all_corpora):
    on_all_corpora(lambda data_dir: check_recall(spark, data_dir))


def test_recall_when_a_tenth_of_vectors_are_reranked(spark, samples):
    check_recall(spark, str(samples / "sf0.1"))


def test_recall_when_a_third_of_vectors_are_near_duplicates(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(3000, 64))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    check_recall(
        spark, write_corpus(tmp_path, embeddings=list(enumerate(vectors.tolist())))
    )


def test_full_rerank_across_segments_and_blocks_matches_exact_search(
    spark, many_partitions
):
    distinct_vectors = np.random.default_rng(0).normal(size=(600, 8)).tolist()
    vectors = {
        n: distinct_vectors[0] if n % 3 == 0 else distinct_vectors[n]
        for n in range(600)
    }
    embeddings = literal_table(spark, vectors.items(), SCHEMA)
    index = build_index(embeddings, pivot_count=32, depth=4, segment_rows=100)
    assert_rows(
        index.search(
            embeddings.filter("vec_id % 50 = 0"), 5, rerank_share=1, block_queries=4
        ),
        brute_force_neighbours(vectors),
    )


def test_handles_extreme_duplicate_and_wrong_dimension_vectors(spark):
    rows = [
        (0, [1e300, 0.0]),
        (1, [3e-300, 4e-300]),
        (1, [3e-300, 4e-300]),
        (None, [1.0, 0.0]),
        (2, [1.0]),
        (3, []),
    ]
    embeddings = literal_table(spark, rows, SCHEMA)
    assert_rows(
        build_index(embeddings).search(embeddings, 5), [(0, 1, 1, 0.6), (1, 1, 0, 0.6)]
    )
