"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_words
from tests.support.comparing import assert_rows
from tests.support.tables import read_input_rows
from wellstrata.llm import near_duplicates as module
from wellstrata.llm.minhash import MinHash
from wellstrata.llm.near_duplicates import CellSize, near_duplicates
from wellstrata.llm.queries import near_duplicate_groups
from wellstrata.llm.star_components import find_star_components
from wellstrata.sources.literals import literal_table


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_component_roots(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}

    def is_near_duplicate(left: set, right: set) -> bool:
        similar_size = 4 * min(len(left), len(right)) >= 3 * max(
            len(left), len(right), 1
        )
        return similar_size and 7 * len(left & right) >= 3 * (len(left) + len(right))

    roots = find_component_roots(
        shingle_sets,
        [
            (src, dst)
            for src, dst in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[src], shingle_sets[dst])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]


def replace_random_words(words: list[str], num_edits: int, rng: random.Random) -> str:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"new{rng.randrange(3)}" if i in edit_indices else word
        for i, word in enumerate(words)
    )


def test_query_matches_brute_force(spark, on_all_corpora):
    def check(data_dir):
        expected = brute_force_near_duplicates(
            [
                (row["doc_id"], row["text"])
                for row in read_input_rows(data_dir, "documents")
            ]
        )
        assert_rows(
            near_duplicate_groups(spark, data_dir),
            [(*row, row[0] == row[2]) for row in expected],
        )

    on_all_corpora(check)


def test_splitting_large_buckets_into_cells_preserves_matches(spark, many_partitions):
    rng = random.Random(1)
    base_words = generate_words(1, 120)
    texts = [
        replace_random_words(base_words, rng.randint(0, 8), rng) for _ in range(150)
    ]
    # Add sparsely connected texts: single edits that match only one distant variant, and a chain of overlapping windows.
    texts += [replace_random_words(text.split(), 1, rng) for text in texts[:50]]
    texts += [
        " ".join(generate_words(2, 400)[start : start + 100])
        for start in range(0, 300, 10)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows(
        near_duplicates(documents(spark, rows), cell=CellSize(documents=8)),
        brute_force_near_duplicates(rows),
    )


@pytest.mark.parametrize("twins", [0, 100])
def test_count_filter_prunes_candidates_that_only_share_a_passage(
    spark, monkeypatch, twins
):
    rows = [
        (n, " ".join(generate_words(0, 70) + generate_words(n, 30)))
        for n in range(1, 200)
    ]
    rows += [(-n, f"{text} again") for n, text in rows[:twins]]
    candidate_counts = []
    original_across_cells = module._across_cells

    def spy_across_cells(candidates, cell):
        candidate_counts.append(candidates.select("doc_id").distinct().count())
        return original_across_cells(candidates, cell)

    monkeypatch.setattr(module, "_across_cells", spy_across_cells)
    groups = near_duplicates(documents(spark, rows), cell=CellSize(documents=8))
    assert groups.filter("doc_id != component_id").count() == twins
    assert len(candidate_counts) == 1 and candidate_counts[0] <= twins / 5


def test_similarity_threshold_and_edge_cases(spark):
    words = [f"w{n}" for n in range(104)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:79], words[-78:])
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold.upper()),
        (3, below_threshold),
        (None, full_text),
    ]
    rows += [
        (4, "É b"),
        (5, "é b"),
        (6, "é\tB\n"),
        (7, None),
        (8, None),
        (9, "É b"),
        (9, below_threshold),
    ]
    expected = [
        (1, 100, 1),
        (2, 75, 1),
        (3, 74, 3),
        (4, 1, 3),
        (5, 1, 5),
        (6, 1, 5),
        (7, 0, 7),
        (8, 0, 8),
        (9, 74, 3),
    ]
    assert_rows(near_duplicates(documents(spark, rows)), expected)


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash()
    texts = [
        " ".join(f"{pair}w{n}" for n in range(size))
        for pair in range(300)
        for size in (104, 79)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (
        abs(agreement.mean() - 96) < 1
        and abs(agreement.std() - np.sqrt(128 * 0.75 * 0.25)) < 0.7
    )
    keys = minhash.band_keys(signatures)
    assert (keys[::2] == keys[1::2]).any(
        axis=1
    ).all() and agreement.min() >= minhash.least_agreement()


def test_signature_is_independent_of_other_texts_in_batch():
    minhash = MinHash()
    texts = [
        " ".join(generate_words(n, num_words))
        for n, num_words in enumerate([0, 3, 200_000, 0, 0, 40_000, 900, 1, 0])
    ]
    shingle_sets, offsets = minhash.shingle_sets(pa.array(texts))
    for text, doc_shingles, signature in zip(
        texts,
        np.split(shingle_sets, offsets[1:-1]),
        minhash.signatures(shingle_sets, offsets),
    ):
        assert (
            len(doc_shingles) == len(shingles(text))
            and (doc_shingles == minhash.shingle_sets(pa.array([text]))[0]).all()
        )
        chunks = np.array_split(doc_shingles, len(doc_shingles) // 5000 + 1)
        chunk_signatures = np.vstack(
            [minhash.signatures(chunk, np.array([0, len(chunk)])) for chunk in chunks]
        )
        assert (
            signature == chunk_signatures.min(axis=0)
        ).all() and signature.any() == bool(text)


def test_finds_connected_components_of_chains_and_hubs(spark, many_partitions):
    nodes = random.Random(3).sample(range(5000), 3100)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:]),
        (nodes[0], nodes[1]),
    ]
    expected = [
        (node, min(component))
        for component in (nodes[:100], nodes[100:])
        for node in component
        if node != min(component)
    ]
    assert_rows(
        find_star_components(
            literal_table(spark, [*edges, (None, 1)], "one long, other long")
        ),
        expected,
    )
