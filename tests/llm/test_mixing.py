"""Tests for source mixing: weighted size targets and optimal selection of whole documents to meet them."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from tests.llm.support import documents
from tests.support.tables import read_input_rows
from wellstrata.llm.mixing import apply_mix, fit_budget, plan_mix, word_count
from wellstrata.llm.queries import source_mix
from wellstrata.sources.literals import literal_table


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            Fraction(3, 2) * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def min_budget_error(sizes: list[int], budget: int) -> int:
    subset_sum_bits = 1
    for size in sizes:
        subset_sum_bits |= subset_sum_bits << size
    return min(
        abs(total - budget)
        for total, bit in enumerate(reversed(f"{subset_sum_bits:b}"))
        if bit == "1"
    )


def test_query_minimizes_deviation_from_each_target(spark, on_all_corpora):
    def check(data_dir):
        mix = {row.doc_id: row for row in source_mix(spark, data_dir).collect()}
        by_source = defaultdict(list)
        for row in read_input_rows(data_dir, "documents"):
            assert mix[row["doc_id"]].size == len((row["text"] or "").encode().split())
            by_source[row["source"]].append(mix.pop(row["doc_id"]))
        assert not mix
        totals = {
            source: sum(row.size for row in rows) for source, rows in by_source.items()
        }
        for source, target in compute_expected_targets(totals).items():
            rows = by_source[source]
            assert all(
                row.source_size == totals[source]
                and row.target == pytest.approx(target)
                for row in rows
            )
            assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
            min_error = min_budget_error(
                [row.size for row in rows], round(target) % max(totals[source], 1)
            )
            assert abs(sum(row.taken for row in rows) - target) <= min_error + 1

    on_all_corpora(check)


def test_knapsack_solution_is_optimal():
    rng = random.Random(0)
    for seed in range(300):
        sizes = np.array(sorted(rng.sample(range(200), 5), reverse=True))
        counts = np.array([rng.randint(1, 6) for _ in sizes])
        budget = rng.randrange(sizes @ counts)
        selected_counts = fit_budget(sizes, counts, budget, seed)
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert abs(sizes @ selected_counts - budget) == min_budget_error(
            np.repeat(sizes, counts).tolist(), budget
        )


def test_selection_is_optimal_for_a_few_very_long_documents():
    assert fit_budget(
        np.array([500_000, 300_000]), np.array([1, 2]), 500_000, seed=0
    ).tolist() == [1, 0]
    rng = random.Random(0)
    for seed in range(100):
        sizes = np.array(
            sorted(
                rng.sample(range(0, 400_000, rng.choice([1, 20_000])), 4), reverse=True
            )
        )
        counts = np.array([rng.randint(1, 7) for _ in sizes])
        budget = rng.randrange(sizes @ counts)
        selected_counts = fit_budget(sizes, counts, budget, seed)
        subset_sums = np.unique(sizes @ np.indices(counts + 1).reshape(len(sizes), -1))
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert (
            sizes @ selected_counts
            == subset_sums[np.argmin(np.abs(subset_sums - budget))]
        )


def test_minimizes_error_for_large_budget_without_exact_fit():
    sizes = np.array([3000, 2000, 1])
    counts = np.array([10**9, 10**9, 1])
    assert sizes @ fit_budget(sizes, counts, 10**12 + 400, seed=0) == 10**12 + 1


def test_meets_large_budget_exactly_without_size_bias():
    sizes = np.arange(20_000, 0, -1)
    counts = 10**9 // sizes
    budget = int(sizes @ counts) // 3
    selected_counts = fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ selected_counts == budget and np.allclose(
        selected_counts / counts, 1 / 3, atol=0.001
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, many_partitions):
    docs = documents(
        spark,
        [(n, "two words", "hot") for n in range(3000)]
        + [(-1, "left out", "unweighted")],
    )
    weights = literal_table(
        spark, [("hot", 1.0), ("absent", 9.0)], "source string, weight double"
    )

    def sample_doc_ids(df, seed):
        return {
            row.doc_id
            for row in plan_mix(df, weights, word_count(), 0.25, 1, seed).collect()
            if row.copies
        }

    baseline_ids = sample_doc_ids(docs, 0)
    assert len(baseline_ids) == 750 and -1 not in baseline_ids
    assert (
        baseline_ids
        == sample_doc_ids(docs.repartition(5), 0)
        != sample_doc_ids(docs, 1)
    )


def test_upsampling_repeats_full_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (1, "c", None), (2, None, None)]
    docs = documents(spark, [*rows, (None, "d", None)])
    weights = literal_table(spark, [(None, 1)], "source string, weight int")
    mixed = apply_mix(
        docs, plan_mix(docs, weights, word_count(), total_share=9, max_repeats=3)
    )
    assert mixed.dtypes == docs.dtypes
    assert Counter(mixed.collect()) == Counter(documents(spark, 3 * rows).collect())
