"""Mix sources to target weights by sampling whole documents whose sizes add up to each source's target.

Each source is first repeated for as many full epochs as its target allows. Filling the remaining budget is a
subset-sum problem, solved on the histogram of document sizes. A seeded shuffle then selects the documents of each size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from wellstrata.llm.batches import lengths_to_offsets
from wellstrata.llm.documents import (
    WORD_PATTERN,
    select_with_doc_id,
    attach_document_row,
    text_or_empty,
)
from wellstrata.operators.lookup import salted_join
from wellstrata.operators.numbering import number_rows, number_within_groups
from wellstrata.sources.scratch import materialize, materialize_counted

# Budget reserved for the knapsack solver. Any excess is first allocated proportionally across document sizes.
_KNAPSACK_BUDGET = 1 << 17


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weight_cycle` round-robin in code point order, nulls last."""
    sources = select_with_doc_id(docs, source=col("source")).select("source").distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "place", start=0)
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return numbered.select(
        "source", weights[col("place") % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """Plan how often to sample each row: `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `content`.

    The budget is `total_share` times the total document size, split across sources by their `weight` in `weights`.
    Each target is capped at `max_repeats` times the source size. The excess is redistributed by weight, or dropped
    once every source is capped. Within a source, `copies` differs by at most one.

    Null is a valid source, and sources without a weight are not sampled. A null `size` counts as 0, and zero-size
    documents appear only in full epochs of their source. Every row with an id counts, including duplicates. The mix
    is deterministic for a given input and `seed`. `content` is a hash that lets `apply_mix` distinguish rows with the
    same id. Extra columns are ignored, documents are never truncated, and empty input returns no rows.
    """
    doc_sizes = select_with_doc_id(
        docs,
        origin=_source_join_key(),
        size=greatest(size, lit(0)).cast("long"),
        content=_content_hash(),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    histogram = materialize(doc_sizes.groupBy("origin", "size").count(), "size-counts")
    targets = _compute_targets(histogram, weights, total_share, max_repeats)

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending")])
        epochs, budget = divmod(
            round(group["target"][0].as_py()), max(group["source_size"][0].as_py(), 1)
        )
        extra = fit_budget(
            group["size"].to_numpy(), group["count"].to_numpy(), budget, seed
        )
        return group.append_column(
            "passes", [np.full(len(extra), epochs)]
        ).append_column("extra", [extra])

    # A source of n words has fewer than sqrt(2n) + 1 distinct sizes, so its histogram fits in a single task.
    histogram_with_targets = histogram.join(targets, "origin")
    schema = (
        f"{histogram_with_targets.schema.toNullable().toDDL()}, passes long, extra long"
    )
    quotas = histogram_with_targets.groupBy("origin").applyInArrow(
        compute_source_quotas, schema
    )
    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id", "content"]
    ranked = number_within_groups(doc_sizes, ["origin", "size"], sample_order, "rank")
    copies = col("passes") + (col("rank") <= col("extra")).cast("long")
    return salted_join(
        ranked, quotas, ["origin", "size"], ["rank"], "inner", keys_from=doc_sizes
    ).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "content",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as the `plan` from `plan_mix` specifies."""
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("doc_id", "content")
        .agg(F.sum("copies").alias("copies"))
    )
    sampled = attach_document_row(docs, copy_counts, content=_content_hash())
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each size to select so that their total size is closest to `budget`.

    `sizes` is in descending order, and `counts` holds the number of documents available per size.
    """
    selected = np.zeros(len(sizes), np.int64)
    proportional_budget = max(budget - _KNAPSACK_BUDGET, 0)
    total_size = int(sizes @ counts)
    cumulative_size = allocated = 0
    for index, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        if size:
            # Carry the rounding remainder over to the smaller sizes.
            cumulative_size += size * count
            selected[index] = quota = min(
                (proportional_budget * cumulative_size // total_size - allocated)
                // size,
                count,
            )
            allocated += size * quota
    selected += _bounded_knapsack(sizes, counts - selected, budget - allocated, seed)
    return (
        _refine_by_exchange(sizes, counts, selected, budget)
        if allocated and sizes @ selected != budget
        else selected
    )


def _refine_by_exchange(
    sizes: np.ndarray, counts: np.ndarray, selected: np.ndarray, budget: int
) -> np.ndarray:
    """Swap documents in and out of `selected` to reach the sum closest to `budget`. Ties go to the smaller sum.

    Any exchange can be made by adding only while under budget and removing only while over it (Pisinger, 1999). Only
    sums within one document of the budget therefore need to be stored, however large the budget is.
    """
    deviation = int(sizes @ selected) - budget
    size_gcd = int(np.gcd.reduce(sizes))
    center = max(int(sizes.max()), abs(deviation))
    ideal_sum = center + min(-(budget % size_gcd), -budget % size_gcd, key=abs)
    # Selected documents are removed in a fixed order. For each sum, keep the path with the lowest removal position.
    offsets = lengths_to_offsets(selected)
    unreached = selected.sum() + 1
    removal_pos = np.full(2 * center + 1, unreached)
    last_move = np.full(2 * center + 1, -1, np.int32)
    removal_pos[center + deviation], moves = 0, []

    def apply_move(
        sums: np.ndarray, index: int, delta: int, new_pos: np.ndarray
    ) -> np.ndarray:
        improved = new_pos < removal_pos[sums + delta * sizes[index]]
        next_sums = sums[improved] + delta * sizes[index]
        if len(next_sums):
            moves.append((index, delta, next_sums, last_move[sums[improved]]))
            removal_pos[next_sums], last_move[next_sums] = (
                new_pos[improved],
                len(moves) - 1,
            )
        return next_sums

    def apply_removals(sums: np.ndarray) -> np.ndarray:
        """Extend `sums` with every sum improved by removing documents, and return those under budget."""
        for index in np.flatnonzero(selected) if (sums > center).any() else ():
            next_sums = sums
            while len(
                over_budget := next_sums[
                    (next_sums > center) & (removal_pos[next_sums] < offsets[index + 1])
                ]
            ):
                next_sums = apply_move(
                    over_budget,
                    index,
                    -1,
                    np.maximum(removal_pos[over_budget], offsets[index]) + 1,
                )
                sums = np.union1d(sums, next_sums) if len(next_sums) else sums
        return sums[sums < center]

    apply_removals(np.array([center + deviation]))
    for index in np.flatnonzero(sizes):
        sums, remaining = (
            np.flatnonzero(removal_pos[:center] < unreached),
            counts[index] - selected[index],
        )
        while remaining and len(sums) and removal_pos[ideal_sum] == unreached:
            sums, remaining = (
                apply_removals(apply_move(sums, index, 1, removal_pos[sums])),
                remaining - 1,
            )

    sums, selected = np.flatnonzero(removal_pos < unreached), selected.copy()
    current_sum = sums[np.argmin(np.abs(sums - center))]
    move_index = last_move[current_sum]
    while move_index >= 0:
        index, delta, next_sums, previous_moves = moves[move_index]
        selected[index] += delta
        current_sum, move_index = (
            current_sum - delta * sizes[index],
            previous_moves[np.searchsorted(next_sums, current_sum)],
        )
    return selected


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the per-size counts whose total size is closest to `budget`. Ties go to the smaller total."""
    max_sum = 2 * budget
    bundles = (
        []
    )  # Binary splitting: bundles of 1, 2, 4, ... same-size documents can add up to any count
    for index in np.flatnonzero(sizes).tolist():
        remaining = min(counts[index], max_sum // sizes[index])
        bundle_size = 1
        while remaining:
            bundles.append((index, min(bundle_size, remaining)))
            remaining = remaining - min(bundle_size, remaining)
            bundle_size = 2 * bundle_size
    # The first bundles that reach the budget are used, so shuffle them to avoid a bias towards any size.
    np.random.default_rng(seed).shuffle(bundles)

    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(max_sum + 1, np.int32)
    for bundle_index, (index, count) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = sizes[index] * count
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], last_bundle[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    current_sum = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros(len(sizes), np.int64)
    while current_sum:
        index, count = bundles[last_bundle[current_sum]]
        selected[index] += count
        current_sum -= sizes[index] * count
    return selected


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target size by water-filling.

    Raises the size per unit of weight until the budget is allocated. Each iteration caps at least one more source.
    """
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = histogram.groupBy("origin").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources, totals = materialize_counted(sources, "sources", size=F.sum("source_size"))

    budget = total_share * (totals["size"] or 0)
    cap = max_repeats * col("source_size")
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "origin",
                "source_size",
                least(col("weight") * scale, cap).alias("target"),
            )
        scale = next_scale


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _content_hash() -> Column:
    return xxhash64("text", isnull("text"), "source")
