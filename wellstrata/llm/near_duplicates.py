"""Cluster near duplicates with MinHash LSH, checking candidates by signature and then by full shingle set.

Buckets are never capped or expanded into pairs.

1. Documents with identical shingle sets are deduplicated, and each distinct set is assigned to one bucket per band.
2. Each bucket picks its best-connected member as its hub. Buckets with the same hub form a neighbourhood, so a text
   is shuffled about once instead of once per band.
3. Neighbourhoods are partitioned into cells of bounded size, with the hub replicated to each. A task finds a cell's
   connected components and emits one edge per member. This fully resolves single-cell neighbourhoods.
4. In a multi-cell neighbourhood (a crowd), only members disconnected from the hub can still be missing an edge. Those
   with too few shared shingles are pruned; the rest are compared with all remaining members, block by block.
5. The large-star/small-star algorithm merges the edges into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wellstrata.llm.batches import map_slices
from wellstrata.llm.documents import (
    WORD_PATTERN,
    select_ids_and_texts,
    attach_document_row,
)
from wellstrata.llm.minhash import MinHash
from wellstrata.llm.star_components import find_star_components
from wellstrata.operators.lookup import salted_join, prefilter_by_key
from wellstrata.sources.scratch import frees_stages, materialize, materialize_counted


@dataclass(frozen=True)
class CellSize:
    """Approximate limits on how much one task compares at once. Affects performance, not results."""

    documents: int = 512
    shingles: int = 1 << 20

    def cells_for(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of cells needed by the rows matching `condition`."""
        row_cost = greatest("n_shingles", lit(self.shingles // self.documents))
        return ceil(F.sum(when(condition, row_cost).otherwise(0)) / self.shingles)


@frees_stages
def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), cell: CellSize = CellSize()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Null, empty or blank text has no shingles and matches nothing. Rows that share an id count as one document, with
    the edges of all its texts and the size of its largest shingle set. Rows without an id are dropped. Texts are never
    truncated, extra columns are ignored, and empty input returns no rows.
    """
    texts = select_ids_and_texts(docs)
    sketches = materialize(_compute_sketches(texts, minhash), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    distinct_sets = non_empty.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        first("buckets").alias("buckets"),
        count("*").alias("holders"),
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    representatives = distinct_sets.filter("holders > 1").select(
        "digest", col("doc_id").alias("root")
    )
    edges = salted_join(
        non_empty, representatives, ["digest"], ["doc_id"], "inner"
    ).select("doc_id", "root")

    neighbourhoods = materialize(_build_neighbourhoods(distinct_sets), "neighbourhoods")
    candidate_ids = neighbourhoods.select("doc_id")
    candidates = prefilter_by_key(texts, "doc_id", candidate_ids).join(
        candidate_ids, "doc_id", "left_semi"
    )
    candidates = materialize(
        candidates.filter(col("text").rlike(WORD_PATTERN)).distinct(), "candidates"
    )

    cell_components = _connect_within_cells(
        _partition_neighbourhoods(neighbourhoods, cell), candidates, minhash
    )
    cell_components, counts = materialize_counted(
        cell_components,
        "links",
        open=count_if(_spans_multiple_cells() & _is_disconnected_from_hub()),
    )
    edges = edges.union(cell_components.select("doc_id", "root"))
    if counts["open"]:
        remaining = materialize(
            _filter_link_candidates(cell_components, candidates, minhash), "crowds"
        )
        edges = edges.union(
            _connect_within_cells(
                _across_cells(remaining, cell), candidates, minhash
            ).select("doc_id", "root")
        )

    documents = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    with_roots = documents.join(
        find_star_components(edges).toDF("doc_id", "root"), "doc_id", "left"
    )
    return with_roots.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row of `docs` per component, the one with the smallest id, with all columns. See `near_duplicates`."""
    representative_ids = (
        near_duplicates(docs, minhash).filter("doc_id = component_id").select("doc_id")
    )
    return attach_document_row(docs, representative_ids).select("row.*")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = minhash.shingle_sets(batch["text"])
        band_keys = minhash.band_keys(minhash.signatures(shingles, offsets))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(offsets)) * minhash.bands, band_keys.ravel()
                ),
            }
        )

    return map_slices(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _build_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Return `hub`, `doc_id` and `n_shingles`, such that any two documents sharing a bucket also share a hub."""
    entries = distinct_sets.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    prefiltered = materialize(
        prefilter_by_key(entries, "bucket", shared_buckets.select("bucket")),
        "bucket-entries",
    )
    members = salted_join(prefiltered, shared_buckets, ["bucket"], ["doc_id"], "inner")
    members = materialize(
        members.withColumn(
            "company", F.sum("count").over(Window.partitionBy("doc_id"))
        ),
        "members",
    )
    hubs = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("company"), "doc_id")).alias("hub")
    )
    return (
        salted_join(members, hubs, ["bucket"], ["doc_id"], "inner")
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )


def _partition_neighbourhoods(neighbourhoods: DataFrame, cell: CellSize) -> DataFrame:
    """Hash-partition each neighbourhood into as many cells as it needs, replicating its hub to every cell."""
    cell_counts = neighbourhoods.groupBy("hub").agg(
        cell.cells_for(lit(True)).alias("cells")
    )
    all_cells = sequence(lit(0), col("cells") - 1)
    hashed_cell = array(pmod(xxhash64("doc_id"), "cells"))
    cell_ids = when(col("doc_id") == col("hub"), all_cells).otherwise(hashed_cell)
    with_counts = salted_join(neighbourhoods, cell_counts, ["hub"], ["doc_id"], "inner")
    return with_counts.select(
        "*", col("doc_id").alias("root"), explode(cell_ids).alias("cell")
    )


def _filter_link_candidates(
    cell_components: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members of multi-cell neighbourhoods that share enough shingles to possibly gain a new edge.

    With this pruning, a passage shared by millions of unrelated documents costs only a count. Documents already
    connected in a single-cell neighbourhood count as one `family`, since their overlap cannot create a new edge.
    """
    members = cell_components.groupBy("doc_id").agg(
        coalesce(
            F.min(
                when(
                    ~_spans_multiple_cells() & ~_is_disconnected_from_hub(), col("hub")
                )
            ),
            "doc_id",
        ).alias("family"),
        F.min("n_shingles").alias("n_shingles"),
        collect_set(when(_spans_multiple_cells(), struct("hub", "root"))).alias(
            "crowds"
        ),
    )
    members = materialize(members.filter(F.size("crowds") > 0), "crowd-members")
    with_overlap = members.join(
        _count_shared_shingles(texts.join(members, "doc_id"), minhash), "family"
    )

    # At Jaccard threshold t, the overlap must reach t times each set's size and t / (1 + t) times their summed sizes.
    (numerator, denominator), size, max_overlap = (
        minhash.threshold.as_integer_ratio(),
        col("n_shingles"),
        col("shareable"),
    )
    eligible = materialize(
        with_overlap.filter(max_overlap * denominator >= size * numerator).select(
            "*", inline("crowds")
        ),
        "able",
    )
    eligible = salted_join(
        eligible,
        eligible.groupBy("hub").agg(F.min(size).alias("smallest")),
        ["hub"],
        ["doc_id"],
        "inner",
    )
    can_meet_threshold = (
        max_overlap * (numerator + denominator) >= (size + col("smallest")) * numerator
    )
    return eligible.filter(can_meet_threshold).select(
        "hub", "doc_id", "root", "n_shingles"
    )


def _count_shared_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count the distinct shingles of each `family` that also occur in another family."""

    def union_shingles(group: pa.Table) -> pa.Table:
        shingles, _ = minhash.shingle_sets(group["text"].combine_chunks())
        return pa.table(
            {
                "family": group["family"][:1],
                "shingles": [np.unique(shingles).view(np.int64)],
            }
        )

    family_shingles = (
        texts.select("family", "text")
        .groupBy("family")
        .applyInArrow(union_shingles, "family long, shingles array<long>")
    )
    family_shingles = materialize(family_shingles, "family-shingles")
    by_shingle = family_shingles.select(
        "family", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    exclusive_shingles = by_shingle.agg(
        count("*").alias("owners"), F.min("family").alias("family")
    ).filter("owners = 1")
    set_sizes = family_shingles.select("family", F.size("shingles").alias("size"))
    shingle_counts = set_sizes.join(
        exclusive_shingles.groupBy("family").count(), "family", "left"
    )
    return shingle_counts.select(
        "family", (col("size") - zeroifnull("count")).alias("shareable")
    )


def _across_cells(crowds: DataFrame, cell: CellSize) -> DataFrame:
    """Hash members into blocks and assign one cell to each pair of blocks to compare.

    Members disconnected from the hub (`loose`) and connected to it (`settled`) go into separate blocks. Every
    disconnected block is paired with every block of its neighbourhood.
    """
    block_counts = crowds.groupBy("hub").agg(
        cell.cells_for(_is_disconnected_from_hub()),
        cell.cells_for(~_is_disconnected_from_hub()),
    )
    with_counts = salted_join(
        crowds,
        block_counts.toDF("hub", "loose", "settled").filter("loose > 0"),
        ["hub"],
        ["doc_id"],
        "inner",
    )
    disconnected_blocks = col("loose")
    connected_blocks = col("settled")
    doc_hash = xxhash64("doc_id")
    block = when(
        _is_disconnected_from_hub(), pmod(doc_hash, disconnected_blocks)
    ).otherwise(disconnected_blocks + pmod(doc_hash, connected_blocks))
    partner_blocks = sequence(
        lit(0),
        when(
            _is_disconnected_from_hub(), disconnected_blocks + connected_blocks
        ).otherwise(disconnected_blocks)
        - 1,
    )
    paired = with_counts.withColumn("partner", explode(partner_blocks))
    pair_id = greatest(block, "partner") * disconnected_blocks + least(block, "partner")
    return paired.select("hub", "doc_id", "root", pair_id.alias("cell"))


def _connect_within_cells(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return `members` with one `root` per connected component of a `cell`, using the hub if it is in the component.

    Texts are shuffled to the cells and shingled again there, since a text is half the size of its shingle set.
    """
    columns = members.columns
    min_agreement = minhash.least_agreement()

    def find_cell_components(cell: pa.Table) -> pa.Table:
        roots = cell["root"].to_numpy()
        cell = cell.take(np.lexsort([roots, roots != cell["hub"].to_numpy()]))
        roots = minhash.merge_linked(
            cell["root"].to_numpy(), cell["text"].combine_chunks(), min_agreement
        )
        return cell.select(columns).set_column(columns.index("root"), "root", [roots])

    return (
        members.join(texts, "doc_id")
        .groupBy("hub", "cell")
        .applyInArrow(find_cell_components, members.schema.toNullable())
    )


def _spans_multiple_cells() -> Column:
    return col("cells") > 1


def _is_disconnected_from_hub() -> Column:
    return col("root") != col("hub")
