"""Contiguous, size-balanced sharding based on global prefix sums, using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from wellstrata.sources.scratch import frees_stages, materialize


@frees_stages
def assign_shards(
    rows: DataFrame, shard_count: int, size: Column, order: Sequence[str]
) -> DataFrame:
    """Add or replace the zero-based columns `shard` and `slot` (the consecutive row index within the shard).

    Rows are sorted by `order`, nulls first, and their cumulative size is split into `shard_count` equal intervals.
    Each row is assigned by its midpoint, so no shard deviates from the mean size by more than the largest row. Shards
    may be empty if rows are few or very large. A null or negative `size` counts as 0. Ties in `order` are broken by
    row content, and duplicate rows each get their own slot. Empty input produces empty output.

    The rows are range-partitioned and materialized. Per-partition totals give each partition's offset, which is added
    to a running sum within the partition. All input columns are shuffled, regardless of their names, so drop
    unneeded columns first.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    projection = struct("*"), struct(*order), greatest(size, lit(0)).cast("long")
    sized_df = rows.select(*projection).toDF("row", "key", "size")
    prefix_sums_df, total_size = _with_prefix_sums(sized_df)
    # Double the midpoint to keep it an integer, and cast to decimal so the product cannot overflow.
    shard = expr(
        f"cast(2 * before + size as decimal(20, 0)) * {shard_count} div {2 * max(total_size, 1)}"
    )
    shard = least(shard, lit(shard_count - 1)).cast("int")
    sharded_df = materialize(
        prefix_sums_df.select("row", "place", shard.alias("cut")), "cut"
    )

    shard_offsets = dict(sharded_df.groupBy("cut").agg(F.min("place")).collect())
    slot = (
        col("place")
        - _array_literal(shard_offsets.get(shard, 0) for shard in range(shard_count))[
            col("cut")
        ]
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    )
    return sharded_df.select(
        *passthrough_cols, col("cut").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new `folder`, partitioned by shard. Reading part files in name order preserves slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _with_prefix_sums(sized_df: DataFrame) -> tuple[DataFrame, int]:
    """Add the count (`place`) and cumulative size (`before`) of all preceding rows, and also return the total size."""
    # Materialize because a sort scans its input twice. The unique id lets it spread identical rows across partitions.
    materialized_df = materialize(
        sized_df.withColumn("serial", monotonically_increasing_id()), "sized"
    )
    sorted_df = materialized_df.orderBy(
        "key", xxhash64(col("row").cast("string")), "serial"
    )
    position_cols = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        sorted_df.withColumns(position_cols).drop("key"), "ranges"
    )

    totals = {
        row.range: row
        for row in partitioned_df.groupBy("range")
        .agg(count("*"), F.sum("size"))
        .collect()
    }
    _, counts, sizes = zip(
        *(
            totals.get(index, (index, 0, 0))
            for index in range(max(totals, default=0) + 1)
        )
    )
    window = (
        Window.partitionBy("range")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum_cols = {
        "place": _array_literal(accumulate(counts, initial=0))[col("range")]
        + row_number().over(window)
        - 1,
        "before": _array_literal(accumulate(sizes, initial=0))[col("range")]
        + F.sum("size").over(window)
        - col("size"),
    }
    return partitioned_df.withColumns(prefix_sum_cols), sum(sizes)


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array literal via JSON, so any number of values reach Spark in one call and are constant-folded."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
