"""Gapless row numbering that avoids a single-partition window over a whole table or group."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from wellstrata.functions.expressions import ColumnOrName
from wellstrata.session import get_shuffle_partitions
from wellstrata.sources.literals import literal_table
from wellstrata.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33
# Row ranges are hash-partitioned, so it takes many per task to balance the load.
_RANGES_PER_TASK = 64


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    start: int = 1,
    total: str | None = None,
) -> DataFrame:
    """Add row numbers ordered by `order_by` as bigint column `name`, and optionally the row count as column `total`.

    Rows are range-partitioned, numbered within each partition, and offset by the preceding partitions' row counts.
    Range boundaries are sampled and can differ between evaluations, so the sorted rows are materialized
    before they are counted. End `order_by` with a unique column: ties cannot be split across partitions.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id()),
        "numbered",
    )
    partition_id = shiftright("_id", _ROW_INDEX_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    # Passing the offsets as JSON takes one JVM call and constant-folds to one literal, however many there are.
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    numbered = ordered.withColumn(
        name, offset + col("_id") % (1 << _ROW_INDEX_BITS)
    ).drop("_id")
    return (
        numbered.withColumn(total, lit(sum(sizes.values())).cast("bigint"))
        if total
        else numbered
    )


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add 1-based row numbers within each group, ordered by `order_by`, as bigint column `name`.

    Rows are numbered globally, then offset by their group's first row number. That offset is
    joined on both group and row range, so a large group is distributed over many tasks.
    """
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)

    def range_index(column: str) -> Column:
        return floor(col(column) / col("_total") * num_ranges)

    numbered = number_rows(df, [*keys, *order_by], name, total="_total").withColumn(
        "_group", struct(*keys)
    )
    bounds = numbered.groupBy("_group", "_total").agg(
        F.min(name).alias("_first"), F.max(name).alias("_last")
    )
    offsets = bounds.withColumn(
        "_stretch", explode(sequence(range_index("_first"), range_index("_last")))
    )
    joined = numbered.withColumn("_stretch", range_index(name)).join(
        offsets, ["_group", "_stretch"], "left"
    )
    return joined.select(*df.columns, (col(name) - col("_first") + 1).alias(name))


def file_order_key() -> Column:
    """Return a sort key that orders the rows of a file scan by file path, then by position in the file."""
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("id"),
    )


def number_in_file_order(
    df: DataFrame, name: str, order_key: Column | None = None
) -> DataFrame:
    """Add row numbers in `file_order_key` order to a file scan, as bigint column `name`.

    No rows are sorted. Rows within a file split are already consecutive, so each split only needs an offset,
    and the collected list of splits is no larger than the one Spark holds to plan the scan. If `df` is no longer a
    file scan, pass the key captured during the scan as `order_key`.
    """
    keyed = materialize(
        df.withColumn("_place", file_order_key() if order_key is None else order_key),
        "lines",
    )
    keyed = keyed.withColumns(
        {"_file": col("_place.file_path"), "_start": col("_place.file_block_start")}
    )
    splits = sorted(
        keyed.groupBy("_file", "_start").agg(F.min("_place.id"), count("*")).collect()
    )
    offsets = accumulate((size for *_, size in splits), initial=1)
    shifts = [
        (file, start, offset - first_id)
        for (file, start, first_id, _), offset in zip(splits, offsets)
    ]
    joined = keyed.join(
        literal_table(
            df.sparkSession, shifts, "_file string, _start bigint, _shift bigint"
        ),
        ["_file", "_start"],
    )
    numbered = joined.withColumn(name, col("_place.id") + col("_shift"))
    return numbered.drop("_place", "_file", "_start", "_shift")
