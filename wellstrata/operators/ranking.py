"""Per-group top-N and pagination, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number, spark_partition_id, struct

from wellstrata.functions.expressions import ColumnOrName
from wellstrata.operators.numbering import number_within_groups

# Up to this limit, Spark pushes the filter on a ranking window below the shuffle.
_MAX_PUSHDOWN_LIMIT = 1_000
_SHARDS = 256


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top `limit` rows of each group by `order_by`, with their 1-based position as bigint column `name`.

    The top rows are selected per task, then per shard of tasks, and finally across shards.
    No task receives more than a small multiple of `limit` rows per group from a shuffle.
    """
    if limit > _MAX_PUSHDOWN_LIMIT:
        return number_within_groups(df, keys, order_by, name).filter(col(name) <= limit)

    def select_top_n(candidates: DataFrame, *partition_by: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(name, position).filter(col(name) <= limit)

    top_per_shard = select_top_n(
        df.withColumn("_shard", spark_partition_id() % _SHARDS), *keys, "_shard"
    )
    return select_top_n(top_per_shard.drop("_shard", name), *keys).withColumn(
        name, col(name).cast("bigint")
    )


def paginate_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    page: int,
    page_size: int,
) -> DataFrame:
    """Return the 1-based `page` of each group by `order_by`, with each row's `position` and the group's `total`."""
    if page < 1 or page_size < 1:
        raise ValueError(
            f"Page and page size must be positive, not {page} and {page_size}"
        )
    top_rows = top_n_per_group(df, keys, order_by, page * page_size, "position")
    page_rows = top_rows.filter(col("position") > (page - 1) * page_size)
    group_key = struct(*keys).alias("_group")
    totals = df.groupBy(*keys).agg(count("*").alias("total")).select(group_key, "total")
    return page_rows.select("*", group_key).join(totals, "_group").drop("_group")
