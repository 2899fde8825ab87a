"""Reshaping operators: unions, unpivoted aggregates and dense grids."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
    when,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_to_rows(
    df: DataFrame, aggregates: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Compute whole-table aggregates in one pass and return one `(label_column, value)` row for each."""
    wide = df.agg(
        array(*(expr.cast("bigint") for expr in aggregates.values())).alias("values")
    )
    return wide.select(
        explode(map_from_arrays(lit(list(aggregates)), "values")).alias(
            label_column, "value"
        )
    )


def complete_grid(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    axis_values: Sequence[Any],
    present: str,
) -> DataFrame:
    """Return one row per key and axis value; missing combinations get nulls and a false `present` flag.

    `df` must be unique by key and `axis`, so each key collects at most one entry per axis value.
    """
    value_columns = [name for name in df.columns if name not in (*keys, axis)]
    entry = when(col(axis).isin(*axis_values), struct(axis, struct(*value_columns)))
    cell = try_element_at("_cells", col(axis))
    return (
        df.groupBy(*keys)
        .agg(map_from_entries(collect_list(entry)).alias("_cells"))
        .withColumn(axis, explode(lit(list(axis_values))))
        .select(
            *keys,
            axis,
            cell.isNotNull().alias(present),
            *(cell[name].alias(name) for name in value_columns),
        )
    )
