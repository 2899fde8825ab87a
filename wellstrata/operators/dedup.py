"""Deduplicate to one row per key, using an explicit ordering so that the result is deterministic.

These use aggregations rather than windows: each task reduces its rows to one per key before the shuffle, so a hot
key with a billion duplicates costs no more than any other. The selected row is shuffled as a struct, without column
pruning, so list the non-key columns you need in `values`; the default is all columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct, xxhash64

from wellstrata.functions.expressions import ColumnOrName


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Sequence[str] | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by `order`, with any `aggregates` computed over all rows of that key."""
    return _deduplicate(
        lambda row: min_by(row, struct(*order)), rows, keys, values, aggregates
    )


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Sequence[str] | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order`, with any `aggregates` computed over all rows of that key."""
    return _deduplicate(
        lambda row: max_by(row, struct(*order)), rows, keys, values, aggregates
    )


def _deduplicate(
    select_row: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] | None,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    columns = rows.columns if values is None else list(dict.fromkeys([*keys, *values]))
    # Spark uses sort-based aggregation for structs, which is fastest when the first column alone distinguishes keys.
    # A single key is not hashed, so that a later join or window on it can reuse the shuffle.
    group_keys = [xxhash64(*keys).alias("_key_hash"), *keys] if len(keys) > 1 else keys
    deduplicated = rows.groupBy(*group_keys).agg(
        select_row(struct(*(name for name in columns if name not in keys))).alias(
            "_survivor"
        ),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.select(
        *(name if name in keys else f"_survivor.{name}" for name in columns),
        *aggregates,
    )
