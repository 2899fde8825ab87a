"""Batch insert, update, upsert and delete. Each returns a DataFrame for `StoredTable` to commit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.types import StructType

from wellstrata.functions.expressions import ColumnOrName
from wellstrata.operators.lookup import salted_join
from wellstrata.operators.numbering import number_rows

# Change type column added to a modified table; null for unchanged rows.
CHANGE = "change"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def next_id(table: DataFrame, id_column: str) -> int:
    return (table.agg(F.max(id_column)).first()[0] or 0) + 1


def build_insert_rows(
    batch: DataFrame,
    schema: StructType,
    id_column: str,
    first_id: int,
    order_by: Sequence[ColumnOrName],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Conform `batch` to `schema`, assigning sequential ids by `order_by` and defaults for missing values."""
    numbered = number_rows(batch.drop(id_column), order_by, id_column, start=first_id)

    def value_or_default(name: str) -> Column:
        value = col(name) if name in numbered.columns else lit(None)
        return coalesce(value, lit(defaults[name])) if name in defaults else value

    return numbered.select(
        *(
            value_or_default(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def update_rows(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Update matching rows with the non-null values in `changes`, which must have one row per key."""
    columns = [name for name in changes.columns if name not in keys]
    joined = salted_join(
        table, changes.select(*keys, struct(*columns).alias("_new")), keys, row_id
    )
    updated = joined.withColumns(
        {name: coalesce(col("_new")[name], name) for name in columns}
    )
    return updated.select(
        *table.columns, when(col("_new").isNotNull(), UPDATED).alias(CHANGE)
    )


def upsert_rows(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    id_column: str,
    order_by: Sequence[ColumnOrName],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Upsert a `batch` with one row per key: update `update_columns` for matched keys and insert the rest."""
    updated = update_rows(
        table, batch.select(*keys, *update_columns), keys, [id_column]
    )
    # The count keeps the aggregation in the plan, reducing each hot key to one row; a plain distinct may be
    # optimised away below an anti join.
    existing_keys = table.groupBy(*keys).agg(count("*").alias("_rows"))
    unmatched = (
        batch.join(existing_keys, list(keys), "left")
        .filter(col("_rows").isNull())
        .drop("_rows")
    )
    inserted = build_insert_rows(
        unmatched,
        table.schema,
        id_column,
        next_id(table, id_column),
        order_by,
        defaults,
    )
    return updated.unionByName(inserted.withColumn(CHANGE, lit(INSERTED)))


def delete_rows(
    table: DataFrame, ids: DataFrame, id_column: str, protected_ids: Sequence[int] = ()
) -> DataFrame:
    """Mark rows as deleted if their id is in `ids` and not in `protected_ids`."""
    ids_to_delete = (
        ids.select(id_column)
        .filter(~col(id_column).isin(list(protected_ids)))
        .distinct()
    )
    return table.join(ids_to_delete.withColumn(CHANGE, lit(DELETED)), id_column, "left")
