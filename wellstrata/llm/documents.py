"""Shared helpers for operators on document tables, which require the columns `doc_id` and `text`.

Null text is treated as empty, and text is never truncated. Rows with a null id cannot be referenced, so operators
that report ids skip them. Empty input produces an empty result. Operators work on their own projection of the
table, so extra columns cannot cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_with_doc_id(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select `doc_id` and the named `columns` from rows with a non-null id."""
    aliased = (column.alias(name) for name, column in columns.items())
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long").alias("doc_id"), *aliased
    )


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    return select_with_doc_id(docs, text=text_or_empty())


def attach_document_row(
    docs: DataFrame, targets: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Join `targets` to `docs`, attaching the matching document as the struct column `row`.

    The join keys are `doc_id` and any `extra_keys`, which are computed from `docs`. If several rows match, a content
    hash breaks the tie so that the result is deterministic.
    """
    join_keys = ["doc_id", *extra_keys]
    matched = select_with_doc_id(docs, row=struct("*"), **extra_keys).join(
        targets, join_keys
    )
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        matched.withColumn("choice", row_number().over(dedup_window))
        .filter("choice = 1")
        .drop("choice")
    )
