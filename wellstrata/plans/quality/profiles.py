"""Profiles of the five raw datasets: missing values, inferred column types and duplicate keys."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    sha2,
    struct,
    try_divide,
    when,
)

from wellstrata.functions.dates import to_date
from wellstrata.functions.expressions import all_of, first_match
from wellstrata.functions.numbers import to_integer, to_number
from wellstrata.functions.text import WHITESPACE_PATTERN, is_blank
from wellstrata.operators.reshape import union_by_name
from wellstrata.plans.warehouse.datasets import DATASETS
from wellstrata.session import run_concurrently
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import LINE_NO, RAW_COLUMNS
from wellstrata.sources.tables import read_repartitioned, read_table
from wellstrata.vocabulary import NOT_PUBLIC, UNCONFIRMED

# Placeholders that publishers use for missing values.
SENTINELS = (UNCONFIRMED, NOT_PUBLIC, "-", "--", "—", "...", "暂无", "无", "NA", "N/A")

# Compare these free-text columns by hash to avoid shuffling the full text.
_LONG_TEXT_COLUMNS = ("summary", "content")
_ALL_COLUMNS = [
    (name, column) for name, columns in RAW_COLUMNS.items() for column in columns
]


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and sentinel values per raw column and compute the coverage percentage."""
    sentinel_pattern = "|".join(map(re.escape, SENTINELS))
    is_blank_or_sentinel = col("value").rlike(
        rf"\A{WHITESPACE_PATTERN}*+(?:{sentinel_pattern})?{WHITESPACE_PATTERN}*+\z"
    )
    counts = _count_per_column(
        spark,
        _unpivot_datasets(spark, data_dir).withColumn(
            "is_blank", when(is_blank_or_sentinel, is_blank("value"))
        ),
        row_count=lit(True),
        null_count=col("value").isNull(),
        blank_count=col("is_blank"),
        sentinel_count=~col("is_blank"),
    )
    populated_count = (
        col("row_count")
        - col("null_count")
        - col("blank_count")
        - col("sentinel_count")
    )
    return counts.withColumn(
        "coverage_pct",
        coalesce(try_divide(100 * populated_count, "row_count"), lit(0.0)),
    )


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each raw column and count the values that parse as each type."""
    # Numbers and dates start with a space, sign, point or digit (all below ":"), so most text skips regex matching.
    is_parse_candidate = col("value") < ":"
    counts = _count_per_column(
        spark,
        _unpivot_datasets(spark, data_dir),
        value_count=col("value") != "",
        integer_count=is_parse_candidate & to_integer("value").isNotNull(),
        number_count=is_parse_candidate & to_number("value").isNotNull(),
        date_count=is_parse_candidate & to_date("value").isNotNull(),
    )
    value_count = col("value_count")
    count_columns = {
        "bigint": "integer_count",
        "double": "number_count",
        "date": "date_count",
    }
    type_cases = (
        ((value_count > 0) & (col(column) == value_count), dtype)
        for dtype, column in count_columns.items()
    )
    return counts.withColumn("inferred_type", first_match(type_cases, default="string"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate natural keys in the raw datasets. A `version_count` of 1 means the rows are exact duplicates."""

    def find_duplicate_keys(name: str) -> DataFrame:
        raw_df = read_table(spark, data_dir, name)
        key = DATASETS[name].key
        content = (
            sha2(c, 256) if c in _LONG_TEXT_COLUMNS else col(c)
            for c in RAW_COLUMNS[name]
            if c not in key
        )
        key_counts = (
            raw_df.filter(all_of(col(column) != "" for column in key))
            .groupBy(*key)
            .agg(
                F.min(LINE_NO).alias("first_line_no"),
                count("*").alias("row_count"),
                count_distinct(struct(*content)).alias("version_count"),
            )
        )
        return key_counts.filter(col("row_count") > 1).select(
            lit(name).alias("dataset"),
            "first_line_no",
            array(*key).alias("key_values"),
            "row_count",
            "version_count",
        )

    return _union_across_datasets(spark, find_duplicate_keys)


def _union_across_datasets(
    spark: SparkSession, build_df: Callable[[str], DataFrame]
) -> DataFrame:
    return union_by_name(
        run_concurrently(spark, *(partial(build_df, name) for name in RAW_COLUMNS))
    )


def _unpivot_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one `(column_no, value)` row per cell. These rows are aggregated map-side and never shuffled."""

    def unpivot_dataset(name: str) -> DataFrame:
        columns = RAW_COLUMNS[name]
        cells = read_repartitioned(spark, data_dir, name).select(
            posexplode(array(*columns)).alias("index", "value")
        )
        return cells.select(
            (col("index") + _ALL_COLUMNS.index((name, columns[0]))).alias("column_no"),
            "value",
        )

    return _union_across_datasets(spark, unpivot_dataset)


def _count_per_column(
    spark: SparkSession, cells: DataFrame, **conditions: Column
) -> DataFrame:
    """Count the cells matching each condition per column. Columns of empty datasets get zero counts."""
    counts = cells.groupBy("column_no").agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    indexed_columns = (
        (column_no, *names) for column_no, names in enumerate(_ALL_COLUMNS)
    )
    columns_df = literal_table(
        spark, indexed_columns, "column_no int, dataset string, column_name string"
    )
    return columns_df.join(counts, "column_no", "left").drop("column_no").fillna(0)
