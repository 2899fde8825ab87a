"""Indicator exports: CSV files in two encodings, with a column per year (wide) or a row per value (long)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_repeat,
    col,
    flatten,
    get,
    inline,
    isnotnull,
    lower,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wellstrata.functions.dates import extract_first_year, heading_year
from wellstrata.functions.expressions import first_match, first_where
from wellstrata.functions.numbers import to_figure
from wellstrata.functions.text import empty_as_null, strip, without_spaces
from wellstrata.session import get_shuffle_partitions
from wellstrata.sources.export_folder import parse_csv_records
from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import NATIONWIDE

# Lowercase header aliases that publishers use for each column role.
HEADER_ALIASES = {
    "year": ("year", "年份", "年度", "调查年份", "时间", "数据时间"),
    "region": ("region", "地区", "地区别", "区域", "地域", "城乡", "地域别"),
    "indicator": (
        "indicator_name",
        "指标名称",
        "指标",
        "疾病",
        "疾病别",
        "病种",
        "统计指标",
    ),
    "value": ("indicator_value", "指标值", "数值", "值", "患病率", "发病率", "死亡率"),
    "unit": ("unit", "单位", "计量单位"),
    "source": ("data_source", "数据来源", "来源"),
    "date": ("update_date", "更新日期", "发布日期", "采集日期"),
}

_ROLE_OF_TEXT = {
    "category": "region",
    "indicator_name": "indicator",
    "unit": "unit",
    "source": "source",
    "update_date": "date",
}

_RECORDS_PER_BLOCK = 500
_RECORDS_PER_BATCH = 20_000
_BLOCK_SCHEMA = pa.schema(
    {
        "encoding": pa.string(),
        "headers": pa.list_(pa.string()),
        "rows_before": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
    }
)


def read_blocks(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into blocks of records and detect the file's layout.

    Every file yields at least one block. Each block includes the headers, the column index of every role (such as
    `year_at`) and the `years` with their column indices, so a large file can be split across tasks.
    """
    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(_BLOCK_SCHEMA)]
    )
    blocks = files.mapInArrow(_split_files, schema)
    blocks = blocks.repartition(
        get_shuffle_partitions(files.sparkSession), "file_id", "rows_before"
    )
    blocks = blocks.withColumn("headers", transform("headers", without_spaces))

    def find_column_index(aliases: Iterable[str]) -> Column:
        return array_min(
            transform(
                "headers", lambda header, i: when(lower(header).isin(*aliases), i)
            )
        )

    def find_year_columns(year: Column) -> Column:
        indices = array_compact(
            transform(
                "header_years", lambda header_year, i: when(header_year == year, i)
            )
        )
        return struct(year.alias("year"), indices.alias("columns"))

    role_indices = {
        f"{role}_at": find_column_index(aliases)
        for role, aliases in HEADER_ALIASES.items()
    }
    blocks = blocks.withColumns(
        {**role_indices, "header_years": transform("headers", heading_year)}
    )
    blocks = blocks.withColumn(
        "years",
        transform(array_distinct(array_compact("header_years")), find_year_columns),
    )
    layout_rules = [
        (size("years") > 0, "wide"),
        (isnotnull("year_at") & isnotnull("value_at"), "long"),
    ]
    return blocks.withColumn(
        "layout", first_match(layout_rules, default="unusable")
    ).drop("header_years")


def unpivot_records(blocks: DataFrame) -> DataFrame:
    """Unpivot blocks to one row per record and year that has a numeric value.

    If a year has several columns, the last numeric value is used. An unusable file yields a single placeholder row
    with a null year, so that a load can distinguish it from a file with no values.
    """
    is_unusable = col("layout") == "unusable"
    placeholder = array_repeat(array(), (col("rows_before") == 0).cast("int"))
    block_records = when(is_unusable, placeholder).otherwise(blocks.records)
    rows = blocks.select("*", posexplode(block_records).alias("index", "cells"))

    def get_cell(role: str) -> Column:
        return get("cells", f"{role}_at")

    def build_observation(year: Column, value: Column) -> Column:
        return struct(year.alias("year"), value.alias("indicator_value"))

    def parse_wide_observation(entry: Column) -> Column:
        values = transform(
            reverse(entry["columns"]), lambda i: to_figure(get("cells", i))
        )
        return build_observation(entry["year"], first_where(values, isnotnull))

    long_observations = array(
        build_observation(
            extract_first_year(get_cell("year")), to_figure(get_cell("value"))
        )
    )
    observations = when(
        col("layout") == "wide", transform("years", parse_wide_observation)
    ).otherwise(long_observations)
    filtered_observations = F.filter(
        "figures",
        lambda x: is_unusable
        | (x["year"].isNotNull() & x["indicator_value"].isNotNull()),
    )
    records = rows.select(
        "file_id",
        "layout",
        (col("rows_before") + col("index") + 1).alias("row_no"),
        *(strip(get_cell(role)).alias(name) for name, role in _ROLE_OF_TEXT.items()),
        observations.alias("figures"),
    )
    filled = records.withColumns(
        {name: empty_as_null(name) for name in _ROLE_OF_TEXT}
    ).fillna({"category": NATIONWIDE})
    return filled.select("*", inline(filtered_observations)).select(
        "file_id",
        "row_no",
        "year",
        "category",
        "indicator_name",
        "indicator_value",
        "unit",
        "source",
        "update_date",
    )


def export_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export's encoding, layout and column roles, and count its records."""
    blocks = read_blocks(
        read_table(spark, data_dir, "export_files").select("file_id", "content")
    )
    roles = ("year", "region", "indicator", "value", "unit")
    return blocks.groupBy(
        "file_id",
        "encoding",
        "layout",
        size(flatten("years.columns")).alias("year_columns"),
        *(get("headers", f"{role}_at").alias(f"{role}_header") for role in roles),
    ).agg(F.sum(size("records")).alias("data_rows"))


def export_records_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize wide and long indicator exports with differing headers into one record per row and year."""
    blocks = read_blocks(
        read_table(spark, data_dir, "export_files").select("file_id", "content")
    )
    return unpivot_records(blocks).where(col("year").isNotNull())


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode and split files in Python, because Spark's CSV reader assumes one encoding and header for all files."""
    for batch in batches:
        files = batch.drop_columns("content")
        file_indices, blocks, buffered_count = [], [], 0
        for file_index, content in enumerate(batch["content"]):
            for block in _blocks(content.as_py()):
                file_indices.append(file_index)
                blocks.append(block)
                buffered_count += len(block["records"])
                if buffered_count >= _RECORDS_PER_BATCH:
                    yield _concat_columns(files.take(file_indices), blocks)
                    file_indices, blocks, buffered_count = [], [], 0
        if blocks:
            yield _concat_columns(files.take(file_indices), blocks)


def _concat_columns(files: pa.RecordBatch, blocks: list[dict]) -> pa.RecordBatch:
    columns = [
        *files.columns,
        *pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA).columns,
    ]
    return pa.RecordBatch.from_arrays(
        columns, [*files.schema.names, *_BLOCK_SCHEMA.names]
    )


def _blocks(content: bytes) -> Iterator[dict]:
    encoding, records = parse_csv_records(content)
    headers, row_offset = next(records, []), 0
    while True:
        block = list(islice(records, _RECORDS_PER_BLOCK))
        yield {
            "encoding": encoding,
            "headers": headers,
            "rows_before": row_offset,
            "records": block,
        }
        if len(block) < _RECORDS_PER_BLOCK:
            return
        row_offset += len(block)
