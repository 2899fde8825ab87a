"""Parse hospital records from official notices, whose tables were saved as plain text with one cell per line."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    instr,
    isnull,
    lag,
    last,
    lit,
    posexplode_outer,
    sort_array,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from wellstrata.functions.text import format_serial_id, without_spaces
from wellstrata.operators.lookup import range_join
from wellstrata.plans.crawl.pages import get_latest_pages, is_page_kind
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import read_csv, write_csv
from wellstrata.sources.schemas import InputError
from wellstrata.sources.scratch import materialize, resolve_output_folder
from wellstrata.sources.sinks import write_json, write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned
from wellstrata.vocabulary import DEFAULT_RUN_DATE, UNCONFIRMED

# The heading of the yearly list of re-accredited tertiary hospitals, and the two grades that terminate a record.
LIST_MARKER = "年度三级医院复审名单"
GRADES = ("甲等", "乙等")

# Hospital dataset columns that notices do not provide.
_UNREPORTED_COLUMNS = (
    "approved_beds",
    "open_beds",
    "clinical_departments",
    "ct_available",
    "mri_available",
    "dsa_available",
)
_RECORD_COLUMNS = (
    "institution_id",
    "institution_name",
    "region",
    "grade",
    "institution_type",
    "institution_level",
)


def parse_notices(pages: DataFrame) -> DataFrame:
    """Parse notices into one row per hospital record. A notice without records yields one row with a null `row_no`.

    A region appears only on its first record, so it is forward-filled. The window spans one notice and
    reuses the partitioning by URL from selecting the latest page.
    """
    start = instr("body", LIST_MARKER)
    lines = split(when(start > 0, substr("body", start)).otherwise(""), r"\R")
    tokens = array_remove(transform(lines, lambda line: without_spaces(line)), "")
    record_cells = arrow_udf(_split_notices, "array<array<string>>")(tokens)
    notices = get_latest_pages(
        pages,
        is_page_kind("notice"),
        (start > 0).alias("has_marker"),
        record_cells.alias("records"),
    )
    records = notices.select(
        "url", "has_marker", posexplode_outer("records").alias("index", "cells")
    )

    row_no = col("index") + 1
    names = F.filter("cells", lambda cell: cell.contains("医院"))
    regions = F.filter("cells", lambda cell: cell.endswith("市") | cell.endswith("州"))
    fill_window = (
        Window.partitionBy("url")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return records.select(
        "url",
        "has_marker",
        row_no.alias("row_no"),
        format_serial_id("SC-HOSP-", row_no, 3).alias("institution_id"),
        try_element_at(names, lit(-1)).alias("institution_name"),
        last(get(regions, 0), ignorenulls=True).over(fill_window).alias("region"),
        try_element_at("cells", lit(-1)).alias("grade"),
        lit("综合医院").alias("institution_type"),
        lit("三级").alias("institution_level"),
    )


def select_hospital_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("row_no").isNotNull()).select(
        "url", "row_no", *_RECORD_COLUMNS
    )


def with_range_regions(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add `range_region` by range-joining `row_no` to `ranges(first, last, region)`; unmatched rows get null.

    If `ranges` has a `url` column, each range applies to that notice, otherwise to all. Ranges must not overlap.
    """
    join_keys = [name for name in ["url"] if name in ranges.columns]
    region_lookup = ranges.select(
        *join_keys, "first", "last", col("region").alias("range_region")
    )
    previous_end = lag("last").over(
        Window.partitionBy(*join_keys or [lit(0)]).orderBy("first", "last")
    )
    is_valid = (col("first") <= col("last")) & coalesce(
        previous_end < col("first"), lit(True)
    )
    if (
        invalid_range := region_lookup.withColumn("sound", is_valid.eqNullSafe(True))
        .filter("not sound")
        .first()
    ):
        raise InputError(
            f"The range {invalid_range.first} to {invalid_range.last} is empty or overlaps another"
        )
    return range_join(records, region_lookup, "row_no", join_keys)


def with_corrected_names(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply `corrections(row_no, institution_name)`, at most one per record, and flag those records `overridden`.

    If `corrections` has a `url` column, each correction applies to that notice, otherwise to all.
    """
    join_keys = [name for name in ["url", "row_no"] if name in corrections.columns]
    if duplicate := corrections.groupBy(*join_keys).count().filter("count > 1").first():
        raise InputError(f"Row {duplicate.row_no} has more than one correction")
    joined = records.join(
        corrections.select(*join_keys, col("institution_name").alias("_name")),
        join_keys,
        "left",
    )
    corrected = joined.withColumn(
        "institution_name", coalesce("_name", "institution_name")
    )
    return corrected.select(
        *records.columns, col("_name").isNotNull().alias("overridden")
    )


def validate_notices(parsed: DataFrame) -> DataFrame:
    """Return each notice's regions, its counts of rows, incomplete rows and duplicate names, and a `valid` flag."""
    is_incomplete = col("row_no").isNotNull() & (
        isnull("institution_name") | isnull("region")
    )
    metrics = parsed.groupBy("url", "has_marker").agg(
        count("row_no").alias("row_count"),
        sort_array(collect_set("region")).alias("regions"),
        count_if(is_incomplete).alias("incomplete_rows"),
        (count("institution_name") - count_distinct("institution_name")).alias(
            "duplicate_names"
        ),
    )
    passes_checks = (col("incomplete_rows") == 0) & (col("duplicate_names") == 0)
    return metrics.withColumn("valid", (col("row_count") > 0) & passes_checks)


def hospital_notice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hospital notice for missing and duplicate names, and list its regions."""
    return validate_notices(
        parse_notices(read_repartitioned(spark, data_dir, "crawled_pages"))
    )


def hospital_notice_parse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    name_corrections: DataFrame | str | None = None,
    region_ranges: DataFrame | str | None = None,
) -> DataFrame:
    """Parse hospital notices into numbered records and publish the records of valid notices.

    Manual corrections (see `with_corrected_names` and `with_range_regions`) are applied before validation;
    each set is given as a DataFrame or a CSV file path.

    Writes `hospitals.csv`, `rejected_notices` and `notice_report.json`; returns the records of all notices.
    """
    folder = resolve_output_folder(spark, output_dir, "hospital-notices")
    parsed = parse_notices(read_repartitioned(spark, data_dir, "crawled_pages"))
    if name_corrections is not None:
        parsed = with_corrected_names(
            parsed, _to_dataframe(spark, name_corrections, "row_no")
        )
    if region_ranges is not None:
        parsed = with_range_regions(
            parsed, _to_dataframe(spark, region_ranges, "first", "last")
        )
        parsed = parsed.withColumn("region", coalesce("range_region", "region"))
    parsed = materialize(parsed, "hospitals")

    validation_results = validate_notices(parsed)
    valid_records = parsed.join(
        validation_results.filter("valid"), "url", "left_semi"
    ).select(
        *(name for name in _RECORD_COLUMNS if name != "grade"),
        *(lit(UNCONFIRMED).alias(name) for name in _UNREPORTED_COLUMNS),
        col("url").alias("source"),
        lit(run_date).alias("update_date"),
    )
    rejected_path = join_path(folder, "rejected_notices")
    valid_stats, rejected_stats = run_concurrently(
        spark,
        lambda: write_csv(valid_records, join_path(folder, "hospitals.csv")),
        lambda: write_json(validation_results.filter(~col("valid")), rejected_path),
    )
    report = {
        "hospitals": valid_stats["rows"],
        "rejected_notices": rejected_stats["rows"],
        "listed_in": rejected_path,
    }
    write_report(spark, join_path(folder, "notice_report.json"), report)
    return select_hospital_records(parsed)


def _to_dataframe(
    spark: SparkSession, df_or_path: DataFrame | str, *int_columns: str
) -> DataFrame:
    df = read_csv(spark, df_or_path) if isinstance(df_or_path, str) else df_or_path
    return df.withColumns({name: col(name).cast("int") for name in int_columns})


def _split_notices(notices: pa.Array) -> pa.Array:
    records = [list(_iter_numbered_records(tokens)) for tokens in notices.to_pylist()]
    return pa.array(records, pa.list_(pa.list_(pa.string())))


def _iter_numbered_records(tokens: list[str]) -> Iterator[list[str]]:
    """Yield each record's tokens, from the next expected row number through the next grade.

    Requiring sequential row numbers keeps intervening page numbers from starting a record. This step is a loop
    because each record's start depends on all preceding records.
    """
    expected_row_no, start = 1, None
    for index, token in enumerate(tokens):
        if start is None and token == str(expected_row_no):
            start = index
        elif start is not None and token in GRADES:
            yield tokens[start : index + 1]
            expected_row_no, start = expected_row_no + 1, None
