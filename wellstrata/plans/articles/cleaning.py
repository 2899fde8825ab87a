"""End-to-end article cleaning pipeline, with metrics that account for every input row."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    when,
)

from wellstrata.functions.expressions import all_of
from wellstrata.functions.text import is_blank, null_to_empty, format_serial_id
from wellstrata.operators.numbering import number_rows
from wellstrata.plans.articles.duplicates import (
    REJECTION_REASONS,
    STORY_KEY,
    deduplicate_by_story,
    deduplicate_by_url,
    with_dedup_keys,
)
from wellstrata.plans.articles.fields import (
    CRAWLED_CONSTANTS,
    SUMMARY_LENGTH,
    with_clean_text,
    with_normalized_fields,
)
from wellstrata.sources.csv_files import read_csv, with_byte_order_mark, write_csv
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import LINE_NO, RAW_COLUMNS, InputError
from wellstrata.sources.scratch import (
    frees_stages,
    materialize,
    materialize_counted,
    resolve_output_folder,
)
from wellstrata.sources.sinks import write_report
from wellstrata.sources.storage import absolute_path, join_path, write_small_file
from wellstrata.sources.tables import (
    conform_to_schema,
    read_raw_layer,
    read_repartitioned,
)
from wellstrata.vocabulary import (
    CATEGORY_BY_CONTENT_TYPE,
    CONTENT_TYPES,
    DEFAULT_RUN_DATE,
    PUBLIC,
    RESOURCE_CLEANED,
)

DATASET = "portal_articles"
ENTRY_FILE = "catalog_entry.json"
# The dataset's name in the catalog: "portal content data".
RESOURCE_NAME = "门户内容数据"
REQUIRED_COLUMNS = ("title", "content_type", "source_url")


def clean_and_deduplicate(
    raw: DataFrame, *extra_columns: str, match_parsed_dates: bool = False
) -> DataFrame:
    """Return normalised, deduplicated articles with data quality flags, plus one row per rejection reason.

    Each row counts the raw rows it represents, so one scan produces both the articles and the cleaning metrics.
    The summary is included only if listed in `extra_columns`. With `match_parsed_dates`, reposts whose dates differ
    only in format count as one story.
    """
    flags = {
        "content_type_invalid": ~null_to_empty("content_type").isin(
            *CATEGORY_BY_CONTENT_TYPE
        ),
        **{
            f"{name}_fixed": ~col(name).eqNullSafe(value)
            for name, value in CRAWLED_CONSTANTS.items()
        },
        "empty_content": is_blank("content"),
    }
    articles = with_normalized_fields(
        with_dedup_keys(with_clean_text(raw)).withColumns(flags)
    )
    if match_parsed_dates:
        articles = articles.withColumn(
            "date_text", coalesce(col("publish_date").cast("string"), "date_text")
        )
    dedup_keys = (LINE_NO, "rejection", "url", *STORY_KEY, "summary_length")
    pruned = articles.select(
        *dedup_keys,
        "content_type",
        "category",
        "publish_date",
        "status",
        *flags,
        *extra_columns,
    )
    return deduplicate_by_story(deduplicate_by_url(pruned))


def cleaning_metrics() -> dict[str, Column]:
    """Return aggregates over `clean_and_deduplicate` output: row outcomes, kept-row statistics and 0/1 checks."""
    is_kept = isnull("rejection")
    content_type = col("content_type")
    is_undated = isnull("publish_date")

    def sum_if(condition: Column, value: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    conditions = {
        "date_unparseable": is_undated & ~is_blank("date_text"),
        "summary_truncated": col("summary_length") > SUMMARY_LENGTH,
        "content_type_invalid": col("content_type_invalid"),
        **{f"{name}_fixed": col(f"{name}_fixed") for name in CRAWLED_CONSTANTS},
        **{f"type_{name}": content_type == name for name in CATEGORY_BY_CONTENT_TYPE},
        "empty_summary": col("summary_length") == 0,
        "empty_date": is_undated,
        "empty_content": col("empty_content"),
        "non_published": col("status") == "draft",
    }
    kept_counts = {
        name: count_if(is_kept & condition) for name, condition in conditions.items()
    }
    metrics = {
        "raw_total": sum_if(lit(True), col("story_rows")),
        **{
            reason: sum_if(col("rejection") == reason, col("story_rows"))
            for reason in REJECTION_REASONS
        },
        "duplicate_url": sum_if(is_kept, col("story_rows") - col("addresses")),
        "duplicate_combo": sum_if(is_kept, col("addresses") - 1),
        "kept": count_if(is_kept),
        **kept_counts,
        "has_invalid_type": count_if(
            is_kept & ~content_type.isin(*CATEGORY_BY_CONTENT_TYPE)
        )
        > 0,
        "all_types_present": all_of(
            kept_counts[f"type_{name}"] > 0 for name in CONTENT_TYPES
        ),
        "all_published": kept_counts["non_published"] == 0,
    }
    return {name: metric.cast("bigint") for name, metric in metrics.items()}


def build_cleaned_articles(valid_articles: DataFrame, raw: DataFrame) -> DataFrame:
    """Conform valid, deduplicated articles to the dataset schema, assigning ids by descending summary length.

    Article bodies make up most of the bytes, so they are joined back only after deduplication and numbering.
    """
    numbered = number_rows(valid_articles, [desc("summary_length"), "url"], "number")
    fields = {
        "content_id": format_serial_id("CONTENT_", "number", 5),
        "source_url": col("url"),
        "content": null_to_empty("content"),
        **{name: lit(value) for name, value in CRAWLED_CONSTANTS.items()},
    }
    return (
        numbered.join(raw.select(LINE_NO, "content"), LINE_NO)
        .withColumns(fields)
        .select(*RAW_COLUMNS[DATASET])
    )


def newest_first() -> list[Column]:
    """Return the sort order of the cleaned file."""
    return [
        desc_nulls_last("publish_date"),
        col("content_type"),
        col("title"),
        col("source_url"),
    ]


def article_cleaning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Account for the article cleaning without publishing it; also written to `cleaning_report.txt`."""
    articles = clean_and_deduplicate(
        read_repartitioned(spark, data_dir, DATASET, REQUIRED_COLUMNS)
    )
    metrics = (
        articles.agg(
            *(metric.alias(name) for name, metric in cleaning_metrics().items())
        )
        .first()
        .asDict()
    )
    _write_text_report(
        spark, resolve_output_folder(spark, output_dir, "article-report"), metrics
    )
    return literal_table(spark, metrics.items(), "metric string, value bigint")


@frees_stages
def article_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    match_parsed_dates: bool = False,
    byte_order_mark: bool = False,
    file_name: str = f"{DATASET}.csv",
) -> DataFrame:
    """Clean the raw article file: validate, deduplicate, normalise, assign ids, sort, report and register.

    Writes `file_name` (the warehouse input), `cleaning_report.txt`, and `catalog_entry.json`, whose storage location
    is relative to the entry file. Spreadsheets need the `byte_order_mark` to display Chinese text.
    """
    folder = resolve_output_folder(spark, output_dir, "article-clean")
    if absolute_path(spark, folder) == absolute_path(spark, data_dir):
        raise InputError(
            "The cleaned file has the name of the raw one, so it needs a folder of its own"
        )
    parsed = read_raw_layer(
        spark, data_dir, DATASET, join_path(folder, "raw"), REQUIRED_COLUMNS
    )
    # The rows are read twice, so materialize them to parse only once. Adding line numbers already does this.
    staged = (
        materialize(parsed, "raw-articles") if LINE_NO in parsed.columns else parsed
    )
    raw = conform_to_schema(staged, DATASET, REQUIRED_COLUMNS)

    deduplicated = clean_and_deduplicate(
        raw, "summary", match_parsed_dates=match_parsed_dates
    )
    deduplicated, metrics = materialize_counted(
        deduplicated, "article-survivors", **cleaning_metrics()
    )
    del metrics["rows"]
    articles = build_cleaned_articles(deduplicated.filter(isnull("rejection")), raw)

    path = join_path(folder, file_name)
    write_stats = write_csv(
        with_byte_order_mark(articles) if byte_order_mark else articles,
        path,
        newest_first(),
    )
    _write_text_report(spark, folder, metrics)
    catalog_entry = {
        "resource_name": RESOURCE_NAME,
        "file_format": "CSV",
        "storage_location": file_name,
        "record_count": write_stats["rows"],
        "update_time": run_date,
        "security_level": PUBLIC,
        "resource_status": RESOURCE_CLEANED,
        "type_counts": {
            name: metrics[f"type_{name}"] for name in CATEGORY_BY_CONTENT_TYPE
        },
    }
    write_report(spark, join_path(folder, ENTRY_FILE), catalog_entry)
    return read_csv(spark, path, articles.schema).fillna("")


def _write_text_report(
    spark: SparkSession, folder: str, metrics: Mapping[str, int]
) -> None:
    lines = "".join(f"{name}: {value}\n" for name, value in metrics.items())
    write_small_file(spark, join_path(folder, "cleaning_report.txt"), lines)
