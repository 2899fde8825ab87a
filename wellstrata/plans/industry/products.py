"""Build the cleaned product dataset, with one complete record per id, and report metrics on the removed rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    upper,
    when,
    xxhash64,
)

from wellstrata.functions.expressions import map_values
from wellstrata.functions.text import truncate_text, empty_as_null
from wellstrata.operators.dedup import keep_first
from wellstrata.operators.lookup import salted_join
from wellstrata.operators.ranking import top_n_per_group
from wellstrata.operators.reshape import union_by_name
from wellstrata.plans.industry.feeds import (
    FEEDS,
    RECORD_FIELDS,
    load_product_records,
    flatten_documents,
    filter_product_records,
)
from wellstrata.plans.industry.groups import category_group, status_group
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import write_csv
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import RAW_COLUMNS
from wellstrata.sources.scratch import frees_stages, materialize, resolve_output_folder
from wellstrata.sources.sinks import write_json, write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned, read_table
from wellstrata.vocabulary import DEFAULT_RUN_DATE, INDUSTRY_TYPES, NOT_PUBLIC

PRODUCT_COLUMNS = RAW_COLUMNS["health_industry"]
DEFAULT_QUOTAS = MappingProxyType(
    {"device": 150, "drug": 150, "listing": 100, "trial": 100}
)

# Each feed has its own id prefix, so records sharing an id come from one feed and these columns give a total order.
_ARRIVAL_ORDER = ("document_id", "position")
_METRIC_SCHEMA = "section string, name string, value bigint"
_ALWAYS_REPORTED = {
    "rows": (
        "raw",
        "clean",
        "duplicates_removed",
        "dropped_incomplete",
        "region_not_public",
    ),
    "raw_missing": PRODUCT_COLUMNS,
    "clean_missing": PRODUCT_COLUMNS,
}
# Prefix length needed per free-text column to detect an empty value or a NOT_PUBLIC region.
_PROFILED_LENGTHS = {
    "product_name": 1,
    "source_url": 1,
    "registrant_region": len(NOT_PUBLIC) + 1,
}
# With 2^14 retained hashes, counts are exact up to that many names and within 0.8% (one standard error) above it.
_SKETCH_SIZE_LOG2 = 14


def is_complete() -> Column:
    return (col("product_name") != "") & col("approval_date").isNotNull()


def clean_products(records: DataFrame) -> DataFrame:
    """Keep the first complete record per case-insensitive id and standardize its category and status."""
    complete = records.filter(is_complete()).withColumn(
        "industry_id", upper("industry_id")
    )
    standardized_columns = {
        "category": category_group(),
        "status": status_group(),
        "source": col("feed"),
    }
    return keep_first(complete, ["industry_id"], _ARRIVAL_ORDER).withColumns(
        standardized_columns
    )


def compute_cleaning_metrics(records: DataFrame, products: DataFrame) -> DataFrame:
    """Compute removal counts, distributions and missing-value counts before and after `clean_products`.

    Returns `(section, name, value)` rows. Records are pre-aggregated by type, category and status, which have low
    cardinality. Each group is unpivoted into metric rows, which a single aggregation sums. The duplicate count is
    derived as the raw count minus the clean and dropped counts.
    """

    def count_by_group(df: DataFrame, *group_columns: str) -> DataFrame:
        columns = {
            name: empty_as_null(name) if dtype == "string" else col(name)
            for name, dtype in df.dtypes
        }
        return df.groupBy(*group_columns).agg(
            count("*").alias("total"),
            count_if(col("registrant_region") == NOT_PUBLIC).alias("not_public"),
            *(count(columns[name]).alias(f"with_{name}") for name in PRODUCT_COLUMNS),
        )

    def unpivot_metrics(counts: DataFrame, *specs: tuple[str, str, str]) -> DataFrame:
        """Unpivot counts into metric rows. Each spec is `(section, name, value)`, with name and value in SQL."""
        stack_args = ", ".join(
            f"'{section}', {name}, bigint({value})" for section, name, value in specs
        )
        return counts.selectExpr(
            f"stack({len(specs)}, {stack_args}) as (section, name, value)"
        )

    def build_profile_specs(stage: str) -> list[tuple[str, str, str]]:
        missing_specs = (
            (f"{stage}_missing", f"'{name}'", f"total - with_{name}")
            for name in PRODUCT_COLUMNS
        )
        return [
            ("rows", f"'{stage}'", "total"),
            (f"{stage}_type", "industry_type", "total"),
            *missing_specs,
        ]

    duplicates_key = "rows", "'duplicates_removed'"
    raw_counts = count_by_group(
        records.withColumn("source", col("feed")), "industry_type"
    )
    raw = unpivot_metrics(
        raw_counts, *build_profile_specs("raw"), (*duplicates_key, "total")
    )
    clean = unpivot_metrics(
        count_by_group(products, "industry_type", "category", "status"),
        *build_profile_specs("clean"),
        (*duplicates_key, "-total"),
        ("rows", "'region_not_public'", "not_public"),
        ("clean_category", "category", "total"),
        ("clean_status", "status", "total"),
    )
    dropped_count = _get_dropped_incomplete(records, products).agg(
        count("*").alias("total")
    )
    dropped = unpivot_metrics(
        dropped_count,
        ("rows", "'dropped_incomplete'", "total"),
        (*duplicates_key, "-total"),
    )
    defaults = [
        (section, name, 0)
        for section, names in _ALWAYS_REPORTED.items()
        for name in names
    ]
    metrics = union_by_name(
        [
            raw,
            clean,
            dropped,
            literal_table(records.sparkSession, defaults, _METRIC_SCHEMA),
        ]
    )
    return metrics.groupBy("section", "name").agg(F.sum("value").alias("value"))


def industry_cleaning_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Profile the product records before and after cleaning: removals, distributions and missing values."""
    projected = materialize(
        _project_for_profiling(load_product_records(spark, data_dir, run_date)),
        "product-records",
    )
    products = materialize(clean_products(projected.drop("record_hash")), "products")
    return compute_cleaning_metrics(_deduplicate_records(projected), products)


@frees_stages
def industry_collect_and_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Combine the four registry feeds into one cleaned, deduplicated product dataset.

    Writes `health_industry.csv` (the warehouse input), `raw_products`, `unreadable_documents` and
    `industry_report.json`, which contains the metrics of `industry_cleaning_report`.
    """
    folder = resolve_output_folder(spark, output_dir, "industry")
    flattened = flatten_documents(
        read_repartitioned(spark, data_dir, "source_documents"), list(FEEDS), run_date
    )
    flattened = materialize(flattened.distinct(), "product-records")
    records = filter_product_records(flattened)
    products = materialize(clean_products(records), "products")

    dataset = products.select(*PRODUCT_COLUMNS)
    raw = records.withColumn("source", col("feed")).select(*PRODUCT_COLUMNS)
    unreadable = flattened.filter("unreadable").select("document_id", "feed", "payload")
    sort_columns = ["industry_type", "approval_date", "industry_id"]
    unreadable_stats, metrics, *_ = run_concurrently(
        spark,
        lambda: write_json(unreadable, join_path(folder, "unreadable_documents")),
        lambda: _collect_metrics_by_section(
            compute_cleaning_metrics(records, products)
        ),
        lambda: write_csv(raw, join_path(folder, "raw_products")),
        lambda: write_csv(
            dataset, join_path(folder, "health_industry.csv"), sort_columns
        ),
    )
    report = {**metrics, "unreadable_documents": unreadable_stats["rows"]}
    write_report(spark, join_path(folder, "industry_report.json"), report)
    return dataset


def industry_feed_quota(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    quotas: Mapping[str, int] = DEFAULT_QUOTAS,
) -> DataFrame:
    """Sample the first complete records of each feed, deduplicated by id, up to the feed's quota.

    Feeds below their quota are reported in `quota_report.json`.
    """
    records = load_product_records(spark, data_dir, run_date, list(quotas)).filter(
        is_complete()
    )
    projected = records.select(
        "feed", *_ARRIVAL_ORDER, "industry_id", "product_name", "approval_date"
    )
    deduplicated = keep_first(projected, ["feed", "industry_id"], _ARRIVAL_ORDER)
    ranked = top_n_per_group(
        deduplicated, ["feed"], _ARRIVAL_ORDER, max(quotas.values()), "pick_no"
    )
    sample = materialize(
        ranked.filter(col("pick_no") <= map_values("feed", quotas)), "feed-sample"
    )

    feed_counts = {
        **dict.fromkeys(quotas, 0),
        **dict(sample.groupBy("feed").count().collect()),
    }
    shortfalls = {
        feed: quota - feed_counts[feed]
        for feed, quota in quotas.items()
        if feed_counts[feed] < quota
    }
    folder = resolve_output_folder(spark, output_dir, "feed-sample")
    write_report(
        spark,
        join_path(folder, "quota_report.json"),
        {"picked": feed_counts, "short_by": shortfalls},
    )
    return sample.select("feed", col("pick_no").cast("int"), *projected.columns[1:])


def approx_industry_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per industry type and category, without shuffling the names.

    A theta sketch depends only on the set of names, so neither row order nor duplicates affect the estimate.
    """
    is_valid = (
        (col("product_name") != "")
        & (col("category") != "")
        & col("industry_type").isin(*INDUSTRY_TYPES)
    )
    products = read_table(spark, data_dir, "health_industry").filter(is_valid)
    return products.groupBy("industry_type", "category").agg(
        count("*").alias("row_count"),
        theta_sketch_estimate(
            theta_sketch_agg("product_name", _SKETCH_SIZE_LOG2)
        ).alias("distinct_products"),
    )


def _collect_metrics_by_section(metrics: DataFrame) -> dict[str, dict[str, int]]:
    """Collect metrics by section. Types, categories and statuses come from short fixed lists, so the result is small."""
    sections: dict[str, dict[str, int]] = {}
    for section, name, value in sorted(metrics.collect()):
        sections.setdefault(section, {})[name] = value
    return sections


def _project_for_profiling(records: DataFrame) -> DataFrame:
    """Add a record hash for deduplication, then truncate free-text columns to the length the metrics need."""
    hashed = records.withColumn("record_hash", xxhash64(*RECORD_FIELDS))
    return hashed.withColumns(
        {
            name: truncate_text(name, length)
            for name, length in _PROFILED_LENGTHS.items()
        }
    )


def _deduplicate_records(projected: DataFrame) -> DataFrame:
    """Truncate and deduplicate records. Raw metrics only need incomplete records' ids and which values are missing."""
    industry_id = when(is_complete(), truncate_text("industry_id", 1)).otherwise(
        col("industry_id")
    )
    truncated = {
        "industry_id": industry_id,
        "category": truncate_text("category", 1),
        "status": truncate_text("status", 1),
    }
    return projected.withColumns(truncated).distinct()


def _get_dropped_incomplete(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return incomplete records with no earlier complete record for their id; the others count as duplicates."""
    arrival_order = struct(*_ARRIVAL_ORDER)
    incomplete = records.filter(~is_complete()).select(
        upper("industry_id").alias("industry_id"), *_ARRIVAL_ORDER
    )
    # Force a sort-merge join: Spark estimates size from the compressed file and would broadcast too much data.
    first_complete = products.select("industry_id", arrival_order.alias("taken")).hint(
        "merge"
    )
    joined = salted_join(incomplete, first_complete, ["industry_id"], _ARRIVAL_ORDER)
    return joined.filter(col("taken").isNull() | (arrival_order < col("taken")))
