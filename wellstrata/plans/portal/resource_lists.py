"""Public and admin views of the dataset catalog, plus portal summary counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
)

from wellstrata.operators.numbering import number_rows
from wellstrata.operators.ranking import paginate_per_group
from wellstrata.operators.reshape import union_by_name
from wellstrata.plans.portal.categories import with_category_name
from wellstrata.plans.portal.content_lists import filter_published
from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import CONTENT_TYPES, PUBLIC, RESOURCE_PUBLISHED

PAGE_SIZE = 10

_PUBLIC_COLUMNS = (
    "resource_name",
    "resource_type",
    "source_type",
    "file_format",
    "record_count",
    "update_time",
    "description",
)


def published_resources(resources: DataFrame) -> DataFrame:
    return resources.filter(col("resource_status") == RESOURCE_PUBLISHED)


def public_resources(resources: DataFrame) -> DataFrame:
    return published_resources(resources).filter(col("security_level") == PUBLIC)


def public_resource_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the entire public catalog, most recently updated first."""
    public_df = public_resources(read_table(spark, data_dir, "data_resource")).select(
        "resource_id", *_PUBLIC_COLUMNS
    )
    numbered_df = number_rows(
        public_df, _latest_first(), "index", start=0, total="total"
    )
    page = call_function("div", col("index"), lit(page_size)) + 1
    slot = (col("index") % page_size + 1).cast("int")
    return numbered_df.select(
        "resource_id", page.alias("page"), slot.alias("slot"), "total", *_PUBLIC_COLUMNS
    )


def resource_list_page(
    spark: SparkSession, data_dir: str, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the public catalog with the total row count, without paginating the entire catalog."""
    public_df = public_resources(read_table(spark, data_dir, "data_resource"))
    page_df = paginate_per_group(
        public_df, ["security_level"], _latest_first(), page, page_size
    )
    return page_df.select("position", "total", "resource_id", *_PUBLIC_COLUMNS)


def admin_resource_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog entries, including hidden ones, with category names and ranked by latest update."""
    display_columns = (
        "resource_name",
        "department",
        "record_count",
        "security_level",
        "resource_status",
        "update_time",
    )
    resources = read_table(spark, data_dir, "data_resource").select(
        "resource_id", "category_id", *display_columns
    )
    ranked_df = number_rows(resources, _latest_first(), "position")
    enriched_df = with_category_name(
        ranked_df, read_table(spark, data_dir, "catalog_categories"), "resource"
    )
    return enriched_df.select("resource_id", "position", "category", *display_columns)


def portal_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of published article and dataset counts for the list pages and dashboard."""
    content = filter_published(read_table(spark, data_dir, "portal_content")).select(
        "status", "content_type"
    )
    resources = published_resources(read_table(spark, data_dir, "data_resource"))
    return union_by_name(
        [content, resources.select("resource_status", "security_level")]
    ).agg(
        count("status").alias("content_count"),
        *(
            count_if(col("content_type") == name).alias(f"{name}_count")
            for name in CONTENT_TYPES
        ),
        count("resource_status").alias("resource_count"),
        count_if(col("security_level") == PUBLIC).alias("public_resource_count"),
    )


def _latest_first() -> list[Column]:
    return [desc_nulls_last("update_time"), asc("resource_id")]
