"""Dashboard chart tables, computed from the warehouse layers and the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wellstrata.functions.dates import month_label
from wellstrata.operators.dedup import keep_last
from wellstrata.operators.reshape import aggregate_to_rows
from wellstrata.plans.portal.menus import enabled_categories
from wellstrata.plans.portal.resource_lists import published_resources
from wellstrata.plans.warehouse.cleaning import read_cleaned
from wellstrata.plans.warehouse.datasets import ARTICLES, MEDICAL, MEDICAL_TOTALS
from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import CONTENT_TYPES

# The slices of the institution chart: hospitals, primary care, and specialized public-health institutions.
INSTITUTION_TYPES = {
    "医院": "hospitals",
    "基层医疗卫生机构": "primary_healthcare_institutions",
    "专业公共卫生机构": "specialized_public_health_institutions",
}


def institutions_by_region(medical_summary: DataFrame) -> DataFrame:
    return _sum_by_region(medical_summary, {"count": "total_institutions"})


def resources_by_region(medical_summary: DataFrame) -> DataFrame:
    return _sum_by_region(
        medical_summary,
        {name: f"total_{name}" for name in ("beds", "doctors", "nurses")},
    )


def institutions_by_type(cleaned_medical: DataFrame) -> DataFrame:
    return aggregate_to_rows(
        cleaned_medical,
        {name: _total(column) for name, column in INSTITUTION_TYPES.items()},
        "name",
    )


def content_trend(article_summary: DataFrame) -> DataFrame:
    """Pivot monthly article counts by content type. Conditional sums need one shuffle, whereas `pivot` needs two."""
    counts_by_type = {
        name: when(col("content_type") == name, col("article_total"))
        for name in CONTENT_TYPES
    }
    totals = (
        _total(article_count).alias(name)
        for name, article_count in counts_by_type.items()
    )
    return article_summary.groupBy(col("publish_month").alias("month")).agg(*totals)


def count_resources_by_category(
    resources: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count published resources per enabled category, aggregating first so that the join is one-to-one."""
    counts = (
        published_resources(resources)
        .groupBy(col("category_id").alias("cate_id"))
        .count()
    )
    resource_categories = enabled_categories(categories).filter(
        col("cate_kind") == "resource"
    )
    return resource_categories.join(counts, "cate_id", "left").select(
        "cate_id",
        "position",
        col("cate_name").alias("name"),
        coalesce("count", lit(0)).alias("value"),
    )


def chart_institution_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum medical institutions per province across all years, matching the dashboard's existing behavior."""
    return institutions_by_region(
        _load_medical_summary(spark, data_dir, "total_institutions")
    )


def chart_medical_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum beds, doctors and nurses per province across all years."""
    return resources_by_region(
        _load_medical_summary(
            spark, data_dir, "total_beds", "total_doctors", "total_nurses"
        )
    )


def chart_latest_year_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's latest annual snapshot of medical resources, which a sum across years would overstate."""
    latest = keep_last(
        _load_medical_summary(spark, data_dir, *MEDICAL_TOTALS), ["province"], ["year"]
    )
    metrics = (col(name).alias(name.removeprefix("total_")) for name in MEDICAL_TOTALS)
    return latest.select(col("province").alias("region"), "year", *metrics)


def chart_institution_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals for the three types of medical institution."""
    return institutions_by_type(
        read_cleaned(spark, data_dir, MEDICAL, list(INSTITUTION_TYPES.values()))
    )


def chart_content_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published articles per month, with one column per content type."""
    articles = read_cleaned(spark, data_dir, ARTICLES, ["publish_date", "content_type"])
    summary_columns = {
        "publish_month": month_label("publish_date"),
        "article_total": lit(1),
    }
    return content_trend(articles.withColumns(summary_columns))


def chart_resource_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published datasets per enabled category, including empty ones. `position` gives the display order."""
    resources = read_table(spark, data_dir, "data_resource")
    return count_resources_by_category(
        resources, read_table(spark, data_dir, "catalog_categories")
    )


def _load_medical_summary(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    """Derive summary-layer columns by renaming. Cleaned rows are unique per province and year, so need no aggregation."""
    rename_map = {MEDICAL_TOTALS[metric]: metric for metric in metrics}
    return read_cleaned(spark, data_dir, MEDICAL, list(rename_map)).withColumnsRenamed(
        rename_map
    )


def _sum_by_region(medical_summary: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    totals = (_total(column).alias(name) for name, column in columns.items())
    return medical_summary.groupBy(col("province").alias("region")).agg(*totals)


def _total(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
