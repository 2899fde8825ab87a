"""Portal menu queries. The source tables are small and manually maintained, so they do not grow with content volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, row_number

from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import ENABLED


def enabled_categories(categories: DataFrame) -> DataFrame:
    """Return the enabled categories with their menu `position` within each `cate_kind`."""
    display_order = Window.partitionBy("cate_kind").orderBy(
        asc_nulls_first("sort_rank"), "cate_id"
    )
    return categories.filter(col("status") == ENABLED).withColumn(
        "position", row_number().over(display_order)
    )


def category_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that editors can assign to an article or catalog entry, in display order."""
    menu = enabled_categories(read_table(spark, data_dir, "catalog_categories"))
    return menu.select(
        "cate_kind", "position", "cate_id", "cate_name", "content_type"
    ).orderBy("cate_kind", "position")


def application_menu(
    spark: SparkSession, data_dir: str, with_disabled: bool = False
) -> DataFrame:
    """Return the portal's application links in display order. `with_disabled` includes disabled ones for editors."""
    applications = read_table(spark, data_dir, "application_info")
    visible_applications = (
        applications if with_disabled else applications.filter(col("status") == ENABLED)
    )
    return visible_applications.orderBy(asc_nulls_first("sort_rank"), "app_id")
