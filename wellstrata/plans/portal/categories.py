"""Category lookups and referential integrity checks for articles (`content`) and catalog entries (`resource`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from wellstrata.operators.reshape import union_by_name
from wellstrata.sources.tables import read_table

TABLE_BY_KIND = {"content": "portal_content", "resource": "data_resource"}


def with_category_name(df: DataFrame, categories: DataFrame, kind: str) -> DataFrame:
    """Add the `category` name by joining on `category_id`, including disabled categories. Unknown ids yield null."""
    category_lookup = categories.filter(col("cate_kind") == kind).select(
        col("cate_id").alias("category_id"), col("cate_name").alias("category")
    )
    return df.join(category_lookup, "category_id", "left")


def catalog_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned category references (`unknown`) and unreferenced categories (`unused`)."""
    references = (
        read_table(spark, data_dir, table).select(
            lit(kind).alias("cate_kind"), "category_id"
        )
        for kind, table in TABLE_BY_KIND.items()
    )
    definitions = read_table(spark, data_dir, "catalog_categories").select(
        "cate_kind", col("cate_id").alias("category_id"), lit(True).alias("defines")
    )
    combined = union_by_name([*references, definitions]).filter(
        col("cate_kind").isin(*TABLE_BY_KIND) & isnotnull("category_id")
    )
    row_count = count_if(isnull("defines"))
    problem = when(count("defines") == 0, "unknown").when(row_count == 0, "unused")
    validated = combined.groupBy("cate_kind", "category_id").agg(
        problem.alias("problem"), row_count.alias("row_count")
    )
    return validated.filter(col("problem").isNotNull())
