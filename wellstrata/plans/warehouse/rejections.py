"""Report the validation failures that exclude raw rows from the cleaned layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wellstrata.operators.reshape import union_by_name
from wellstrata.plans.warehouse.cleaning import violation
from wellstrata.plans.warehouse.datasets import DATASETS, Dataset
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.tables import read_repartitioned


def count_rejections(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Group rejected rows by their first `violation` and return each group's row count and first line number.

    Valid rows get a zero count and are dropped after aggregation; filtering first would validate every row twice.
    """
    flagged_df = raw_df.withColumn(
        "violation", coalesce(*(violation(dataset, name) for name in dataset.required))
    )
    counts = flagged_df.groupBy("violation").agg(
        count("violation").alias("row_count"), F.min(LINE_NO).alias("first_line_no")
    )
    return counts.filter(col("row_count") > 0).select(
        lit(dataset.name).alias("dataset"), "*"
    )


def warehouse_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rejected rows by the first rule they violate, with an example line number."""
    return union_by_name(
        count_rejections(read_repartitioned(spark, data_dir, d.name, d.required), d)
        for d in DATASETS.values()
    )
