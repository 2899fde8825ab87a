"""Export raw articles as CSV for a downstream team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellstrata.plans.warehouse.datasets import ARTICLES
from wellstrata.sources.csv_files import read_csv, save_csv
from wellstrata.sources.schemas import LINE_NO, table_schema
from wellstrata.sources.scratch import resolve_output_folder
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_table


def article_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all articles to `article_handover` and read them back, matching columns by header name.

    The export must preserve the commas, quotes, line breaks and control characters that articles contain.
    """
    folder = join_path(
        resolve_output_folder(spark, output_dir, "handover"), "article_handover"
    )
    save_csv(read_table(spark, data_dir, ARTICLES.name), folder)
    return read_csv(spark, folder, table_schema(ARTICLES.name)).select(
        LINE_NO, *ARTICLES.columns, "summary", "content"
    )
