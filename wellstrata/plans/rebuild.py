"""End-to-end pipeline from fetched inputs to the warehouse layers."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellstrata.plans import (
    articles,
    crawl,
    indicators,
    industry,
    medical,
    warehouse,
    weather,
)
from wellstrata.session import run_concurrently
from wellstrata.sources.scratch import frees_stages, resolve_output_folder
from wellstrata.sources.storage import join_path
from wellstrata.vocabulary import DEFAULT_RUN_DATE

__all__ = ["warehouse_from_sources"]


@frees_stages
def warehouse_from_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the five datasets from the fetched inputs, load them into the warehouse, and return its row counts.

    Writes the datasets and their reports to `datasets`, the uncleaned articles to `crawl`, and the
    layers to `warehouse`. Rejected or duplicate rows indicate that a collector and the warehouse
    use different validation rules or keys.
    """
    base_dir = resolve_output_folder(spark, output_dir, "rebuild")
    datasets_dir = join_path(base_dir, "datasets")
    crawl_dir = join_path(base_dir, "crawl")

    def collect_articles() -> None:
        crawl.article_crawl_extract(spark, data_dir, crawl_dir)
        articles.article_clean(spark, crawl_dir, datasets_dir, run_date)

    run_concurrently(
        spark,
        collect_articles,
        partial(
            medical.province_snapshot_normalize, spark, data_dir, datasets_dir, run_date
        ),
        partial(
            indicators.export_manifest_normalize,
            spark,
            data_dir,
            datasets_dir,
            run_date,
        ),
        partial(
            industry.industry_collect_and_clean, spark, data_dir, datasets_dir, run_date
        ),
        partial(weather.weather_monthly_rollup, spark, data_dir, datasets_dir),
    )
    return warehouse.warehouse_refresh_all(
        spark, datasets_dir, join_path(base_dir, "warehouse")
    )
