"""Audit the dataset catalog against each dataset's public page."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, when

from wellstrata.functions.text import if_empty
from wellstrata.operators.lookup import salted_join, prefilter_by_key
from wellstrata.plans.crawl.pages import profile_page_text
from wellstrata.plans.indicators.publishing import LoadStatus, write_status
from wellstrata.sources.csv_files import save_csv
from wellstrata.sources.scratch import materialize_counted, resolve_output_folder
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned, read_table
from wellstrata.vocabulary import DEFAULT_RUN_DATE


def audit_catalog(resources: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich catalog entries with their pages' years and access restrictions, falling back to the catalog values."""
    resources_with_url = resources.filter(col("page_url").isNotNull())
    page_profiles = profile_page_text(
        prefilter_by_key(pages, "url", resources_with_url.select("page_url")),
        wanted=lit(True),
    ).select(
        col("url").alias("page_url"),
        "observed_years",
        (col("has_login_link") | col("has_apply_data_link")).alias("gated"),
    )
    access_status = when(col("gated"), "requires_login_or_application").otherwise(
        col("access_status")
    )
    return salted_join(
        resources_with_url, page_profiles, ["page_url"], row_id=["resource_id"]
    ).select(
        "resource_id",
        "resource_name",
        "page_url",
        when(isnull("gated"), "fetch_failed")
        .otherwise("public_metadata_fetched")
        .alias("page_status"),
        if_empty("observed_years", col("coverage_years")).alias("observed_years"),
        access_status.alias("access_status"),
    )


def dataset_page_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Audit the dataset catalog against crawled pages for observed years, access restrictions and failed fetches.

    Writes `dataset_catalog` and `load_status`. Public pages contain no indicator values, so the status reports zero
    records and any indicator dataset in the same folder is left unchanged.
    """
    folder = resolve_output_folder(spark, output_dir, "page-audit")
    audit = audit_catalog(
        read_table(spark, data_dir, "data_resource"),
        read_repartitioned(spark, data_dir, "crawled_pages"),
    )
    audited, counts = materialize_counted(
        audit, "audit", failed=count_if(col("page_status") == "fetch_failed")
    )
    save_csv(
        audited.withColumn("checked_date", lit(run_date)),
        join_path(folder, "dataset_catalog"),
    )
    write_status(
        spark,
        folder,
        LoadStatus("public_metadata_only", counts["rows"], counts["failed"], 0),
        run_date,
    )
    return audited
