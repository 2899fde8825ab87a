"""Register warehouse datasets in the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from wellstrata.plans.portal.maintenance import PortalTable
from wellstrata.session import run_concurrently
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import RAW_COLUMNS
from wellstrata.sources.sinks import Counts
from wellstrata.sources.tables import read_with_source_schema
from wellstrata.vocabulary import DEFAULT_RUN_DATE, RESOURCE_CLEANED


def register_datasets(catalog: PortalTable, row_counts: Mapping[str, int]) -> Counts:
    """Upsert each dataset's row count and metadata into the catalog, keyed on resource name."""
    metadata_columns = {
        "update_time": catalog.now,
        "resource_status": lit(RESOURCE_CLEANED),
        "description": format_string("%s: %d rows", "resource_name", "record_count"),
    }
    entries = literal_table(
        catalog.spark, row_counts.items(), "resource_name string, record_count bigint"
    )
    return catalog.upsert(
        entries.withColumns(metadata_columns),
        keys=["resource_name"],
        update=["record_count", *metadata_columns],
        order=["resource_name"],
        defaults={"file_format": "CSV"},
    )


def resource_register_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Register the five datasets with their row counts in the stored catalog, and return the catalog."""

    def count_rows(name: str) -> int:
        return read_with_source_schema(spark, data_dir, name).count()

    row_counts = run_concurrently(
        spark, *(partial(count_rows, name) for name in RAW_COLUMNS)
    )
    catalog = PortalTable(spark, "data_resource", data_dir, output_dir, run_date)
    register_datasets(catalog, dict(zip(RAW_COLUMNS, row_counts)))
    return catalog.read().select(
        "resource_id",
        "resource_name",
        "category_id",
        "file_format",
        "record_count",
        "update_time",
        "security_level",
        "resource_status",
        "description",
    )
