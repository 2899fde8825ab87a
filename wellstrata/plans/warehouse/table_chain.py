"""Warehouse layers as catalog tables, for analysts who work in SQL.

Unlike the file-based layers, the cleaned tables keep conflicting versions of a key so they can be inspected;
only rows that are identical after casting are deduplicated. The tables live in the session catalog, which is
shared and persistent only if the cluster has a metastore.
"""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from wellstrata.plans.warehouse.cleaning import filter_valid_rows
from wellstrata.plans.warehouse.datasets import (
    ARTICLES,
    INDICATORS,
    INDUSTRY,
    MEDICAL,
    WEATHER,
    Dataset,
)
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import CsvFiles
from wellstrata.sources.schemas import InputError
from wellstrata.sources.scratch import frees_stages, resolve_output_folder
from wellstrata.sources.sinks import overwrite_table, write_report
from wellstrata.sources.storage import absolute_path, join_path
from wellstrata.sources.tables import land_as_csv


@frees_stages
def build_table_chain(
    spark: SparkSession,
    dataset: Dataset,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    merge_equal_rows: bool = True,
) -> DataFrame:
    """Register the raw table, overwrite the cleaned and summary tables, and return the cleaned table.

    The database and its tables are created if missing. The default database name is derived from the output folder,
    so two warehouses never share tables. Row counts are written to `reports/<dataset>_tables.json`.
    """
    warehouse_dir = absolute_path(
        spark, resolve_output_folder(spark, output_dir, "tables")
    )
    database = (
        database or f"warehouse_{sha256(warehouse_dir.encode()).hexdigest()[:12]}"
    )
    layers = (dataset.raw_layer, dataset.cleaned_layer, dataset.summary_layer)
    raw_table, cleaned_table, summary_table = (
        f"`{database}`.{layer}" for layer in layers
    )

    raw_files = land_as_csv(
        spark, data_dir, dataset.name, join_path(warehouse_dir, "raw"), dataset.columns
    )
    location = _quote_sql_literal(join_path(warehouse_dir, "tables"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")
    _create_external_raw_table(spark, raw_table, raw_files)

    def populate_tables() -> tuple[int, int]:
        valid_df = filter_valid_rows(spark.table(raw_table), dataset, keep=())
        cleaned_count = _overwrite_and_count(
            cleaned_table, valid_df.distinct() if merge_equal_rows else valid_df
        )
        return cleaned_count, _overwrite_and_count(
            summary_table, dataset.summarize(spark.table(cleaned_table))
        )

    raw_count, written_counts = run_concurrently(
        spark, spark.table(raw_table).count, populate_tables
    )
    report = {"database": database, **dict(zip(layers, (raw_count, *written_counts)))}
    write_report(
        spark,
        join_path(warehouse_dir, "reports", f"{dataset.name}_tables.json"),
        report,
    )
    return spark.table(cleaned_table)


def medical_table_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the catalog tables for medical resources. Rows must have a `record_id`; duplicates are kept."""
    dataset = replace(MEDICAL, required=("record_id", *MEDICAL.required))
    return build_table_chain(
        spark, dataset, data_dir, output_dir, database, merge_equal_rows=False
    )


def indicator_table_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the catalog tables for health indicators and return the cleaned table."""
    return build_table_chain(spark, INDICATORS, data_dir, output_dir, database)


def industry_table_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the catalog tables for product registrations and return the cleaned table."""
    return build_table_chain(spark, INDUSTRY, data_dir, output_dir, database)


def weather_table_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the catalog tables for city weather and return the cleaned table."""
    return build_table_chain(spark, WEATHER, data_dir, output_dir, database)


def article_table_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the catalog tables for collected articles and return the cleaned table."""
    return build_table_chain(spark, ARTICLES, data_dir, output_dir, database)


def _create_external_raw_table(
    spark: SparkSession, table: str, files: CsvFiles
) -> None:
    """Recreate the raw table, since the files' location or schema may have changed.

    The table is external, so dropping it leaves the raw files intact.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise InputError(
                f"{table} holds data of its own and cannot be declared over the raw files"
            )
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(
        table, absolute_path(spark, files.path), "csv", files.schema, **files.options
    )


def _overwrite_and_count(table: str, df: DataFrame) -> int:
    columns_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet"
    )
    return overwrite_table(df, table)["rows"]


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
