"""Full refresh of a dataset's cleaned and aggregated layers as CSV folders."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from wellstrata.operators.dedup import keep_first
from wellstrata.operators.numbering import file_order_key
from wellstrata.plans.warehouse.cleaning import is_valid, cast_columns
from wellstrata.plans.warehouse.datasets import (
    ARTICLES,
    INDICATORS,
    INDUSTRY,
    MEDICAL,
    WEATHER,
    Dataset,
)
from wellstrata.sources.csv_files import read_csv, save_csv, write_csv
from wellstrata.sources.schemas import LINE_NO, build_schema
from wellstrata.sources.scratch import frees_stages, resolve_output_folder
from wellstrata.sources.sinks import counting, write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_raw_layer


@dataclass(frozen=True)
class LayerCounts:
    """Row counts for reconciling a dataset's layers: `ods_rows = rejected_rows + duplicate_rows + dwd_rows`."""

    ods_rows: int
    rejected_rows: int
    duplicate_rows: int
    dwd_rows: int
    ads_rows: int


def build_layers(
    raw_df: DataFrame, dataset: Dataset, warehouse_dir: str
) -> LayerCounts:
    """Overwrite the cleaned and aggregated layers under `warehouse_dir`, scanning `raw_df` exactly once.

    Rejected rows get a null key, so deduplication collapses them into one row that holds their count.
    This lets the write stage collect all counts and keeps them consistent with the output.
    """
    flagged_df = cast_columns(raw_df, dataset).withColumn("valid", is_valid(dataset))
    keyed_df = flagged_df.withColumns(
        {name: when(col("valid"), col(name)) for name in dataset.key}
    )
    deduplicated_df = keep_first(
        keyed_df, dataset.key, [LINE_NO], [*dataset.columns, "valid"], copies=count("*")
    )

    def write_cleaned(df: DataFrame) -> None:
        save_csv(
            df.filter("valid").select(*dataset.columns),
            join_path(warehouse_dir, dataset.cleaned_layer),
        )

    counts = counting(
        deduplicated_df,
        write_cleaned,
        raw=F.sum("copies"),
        accepted=F.sum(when(col("valid"), col("copies"))),
        cleaned=count_if("valid"),
    )
    summary_df = dataset.summarize(
        read_cleaned_layer(raw_df.sparkSession, dataset, warehouse_dir)
    )
    write_metrics = write_csv(
        summary_df, join_path(warehouse_dir, dataset.summary_layer), dataset.summary_key
    )
    return LayerCounts(
        ods_rows=counts["raw"],
        rejected_rows=counts["raw"] - counts["accepted"],
        duplicate_rows=counts["accepted"] - counts["cleaned"],
        dwd_rows=counts["cleaned"],
        ads_rows=write_metrics["rows"],
    )


@frees_stages
def refresh_dataset(
    spark: SparkSession, dataset: Dataset, data_dir: str, warehouse_dir: str
) -> LayerCounts:
    """Rebuild a dataset's layers from its raw CSV and write the row counts to `reports/<dataset>.json`."""
    raw_df = read_raw_layer(
        spark, data_dir, dataset.name, join_path(warehouse_dir, "raw"), dataset.required
    )
    # Only relative row order matters here, so avoid an extra pass to compute line numbers.
    sort_key = (
        col(LINE_NO).cast("bigint") if LINE_NO in raw_df.columns else file_order_key()
    )
    missing_columns = {
        name: lit(None).cast("string")
        for name in dataset.columns
        if name not in raw_df.columns
    }
    counts = build_layers(
        raw_df.withColumns({LINE_NO: sort_key, **missing_columns}),
        dataset,
        warehouse_dir,
    )
    write_report(
        spark,
        join_path(warehouse_dir, "reports", f"{dataset.name}.json"),
        asdict(counts),
    )
    return counts


def read_cleaned_layer(
    spark: SparkSession, dataset: Dataset, warehouse_dir: str
) -> DataFrame:
    return read_csv(
        spark,
        join_path(warehouse_dir, dataset.cleaned_layer),
        build_schema(dataset.cleaned_types),
    )


def read_summary_layer(
    spark: SparkSession, dataset: Dataset, warehouse_dir: str
) -> DataFrame:
    schema = dataset.summarize(
        spark.createDataFrame([], build_schema(dataset.cleaned_types))
    ).schema
    return read_csv(spark, join_path(warehouse_dir, dataset.summary_layer), schema)


def medical_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the medical resource layers and return institution, bed and staff totals per province and year."""
    return _refresh_and_read_summary(spark, MEDICAL, data_dir, output_dir)


def indicator_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the health indicator layers and return the sum, mean and count per year and category."""
    return _refresh_and_read_summary(spark, INDICATORS, data_dir, output_dir)


def industry_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the product registration layers and return counts and approval date ranges per type and category."""
    return _refresh_and_read_summary(spark, INDUSTRY, data_dir, output_dir)


def weather_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the city weather layers and return quarterly aggregates per region."""
    return _refresh_and_read_summary(spark, WEATHER, data_dir, output_dir)


def article_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the article layers and return monthly counts per content type and category."""
    return _refresh_and_read_summary(spark, ARTICLES, data_dir, output_dir)


def _refresh_and_read_summary(
    spark: SparkSession, dataset: Dataset, data_dir: str, output_dir: str | None
) -> DataFrame:
    warehouse_dir = resolve_output_folder(spark, output_dir, "warehouse")
    refresh_dataset(spark, dataset, data_dir, warehouse_dir)
    return read_summary_layer(spark, dataset, warehouse_dir)
