"""Streaming upsert of the latest value of each health indicator as records and revisions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from wellstrata.operators.dedup import keep_last
from wellstrata.plans.warehouse.cleaning import filter_valid_rows
from wellstrata.plans.warehouse.datasets import INDICATORS
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.scratch import resolve_output_folder
from wellstrata.sources.storage import join_path
from wellstrata.streaming.arrivals import (
    DEFAULT_BATCHES,
    build_foreach_batch_writer,
    run_available_now,
    read_table_as_stream,
)
from wellstrata.streaming.upsert_table import UpsertTable


def current_indicators_table(spark: SparkSession, folder: str) -> UpsertTable:
    columns = {**INDICATORS.cleaned_types, LINE_NO: "bigint", "versions": "bigint"}
    return UpsertTable(
        spark, join_path(folder, "current_indicators"), columns, INDICATORS.key
    )


def build_indicators_writer(records: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that incrementally updates `current_indicators_table` from a stream of raw records.

    The state store holds one row per key, and each batch emits only the keys it updates. There is no
    watermark, because a value may be revised years later.
    """
    latest_df = keep_last(
        filter_valid_rows(records, INDICATORS),
        INDICATORS.key,
        [LINE_NO],
        versions=count("*"),
    )
    return build_foreach_batch_writer(
        latest_df, folder, current_indicators_table(records.sparkSession, folder).upsert
    )


def stream_indicator_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally upsert the latest value of each indicator, resuming from the last checkpoint."""
    folder = resolve_output_folder(spark, output_dir, "indicator-stream")
    run_available_now(
        build_indicators_writer(
            read_table_as_stream(spark, data_dir, INDICATORS.name, folder, batches),
            folder,
        )
    )
    return current_indicators_table(spark, folder).read()
