"""Incrementally aggregate monthly weather per region from hourly responses, including late and revised data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, pmod, to_date, try_divide, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from wellstrata.functions.dates import month_label
from wellstrata.operators.dedup import keep_last
from wellstrata.plans.warehouse.datasets import WEATHER_MEASURES
from wellstrata.plans.weather.monthly import MONTH_KEY, RECENCY_COLUMNS, SUMMED_MEASURES
from wellstrata.plans.weather.responses import explode_readings, filter_valid_responses
from wellstrata.sources.scratch import resolve_output_folder
from wellstrata.sources.storage import join_path
from wellstrata.streaming.arrivals import (
    DEFAULT_BATCHES,
    build_foreach_batch_writer,
    run_available_now,
    read_table_as_stream,
)
from wellstrata.streaming.upsert_table import UpsertTable

_MEASURES_SCHEMA = dict.fromkeys(WEATHER_MEASURES, "double")
_RECENCY_SCHEMA = dict(zip(RECENCY_COLUMNS, ("timestamp_ntz", "bigint", "int")))
# Readings and daily totals are bucketed by region hash, so a micro-batch reads only the buckets for its regions.
_REGION_BUCKETS = 1024
_READING_KEY_SCHEMA = {
    "bucket": "bigint",
    "day": "string",
    "region": "string",
    "record_time": "timestamp_ntz",
}
_READING_SCHEMA = {**_READING_KEY_SCHEMA, **_MEASURES_SCHEMA, **_RECENCY_SCHEMA}
_MONTHLY_SCHEMA = {
    "record_date": "string",
    "region": "string",
    **_MEASURES_SCHEMA,
    "hours": "bigint",
}
_DAILY_SCHEMA = {
    **_MONTHLY_SCHEMA,
    "bucket": "bigint",
    "day": "string",
    **{f"{name}_hours": "bigint" for name in WEATHER_MEASURES},
}


def weather_months_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, join_path(output_dir, "weather_months"), _MONTHLY_SCHEMA, MONTH_KEY
    )


def build_weather_writer(responses: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a stream writer that upserts monthly aggregates of the responses into `weather_months`.

    Any hourly reading can be revised at any time, so all readings must be retained. They are stored in a table
    because the history is too large for a state store. Each micro-batch recomputes daily totals only for the
    affected days and regions, then rolls the daily totals up to the affected months. Old values are never
    subtracted from running totals, so floating-point error does not accumulate across batches.
    """
    spark = responses.sparkSession
    hourly_table = UpsertTable(
        spark,
        join_path(output_dir, "readings"),
        _READING_SCHEMA,
        list(_READING_KEY_SCHEMA),
        RECENCY_COLUMNS,
    )
    daily_table = UpsertTable(
        spark,
        join_path(output_dir, "weather_days"),
        _DAILY_SCHEMA,
        ["bucket", *MONTH_KEY, "day"],
    )
    monthly_table = weather_months_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        revise_kwargs = {"batch_id": batch_id, "sections": 2, "within": ["region"]}
        daily_updates = _aggregate_daily(
            hourly_table.revise(
                keep_last(batch_df, list(_READING_KEY_SCHEMA), RECENCY_COLUMNS),
                **revise_kwargs,
            )
        )
        monthly_table.upsert(
            _roll_up_to_monthly(daily_table.revise(daily_updates, **revise_kwargs)),
            batch_id,
        )

    readings = explode_readings(
        filter_valid_responses(responses), "region", "retrieved_at"
    ).filter(isnotnull("record_time"))
    derived_key_columns = {
        "bucket": pmod(xxhash64("region"), _REGION_BUCKETS),
        "day": to_date("record_time").cast("string"),
    }
    return build_foreach_batch_writer(
        readings.withColumns(derived_key_columns), output_dir, upsert_batch
    )


def stream_weather_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Process available responses, resuming from any checkpoint, and return monthly weather per region."""
    resolved_dir = resolve_output_folder(spark, output_dir, "weather-stream")
    run_available_now(
        build_weather_writer(
            read_table_as_stream(
                spark, data_dir, "weather_responses", resolved_dir, batches
            ),
            resolved_dir,
        )
    )
    return weather_months_table(spark, resolved_dir).read()


def _aggregate_daily(readings: DataFrame) -> DataFrame:
    totals = readings.groupBy("bucket", "day", "region").agg(
        *(F.sum(name).alias(name) for name in WEATHER_MEASURES),
        *(count(name).alias(f"{name}_hours") for name in WEATHER_MEASURES),
        count("*").alias("hours"),
    )
    return totals.withColumn("record_date", month_label("day"))


def _roll_up_to_monthly(daily_totals: DataFrame) -> DataFrame:
    def aggregate_measure(name: str) -> Column:
        return (
            F.sum(name)
            if name in SUMMED_MEASURES
            else try_divide(F.sum(name), F.sum(f"{name}_hours"))
        )

    agg_exprs = (aggregate_measure(name).alias(name) for name in WEATHER_MEASURES)
    return daily_totals.groupBy(*MONTH_KEY).agg(
        *agg_exprs, F.sum("hours").alias("hours")
    )
