"""Aggregate hourly responses into the monthly weather dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    count,
    count_if,
    from_json,
    inline,
    isnull,
    lit,
    sha2,
)

from wellstrata.functions.dates import month_label, month_start
from wellstrata.functions.expressions import all_of
from wellstrata.operators.dedup import keep_last
from wellstrata.plans.warehouse.datasets import WEATHER_MEASURES
from wellstrata.plans.weather.plausibility import PLAUSIBLE_RANGES
from wellstrata.plans.weather.responses import (
    STATION_COLUMNS,
    deduplicate_responses,
    validate_responses,
    explode_readings,
    filter_valid_responses,
)
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import write_csv
from wellstrata.sources.scratch import frees_stages, materialize, resolve_output_folder
from wellstrata.sources.sinks import Counts, write_json, write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned, read_table

MONTH_KEY = ("record_date", "region")
MONTHLY_COLUMNS = (*MONTH_KEY, *WEATHER_MEASURES, "hours")
# Precipitation is summed per month; the other measures are averaged.
SUMMED_MEASURES = ("precipitation",)
# Deduplication order for readings with the same timestamp: the one that sorts last is kept.
RECENCY_COLUMNS = ("retrieved_at", "response_id", "position")

_PUBLISHED_DECIMALS = {
    "temperature": 1,
    "humidity": 1,
    "precipitation": 1,
    "wind_speed": 2,
}
_MANIFEST_FIELDS = "response_id bigint, region string, representative_station string, retrieved_at string"


def get_latest_readings(responses_df: DataFrame) -> DataFrame:
    """Return the most recently retrieved reading per region and valid timestamp, with a `versions` count.

    The key includes the timestamp, so a large region does not cause skew. Readings with invalid timestamps are
    dropped afterwards by their zero count; filtering first would parse every timestamp twice.
    """
    readings_df = explode_readings(
        filter_valid_responses(responses_df), "region", "retrieved_at"
    )
    versions = count("record_time")
    latest_df = keep_last(
        readings_df,
        ["region", "record_time"],
        RECENCY_COLUMNS,
        WEATHER_MEASURES,
        versions=versions,
    )
    return latest_df.filter(col("versions") > 0)


def aggregate_monthly(responses_df: DataFrame) -> DataFrame:
    """Aggregate by month and region, returning `MONTHLY_COLUMNS` plus the counts for `summarize_region_quality`."""
    grouped = get_latest_readings(responses_df).groupBy(
        month_start("record_time").alias("record_date"), "region"
    )
    monthly_df = grouped.agg(
        *(
            (F.sum if name in SUMMED_MEASURES else avg)(name).alias(name)
            for name in WEATHER_MEASURES
        ),
        count("*").alias("hours"),
        *(count_if(isnull(name)).alias(f"missing_{name}") for name in WEATHER_MEASURES),
        count_if(col("versions") > 1).alias("duplicate_keys"),
    )
    return monthly_df.withColumn("record_date", month_label("record_date"))


def summarize_region_quality(monthly_df: DataFrame) -> DataFrame:
    in_range = all_of(
        col(name).between(*bounds) for name, bounds in PLAUSIBLE_RANGES.items()
    )
    return monthly_df.groupBy("region").agg(
        F.sum("hours").alias("hourly_rows"),
        count("*").alias("monthly_rows"),
        *(
            F.sum(f"missing_{name}").alias(f"missing_{name}")
            for name in WEATHER_MEASURES
        ),
        count_if(~in_range.eqNullSafe(True)).alias("invalid_months"),
        F.sum("duplicate_keys").alias("duplicate_keys"),
    )


def weather_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly input rows, monthly output rows, missing values and invalid months per region."""
    return summarize_region_quality(
        aggregate_monthly(read_repartitioned(spark, data_dir, "weather_responses"))
    ).drop("duplicate_keys")


@frees_stages
def weather_monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "hourly weather archive",
) -> DataFrame:
    """Build the monthly weather dataset from hourly responses and return it at full precision.

    Writes `weather_environment.csv` (the warehouse input, with `source` on every row), `hourly_readings`,
    `saved_responses`, `response_manifest`, `rejected_responses`, `region_report` and `weather_report.json`.
    """
    folder = resolve_output_folder(spark, output_dir, "weather-rollup")
    responses_df = materialize(
        deduplicate_responses(read_table(spark, data_dir, "weather_responses")),
        "responses",
    )
    hourly_df = explode_readings(
        filter_valid_responses(responses_df), *STATION_COLUMNS
    ).withColumn("source", lit(source))
    rejected_df = validate_responses(responses_df).filter(col("problem").isNotNull())

    (monthly_df, totals), saved_counts, hourly_counts, rejected_counts = (
        run_concurrently(
            spark,
            lambda: _publish_monthly_weather(responses_df, folder, source),
            lambda: _save_with_manifest(filter_valid_responses(responses_df), folder),
            lambda: write_csv(
                hourly_df.drop("response_id", "position"),
                join_path(folder, "hourly_readings"),
            ),
            lambda: write_csv(rejected_df, join_path(folder, "rejected_responses")),
        )
    )
    report = {
        "usable_responses": saved_counts["rows"],
        "rejected_responses": rejected_counts["rows"],
        "raw_hourly_rows": hourly_counts["rows"],
        "regions": totals.pop("rows"),
        **totals,
    }
    write_report(spark, join_path(folder, "weather_report.json"), report)
    return monthly_df.select(*MONTHLY_COLUMNS)


def _publish_monthly_weather(
    responses_df: DataFrame, folder: str, source: str
) -> tuple[DataFrame, Counts]:
    monthly_df = materialize(aggregate_monthly(responses_df), "months")
    output_df = monthly_df.select(
        *MONTH_KEY,
        *(
            bround(name, decimals).alias(name)
            for name, decimals in _PUBLISHED_DECIMALS.items()
        ),
        lit(source).alias("source"),
    )
    quality_df = summarize_region_quality(monthly_df)
    sum_exprs = {name: F.sum(name) for name in quality_df.columns if name != "region"}
    _, totals = run_concurrently(
        responses_df.sparkSession,
        lambda: write_csv(
            output_df, join_path(folder, "weather_environment.csv"), MONTH_KEY
        ),
        lambda: write_json(quality_df, join_path(folder, "region_report"), **sum_exprs),
    )
    return monthly_df, totals


def _save_with_manifest(responses_df: DataFrame, folder: str) -> Counts:
    """Write responses as JSON Lines with a checksum manifest. Lines are read back so the hashes match the files."""
    responses_path = join_path(folder, "saved_responses")
    write_json(responses_df, responses_path)
    manifest_df = responses_df.sparkSession.read.text(responses_path).select(
        inline(array(from_json("value", _MANIFEST_FIELDS))),
        col("_metadata.file_name").alias("raw_file"),
        sha2("value", 256).alias("sha256"),
    )
    return write_json(manifest_df, join_path(folder, "response_manifest"))
