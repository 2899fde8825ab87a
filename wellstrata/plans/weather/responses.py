"""Validate hourly weather responses and flatten their parallel arrays into readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from wellstrata.functions.dates import local_minute, month_label, month_start
from wellstrata.functions.expressions import all_of, first_match
from wellstrata.functions.numbers import finite_or_null
from wellstrata.sources.tables import read_table

TIME_ZONE = "Asia/Shanghai"

# Maps each measure to its array field in a response.
ARRAY_FIELD_BY_MEASURE = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "precipitation": "precipitation",
    "wind_speed": "wind_speed_10m",
}
HOURLY_ARRAY_FIELDS = ("time", *ARRAY_FIELD_BY_MEASURE.values())
STATION_COLUMNS = ("region", "representative_station", "latitude", "longitude")

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Return each response's first `problem` (null if valid), the offending array field and the hour count."""
    missing_field = first_match(
        (_hourly_array_size(name).isNull(), name) for name in HOURLY_ARRAY_FIELDS
    )
    mismatched_field = first_match(
        (_hourly_array_size(name) != _hourly_array_size("time"), name)
        for name in HOURLY_ARRAY_FIELDS[1:]
    )
    problem = first_match(
        [
            (missing_field.isNotNull(), "missing_list"),
            (mismatched_field.isNotNull(), "length_mismatch"),
            (~col("timezone").eqNullSafe(TIME_ZONE), "wrong_timezone"),
            (col("region").isNull(), "no_region"),
        ]
    )
    return responses_df.select(
        "response_id",
        "region",
        problem.alias("problem"),
        coalesce(missing_field, mismatched_field).alias("field"),
        _hourly_array_size("time").alias("hours"),
    )


def filter_valid_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses that pass `validate_responses`, using a filter that can be pushed down to the scan."""
    lengths_match = all_of(
        _hourly_array_size(name) == _hourly_array_size("time")
        for name in HOURLY_ARRAY_FIELDS[1:]
    )
    return responses_df.filter(
        col("region").isNotNull() & (col("timezone") == TIME_ZONE) & lengths_match
    )


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Drop redelivered responses. They are exact duplicates, and cheapest to drop before the arrays are exploded."""
    return responses_df.dropDuplicates(["response_id"])


def explode_readings(responses_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid responses into one row per array position (1-based).

    Invalid timestamps and non-finite values become null.
    """
    entries = arrays_zip(
        *(col("hourly")[name].alias(name) for name in HOURLY_ARRAY_FIELDS)
    )
    return responses_df.select(
        "response_id", *passthrough_cols, posexplode(entries).alias("index", "entry")
    ).select(
        "response_id",
        (col("index") + 1).alias("position"),
        local_minute("entry.time").alias("record_time"),
        *passthrough_cols,
        *(
            finite_or_null(f"entry.{name}").alias(measure)
            for measure, name in ARRAY_FIELD_BY_MEASURE.items()
        ),
    )


def weather_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each weather response for missing arrays, length mismatches, a wrong time zone and a missing region."""
    return validate_responses(
        read_table(spark, data_dir, "weather_responses")
    ).distinct()


def weather_hourly_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into one row per reading. Readings from overlapping responses are all kept."""
    responses_df = filter_valid_responses(
        read_table(spark, data_dir, "weather_responses")
    )
    return explode_readings(deduplicate_responses(responses_df), *STATION_COLUMNS)


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of each hourly measure per month, to check plausible ranges.

    Each task keeps a small mergeable quantile sketch per month and measure, which avoids sorting the readings.
    """
    responses_df = deduplicate_responses(
        filter_valid_responses(read_table(spark, data_dir, "weather_responses"))
    )

    def summarize_measure(measure: str, field_name: str) -> Column:
        estimates = percentile_approx(
            measure, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        quantiles = (
            estimates[index].alias(label) for index, label in enumerate(_QUANTILES)
        )
        # Exclude values with invalid timestamps from the count. Filtering first would parse every timestamp twice.
        value_count = count_if(isnotnull(measure) & isnotnull("record_time"))
        return struct(
            lit(field_name).alias("measure"),
            value_count.alias("value_count"),
            *quantiles,
        )

    stats = array(
        *(
            summarize_measure(measure, name)
            for measure, name in ARRAY_FIELD_BY_MEASURE.items()
        )
    )
    monthly_df = (
        explode_readings(responses_df)
        .groupBy(month_start("record_time").alias("month"))
        .agg(stats.alias("all"))
    )
    percentiles_df = monthly_df.select(
        month_label("month").alias("month"), inline("all")
    )
    return percentiles_df.filter(col("value_count") > 0)


def _hourly_array_size(field_name: str) -> Column:
    return array_size(col("hourly")[field_name])
