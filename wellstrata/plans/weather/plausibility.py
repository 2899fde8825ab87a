"""Range checks for weather values, and quarantine of records that fail validation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, size, when

from wellstrata.functions.text import empty_as_null
from wellstrata.plans.warehouse.cleaning import violation
from wellstrata.plans.warehouse.datasets import WEATHER
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.scratch import resolve_output_folder
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned

# Units: degrees Celsius, percent, millimetres and metres per second. Bounds are inclusive.
PLAUSIBLE_RANGES = {
    "temperature": (-50, 50),
    "humidity": (0, 100),
    "precipitation": (0, math.inf),
    "wind_speed": (0, math.inf),
}


def with_violations(df: DataFrame) -> DataFrame:
    """Add a `violations` array with each required column's first failed check: missing, unreadable or out of range."""

    def get_first_violation(name: str) -> Column:
        if name not in PLAUSIBLE_RANGES:
            return violation(WEATHER, name)
        out_of_range = ~col(name).try_cast("double").between(*PLAUSIBLE_RANGES[name])
        return coalesce(violation(WEATHER, name), when(out_of_range, f"range:{name}"))

    return df.withColumn(
        "violations", array_compact(array(*map(get_first_violation, WEATHER.required)))
    )


def weather_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine incomplete, unparseable and out-of-range weather records and return them with their violations.

    A single pass writes each record to either `weather_records/verdict=rejected` or `.../verdict=valid`.
    """
    folder = join_path(
        resolve_output_folder(spark, output_dir, "weather-quarantine"),
        "weather_records",
    )
    raw_df = read_repartitioned(spark, data_dir, WEATHER.name)
    validated_df = with_violations(
        raw_df.withColumns({name: empty_as_null(name) for name in WEATHER.columns})
    )
    labelled_df = validated_df.withColumn(
        "verdict", when(size("violations") > 0, "rejected").otherwise("valid")
    )
    labelled_df.write.partitionBy("verdict").parquet(folder, mode="overwrite")
    rejected_df = (
        spark.read.schema(labelled_df.schema)
        .parquet(folder)
        .filter(col("verdict") == "rejected")
    )
    return rejected_df.select(LINE_NO, "record_date", "region", "violations")
