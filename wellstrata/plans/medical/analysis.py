"""Multi-year views of the cleaned medical resources dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from wellstrata.operators.reshape import complete_grid
from wellstrata.plans.warehouse.cleaning import read_cleaned
from wellstrata.plans.warehouse.datasets import MEDICAL, MEDICAL_YEARS

_PROFILED_COLUMNS = {
    "doctors": "licensed_assistant_physicians",
    "nurses": "registered_nurses",
    "institutions": "medical_health_institutions",
}
_GRID_COLUMN_ALIASES = {
    "medical_health_institutions": "institutions",
    "medical_health_beds": "beds",
    "permanent_population": "population",
}


def medical_province_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each province's beds, staff and institutions over the ten-year period.

    Only reports with all four measures are included, so that every aggregate covers the same years.
    """
    measure_columns = ["hospital_beds", *_PROFILED_COLUMNS.values()]
    dataset_spec = replace(MEDICAL, required=(*MEDICAL.required, *measure_columns))
    totals_and_means = (
        aggregate(column).alias(f"{prefix}_{name}")
        for name, column in _PROFILED_COLUMNS.items()
        for prefix, aggregate in (("total", F.sum), ("avg", avg))
    )
    reports = read_cleaned(spark, data_dir, dataset_spec, measure_columns)
    return reports.groupBy("province").agg(
        avg("hospital_beds").alias("avg_beds"),
        F.max("hospital_beds").alias("max_beds"),
        F.min("hospital_beds").alias("min_beds"),
        *totals_and_means,
        count("*").alias("year_count"),
    )


def medical_grid_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per province and year to expose missing reports. Missing values are never imputed."""
    reports = read_cleaned(
        spark, data_dir, MEDICAL, list(_GRID_COLUMN_ALIASES)
    ).withColumnsRenamed(_GRID_COLUMN_ALIASES)
    return complete_grid(
        reports, ["province"], "year", MEDICAL_YEARS, present="reported"
    )
