"""Outputs shared by all indicator loads: the dataset, the skipped inputs and a status row."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellstrata.sources.csv_files import save_csv
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import RAW_COLUMNS
from wellstrata.sources.storage import join_path

DATASET_FOLDER = "health_statistics.csv"
SKIPPED_FOLDER = "skipped_inputs"
# Base URL of the dataset pages, which are the default source for records that specify none.
DATA_PORTAL_URL = "https://share.opendata.example/"


@dataclass(frozen=True)
class LoadStatus:
    """The outcome of a load. Skipped inputs are only counted here; they are listed in `SKIPPED_FOLDER`."""

    status: str
    inputs: int
    skipped_inputs: int
    records: int


def write_dataset(indicators: DataFrame, folder: str, *tie_breakers: str) -> None:
    """Sort the indicator dataset and write it as CSV.

    The warehouse keeps the first of an indicator's duplicate rows, so `tie_breakers` must not depend on its value.
    """
    ordered = indicators.orderBy("year", "indicator_name", "category", *tie_breakers)
    save_csv(
        ordered.select(*RAW_COLUMNS["health_statistics"]),
        join_path(folder, DATASET_FOLDER),
    )


def write_status(
    spark: SparkSession, folder: str, outcome: LoadStatus, run_date: date
) -> None:
    row = (
        outcome.status,
        outcome.records,
        outcome.inputs,
        outcome.skipped_inputs,
        run_date,
    )
    schema = "status string, records bigint, inputs bigint, skipped_inputs bigint, checked_date date"
    save_csv(literal_table(spark, [row], schema), join_path(folder, "load_status"))
