"""Definitions of the five datasets: column types, validation rules, natural keys and aggregations.

Layer names follow the common Chinese warehouse convention: ODS is raw, DWD is cleaned and ADS is aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from wellstrata.functions.dates import month_label, quarter_label
from wellstrata.sources.schemas import MEDICAL_COUNTS, MEDICAL_RATES, RAW_COLUMNS
from wellstrata.vocabulary import CONTENT_TYPES, INDUSTRY_TYPES

MEDICAL_YEARS = range(2014, 2024)
INDICATOR_YEARS = range(1990, 2026)
WEATHER_MEASURES = ("temperature", "humidity", "precipitation", "wind_speed")
MEDICAL_TOTALS = {
    "total_institutions": "medical_health_institutions",
    "total_beds": "medical_health_beds",
    "total_doctors": "licensed_assistant_physicians",
    "total_nurses": "registered_nurses",
}


@dataclass(frozen=True, kw_only=True)
class Dataset:
    """A raw dataset and the rules for building its warehouse layers. Use `dataclasses.replace` to create a variant.

    Attributes:
        name: The input table name.
        columns: The columns of the cleaned layer.
        types: The type of each non-string cleaned column. Unparseable values become null.
        required: Columns that must be non-null after casting.
        allowed: The allowed values for a subset of the required columns.
        key: The natural key. Deduplication keeps the first valid row per key in file order.
        summarize: Aggregates cleaned rows to one row per `summary_key`.
    """

    name: str
    raw_layer: str
    cleaned_layer: str
    summary_layer: str
    columns: Sequence[str]
    types: Mapping[str, str]
    required: Sequence[str]
    allowed: Mapping[str, Sequence] = field(default_factory=dict)
    key: Sequence[str]
    summary_key: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]

    def type_of(self, column: str) -> str:
        return self.types.get(column, "string")

    @property
    def cleaned_types(self) -> dict[str, str]:
        return {name: self.type_of(name) for name in self.columns}


def medical_totals(cleaned: DataFrame) -> DataFrame:
    totals = (F.sum(column).alias(alias) for alias, column in MEDICAL_TOTALS.items())
    return cleaned.groupBy("province", "year").agg(*totals)


def indicator_totals(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("year", "category").agg(
        F.sum("indicator_value").alias("total_indicator_val"),
        avg("indicator_value").alias("avg_indicator_val"),
        count("*").alias("record_count"),
    )


def product_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("industry_type", "category").agg(
        count("*").alias("total_product_count"),
        count_distinct("product_name").alias("distinct_product_count"),
        F.min("approval_date").alias("earliest_approval_date"),
        F.max("approval_date").alias("latest_approval_date"),
    )


def quarterly_weather(cleaned: DataFrame) -> DataFrame:
    """Aggregate weather by quarter and region. `record_days` counts records (mostly monthly), not calendar days."""
    return cleaned.groupBy(
        quarter_label("record_date").alias("record_quarter"), "region"
    ).agg(
        avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("humidity").alias("avg_humidity"),
        F.sum("precipitation").alias("total_precipitation"),
        avg("wind_speed").alias("avg_wind_speed"),
        count("*").alias("record_days"),
    )


def monthly_articles(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(
        month_label("publish_date").alias("publish_month"), "content_type", "category"
    ).agg(
        count("*").alias("article_total"),
        count_distinct("source").alias("source_count"),
    )


MEDICAL = Dataset(
    name="medical_resources",
    raw_layer="ods_medical_resource",
    cleaned_layer="dwd_medical_resource",
    summary_layer="ads_medical_stat",
    columns=RAW_COLUMNS["medical_resources"],
    types={
        "year": "int",
        **dict.fromkeys(MEDICAL_COUNTS, "bigint"),
        **dict.fromkeys(MEDICAL_RATES, "double"),
    },
    required=("province", "year"),
    allowed={"year": MEDICAL_YEARS},
    key=("province", "year"),
    summary_key=("province", "year"),
    summarize=medical_totals,
)

INDICATORS = Dataset(
    name="health_statistics",
    raw_layer="ods_health_statistics",
    cleaned_layer="dwd_health_stat",
    summary_layer="ads_health_stat",
    columns=RAW_COLUMNS["health_statistics"],
    types={"year": "int", "indicator_value": "double"},
    required=("year", "category", "indicator_name", "indicator_value"),
    allowed={"year": INDICATOR_YEARS},
    key=("year", "category", "indicator_name"),
    summary_key=("year", "category"),
    summarize=indicator_totals,
)

INDUSTRY = Dataset(
    name="health_industry",
    raw_layer="ods_health_industry",
    cleaned_layer="dwd_health_industry",
    summary_layer="ads_health_industry",
    columns=RAW_COLUMNS["health_industry"],
    types={"approval_date": "date"},
    required=(
        "industry_id",
        "industry_type",
        "product_name",
        "category",
        "approval_date",
        "status",
    ),
    allowed={"industry_type": INDUSTRY_TYPES},
    key=("industry_id", "product_name", "approval_date"),
    summary_key=("industry_type", "category"),
    summarize=product_counts,
)

WEATHER = Dataset(
    name="weather_environment",
    raw_layer="ods_weather_environment",
    cleaned_layer="dwd_weather_environment",
    summary_layer="ads_weather_environment",
    columns=RAW_COLUMNS["weather_environment"],
    types={"record_date": "date", **dict.fromkeys(WEATHER_MEASURES, "double")},
    required=("record_date", "region", *WEATHER_MEASURES),
    key=("record_date", "region"),
    summary_key=("record_quarter", "region"),
    summarize=quarterly_weather,
)

_ARTICLE_COLUMNS = (
    "content_id",
    "content_type",
    "title",
    "category",
    "publish_date",
    "source",
    "source_url",
    "status",
)
ARTICLES = Dataset(
    name="portal_articles",
    raw_layer="ods_portal_contents",
    cleaned_layer="dwd_portal_contents",
    summary_layer="ads_portal_contents",
    columns=_ARTICLE_COLUMNS,
    types={"publish_date": "date"},
    required=_ARTICLE_COLUMNS,
    allowed={"content_type": CONTENT_TYPES, "status": ("published",)},
    key=("content_id",),
    summary_key=("publish_month", "content_type", "category"),
    summarize=monthly_articles,
)

DATASETS = {
    dataset.name: dataset
    for dataset in (MEDICAL, INDICATORS, INDUSTRY, WEATHER, ARTICLES)
}
