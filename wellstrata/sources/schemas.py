"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql.types import StructType

MEDICAL_COUNTS = (
    "medical_health_institutions",
    "hospitals",
    "primary_healthcare_institutions",
    "specialized_public_health_institutions",
    "medical_health_beds",
    "hospital_beds",
    "primary_healthcare_beds",
    "health_technicians",
    "licensed_assistant_physicians",
    "registered_nurses",
    "permanent_population",
)
MEDICAL_RATES = (
    "beds_per_1000_people",
    "physicians_per_1000_people",
    "nurses_per_1000_people",
    "institutions_per_10000_people",
    "hospital_beds_share",
    "primary_institution_share",
)

# Columns of the five raw datasets, in CSV order. Every column is read as a string.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "medical_resources": (
        "record_id",
        "year",
        "province_code",
        "province",
        *MEDICAL_COUNTS,
        *MEDICAL_RATES,
        "source",
        "update_date",
    ),
    "health_statistics": (
        "year",
        "category",
        "indicator_name",
        "indicator_value",
        "unit",
        "source_url",
        "retrieved_date",
    ),
    "health_industry": (
        "industry_id",
        "industry_type",
        "product_name",
        "category",
        "registrant_region",
        "approval_date",
        "status",
        "source",
        "source_url",
    ),
    "weather_environment": (
        "record_date",
        "region",
        "temperature",
        "humidity",
        "precipitation",
        "wind_speed",
        "source",
    ),
    "portal_articles": (
        "content_id",
        "title",
        "content_type",
        "category",
        "publish_date",
        "source",
        "source_url",
        "summary",
        "content",
        "status",
        "security_level",
        "data_source",
    ),
}

# A row's position in its source file. Used to order rows with the same key during deduplication.
LINE_NO = "line_no"

# Fields for which an export's manifest can supply defaults, used when a record has no value of its own.
EXPORT_DEFAULTS = ("indicator_name", "unit", "source_url", "update_date")

TABLES: dict[str, dict[str, str]] = {
    **{
        name: {LINE_NO: "bigint", **dict.fromkeys(columns, "string")}
        for name, columns in RAW_COLUMNS.items()
    },
    "weather_responses": {
        "response_id": "bigint",
        "region": "string",
        "representative_station": "string",
        "latitude": "double",
        "longitude": "double",
        "retrieved_at": "timestamp_ntz",
        "timezone": "string",
        "hourly": "struct<time:array<string>,temperature_2m:array<double>,relative_humidity_2m:array<double>,"
        "precipitation:array<double>,wind_speed_10m:array<double>>",
    },
    "source_documents": {
        "document_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    "export_files": {
        "file_id": "bigint",
        "file_name": "string",
        "content": "binary",
        "in_manifest": "boolean",
        **dict.fromkeys(EXPORT_DEFAULTS, "string"),
    },
    "crawled_pages": {
        "fetch_id": "bigint",
        "url": "string",
        "site": "string",
        "site_name": "string",
        "content_type": "string",
        "page_kind": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "portal_content": {
        "content_id": "bigint",
        "content_type": "string",
        "category_id": "bigint",
        "title": "string",
        "summary": "string",
        "content": "string",
        "source": "string",
        "source_url": "string",
        "publishing_date": "date",
        "status": "int",
        "views": "int",
        "create_time": "timestamp_ntz",
        "update_time": "timestamp_ntz",
    },
    "data_resource": {
        "resource_id": "bigint",
        "resource_name": "string",
        "resource_type": "string",
        "category_id": "bigint",
        "department": "string",
        "source_type": "string",
        "file_format": "string",
        "storage_location": "string",
        "hdfs_path": "string",
        "record_count": "bigint",
        "update_frequency": "string",
        "update_time": "timestamp_ntz",
        "security_level": "string",
        "resource_status": "string",
        "description": "string",
        "create_time": "timestamp_ntz",
        "page_url": "string",
        "coverage_years": "string",
        "access_status": "string",
    },
    "catalog_categories": {
        "cate_id": "bigint",
        "cate_kind": "string",
        "cate_name": "string",
        "content_type": "string",
        "sort_rank": "int",
        "status": "int",
    },
    "application_info": {
        "app_id": "bigint",
        "app_name": "string",
        "app_desc": "string",
        "app_icon": "string",
        "app_url": "string",
        "sort_rank": "int",
        "status": "int",
    },
}


class InputError(ValueError):
    """Raised when a job's input is invalid, for example when a table or a required column is missing."""


def build_schema(column_types: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping of column names to SQL types."""
    return StructType.fromDDL(
        ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    )


def table_schema(name: str) -> StructType:
    return build_schema(TABLES[name])


def require_columns(
    available: Collection[str], required: Iterable[str], name: str
) -> None:
    if missing := [
        column for column in dict.fromkeys(required) if column not in available
    ]:
        raise InputError(
            f"Input {name} lacks the required columns {', '.join(missing)}"
        )
