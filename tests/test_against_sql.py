"""Check that every job with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from tests.support.comparing import assert_matches_sql, job_name, run_job
from wellstrata import streaming
from wellstrata.plans import (
    articles,
    charts,
    medical,
    portal,
    quality,
    warehouse,
    weather,
)
from wellstrata.plans.articles import duckdb_sql as article_sql
from wellstrata.plans.charts import duckdb_sql as chart_sql
from wellstrata.plans.medical import duckdb_sql as medical_sql
from wellstrata.plans.portal import duckdb_sql as portal_sql
from wellstrata.plans.quality import duckdb_sql as quality_sql
from wellstrata.plans.warehouse import duckdb_sql as warehouse_sql
from wellstrata.plans.weather import duckdb_sql as weather_sql
from wellstrata.streaming import duckdb_sql as stream_sql

CASES = [
    (warehouse.medical_warehouse, warehouse_sql.MEDICAL_TOTALS),
    (warehouse.indicator_warehouse, warehouse_sql.INDICATOR_TOTALS),
    (warehouse.industry_warehouse, warehouse_sql.PRODUCT_COUNTS),
    (warehouse.weather_warehouse, warehouse_sql.QUARTERLY_WEATHER),
    (warehouse.article_warehouse, warehouse_sql.MONTHLY_ARTICLES),
    (warehouse.warehouse_refresh_all, warehouse_sql.LAYER_COUNTS),
    (warehouse.warehouse_rejection_report, warehouse_sql.REJECTIONS_BY_RULE),
    (warehouse.medical_table_chain, warehouse_sql.TYPED_MEDICAL),
    (warehouse.indicator_table_chain, warehouse_sql.TYPED_INDICATORS),
    (warehouse.industry_table_chain, warehouse_sql.TYPED_PRODUCTS),
    (warehouse.weather_table_chain, warehouse_sql.TYPED_WEATHER),
    (warehouse.article_table_chain, warehouse_sql.TYPED_ARTICLES),
    (weather.weather_monthly_rollup, weather_sql.MONTHLY_WEATHER),
    (weather.weather_region_report, weather_sql.REGION_QUALITY),
    (weather.weather_row_quarantine, weather_sql.QUARANTINED_RECORDS),
    (weather.weather_hourly_flatten, weather_sql.HOURLY_READINGS),
    (weather.weather_response_validation, weather_sql.RESPONSE_PROBLEMS),
    (medical.medical_grid_completion, medical_sql.PROVINCE_YEAR_GRID),
    (medical.medical_province_profile, medical_sql.PROVINCE_PROFILE),
    (medical.medical_null_policy_filter, medical_sql.ROWS_KEPT_BY_NULL_POLICY),
    (medical.medical_parts_vs_whole, medical_sql.INSTITUTION_TOTAL_RECONCILIATION),
    (medical.medical_validation_report, medical_sql.VALIDATION_METRICS),
    (articles.article_monthly_activity, article_sql.MONTHLY_ACTIVITY),
    (articles.article_clean, article_sql.CLEANED_ARTICLE_FILE),
    (articles.article_cleaning_report, article_sql.CLEANING_METRICS),
    (articles.article_row_outcomes, article_sql.ROW_OUTCOMES),
    (articles.article_field_normalize, article_sql.NORMAL_FIELDS),
    (articles.article_csv_round_trip, article_sql.DELIVERED_ARTICLES),
    (portal.resource_register_upsert, portal_sql.CATALOG_AFTER_REGISTRATION),
    (portal.catalog_orphan_check, portal_sql.CATEGORY_PROBLEMS),
    (portal.content_bulk_import, portal_sql.CONTENT_AFTER_IMPORT),
    (portal.content_upsert_by_url, portal_sql.CONTENT_AFTER_MERGE),
    (portal.article_portal_publish, portal_sql.TABLES_AFTER_PUBLISHING),
    (portal.admin_content_list, portal_sql.EDITOR_ARTICLE_LIST),
    (portal.content_list_page, portal_sql.SECOND_LIST_PAGES),
    (portal.content_topic_filter, portal_sql.ARTICLES_BY_TOPIC),
    (portal.home_latest_contents, portal_sql.HOME_PAGE_ARTICLES),
    (portal.admin_resource_list, portal_sql.EDITOR_RESOURCE_LIST),
    (portal.portal_counters, portal_sql.COUNTERS),
    (portal.public_resource_pages, portal_sql.PUBLIC_CATALOG_PAGES),
    (portal.resource_list_page, portal_sql.FIRST_CATALOG_PAGE),
    (charts.chart_bridge_refresh, chart_sql.CHART_FILE_SUMMARY),
    (charts.chart_json_payloads, chart_sql.CHART_DOCUMENTS),
    (charts.chart_content_trend, chart_sql.CONTENT_TREND),
    (charts.chart_institution_by_region, chart_sql.INSTITUTIONS_BY_REGION),
    (charts.chart_institution_type, chart_sql.INSTITUTIONS_BY_TYPE),
    (charts.chart_latest_year_resources, chart_sql.LATEST_RESOURCES_BY_REGION),
    (charts.chart_medical_resources, chart_sql.RESOURCES_BY_REGION),
    (charts.chart_resource_category, chart_sql.DATASETS_BY_CATEGORY),
    (quality.column_type_profile, quality_sql.COLUMN_TYPES),
    (quality.duplicate_key_report, quality_sql.DUPLICATE_KEYS),
    (quality.missing_value_profile, quality_sql.MISSING_VALUES),
    (quality.payload_manifest, quality_sql.PAYLOAD_HASHES),
    (streaming.stream_article_monthly, stream_sql.ARTICLES_PER_MONTH_AND_TYPE),
    (streaming.stream_indicator_upsert, stream_sql.CURRENT_INDICATORS),
    (streaming.stream_weather_monthly, weather_sql.MONTHLY_WEATHER),
]


@pytest.mark.parametrize(("job", "statement"), CASES, ids=job_name)
def test_job_matches_sql(spark, on_all_inputs, job, statement):
    on_all_inputs(
        lambda data_dir, output_dir: assert_matches_sql(
            run_job(job, spark, data_dir, output_dir), statement, data_dir
        )
    )
