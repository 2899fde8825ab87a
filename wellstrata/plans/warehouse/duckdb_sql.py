"""DuckDB reference queries for cross-checking the warehouse jobs."""

from wellstrata.functions.duckdb_sql import (
    date,
    apply_to_columns,
    integer,
    number,
    text,
)

_COUNTS = """medical_health_institutions hospitals primary_healthcare_institutions
    specialized_public_health_institutions medical_health_beds hospital_beds primary_healthcare_beds
    health_technicians licensed_assistant_physicians registered_nurses permanent_population"""
_RATES = """beds_per_1000_people physicians_per_1000_people nurses_per_1000_people institutions_per_10000_people
    hospital_beds_share primary_institution_share"""

VALID_MEDICAL = f"""
SELECT * FROM (
    SELECT line_no, {apply_to_columns(text, "record_id")}, try_cast({integer("year")} AS INT) AS year,
           {apply_to_columns(text, "province_code province")}, {apply_to_columns(integer, _COUNTS)}, {apply_to_columns(number, _RATES)},
           {apply_to_columns(text, "source update_date")}
    FROM medical_resources)
WHERE province IS NOT NULL AND year BETWEEN 2014 AND 2023
"""

VALID_INDICATORS = f"""
SELECT * FROM (
    SELECT line_no, try_cast({integer("year")} AS INT) AS year, category, indicator_name,
           {apply_to_columns(number, "indicator_value")}, {apply_to_columns(text, "unit source_url retrieved_date")}
    FROM health_statistics)
WHERE year BETWEEN 1990 AND 2025 AND category <> '' AND indicator_name <> '' AND indicator_value IS NOT NULL
"""

VALID_PRODUCTS = f"""
SELECT * FROM (
    SELECT line_no, industry_id, industry_type, product_name, category, {apply_to_columns(text, "registrant_region")},
           {apply_to_columns(date, "approval_date")}, status, {apply_to_columns(text, "source source_url")}
    FROM health_industry)
WHERE industry_id <> '' AND product_name <> '' AND category <> '' AND status <> '' AND approval_date IS NOT NULL
  AND industry_type IN ('医疗器械', '药品制造', '药品研发')
"""

VALID_WEATHER = f"""
SELECT * FROM (
    SELECT line_no, {apply_to_columns(date, "record_date")}, region,
           {apply_to_columns(number, "temperature humidity precipitation wind_speed")}, {apply_to_columns(text, "source")}
    FROM weather_environment)
WHERE region <> '' AND record_date IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  AND precipitation IS NOT NULL AND wind_speed IS NOT NULL
"""

VALID_ARTICLES = f"""
SELECT * FROM (
    SELECT line_no, content_id, content_type, title, category, {apply_to_columns(date, "publish_date")}, source, source_url, status
    FROM portal_articles)
WHERE content_id <> '' AND title <> '' AND category <> '' AND source <> '' AND source_url <> ''
  AND content_type IN ('knowledge', 'news', 'policy') AND status = 'published' AND publish_date IS NOT NULL
"""


def deduplicate_by_key(query: str, key: str) -> str:
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no) = 1"


CLEANED_MEDICAL = deduplicate_by_key(VALID_MEDICAL, "province, year")
CLEANED_INDICATORS = deduplicate_by_key(
    VALID_INDICATORS, "year, category, indicator_name"
)
CLEANED_PRODUCTS = deduplicate_by_key(
    VALID_PRODUCTS, "industry_id, product_name, approval_date"
)
CLEANED_WEATHER = deduplicate_by_key(VALID_WEATHER, "record_date, region")
CLEANED_ARTICLES = deduplicate_by_key(VALID_ARTICLES, "content_id")

TYPED_MEDICAL = (
    f"SELECT * EXCLUDE (line_no) FROM ({VALID_MEDICAL}) WHERE record_id IS NOT NULL"
)
TYPED_INDICATORS = f"SELECT DISTINCT * EXCLUDE (line_no) FROM ({VALID_INDICATORS})"
TYPED_PRODUCTS = f"SELECT DISTINCT * EXCLUDE (line_no) FROM ({VALID_PRODUCTS})"
TYPED_WEATHER = f"SELECT DISTINCT * EXCLUDE (line_no) FROM ({VALID_WEATHER})"
TYPED_ARTICLES = f"SELECT DISTINCT * EXCLUDE (line_no) FROM ({VALID_ARTICLES})"

MEDICAL_TOTALS = f"""
SELECT province, year, medical_health_institutions AS total_institutions, medical_health_beds AS total_beds,
       licensed_assistant_physicians AS total_doctors, registered_nurses AS total_nurses
FROM ({CLEANED_MEDICAL})
"""

INDICATOR_TOTALS = f"""
SELECT year, category, sum(indicator_value) AS total_indicator_val, avg(indicator_value) AS avg_indicator_val,
       count(*) AS record_count
FROM ({CLEANED_INDICATORS}) GROUP BY ALL
"""

PRODUCT_COUNTS = f"""
SELECT industry_type, category, count(*) AS total_product_count, count(DISTINCT product_name) AS distinct_product_count,
       min(approval_date) AS earliest_approval_date, max(approval_date) AS latest_approval_date
FROM ({CLEANED_PRODUCTS}) GROUP BY ALL
"""

QUARTERLY_WEATHER = f"""
SELECT printf('%04d-Q%d', year(record_date), quarter(record_date)) AS record_quarter, region,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS avg_humidity, sum(precipitation) AS total_precipitation, avg(wind_speed) AS avg_wind_speed,
       count(*) AS record_days
FROM ({CLEANED_WEATHER}) GROUP BY ALL
"""

MONTHLY_ARTICLES = f"""
SELECT strftime(publish_date, '%Y-%m') AS publish_month, content_type, category, count(*) AS article_total,
       count(DISTINCT source) AS source_count
FROM ({CLEANED_ARTICLES}) GROUP BY ALL
"""

_LAYERS = {
    "medical_resources": (VALID_MEDICAL, CLEANED_MEDICAL, MEDICAL_TOTALS),
    "health_statistics": (VALID_INDICATORS, CLEANED_INDICATORS, INDICATOR_TOTALS),
    "health_industry": (VALID_PRODUCTS, CLEANED_PRODUCTS, PRODUCT_COUNTS),
    "weather_environment": (VALID_WEATHER, CLEANED_WEATHER, QUARTERLY_WEATHER),
    "portal_articles": (VALID_ARTICLES, CLEANED_ARTICLES, MONTHLY_ARTICLES),
}
_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, (SELECT count(*) FROM {name}) AS ods_rows,
               (SELECT count(*) FROM ({valid_sql})) AS valid,
               (SELECT count(*) FROM ({cleaned_sql})) AS dwd_rows, (SELECT count(*) FROM ({summary_sql})) AS ads_rows"""
    for name, (valid_sql, cleaned_sql, summary_sql) in _LAYERS.items()
)

LAYER_COUNTS = f"""
SELECT dataset, ods_rows, ods_rows - valid AS rejected_rows, valid - dwd_rows AS duplicate_rows, dwd_rows, ads_rows,
       dwd_rows <= ods_rows AND (ads_rows < dwd_rows OR dataset = 'medical_resources' AND ads_rows = dwd_rows)
           AS layers_ok
FROM ({_ROW_COUNTS})
"""


def _build_rule_sql(column: str, read=text, allowed: str = "IS NOT NULL") -> str:
    return f"""WHEN {text(column)} IS NULL THEN 'missing:{column}'
               WHEN {read(column)} IS NULL THEN 'unreadable:{column}'
               WHEN NOT {read(column)} {allowed} THEN 'not_allowed:{column}'"""


def _parse_year(value: str) -> str:
    return f"try_cast({integer(value)} AS INT)"


_RULES = {
    "medical_resources": [
        _build_rule_sql("province"),
        _build_rule_sql("year", _parse_year, "BETWEEN 2014 AND 2023"),
    ],
    "health_statistics": [
        _build_rule_sql("year", _parse_year, "BETWEEN 1990 AND 2025"),
        *map(_build_rule_sql, ["category", "indicator_name"]),
        _build_rule_sql("indicator_value", number),
    ],
    "health_industry": [
        _build_rule_sql("industry_id"),
        _build_rule_sql(
            "industry_type", text, "IN ('医疗器械', '药品制造', '药品研发')"
        ),
        *map(_build_rule_sql, ["product_name", "category"]),
        _build_rule_sql("approval_date", date),
        _build_rule_sql("status"),
    ],
    "weather_environment": [
        _build_rule_sql("record_date", date),
        _build_rule_sql("region"),
        *(
            _build_rule_sql(measure, number)
            for measure in ["temperature", "humidity", "precipitation", "wind_speed"]
        ),
    ],
    "portal_articles": [
        _build_rule_sql("content_id"),
        _build_rule_sql("content_type", text, "IN ('knowledge', 'news', 'policy')"),
        *map(_build_rule_sql, ["title", "category"]),
        _build_rule_sql("publish_date", date),
        *map(_build_rule_sql, ["source", "source_url"]),
        _build_rule_sql("status", text, "= 'published'"),
    ],
}

REJECTIONS_BY_RULE = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, violation, count(*) AS row_count, min(line_no) AS first_line_no
        FROM (SELECT line_no, CASE {" ".join(rules)} END AS violation FROM {name})
        WHERE violation IS NOT NULL GROUP BY violation"""
    for name, rules in _RULES.items()
)
