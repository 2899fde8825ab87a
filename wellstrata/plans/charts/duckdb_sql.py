"""The chart tables in DuckDB SQL, for cross-checking the jobs."""

from wellstrata.plans.warehouse.duckdb_sql import CLEANED_ARTICLES, CLEANED_MEDICAL


def _total(column: str) -> str:
    return f"coalesce(sum({column}), 0)::BIGINT"


INSTITUTIONS_BY_REGION = f"""
SELECT province AS region, {_total("medical_health_institutions")} AS count FROM ({CLEANED_MEDICAL}) GROUP BY province
"""

INSTITUTIONS_BY_TYPE = f"""
SELECT unnest(['医院', '基层医疗卫生机构', '专业公共卫生机构']) AS name,
       unnest([{_total("hospitals")}, {_total("primary_healthcare_institutions")},
               {_total("specialized_public_health_institutions")}]) AS value
FROM ({CLEANED_MEDICAL})
"""

RESOURCES_BY_REGION = f"""
SELECT province AS region, {_total("medical_health_beds")} AS beds,
       {_total("licensed_assistant_physicians")} AS doctors, {_total("registered_nurses")} AS nurses
FROM ({CLEANED_MEDICAL}) GROUP BY province
"""

LATEST_RESOURCES_BY_REGION = f"""
SELECT province AS region, year, medical_health_institutions AS institutions, medical_health_beds AS beds,
       licensed_assistant_physicians AS doctors, registered_nurses AS nurses
FROM ({CLEANED_MEDICAL}) QUALIFY year = max(year) OVER (PARTITION BY province)
"""

CONTENT_TREND = f"""
SELECT strftime(publish_date, '%Y-%m') AS month, count(*) FILTER (content_type = 'news') AS news,
       count(*) FILTER (content_type = 'policy') AS policy, count(*) FILTER (content_type = 'knowledge') AS knowledge
FROM ({CLEANED_ARTICLES}) GROUP BY 1
"""

DATASETS_BY_CATEGORY = """
SELECT cate_id, row_number() OVER (ORDER BY sort_rank NULLS FIRST, cate_id)::INT AS position, cate_name AS name,
       (SELECT count(*) FROM data_resource WHERE category_id = cate_id AND resource_status = '已发布') AS value
FROM catalog_categories WHERE cate_kind = 'resource' AND status = 1
"""

_FILES = {
    "institution_by_region": (INSTITUTIONS_BY_REGION, "region,count"),
    "institution_type": (INSTITUTIONS_BY_TYPE, "name,value"),
    "medical_resources": (RESOURCES_BY_REGION, "region,beds,doctors,nurses"),
    "content_trend": (CONTENT_TREND, "month,news,policy,knowledge"),
    "resource_category": (DATASETS_BY_CATEGORY, "name,value"),
}

CHART_FILE_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{chart}' AS chart, '{header}' AS header, count(*) AS row_count,
               {_total(" + ".join(header.split(",")[1:]))} AS total,
               row_count > 0 AND (chart <> 'institution_type' OR total > 1000000) AS ok
        FROM ({rows})""" for chart, (rows, header) in _FILES.items()
)


def _build_series_sql(chart: str) -> str:
    rows, header = _FILES[chart]
    columns = header.split(",")
    arrays = ", ".join(
        f"'{name}': coalesce(list({name} ORDER BY {columns[0]}), [])"
        for name in columns
    )
    return f"SELECT '{chart}' AS chart, to_json({{{arrays}}})::VARCHAR AS payload FROM ({rows})"


def _build_slices_sql(chart: str, order: str) -> str:
    slices = f"coalesce(list({{'name': name, 'value': value}} ORDER BY {order}), [])"
    return f"SELECT '{chart}' AS chart, to_json({slices})::VARCHAR AS payload FROM ({_FILES[chart][0]})"


CHART_DOCUMENTS = " UNION ALL ".join(
    [
        *map(
            _build_series_sql,
            ["institution_by_region", "medical_resources", "content_trend"],
        ),
        _build_slices_sql(
            "institution_type",
            "list_position(['医院', '基层医疗卫生机构', '专业公共卫生机构'], name)",
        ),
        _build_slices_sql("resource_category", "position"),
    ]
)
