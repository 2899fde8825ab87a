"""DuckDB reference queries for cross-checking the profiling and payload manifest jobs."""

from wellstrata.functions.duckdb_sql import date, integer, number, strip_whitespace

_KEYS = {
    "medical_resources": "province, year",
    "health_statistics": "year, category, indicator_name",
    "health_industry": "industry_id, product_name, approval_date",
    "weather_environment": "record_date, region",
    "portal_articles": "content_id",
}

# Add a padding row with a null line number so an empty table's columns still appear in the result.
_CELLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, * FROM (SELECT * FROM {name} UNION ALL BY NAME SELECT NULL AS line_no)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))"""
    for name in _KEYS
)

MISSING_VALUES = f"""
SELECT dataset, column_name, count(line_no) AS row_count, count(line_no) - count(cell) AS null_count,
       count(*) FILTER ({strip_whitespace("cell")} = '') AS blank_count,
       count(*) FILTER ({strip_whitespace("cell")} IN ('无法确认', '未公开', '-', '--', '—', '...', '暂无', '无', 'NA', 'N/A'))
           AS sentinel_count,
       100 * (row_count - null_count - blank_count - sentinel_count) / greatest(row_count, 1) AS coverage_pct
FROM ({_CELLS}) GROUP BY dataset, column_name
"""

COLUMN_TYPES = f"""
SELECT dataset, column_name, count(nullif(cell, '')) AS value_count, count({integer("cell")}) AS integer_count,
       count({number("cell")}) AS number_count, count({date("cell")}) AS date_count,
       CASE value_count WHEN 0 THEN 'string' WHEN integer_count THEN 'bigint' WHEN number_count THEN 'double'
                        WHEN date_count THEN 'date' ELSE 'string' END AS inferred_type
FROM ({_CELLS}) GROUP BY dataset, column_name
"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, min(first_line) AS first_line_no, [{key}] AS key_values,
               sum(copies)::BIGINT AS row_count, count(*) AS version_count
        FROM (SELECT * EXCLUDE (line_no), min(line_no) AS first_line, count(*) AS copies FROM {name} GROUP BY ALL)
        WHERE {" AND ".join(f"length({column}) > 0" for column in key.split(", "))}
        GROUP BY {key} HAVING sum(copies) > 1"""
    for name, key in _KEYS.items()
)

PAYLOAD_HASHES = """
SELECT origin, payload_id, name, octet_length(bytes) AS size_bytes, sha256(bytes) AS sha256, count(*) AS deliveries
FROM (SELECT 'source_documents' AS origin, document_id AS payload_id, feed AS name, encode(payload) AS bytes
      FROM source_documents
      UNION ALL SELECT 'export_files', file_id, file_name, content FROM export_files
      UNION ALL SELECT 'crawled_pages', fetch_id, url, encode(body) FROM crawled_pages)
GROUP BY ALL
"""
