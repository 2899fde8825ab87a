"""The checks and views of medical resources in DuckDB SQL, for cross-checking the jobs."""

from wellstrata.functions.duckdb_sql import apply_to_columns, integer, number, text
from wellstrata.plans.warehouse.duckdb_sql import (
    CLEANED_MEDICAL,
    VALID_MEDICAL,
    deduplicate_by_key,
)

_COMPLETE = f"""{VALID_MEDICAL} AND hospital_beds IS NOT NULL AND licensed_assistant_physicians IS NOT NULL
    AND registered_nurses IS NOT NULL AND medical_health_institutions IS NOT NULL"""

PROVINCE_PROFILE = f"""
SELECT province, avg(hospital_beds) AS avg_beds, max(hospital_beds) AS max_beds, min(hospital_beds) AS min_beds,
       sum(licensed_assistant_physicians)::BIGINT AS total_doctors, avg(licensed_assistant_physicians) AS avg_doctors,
       sum(registered_nurses)::BIGINT AS total_nurses, avg(registered_nurses) AS avg_nurses,
       sum(medical_health_institutions)::BIGINT AS total_institutions,
       avg(medical_health_institutions) AS avg_institutions, count(*) AS year_count
FROM ({deduplicate_by_key(_COMPLETE, "province, year")}) GROUP BY province
"""

PROVINCE_YEAR_GRID = f"""
WITH cleaned AS ({CLEANED_MEDICAL})
SELECT province, year::INT AS year, line_no IS NOT NULL AS reported, medical_health_institutions AS institutions,
       medical_health_beds AS beds, permanent_population AS population
FROM (SELECT DISTINCT province, unnest(range(2014, 2024)) AS year FROM cleaned) LEFT JOIN cleaned USING (province, year)
"""

INSTITUTION_TOTAL_RECONCILIATION = f"""
SELECT year, count(gap) AS compared_rows, count(*) - count(gap) AS skipped_rows,
       coalesce(sum(parts + gap), 0)::BIGINT AS whole_total, coalesce(sum(whole - gap), 0)::BIGINT AS parts_total,
       coalesce(sum(gap), 0)::BIGINT AS difference, count(*) FILTER (gap < 0) AS exceeding_rows
FROM (SELECT year, medical_health_institutions AS whole,
             hospitals + primary_healthcare_institutions + specialized_public_health_institutions AS parts,
             whole - parts AS gap
      FROM ({CLEANED_MEDICAL}))
GROUP BY year
"""

_ROWS_WITH_KEY_COUNT = f"""
SELECT *, list_count([record_id, year, province]) AS known
FROM (SELECT * REPLACE ({apply_to_columns(text, "record_id year province")}) FROM medical_resources)
"""

ROWS_KEPT_BY_NULL_POLICY = f"""
SELECT 'all' AS policy, line_no, record_id, year, province FROM ({_ROWS_WITH_KEY_COUNT}) WHERE known > 0
UNION ALL
SELECT 'any', line_no, record_id, year, province FROM ({_ROWS_WITH_KEY_COUNT}) WHERE known = 3
"""

_NEGATIVE_COUNTS = ", ".join(
    f'count(*) FILTER ({integer(name)} < 0) AS "negative:{name}"'
    for name in """medical_health_institutions hospitals primary_healthcare_institutions medical_health_beds
                   health_technicians permanent_population""".split()
)
_OUT_OF_RANGE_COUNTS = ", ".join(
    f'count(*) FILTER ({number(name)} NOT BETWEEN 0 AND 1) AS "out_of_range:{name}"'
    for name in ("hospital_beds_share", "primary_institution_share")
)

VALIDATION_METRICS = f"""
SELECT * FROM (
    SELECT count(*) AS row_count, count(DISTINCT province) AS province_count,
           10 * count(DISTINCT province) AS expected_row_count,
           min({integer("year")}) AS year_min, max({integer("year")}) AS year_max,
           count(record_id) - count(DISTINCT record_id) AS duplicate_record_ids,
           count(*) FILTER (known = 0) AS identity_all_null, count(*) FILTER (known < 3) AS identity_any_null,
           {_NEGATIVE_COUNTS}, {_OUT_OF_RANGE_COUNTS}
    FROM ({_ROWS_WITH_KEY_COUNT}))
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
"""
