"""DuckDB reference queries for cross-checking the weather jobs."""

from wellstrata.functions.duckdb_sql import date, apply_to_columns, number, text

_HOURLY_ARRAY_FIELDS = (
    "time",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)
_MISSING_ARRAY_CASES = " ".join(
    f"WHEN hourly.{name} IS NULL THEN '{name}'" for name in _HOURLY_ARRAY_FIELDS
)
_LENGTH_MISMATCH_CASES = " ".join(
    f"WHEN len(hourly.{name}) <> len(hourly.time) THEN '{name}'"
    for name in _HOURLY_ARRAY_FIELDS
)

_RESPONSE_CHECKS = f"""
SELECT DISTINCT ON (response_id) *, CASE {_MISSING_ARRAY_CASES} END AS missing, CASE {_LENGTH_MISMATCH_CASES} END AS uneven,
       CASE WHEN missing IS NOT NULL THEN 'missing_list' WHEN uneven IS NOT NULL THEN 'length_mismatch'
            WHEN timezone IS DISTINCT FROM 'Asia/Shanghai' THEN 'wrong_timezone' WHEN region IS NULL THEN 'no_region'
       END AS problem
FROM weather_responses
"""

RESPONSE_PROBLEMS = f"""
SELECT response_id, region, problem, coalesce(missing, uneven) AS field, len(hourly.time)::INT AS hours
FROM ({_RESPONSE_CHECKS})
"""

_FINITE = apply_to_columns(
    lambda name: f"CASE WHEN isfinite({name}) THEN {name} END",
    "temperature humidity precipitation wind_speed",
)

HOURLY_READINGS = rf"""
SELECT response_id, position::INT AS position,
       CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d') AND stamp >= '0001'
            THEN try_strptime(stamp, '%Y-%m-%dT%H:%M') END AS record_time,
       region, representative_station, latitude, longitude, {_FINITE}
FROM (SELECT * EXCLUDE (hourly), generate_subscripts(hourly.time, 1) AS position, unnest(hourly.time) AS stamp,
             unnest(hourly.temperature_2m) AS temperature, unnest(hourly.relative_humidity_2m) AS humidity,
             unnest(hourly.precipitation) AS precipitation, unnest(hourly.wind_speed_10m) AS wind_speed
      FROM ({_RESPONSE_CHECKS}) WHERE problem IS NULL)
"""

_MONTHLY_AGGREGATES = f"""
SELECT strftime(record_time, '%Y-%m') AS record_date, region, avg(temperature) AS temperature,
       avg(humidity) AS humidity, sum(precipitation) AS precipitation, avg(wind_speed) AS wind_speed, count(*) AS hours,
       [count(temperature), count(humidity), count(precipitation), count(wind_speed)] AS present
FROM (SELECT * FROM ({HOURLY_READINGS})
      JOIN (SELECT DISTINCT response_id, retrieved_at FROM weather_responses) USING (response_id)
      WHERE record_time IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY region, record_time ORDER BY retrieved_at DESC, response_id DESC, position DESC) = 1)
GROUP BY 1, 2
"""

MONTHLY_WEATHER = f"SELECT * EXCLUDE (present) FROM ({_MONTHLY_AGGREGATES})"

REGION_QUALITY = f"""
SELECT region, sum(hours)::BIGINT AS hourly_rows, count(*) AS monthly_rows,
       sum(hours - present[1])::BIGINT AS missing_temperature, sum(hours - present[2])::BIGINT AS missing_humidity,
       sum(hours - present[3])::BIGINT AS missing_precipitation, sum(hours - present[4])::BIGINT AS missing_wind_speed,
       count(*) - count(*) FILTER (temperature BETWEEN -50 AND 50 AND humidity BETWEEN 0 AND 100
                                   AND precipitation >= 0 AND wind_speed >= 0) AS invalid_months
FROM ({_MONTHLY_AGGREGATES}) GROUP BY region
"""

_BOUNDS = {
    "temperature": "BETWEEN -50 AND 50",
    "humidity": "BETWEEN 0 AND 100",
    "precipitation": ">= 0",
    "wind_speed": ">= 0",
}
_MEASURE_VIOLATIONS = ", ".join(
    f"""CASE WHEN {text(name)} IS NULL THEN 'missing:{name}' WHEN {number(name)} IS NULL THEN 'unreadable:{name}'
             WHEN NOT ({number(name)} {bounds}) THEN 'range:{name}' END"""
    for name, bounds in _BOUNDS.items()
)

QUARANTINED_RECORDS = f"""
SELECT line_no, {apply_to_columns(text, "record_date region")},
       list_filter([CASE WHEN {text("record_date")} IS NULL THEN 'missing:record_date'
                         WHEN {date("record_date")} IS NULL THEN 'unreadable:record_date' END,
                    CASE WHEN {text("region")} IS NULL THEN 'missing:region' END, {_MEASURE_VIOLATIONS}],
                   lambda violation: violation IS NOT NULL) AS violations
FROM weather_environment WHERE len(violations) > 0
"""
