"""Tests for weather job output files and the error bound of approximate percentiles."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from hashlib import sha256

from tests.support.comparing import assert_rows, run_sql
from tests.support.examples import weather_response, weather_row
from tests.support.tables import (
    HOURLY_FIELDS,
    read_csv_rows,
    read_json_lines,
    read_json_rows,
    read_report,
)
from wellstrata.plans import weather
from wellstrata.plans.weather.duckdb_sql import HOURLY_READINGS

RESPONSES = [
    weather_response({"2025-08-01T00:00": 10.126}, retrieved_at=datetime(2026, 6, 2)),
    weather_response(
        {
            "2025-07-31T23:00": math.nan,
            "2025-08-01T00:00": 40.0,
            "2025-08-01T01:00": 20.0,
            "noon": 1.0,
        }
    ),
    weather_response({"2025-08-01T00:00": 99.0}, timezone="UTC"),
]


def test_rollup_writes_monthly_aggregates_readings_and_provenance(
    spark, inputs, many_partitions, tmp_path
):
    weather.weather_monthly_rollup(
        spark,
        inputs(weather_responses=[weather_response({"2026-01-01T00:00": 1.0})]),
        tmp_path,
    )
    responses = [*RESPONSES, {**RESPONSES[0], "response_id": 1}]
    monthly_df = weather.weather_monthly_rollup(
        spark, inputs(weather_responses=responses), tmp_path
    )
    expected = [
        ("2025-07", "甲市", None, None, None, None, 1),
        ("2025-08", "甲市", 15.063, 15.063, 30.126, 15.063, 2),
    ]
    assert_rows(monthly_df, expected)

    published_rows = read_csv_rows(tmp_path / "weather_environment.csv")
    rounded = [
        (row["record_date"], row["temperature"], row["wind_speed"])
        for row in published_rows
    ]
    assert rounded == [("2025-07", "", ""), ("2025-08", "15.1", "15.06")]
    assert len(read_csv_rows(tmp_path / "hourly_readings")) == 5
    assert [
        row["problem"] for row in read_csv_rows(tmp_path / "rejected_responses")
    ] == ["wrong_timezone"]

    json_by_id = {
        json.loads(line)["response_id"]: line
        for line in read_json_lines(tmp_path / "saved_responses")
    }
    manifest = {
        entry["response_id"]: entry["sha256"]
        for entry in read_json_rows(tmp_path / "response_manifest")
    }
    assert manifest == {
        response_id: sha256(json_by_id[response_id].encode()).hexdigest()
        for response_id in (1, 2)
    }

    totals = {
        "usable_responses": 2,
        "hourly_rows": 3,
        "duplicate_keys": 1,
        "invalid_months": 1,
        "missing_humidity": 1,
    }
    assert totals.items() <= read_report(tmp_path / "weather_report.json").items()
    assert [
        entry["region"] for entry in read_json_rows(tmp_path / "region_report")
    ] == ["甲市"]


def test_quarantine_writes_each_record_once(spark, inputs, tmp_path):
    records = [
        weather_row(temperature="-50"),
        weather_row("2025-13", "", "50.1", wind_speed="NaN"),
        weather_row(),
    ]
    rejected_df = weather.weather_row_quarantine(
        spark, inputs(weather_environment=records), tmp_path
    )
    violations = [
        "unreadable:record_date",
        "missing:region",
        "range:temperature",
        "unreadable:wind_speed",
    ]
    assert_rows(rejected_df, [(2, "2025-13", None, violations)])
    stored_df = spark.read.parquet(str(tmp_path / "weather_records")).select(
        "line_no", "verdict"
    )
    assert_rows(stored_df, [(1, "valid"), (2, "rejected"), (3, "valid")])


def test_percentile_rank_error_is_within_one_percent(spark, on_all_inputs):
    on_all_inputs(lambda data_dir, _: check_percentiles(spark, data_dir))


def check_percentiles(spark, data_dir):
    measures = "temperature, humidity, precipitation, wind_speed"
    query = f"SELECT strftime(record_time, '%Y-%m'), {measures} FROM ({HOURLY_READINGS}) WHERE record_time IS NOT NULL"
    values = defaultdict(list)
    for month, *readings in run_sql(query, data_dir).fetchall():
        for name, value in zip(HOURLY_FIELDS[1:], readings):
            if value is not None:
                values[month, name].append(value)

    estimates = weather.approx_weather_percentiles(spark, data_dir).collect()
    assert sorted((row.month, row.measure) for row in estimates) == sorted(values)
    for row in estimates:
        sorted_values = sorted(values[row.month, row.measure])
        assert row.value_count == len(sorted_values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            low_rank = bisect_left(sorted_values, estimate)
            high_rank = bisect_right(sorted_values, estimate)
            assert low_rank < high_rank
            assert (
                low_rank <= (quantile + 0.01) * len(sorted_values) + 1
                and high_rank >= (quantile - 0.01) * len(sorted_values) - 1
            )
