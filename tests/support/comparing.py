"""Assertions that compare job output with expected rows, ignoring row order."""

import inspect
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def assert_rows(df: DataFrame, expected: Iterable[tuple | dict]) -> None:
    """Assert that `df` has the expected rows, given as tuples in column order or dicts with at least its columns."""
    columns = df.columns
    expected_rows = [
        tuple(row[name] for name in columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    for actual_row, expected_row in zip(
        actual_rows, sorted(expected_rows, key=_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as DuckDB's result for `statement`."""
    expected = run_sql(statement, data_dir)
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes}\n{expected.columns}\n{expected_types}"
    assert_rows(df, expected.fetchall())


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(statement)


def run_job(
    job: Callable, spark: SparkSession, data_dir: str, output_dir: Path
) -> DataFrame:
    """Run a job, passing the test's `output_dir` if the job accepts one."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    return (
        job(spark, data_dir, output_dir=str(output_dir))
        if accepts_output_dir
        else job(spark, data_dir)
    )


def job_name(value) -> str:
    """Return a short pytest ID for a parametrized job, reference implementation or SQL statement."""
    return getattr(value, "__name__", "sql")


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
