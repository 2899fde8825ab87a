"""Helpers for writing input tables and reading job outputs without Spark."""

import csv
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wellstrata.sources.schemas import TABLES

HOURLY_FIELDS = (
    "time",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)

_HOURLY_TYPE = pa.struct(
    {
        name: pa.list_(pa.string() if name == "time" else pa.float64())
        for name in HOURLY_FIELDS
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Missing columns are null, except the first, which defaults to the 1-based row number."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES.get(dtype, _HOURLY_TYPE)
            for column, dtype in TABLES[name].items()
        }
    )
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ],
        schema,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_csv_input(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as csv_file:
        csv.writer(csv_file).writerows([header, *rows])
    return str(path)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of all CSV part files in `folder`, in filename order."""
    rows = []
    for part in sorted(Path(folder).glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_lines(folder: Path) -> list[str]:
    return [
        line.decode()
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def read_json_rows(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_json_lines(folder)]


def read_report(path: Path) -> dict:
    return json.loads(Path(path).read_text("utf-8"))
