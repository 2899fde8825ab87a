"""Output writers that collect row counts during the write, so reports need no second scan."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wellstrata.sources import storage

log = logging.getLogger(__name__)

Counts = dict[str, int]


def counting(
    rows: DataFrame, write: Callable[[DataFrame], Any], **counts: Column
) -> Counts:
    """Run `write(rows)` and return the row count under the key `rows`, along with any extra aggregates in `counts`.

    `write` must not shuffle. Spark counts each task of the final stage exactly once, but an earlier stage
    is double-counted if it is recomputed after executor loss.
    """
    observation = Observation()
    metrics = {"rows": count("*"), **counts}
    write(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return {name: value or 0 for name, value in observation.get.items()}


def write_parquet(rows: DataFrame, folder: str, **counts: Column) -> Counts:
    return counting(
        rows, lambda df: df.write.parquet(folder, mode="overwrite"), **counts
    )


def write_json(rows: DataFrame, folder: str, **counts: Column) -> Counts:
    """Overwrite `folder` with `rows` as JSON Lines, including null fields."""

    def write(df: DataFrame) -> None:
        df.write.json(folder, mode="overwrite", ignoreNullFields=False)

    return counting(rows, write, **counts)


def overwrite_table(rows: DataFrame, table: str) -> Counts:
    """Overwrite the data in a catalog table, preserving its definition. Columns are matched by name."""
    aligned_df = rows.select(rows.sparkSession.table(table).columns)
    return counting(aligned_df, lambda df: df.write.insertInto(table, overwrite=True))


def append_to_database(
    rows: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    connections: int = 8,
) -> Counts:
    """Append to a table over JDBC, limiting concurrent `connections` to avoid overloading the database.

    Each connection commits independently, so unlike a `StoredTable` write, the load is not atomic.
    """
    return counting(
        rows.repartition(connections),
        lambda df: df.write.jdbc(url, table, "append", dict(properties)),
    )


def write_report(spark: SparkSession, path: str, metrics: Mapping[str, Any]) -> None:
    """Log a job's summary metrics and write them to a single JSON file."""
    log.info("%s: %s", path, json.dumps(metrics, ensure_ascii=False, default=str))
    storage.write_small_file(
        spark, path, json.dumps(metrics, ensure_ascii=False, default=str) + "\n"
    )
