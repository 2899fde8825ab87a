"""Refresh multiple datasets in a single resumable run."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, astuple, fields
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wellstrata.plans.warehouse.datasets import DATASETS, Dataset
from wellstrata.plans.warehouse.layers import LayerCounts, refresh_dataset
from wellstrata.session import run_concurrently
from wellstrata.sources import storage
from wellstrata.sources.csv_files import save_csv
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import InputError, require_columns
from wellstrata.sources.scratch import resolve_output_folder
from wellstrata.sources.tables import get_source_columns

_REPORT_SCHEMA = ", ".join(
    [
        "dataset string",
        *(f"{field.name} bigint" for field in fields(LayerCounts)),
        "layers_ok boolean",
    ]
)


def warehouse_refresh_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str] = tuple(DATASETS),
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the layers of the selected datasets concurrently and reconcile their row counts.

    All inputs are checked for required columns before any layer is written. Rerunning with the same `run_id`
    skips completed datasets and fully rebuilds the rest; without a `run_id`, all are rebuilt.
    The counts are also written to `layer_counts`.
    """
    if unknown := [name for name in datasets if name not in DATASETS]:
        raise InputError(
            f"Unknown datasets {', '.join(unknown)}; choose from {', '.join(DATASETS)}"
        )
    selected = [DATASETS[name] for name in dict.fromkeys(datasets)]
    for dataset in selected:
        require_columns(
            get_source_columns(spark, data_dir, dataset.name),
            dataset.required,
            dataset.name,
        )

    warehouse_dir = resolve_output_folder(spark, output_dir, "warehouse")
    refresh = partial(
        _refresh_once, spark, data_dir, warehouse_dir, run_id or uuid4().hex
    )
    results = run_concurrently(
        spark, *(partial(refresh, dataset) for dataset in selected)
    )

    rows = [
        (d.name, *astuple(counts), _layer_counts_are_valid(d, counts))
        for d, counts in zip(selected, results)
    ]
    report = literal_table(spark, rows, _REPORT_SCHEMA)
    save_csv(report.coalesce(1), storage.join_path(warehouse_dir, "layer_counts"))
    return report


def _layer_counts_are_valid(dataset: Dataset, counts: LayerCounts) -> bool:
    """Check that no layer adds rows and that aggregation reduces the row count unless grouped by the natural key."""
    max_summary_rows = (
        counts.dwd_rows if dataset.summary_key == dataset.key else counts.dwd_rows - 1
    )
    return counts.dwd_rows <= counts.ods_rows and counts.ads_rows <= max_summary_rows


def _refresh_once(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    run_id: str,
    dataset: Dataset,
) -> LayerCounts:
    marker_path = storage.join_path(warehouse_dir, "_finished", dataset.name)
    last_run = _read_marker(spark, marker_path)
    if last_run.get("run_id") == run_id:
        return LayerCounts(**last_run["counts"])
    # Clear the completion marker first so a partially overwritten layer is never treated as complete.
    storage.write_small_file(spark, marker_path, "")
    counts = refresh_dataset(spark, dataset, data_dir, warehouse_dir)
    storage.write_small_file(
        spark, marker_path, json.dumps({"run_id": run_id, "counts": asdict(counts)})
    )
    return counts


def _read_marker(spark: SparkSession, marker_path: str) -> dict:
    try:
        return (
            json.loads(storage.read_small_file(spark, marker_path))
            if storage.exists(spark, marker_path)
            else {}
        )
    except ValueError:
        return {}
