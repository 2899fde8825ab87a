"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

Rows that a job reads more than once are written there as Parquet. Unlike a cache they outlive any executor,
and later steps get column pruning and true sizes to plan with.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from wellstrata.sources import storage
from wellstrata.sources.sinks import Counts, write_parquet

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_intermediate_folders: set[str] = set()
# Folders created so far by the innermost running function decorated with `frees_stages`.
_staging_folders: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "stages", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wellstrata-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return (
        storage.join_path(output_dir) if output_dir else _unique_folder_path(spark, job)
    )


def new_intermediate_folder(spark: SparkSession, label: str) -> str:
    """Register and return a folder path for data that is only needed until the job's result has been consumed."""
    folder = _unique_folder_path(spark, f"intermediate/{label}")
    _intermediate_folders.add(folder)
    _register_staging_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once and return a DataFrame that reads the stored result."""
    folder = new_intermediate_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_counted(
    rows: DataFrame, label: str, **counts: Column
) -> tuple[DataFrame, Counts]:
    """Like `materialize`, but also return the row count and any extra `counts` observed during the write."""
    folder = new_intermediate_folder(rows.sparkSession, label)
    metrics = write_parquet(rows, folder, **counts)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), metrics


def frees_stages(step: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate `step` to delete its intermediate folders on exit, except those the returned DataFrame still reads."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created_folders, result = {}, None
        token = _staging_folders.set(created_folders)
        try:
            result = step(*args, **kwargs)
            return result
        finally:
            _staging_folders.reset(token)
            input_files = (
                result.inputFiles()
                if created_folders and isinstance(result, DataFrame)
                else []
            )
            names_in_use = {
                name for file in input_files for name in file.split("/")[:-1]
            }
            for folder, spark in created_folders.items():
                if folder.rpartition("/")[2] in names_in_use:
                    _register_staging_folder(spark, folder)
                elif folder in _intermediate_folders:
                    _remove(spark, folder)

    return wrapper


def remove_intermediates(spark: SparkSession) -> None:
    """Delete the intermediate folders created by this process. DataFrames that read them become unusable."""
    for folder in list(_intermediate_folders):
        _remove(spark, folder)


class IterationCheckpointer:
    """Truncates the lineage of an iterative job after each iteration, keeping only the latest checkpoint on disk."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._folder: str | None = None

    def advance(self, rows: DataFrame, **counts: Column) -> tuple[DataFrame, Counts]:
        """Checkpoint `rows`. `counts` are observed during the write, so a convergence check needs no extra job."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = new_intermediate_folder(spark, self._label)
        metrics = write_parquet(rows, self._folder, **counts)
        if previous_folder:
            _remove(spark, previous_folder)
        return spark.read.schema(rows.schema).parquet(self._folder), metrics


def _register_staging_folder(spark: SparkSession, folder: str) -> None:
    if (created_folders := _staging_folders.get()) is not None:
        created_folders[folder] = spark


def _unique_folder_path(spark: SparkSession, label: str) -> str:
    run_folder = f"wellstrata-{spark.sparkContext.applicationId}"
    return storage.join_path(
        shared_folder(spark), run_folder, f"{label}-{uuid4().hex[:12]}"
    )


def _remove(spark: SparkSession, folder: str) -> None:
    _intermediate_folders.remove(folder)
    storage.remove_folder(spark, folder)
