"""File output for formats that have no Spark writer. Each task writes one file to the shared file system.

Files are written under a temporary name and renamed once complete, and a retried task overwrites its file with the
same rows. The manifest is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wellstrata.llm.batches import use_small_batches
from wellstrata.sources import storage
from wellstrata.sources.task_storage import resolve_path_on_executor

MANIFEST = "manifest.json"


class CorruptFileError(ValueError):
    """Raised when a file is malformed or fails checksum validation."""


def write_task_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    write_fn: Callable[[Iterator[pa.RecordBatch], BinaryIO], dict[str, Any]],
) -> list[dict[str, Any]]:
    """Call `write_fn` for each non-empty partition and record the returned metadata and `file` name in the manifest.

    `folder` must be new or empty to avoid mixing the output with files from an earlier run.
    """
    spark = df.sparkSession
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    location = storage.absolute_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():07d}{suffix}"
        fs, path = resolve_path_on_executor(location)
        fs.create_dir(path)
        temp_path = posixpath.join(
            path, f".{file_name}.attempt-{task_context.taskAttemptId()}"
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            metadata = write_fn(chain([first_batch], batches), stream)
        fs.move(temp_path, posixpath.join(path, file_name))
        yield pa.record_batch({"entry": [json.dumps({"file": file_name, **metadata})]})

    use_small_batches(spark)
    entries = [
        json.loads(row.entry)
        for row in df.mapInArrow(write_partition, "entry string").collect()
    ]
    storage.write_small_file(
        spark, storage.join_path(folder, MANIFEST), json.dumps(entries, indent=1)
    )
    return entries


def read_manifest(spark: SparkSession, folder: str) -> list[dict[str, Any]]:
    """Return one manifest entry per file, in partition order, with its absolute `path` added."""
    entries = json.loads(
        storage.read_small_file(spark, storage.join_path(folder, MANIFEST))
    )
    location = storage.absolute_path(spark, folder)
    return [
        {**entry, "path": storage.join_path(location, entry["file"])}
        for entry in entries
    ]
