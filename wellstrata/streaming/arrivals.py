"""Feeds a stored input table to a streaming job, for a backfill or a catch-up run."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from wellstrata.sources import storage
from wellstrata.sources.schemas import InputError, table_schema
from wellstrata.sources.scratch import frees_stages
from wellstrata.sources.sinks import write_parquet
from wellstrata.sources.tables import (
    read_table,
    table_path,
    estimate_partitions_for_file,
)

DEFAULT_BATCHES = 3


def read_table_as_stream(
    spark: SparkSession, data_dir: str, name: str, folder: str, batches: int
) -> DataFrame:
    """Read an input table with its declared schema as a file stream of about `batches` micro-batches.

    A Parquet folder is streamed in place, and files added to it later are picked up by the next run. Any other
    input is treated as static: it is split once, in arrival order, into `folder/arrivals`. In both cases,
    `InputError` is raised if previously streamed input has changed.
    """
    path = table_path(spark, data_dir, name)
    if not path.endswith(".parquet") or storage.file_size(spark, path) is not None:
        path = storage.join_path(folder, "arrivals")
        _ensure_batch_files(spark, data_dir, name, path, batches)
    else:
        _check_files_unchanged(
            spark, path, storage.join_path(folder, "_streamed_files")
        )
    num_files = sum(
        not entry.startswith(("_", ".")) for entry in storage.list_names(spark, path)
    )
    reader = spark.readStream.schema(table_schema(name))
    return reader.option(
        "maxFilesPerTrigger", max(1, math.ceil(num_files / batches))
    ).parquet(path)


def build_foreach_batch_writer(
    df: DataFrame, folder: str, apply_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `apply_batch` on each micro-batch and checkpoints to `folder/checkpoint`."""
    checkpoint = storage.join_path(folder, "checkpoint")
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _check_files_unchanged(spark: SparkSession, path: str, manifest_path: str) -> None:
    """Fail if a streamed file was modified. Spark tracks files by name only and would silently skip the new version."""
    files = (
        file
        for file in storage.list_files(spark, path)
        if not file.name.startswith(("_", "."))
    )
    current = {file.name: [file.size, file.modified_ms] for file in files}
    previous = json.loads(_read_marker(spark, manifest_path) or "{}")
    if modified := [
        name for name in current if previous.get(name, current[name]) != current[name]
    ]:
        raise InputError(
            f"{path}/{modified[0]} has changed since it was streamed; deliver revisions as new files"
        )
    storage.write_small_file(spark, manifest_path, json.dumps(previous | current))


@frees_stages
def _ensure_batch_files(
    spark: SparkSession, data_dir: str, name: str, folder: str, batches: int
) -> None:
    """Split the input into batch files once. A marker stores its row count and hash, so changed input fails."""
    source = table_path(spark, data_dir, name)
    marker = storage.join_path(folder, "_split_from")
    df = read_table(spark, data_dir, name)
    stored_fingerprint = _read_marker(spark, marker)
    # Hash rows as JSON, because hashing the columns directly would ignore the position of nulls.
    checksum = zeroifnull(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")))
    fingerprint = concat_ws(" ", count("*"), checksum)
    if not stored_fingerprint:
        files_per_batch = (
            estimate_partitions_for_file(spark, source, batches)
            or spark.sparkContext.defaultParallelism
        )
        partitioned_df = df.repartitionByRange(batches * files_per_batch, df.columns[0])
        storage.write_small_file(
            spark,
            marker,
            write_parquet(partitioned_df, folder, identity=fingerprint)["identity"],
        )
    elif stored_fingerprint != df.agg(fingerprint).first()[0]:
        raise InputError(
            f"{source} has changed since it was streamed; deliver a growing input as a Parquet folder"
        )


def _read_marker(spark: SparkSession, path: str) -> str:
    return storage.read_small_file(spark, path) if storage.exists(spark, path) else ""
