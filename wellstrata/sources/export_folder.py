"""Read a folder of indicator exports, with an optional manifest, as the `export_files` table."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    substr,
    translate,
)

from wellstrata.functions.text import empty_as_null, strip
from wellstrata.operators.numbering import number_rows
from wellstrata.session import get_shuffle_partitions
from wellstrata.sources import storage
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import EXPORT_DEFAULTS, InputError, require_columns
from wellstrata.sources.scratch import materialize, materialize_counted
from wellstrata.sources.task_storage import resolve_path_on_executor, open_on_executor

ENCODINGS = ("utf-8", "gb18030")
MANIFEST_FILE = "manifest.csv"
MANIFEST_COLUMNS = ("file", "indicator_name", "unit")

# Spark's readers silently skip files and folders matching this pattern, as well as empty files.
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]|\._COPYING_(/|\z)"
_MAX_MISSING_FILES_REPORTED = 5
_LISTING_SCHEMA = "file_name string, size bigint"
_ROWS_PER_BATCH = 10_000


def read_export_folder(
    spark: SparkSession, folder: str, require_listed: bool = False
) -> DataFrame:
    """Return one row per file under `folder` with its binary content, numbered in manifest order and then by name.

    `file_name` is the path relative to the folder, as in the manifest. A file listed twice produces two rows.
    A listed file that is missing raises an error if `require_listed` is set; otherwise it has empty content,
    so the load reports it as skipped. `entry_no` is the record's position in the manifest.
    """
    location = storage.absolute_path(spark, folder)
    listing_df = _list_files_on_executors(spark, location)
    use_arrow_fs = listing_df is not None
    if not use_arrow_fs:
        listing_df = literal_table(
            spark,
            [file[:2] for file in storage.list_files(spark, folder)],
            _LISTING_SCHEMA,
        )
    has_manifest = storage.exists(spark, storage.join_path(folder, MANIFEST_FILE))
    existing_df = listing_df.filter(col("file_name") != MANIFEST_FILE)
    manifest_df = _read_manifest_entries(
        spark, storage.join_path(folder, MANIFEST_FILE) if has_manifest else None
    )
    order = [asc_nulls_last("entry_no"), "file_name"]
    files_df = number_rows(
        existing_df.join(manifest_df, "file_name", "full"), order, "file_id"
    )
    if require_listed and (
        missing_files := files_df.filter(isnull("size"))
        .orderBy("entry_no")
        .take(_MAX_MISSING_FILES_REPORTED)
    ):
        names = ", ".join(row.file_name for row in missing_files)
        raise InputError(
            f"{MANIFEST_FILE} lists files that {folder} does not hold, such as {names}"
        )
    return files_df.join(
        _read_file_contents(existing_df, location, use_arrow_fs), "file_name", "left"
    ).select(
        "file_id",
        "file_name",
        coalesce("content", lit(b"")).alias("content"),
        isnotnull("entry_no").alias("in_manifest"),
        *EXPORT_DEFAULTS,
        "entry_no",
    )


def parse_csv_records(content: bytes) -> tuple[str | None, Iterator[list[str]]]:
    """Return the first of `ENCODINGS` that decodes `content`, and the CSV records with empty lines skipped.

    If the content cannot be decoded, return None and an empty iterator.
    """
    csv.field_size_limit(sys.maxsize)
    for encoding in ENCODINGS:
        try:
            text = content.decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
        except UnicodeDecodeError:
            continue
        return encoding, filter(None, csv.reader(io.StringIO(text, newline="")))
    return None, iter(())


def _list_files_on_executors(spark: SparkSession, location: str) -> DataFrame | None:
    """List each file's `file_name` and `size` breadth-first. Return None if only Spark can access the filesystem."""

    def check_access(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with suppress(OSError, pa.ArrowException):
                filesystem, path = resolve_path_on_executor(location)
                if filesystem.get_file_info(path).type == fs.FileType.Directory:
                    yield batch

    def list_entries(prefix: str) -> Iterator[dict]:
        filesystem, path = resolve_path_on_executor(f"{location}/{prefix}")
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            name = entry.base_name
            if entry.type == fs.FileType.Directory:
                yield {"file_name": f"{prefix}{name}/", "size": None}
            # Skip the checksum files that Hadoop writes next to each file on a local filesystem.
            elif not (
                filesystem.type_name == "local"
                and name.startswith(".")
                and name.endswith(".crc")
            ):
                yield {"file_name": prefix + name, "size": entry.size or 0}

    def scan_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for name in batch["file_name"].to_pylist()
            for entry in list_entries(name)
        )
        while rows := list(islice(entries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema({"file_name": pa.string(), "size": pa.int64()})
            )

    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("file_name"))
    listing_dfs = []
    if not folders_df.mapInArrow(check_access, "file_name string").collect():
        return None
    while True:
        level_df, counts = materialize_counted(
            folders_df.mapInArrow(scan_folders, _LISTING_SCHEMA),
            "listing",
            files=count("size"),
        )
        listing_dfs.append(level_df.filter(isnotnull("size")))
        if counts["files"] == counts["rows"]:
            return reduce(DataFrame.union, listing_dfs)
        folders_df = level_df.filter(isnull("size")).repartition(
            min(counts["rows"] - counts["files"], get_shuffle_partitions(spark))
        )


def _read_file_contents(
    files_df: DataFrame, location: str, use_arrow_fs: bool
) -> DataFrame:
    """Return `file_name` and `content` for each non-empty file.

    Reading through PyArrow is preferred because Spark's reader would build the full file listing on the driver.
    """

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                with open_on_executor(f"{location}/{name}") as file:
                    yield pa.record_batch(
                        {"file_name": [name], "content": [file.read()]}
                    )

    non_empty_df = files_df.filter(col("size") > 0)
    schema = "file_name string, content binary"
    if use_arrow_fs:
        return non_empty_df.repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_name"
        ).mapInArrow(read_files, schema)
    is_hidden = col("file_name").rlike(_HIDDEN_PATH_PATTERN)
    hidden_df = non_empty_df.filter(is_hidden).mapInArrow(read_files, schema)
    binary_df = files_df.sparkSession.read.format("binaryFile").load(
        location, recursiveFileLookup=True
    )
    visible_df = binary_df.select(
        substr("path", lit(len(location) + 2)).alias("file_name"), "content"
    )
    return visible_df.filter(~is_hidden).union(hidden_df)


def _read_manifest_entries(spark: SparkSession, path: str | None) -> DataFrame:
    def parse_manifest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_records = enumerate(
                parse_csv_records(batch["content"][0].as_py())[1]
            )
            while rows := list(islice(indexed_records, _ROWS_PER_BATCH)):
                indices, cells = zip(*rows)
                yield pa.record_batch(
                    {
                        "entry_no": pa.array(indices),
                        "cells": pa.array(cells, pa.list_(pa.string())),
                    }
                )

    schema = "entry_no bigint, cells array<string>"
    records_df, header = literal_table(spark, [], schema), []
    if path:
        records_df = materialize(
            spark.read.format("binaryFile")
            .load(path)
            .mapInArrow(parse_manifest, schema),
            "manifest",
        )
        header = [
            name.strip()
            for header_row in records_df.filter("entry_no = 0").collect()
            for name in header_row.cells
        ]
        require_columns(header, MANIFEST_COLUMNS, MANIFEST_FILE)

    def get_field(name: str) -> Column:
        return (
            empty_as_null(get("cells", header.index(name)))
            if name in header
            else lit(None).cast("string")
        )

    relative_path = regexp_replace(
        translate(strip(get_field("file")), "\\", "/"), r"\A(\./)+", ""
    )
    default_cols = (get_field(name).alias(name) for name in EXPORT_DEFAULTS)
    entries_df = records_df.select(
        relative_path.alias("file_name"), "entry_no", *default_cols
    )
    return entries_df.filter((col("entry_no") > 0) & (col("file_name") != ""))
