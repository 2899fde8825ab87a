"""Helpers for marker files and other small files on any configured Hadoop file system (HDFS, S3, local)."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    name: str
    size: int
    modified_ms: int


def join_path(folder: str | os.PathLike, *names: str) -> str:
    return "/".join([os.fspath(folder).rstrip("/"), *names])


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> Iterator[StoredFile]:
    """List files recursively, named by relative path. Unlike Spark's readers, this includes hidden files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            nested_files = list_files(spark, join_path(folder, name))
            yield from (
                file._replace(name=f"{name}/{file.name}") for file in nested_files
            )
        else:
            yield StoredFile(name, status.getLen(), status.getModificationTime())


def split_size(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes (`spark.sql.files.maxPartitionBytes`)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size of a file in bytes, or None for a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode("utf-8"))


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def concatenate_files(
    spark: SparkSession, head: str, sources: Iterable[str], destination: str
) -> None:
    """Overwrite `destination` with `head` followed by the streamed contents of `sources`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, destination)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        output_stream.write(head.encode("utf-8"))
        for source in sources:
            source_fs, source_path = _get_filesystem_and_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Only for use by `sources.scratch`, on folders it created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsc.hadoopConfiguration()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path
