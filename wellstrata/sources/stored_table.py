"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses the existing data.
Each write therefore goes to its own versioned folder and becomes visible only once its commit marker exists:

    00000000-full/       full snapshot
    00000001-added/      rows appended since
    _commits/00000000-full, _commits/00000001-added

The table consists of the latest `full` snapshot plus the `added` folders after it. A failed write leaves an
uncommitted folder, which readers ignore and a retry overwrites. Folders older than the latest snapshot are
kept as history, subject to the owner's retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellstrata.sources import storage

_FULL, _ADDED = "full", "added"
_COMMITS_DIR = "_commits"


class StoredTable:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return bool(storage.list_names(spark, storage.join_path(folder, _COMMITS_DIR)))

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        markers = self._markers()
        return int(markers[-1].partition("-")[0]) if markers else None

    def parts(self) -> list[str]:
        """Return the folders that make up the current version, oldest first."""
        markers = self._markers()
        snapshot_index = max(
            (index for index, name in enumerate(markers) if name.endswith(_FULL)),
            default=0,
        )
        return [
            storage.join_path(self.folder, name) for name in markers[snapshot_index:]
        ]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self.parts())

    def read_last_written(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self.parts()[-1:])

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Replace the table's contents with `df`, which may be derived from `read()`. See `append` for `version`."""
        return self._commit(df, _FULL, version)

    def append(self, df: DataFrame, version: int | None = None) -> bool:
        """Append `df` without rewriting existing data.

        Passing `version` makes the write idempotent: if the table is already at or past that version,
        the write is skipped and False is returned.
        """
        return self._commit(df, _ADDED, version)

    def _commit(self, df: DataFrame, commit_type: str, version: int | None) -> bool:
        latest_version = self.version()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        elif latest_version is not None and version <= latest_version:
            return False
        commit_name = f"{version:08d}-{commit_type}"
        df.select(self.schema.names).write.parquet(
            storage.join_path(self.folder, commit_name), mode="overwrite"
        )
        storage.write_small_file(
            self.spark, storage.join_path(self.folder, _COMMITS_DIR, commit_name), ""
        )
        return True

    def _markers(self) -> list[str]:
        return storage.list_names(
            self.spark, storage.join_path(self.folder, _COMMITS_DIR)
        )
