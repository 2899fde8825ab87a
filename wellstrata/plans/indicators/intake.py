"""File inventory for a delivered folder of indicator exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from wellstrata.functions.text import empty_as_null, strip
from wellstrata.operators.dedup import keep_first
from wellstrata.sources import storage
from wellstrata.sources.export_folder import read_export_folder
from wellstrata.sources.schemas import EXPORT_DEFAULTS, InputError


def export_delivery_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the `export_files` folder with its size, SHA-256 checksum and manifest defaults.

    Empty, undecodable and unlisted files are included. If a file has duplicate manifest entries, the first is used.
    Raises an error if a file listed in the manifest does not exist.
    """
    folder = storage.join_path(data_dir, "export_files")
    if not storage.exists(spark, folder):
        raise InputError(f"Input export_files not found: expected the folder {folder}")
    file_metadata = read_export_folder(spark, folder, require_listed=True).select(
        col("file_name").alias("path"),
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
        "entry_no",
        *(empty_as_null(strip(name)).alias(name) for name in EXPORT_DEFAULTS),
    )
    return keep_first(file_metadata, ["path"], ["entry_no"])
