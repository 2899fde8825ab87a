"""Checksum manifest for tracking the provenance of fetched payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, octet_length, sha2

from wellstrata.operators.reshape import union_by_name
from wellstrata.sources.scratch import resolve_output_folder
from wellstrata.sources.sinks import write_json
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_table

# Maps each payload table to its (ID, name, content) columns.
PAYLOAD_COLUMNS = {
    "source_documents": ("document_id", "feed", "payload"),
    "export_files": ("file_id", "file_name", "content"),
    "crawled_pages": ("fetch_id", "url", "body"),
}


def payload_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each saved payload's size, SHA-256 and delivery count to `payload_manifest` and return the manifest.

    Payloads are hashed map-side to avoid shuffling their content.
    """

    def hash_payloads(
        table: str, id_column: str, name_column: str, content_column: str
    ) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            lit(table).alias("origin"),
            col(id_column).alias("payload_id"),
            col(name_column).alias("name"),
            octet_length(content_column).cast("bigint").alias("size_bytes"),
            sha2(content_column, 256).alias("sha256"),
        )

    deliveries = union_by_name(
        hash_payloads(table, *columns) for table, columns in PAYLOAD_COLUMNS.items()
    )
    manifest = deliveries.groupBy(*deliveries.columns).agg(
        count("*").alias("deliveries")
    )
    manifest_dir = join_path(
        resolve_output_folder(spark, output_dir, "provenance"), "payload_manifest"
    )
    write_json(manifest, manifest_dir)
    return spark.read.schema(manifest.schema).json(manifest_dir)
