"""Read and write the dataset interchange format: UTF-8 CSV with a header and RFC 4180 quoting.

All values round-trip, including line breaks and surrounding whitespace, except that empty strings are read as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wellstrata.functions.expressions import ColumnOrName
from wellstrata.sources import storage
from wellstrata.sources.scratch import frees_stages, new_intermediate_folder
from wellstrata.sources.sinks import Counts, counting

_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"'}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file or folder of CSV files whose header matches the columns of `schema` in order.

    Files that may contain `quoted_line_breaks` are not splittable, so parallelism is limited by the file count.
    """

    path: str
    schema: StructType
    quoted_line_breaks: bool = True

    @classmethod
    def as_text(cls, spark: SparkSession, path: str) -> CsvFiles:
        """Create a `CsvFiles` with an all-string schema, taking column names and order from the header."""
        header = spark.read.options(**_CSV_OPTIONS, multiLine="true").csv(path).columns
        return cls(path, build_string_schema(header))

    @property
    def options(self) -> dict[str, str]:
        """CSV reader options. `enforceSchema` is off so a header mismatch fails the job instead of shifting columns."""
        return {
            **_CSV_OPTIONS,
            "multiLine": str(self.quoted_line_breaks).lower(),
            "enforceSchema": "false",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).options(**self.options).csv(self.path)


def build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read every file under `path`; without a `schema`, all columns are strings."""
    return (
        CsvFiles.as_text(spark, path) if schema is None else CsvFiles(path, schema)
    ).read(spark)


def with_byte_order_mark(rows: DataFrame) -> DataFrame:
    """Prefix the first column name with a BOM so spreadsheets recognise each CSV part file as UTF-8."""
    return rows.withColumnRenamed(
        rows.columns[0], f"\N{BYTE ORDER MARK}{rows.columns[0]}"
    )


def save_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite `folder` with CSV part files."""
    rows.write.options(**_WRITE_OPTIONS).csv(folder, mode="overwrite")


def write_csv(
    rows: DataFrame, folder: str, order: Sequence[ColumnOrName] = (), **metrics: Column
) -> Counts:
    """Write with `save_csv` and return the row count and any extra `metrics`.

    If `order` is given, rows are globally sorted across the part files in file name order.
    """
    output_df = rows.orderBy(*order) if order else rows
    return counting(output_df, lambda df: save_csv(df, folder), **metrics)


@frees_stages
def write_csv_file(
    rows: DataFrame, path: str, columns: Sequence[str], order: Sequence[ColumnOrName]
) -> None:
    """Write a single CSV file, for consumers that cannot read part files. Column names must not require quoting.

    Range partitions are sorted and written in parallel; only concatenating the part files is serial.
    """
    spark = rows.sparkSession
    folder = new_intermediate_folder(spark, "single-file")
    rows.orderBy(*order).select(*columns).write.options(**_WRITE_OPTIONS).csv(
        folder, header=False
    )
    parts = (
        storage.join_path(folder, name)
        for name in storage.list_names(spark, folder)
        if name.startswith("part-")
    )
    storage.concatenate_files(spark, ",".join(columns) + "\n", parts, path)
