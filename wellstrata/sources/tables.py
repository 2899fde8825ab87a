"""Readers for the input tables.

Each table is read from the first of these locations that exists in the input folder:

    <name>/           a `StoredTable`, as written by the portal's batch updates
    <name>.parquet    a file or a folder
    <name>.csv        a file or a folder, for the five raw datasets
    export_files/     the raw export files, for the table of that name
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wellstrata.operators.numbering import number_in_file_order
from wellstrata.sources import storage
from wellstrata.sources.csv_delivery import RawCsvSource
from wellstrata.sources.csv_files import CsvFiles, save_csv, build_string_schema
from wellstrata.sources.export_folder import read_export_folder
from wellstrata.sources.schemas import (
    LINE_NO,
    RAW_COLUMNS,
    TABLES,
    InputError,
    require_columns,
    table_schema,
)
from wellstrata.sources.stored_table import StoredTable

_MIN_BYTES_PER_TASK = 256 * 1024


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Read an input table and conform it to its declared schema, matching columns by name.

    All columns must be present unless `required` lists a subset; missing optional columns are filled with null.
    A raw dataset without line numbers is numbered in file order.
    """
    return conform_to_schema(
        read_with_source_schema(spark, data_dir, name), name, required
    )


def read_repartitioned(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Like `read_table`, for jobs whose per-row processing costs far more than the scan.

    A table that fits in a single input split would be processed by one task, so it is repartitioned first.
    At most one split is shuffled: larger files and folders keep their original partitioning.
    """
    return _repartition_by_id(
        read_table(spark, data_dir, name, required), table_path(spark, data_dir, name)
    )


def read_with_source_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema of its source files."""
    path = table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if path.endswith(".csv"):
        return RawCsvSource.inspect(spark, path).read()
    if StoredTable.exists(spark, path):
        return StoredTable(spark, path, table_schema(name)).read()
    return read_export_folder(spark, path)


def get_source_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return an input table's column names without scanning it. For a CSV folder, only one file is inspected."""
    path = table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return CsvFiles.as_text(spark, path).schema.names
    return read_with_source_schema(spark, data_dir, name).columns


def read_raw_layer(
    spark: SparkSession,
    data_dir: str,
    name: str,
    raw_dir: str,
    required: Collection[str],
) -> DataFrame:
    """Read the rows `land_as_csv` would produce, for jobs that do not need the files. CSV input is never copied."""
    if not table_path(spark, data_dir, name).endswith(".csv"):
        return land_as_csv(spark, data_dir, name, raw_dir, required).read(spark)
    source_df = read_with_source_schema(spark, data_dir, name)
    require_columns(source_df.columns, required, name)
    return source_df


def land_as_csv(
    spark: SparkSession,
    data_dir: str,
    name: str,
    raw_dir: str,
    required: Collection[str],
) -> CsvFiles:
    """Land a dataset in the raw layer, where every column is a string, and return its CSV files.

    Splittable CSV is used in place. Any other input is first exported to `raw_dir/<name>` as part files,
    so the raw layer has a uniform format and can be read in parallel regardless of the source format.
    """
    path = table_path(spark, data_dir, name)
    csv_source = RawCsvSource.inspect(spark, path) if path.endswith(".csv") else None
    if csv_source and (files := csv_source.in_place()):
        require_columns(files.schema.names, required, name)
        return files
    source_df = (
        csv_source.read()
        if csv_source
        else read_with_source_schema(spark, data_dir, name)
    )
    folder = storage.join_path(raw_dir, name)
    require_columns(source_df.columns, required, name)
    if LINE_NO not in source_df.columns:
        source_df = number_in_file_order(source_df, LINE_NO).select(
            LINE_NO, *source_df.columns
        )
    save_csv(_repartition_by_id(source_df, path), folder)
    return CsvFiles(folder, build_string_schema(source_df.columns))


def conform_to_schema(
    source_df: DataFrame, name: str, required: Collection[str] | None = None
) -> DataFrame:
    """Conform a file scan to the declared schema of the table `name`; see `read_table`."""
    schema = TABLES[name]
    require_columns(
        source_df.columns,
        RAW_COLUMNS.get(name, schema) if required is None else required,
        name,
    )
    if LINE_NO in schema and LINE_NO not in source_df.columns:
        source_df = number_in_file_order(source_df, LINE_NO)
    source_schema = dict(source_df.dtypes)
    if list(source_schema.items()) == list(schema.items()):
        return source_df
    exprs = (col(column) if column in source_schema else lit(None) for column in schema)
    return source_df.select(
        *(
            expr.cast(schema[column]).alias(column)
            for column, expr in zip(schema, exprs)
        )
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    base_path = storage.join_path(data_dir, name)
    if StoredTable.exists(spark, base_path):
        return base_path
    fallback_paths = (
        [f"{base_path}.csv"]
        if name in RAW_COLUMNS
        else [base_path] if name == "export_files" else []
    )
    candidates = [f"{base_path}.parquet", *fallback_paths]
    for path in candidates:
        if storage.exists(spark, path):
            return path
    raise InputError(f"Input {name} not found: expected {' or '.join(candidates)}")


def estimate_partitions_for_file(
    spark: SparkSession, path: str, num_batches: int = 1
) -> int | None:
    """Estimate the partitions per equal-sized batch of a file. Return None for a folder or a multi-split file."""
    size = storage.file_size(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    if size is None or size > storage.split_size(spark):
        return None
    return max(1, min(size // (num_batches * _MIN_BYTES_PER_TASK), parallelism))


def _repartition_by_id(df: DataFrame, path: str) -> DataFrame:
    """Hash-partition by id (always the first column), avoiding the sort that deterministic round-robin requires."""
    num_partitions = estimate_partitions_for_file(df.sparkSession, path)
    return (
        df
        if num_partitions in (None, 1)
        else df.repartition(num_partitions, df.columns[0])
    )
