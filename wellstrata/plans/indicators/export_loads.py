"""Load indicator exports into the standard dataset, filling missing values from a manifest or from file names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
)

from wellstrata.functions.expressions import any_of, classify_by_keyword, first_match
from wellstrata.functions.text import empty_as_null, strip
from wellstrata.operators.dedup import keep_last
from wellstrata.operators.lookup import salted_join
from wellstrata.plans.indicators.exports import read_blocks, unpivot_records
from wellstrata.plans.indicators.publishing import (
    DATA_PORTAL_URL,
    SKIPPED_FOLDER,
    LoadStatus,
    write_dataset,
    write_status,
)
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import save_csv
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import EXPORT_DEFAULTS, RAW_COLUMNS
from wellstrata.sources.scratch import (
    frees_stages,
    materialize,
    materialize_counted,
    resolve_output_folder,
)
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import DEFAULT_RUN_DATE

MANIFEST_COLUMNS = ("file_name", "indicator_name", "unit")

# Files in an export folder that are outputs or manifests, not exports.
NON_EXPORT_FILES = (
    "health_statistics.csv",
    "crawl_status.csv",
    "dataset_catalog.csv",
    "manifest.csv",
    "manifest.example.csv",
)
# File name keywords mapped to a default indicator and unit. The first matching rule wins.
FILE_NAME_RULES = (
    (
        ("hypertension", "high_blood_pressure", "高血压"),
        "35岁以上人口医生诊断高血压患病率",
        "‰",
    ),
    (("chronic", "慢性病"), "慢性病患病率", "‰"),
    (("diabetes", "糖尿病"), "糖尿病患病率", "‰"),
    (("infectious", "传染病"), None, "1/10万"),
)

_DEDUP_KEY = ("year", "category", "indicator_name", "source_url")


@dataclass(frozen=True)
class FileSelector:
    """A load's file filter (`takes`), per-file default values (`defaults`) and sort columns (`order`)."""

    takes: Column
    defaults: Column
    order: Sequence[str]


@dataclass(frozen=True)
class ExportLoad:
    """A load's `records` (with defaults applied, before deduplication) and its skipped files."""

    records: DataFrame
    skipped_files: DataFrame
    file_count: int
    skipped_count: int

    def outcome(self, deduplicated_count: int) -> LoadStatus:
        if not self.file_count:
            status = "no_input_exports"
        elif not deduplicated_count:
            status = "input_parse_failed"
        else:
            status = (
                "partial_success"
                if self.skipped_count
                else "normalized_from_legal_exports"
            )
        return LoadStatus(
            status, self.file_count, self.skipped_count, deduplicated_count
        )


def select_by_manifest() -> FileSelector:
    """Select the files listed in the manifest, using its order and defaults."""
    manifest_defaults = (empty_as_null(strip(name)) for name in EXPORT_DEFAULTS)
    return FileSelector(col("in_manifest"), _defaults(*manifest_defaults), ["file_id"])


def select_by_file_name() -> FileSelector:
    """Select a folder's CSV exports in name order, inferring defaults from the file names."""
    name = lower("file_name")
    rules = [
        (keywords, _defaults(indicator, unit, DATA_PORTAL_URL + keywords[0], None))
        for keywords, indicator, unit in FILE_NAME_RULES
    ]
    is_export = col("file_name").endswith(".csv") & ~name.isin(*NON_EXPORT_FILES)
    return FileSelector(
        is_export, classify_by_keyword(name, rules), ["file_name", "file_id"]
    )


def read_records(files: DataFrame, *selectors: FileSelector) -> DataFrame:
    """Parse the files matched by any of the `selectors`, once each, and materialize the records."""
    selected_files = files.filter(
        any_of(selector.takes for selector in selectors)
    ).select("file_id", "content")
    return materialize(unpivot_records(read_blocks(selected_files)), "export-records")


def load_exports(
    files: DataFrame, records: DataFrame, selector: FileSelector, run_date: date
) -> ExportLoad:
    """Fill missing values in the selected files' `records` from their defaults, and add the `arrival` sort key.

    An entire file is skipped if it is unusable or has a record with neither an indicator name nor a default for it.
    """
    validated_files, counts = materialize_counted(
        _validate_files(files, records, selector), "files", skipped=count("reason")
    )
    valid_records = salted_join(
        records,
        validated_files.filter(isnull("reason")),
        ["file_id"],
        row_id=["row_no"],
        how="inner",
    )
    filled = valid_records.withColumns(
        {
            "indicator_name": coalesce("indicator_name", "defaults.indicator_name"),
            "unit": coalesce("unit", "defaults.unit", lit("")),
            "source_url": coalesce("source", "defaults.source_url", lit("")),
            "retrieved_date": coalesce(
                "update_date", "defaults.update_date", lit(run_date.isoformat())
            ),
            "arrival": struct(*selector.order, "row_no"),
        }
    )
    skipped_files = validated_files.filter(isnotnull("reason")).select(
        "file_id", "file_name", "reason"
    )
    return ExportLoad(filled, skipped_files, counts["rows"], counts["skipped"])


@frees_stages
def export_manifest_normalize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load the exports listed in the manifest into the indicator dataset, using each file's defaults.

    Writes `health_statistics.csv` (the warehouse input), `skipped_inputs` and `load_status`.
    """
    files = read_table(
        spark,
        data_dir,
        "export_files",
        ["file_id", "content", "in_manifest", *MANIFEST_COLUMNS],
    )
    selector = select_by_manifest()
    load = load_exports(files, read_records(files, selector), selector, run_date)
    return _publish(spark, load, output_dir, run_date, keep_earlier_if_empty=False)


@frees_stages
def export_folder_normalize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load a folder of exports without a manifest, inferring defaults from keywords in the file names.

    Writes the same outputs as `export_manifest_normalize`, but keeps the existing dataset if no records were loaded.
    """
    files = read_table(
        spark, data_dir, "export_files", ["file_id", "file_name", "content"]
    )
    selector = select_by_file_name()
    load = load_exports(files, read_records(files, selector), selector, run_date)
    return _publish(spark, load, output_dir, run_date, keep_earlier_if_empty=True)


@frees_stages
def export_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the manifest load and the folder load, and return a status row for each."""
    files = read_table(spark, data_dir, "export_files")
    selectors = {"manifest": select_by_manifest(), "folder": select_by_file_name()}
    records = read_records(files, *selectors.values())

    def build_status_row(mode: str) -> tuple:
        load = load_exports(files, records, selectors[mode], DEFAULT_RUN_DATE)
        return mode, *astuple(
            load.outcome(load.records.select(*_DEDUP_KEY).distinct().count())
        )

    rows = run_concurrently(
        spark, *(partial(build_status_row, mode) for mode in selectors)
    )
    schema = "mode string, status string, file_count bigint, skipped_files bigint, records bigint"
    return literal_table(spark, rows, schema)


def _defaults(*values: Column | str | None) -> Column:
    fields = zip(EXPORT_DEFAULTS, values, strict=True)
    return struct(*(lit(value).cast("string").alias(name) for name, value in fields))


def _validate_files(
    files: DataFrame, records: DataFrame, selector: FileSelector
) -> DataFrame:
    """Return each selected file with its defaults and skip `reason` (null if the file is valid)."""
    unnamed_by_file = records.filter(isnull("indicator_name")).groupBy("file_id")
    error_flags = unnamed_by_file.agg(
        lit(True).alias("unnamed"), bool_or(isnull("year")).alias("unusable")
    )
    reason = first_match(
        [
            (col("unusable"), "unusable"),
            (col("unnamed") & isnull("defaults.indicator_name"), "no_indicator_name"),
        ]
    )
    selected_files = files.filter(selector.takes).select(
        "file_id", "file_name", selector.defaults.alias("defaults")
    )
    return selected_files.join(error_flags, "file_id", "left").select(
        *selected_files.columns, reason.alias("reason")
    )


def _publish(
    spark: SparkSession,
    load: ExportLoad,
    output_dir: str | None,
    run_date: date,
    keep_earlier_if_empty: bool,
) -> DataFrame:
    """Deduplicate the records, keeping the last per key, and write the load's outputs.

    Records for the same year, category and indicator from different sources are written in arrival order.
    """
    folder = resolve_output_folder(spark, output_dir, "indicator-exports")
    columns = RAW_COLUMNS["health_statistics"]
    latest = keep_last(load.records, _DEDUP_KEY, ["arrival"], [*columns, "arrival"])
    indicators, counts = materialize_counted(latest, "indicators")
    write_tasks = [
        partial(save_csv, load.skipped_files, join_path(folder, SKIPPED_FOLDER))
    ]
    if counts["rows"] or not keep_earlier_if_empty:
        write_tasks.append(partial(write_dataset, indicators, folder, "arrival"))
    run_concurrently(spark, *write_tasks)
    write_status(spark, folder, load.outcome(counts["rows"]), run_date)
    return indicators.select(*columns)
