"""Indicators from saved report queries, whose result pages mix the data table with menus and layout tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from wellstrata.functions.dates import heading_year
from wellstrata.functions.documents import parse_object
from wellstrata.functions.expressions import bind, first_match, first_where, map_values
from wellstrata.functions.numbers import to_figure
from wellstrata.functions.text import is_blank, null_to_empty, strip
from wellstrata.operators.dedup import keep_last
from wellstrata.plans.crawl.pages import table_width
from wellstrata.plans.indicators.publishing import (
    DATA_PORTAL_URL,
    SKIPPED_FOLDER,
    LoadStatus,
    write_dataset,
    write_status,
)
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import save_csv
from wellstrata.sources.schemas import RAW_COLUMNS
from wellstrata.sources.scratch import (
    frees_stages,
    materialize,
    materialize_counted,
    resolve_output_folder,
)
from wellstrata.sources.sinks import counting
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned
from wellstrata.vocabulary import DEFAULT_RUN_DATE, NATIONWIDE

REPORT_SCHEMA = "dataset string, result string, tables array<array<array<string>>>"

# Maps each queried dataset to its indicator name, unit and data portal page.
DATASET_INDICATORS = {
    "高血压病": ("高血压患病率", "‰", "hypertension"),
    "慢性病患病率": ("慢性病患病率", "‰", "chronic"),
    "糖尿病": ("糖尿病患病率", "‰", "diabetes"),
    "法定报告传染病": ("法定报告传染病发病率", "1/10万", "infectious"),
}
# Query results that cover the whole population ("total", "all"), and so are not appended to the indicator name.
OVERALL_RESULTS = ("", "合计", "全部", NATIONWIDE)

_TABLE_ROWS = (3, 30)
_MIN_YEARS = 2
_MAX_LABEL_COLUMNS = 2


def read_reports(documents: DataFrame) -> DataFrame:
    """Parse each delivered report into its `dataset`, `result` and data `table` (null if it has none).

    A layout table repeats its nested table's content along with other text, so the smallest valid table is selected.
    """
    parsed = documents.filter(col("feed") == "report").select(
        "document_id",
        explode(array(parse_object("payload", REPORT_SCHEMA))).alias("report"),
    )

    def build_candidate(rows: Column, index: Column) -> Column:
        def build_struct(width: Column) -> Column:
            return struct(
                (size(rows) * width).alias("area"),
                index.alias("table_index"),
                when(size(rows).between(*_TABLE_ROWS), _header(rows, width)).alias(
                    "header"
                ),
                rows.alias("rows"),
            )

        return bind(table_width(rows), build_struct)

    valid_tables = F.filter(
        transform("report.tables", build_candidate),
        lambda table: table["header"].isNotNull(),
    )
    return parsed.select(
        "document_id",
        "report.dataset",
        "report.result",
        explode(array(array_min(valid_tables))).alias("table"),
    )


def extract_indicator_records(
    reports: DataFrame, run_date: date, portal_url: str
) -> DataFrame:
    """Return one record per year, category and indicator, keeping the last valid value across all reports."""
    base_name, unit, page = (
        map_values("dataset", dict(zip(DATASET_INDICATORS, values)))
        for values in zip(*DATASET_INDICATORS.values())
    )
    is_overall = null_to_empty("result").isin(*OVERALL_RESULTS, base_name)
    name = when(is_overall, base_name).otherwise(
        concat(base_name, lit("（"), "result", lit("）"))
    )
    rows = reports.filter(col("dataset").isin(*DATASET_INDICATORS)).select(
        "document_id",
        "dataset",
        name.alias("indicator_name"),
        unit.alias("unit"),
        "table.header.*",
        posexplode("table.rows").alias("row_index", "row"),
    )

    def build_observation(year_column: Column) -> Column:
        return year_column.withField(
            "indicator_value", to_figure(get("row", year_column["column"]))
        )

    def has_valid_value(observation: Column) -> Column:
        value = observation["indicator_value"]
        return value.isNotNull() & ((col("unit") != "‰") | value.between(0, 1000))

    label = get("row", "category_column")
    data_rows = rows.filter(
        (col("row_index") > col("header_index")) & _is_category(label)
    )
    records = data_rows.withColumn("category", strip(label)).select(
        "document_id",
        "row_index",
        "dataset",
        "indicator_name",
        "unit",
        "category",
        inline(F.filter(transform("year_columns", build_observation), has_valid_value)),
    )
    latest = keep_last(
        records,
        ["year", "category", "indicator_name"],
        ["document_id", "row_index", "column"],
    )
    lineage_columns = {
        "source_url": concat(lit(portal_url), page),
        "retrieved_date": lit(run_date.isoformat()),
    }
    return latest.withColumns(lineage_columns).select(
        *RAW_COLUMNS["health_statistics"], "dataset"
    )


def report_table_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the year-by-category table in each saved report and locate its header."""
    reports = read_reports(
        read_repartitioned(spark, data_dir, "source_documents")
    ).filter(col("table").isNotNull())
    years = col("table.header.year_columns.year").alias("years")
    position_columns = (
        "table.table_index",
        "table.header.header_index",
        "table.header.category_column",
    )
    return reports.select("document_id", *position_columns, years).distinct()


@frees_stages
def report_tables_reparse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    portal_url: str = DATA_PORTAL_URL,
) -> DataFrame:
    """Rebuild the indicator dataset from the saved result tables of earlier report queries.

    Writes `skipped_inputs`, `load_status` and, if any records were read, `health_statistics.csv` (the warehouse input).
    """
    folder = resolve_output_folder(spark, output_dir, "indicator-reports")
    reports = materialize(
        read_reports(read_repartitioned(spark, data_dir, "source_documents")),
        "report-tables",
    )
    skip_rules = [
        (isnull("table"), "no_data_table"),
        (~null_to_empty("dataset").isin(*DATASET_INDICATORS), "unknown_dataset"),
    ]
    validated_reports = reports.select(
        "document_id", first_match(skip_rules).alias("reason")
    ).distinct()

    def write_skipped(df: DataFrame) -> None:
        save_csv(
            df.filter(col("reason").isNotNull()), join_path(folder, SKIPPED_FOLDER)
        )

    (indicators, output_counts), input_counts = run_concurrently(
        spark,
        partial(
            materialize_counted,
            extract_indicator_records(reports, run_date, portal_url),
            "indicators",
        ),
        partial(counting, validated_reports, write_skipped, skipped=count("reason")),
    )
    if output_counts["rows"]:
        write_dataset(indicators, folder)
    status = (
        "reparsed_from_diagnostics" if output_counts["rows"] else "input_parse_failed"
    )
    write_status(
        spark,
        folder,
        LoadStatus(
            status, input_counts["rows"], input_counts["skipped"], output_counts["rows"]
        ),
        run_date,
    )
    return indicators


def _header(rows: Column, width: Column) -> Column:
    """Find the first row of years, apart from one or two label columns, with data below it. Return null if none."""

    def parse_year_column(cell: Column, column_index: Column) -> Column:
        return struct(heading_year(cell).alias("year"), column_index.alias("column"))

    def parse_header(row: Column, index: Column) -> Column:
        def build_struct(years: Column) -> Column:
            label_index = get(years, 0)["column"] - 1
            return struct(
                index.alias("header_index"),
                label_index.alias("category_column"),
                years.alias("year_columns"),
            )

        return bind(
            F.filter(
                transform(row, parse_year_column), lambda cell: cell["year"].isNotNull()
            ),
            build_struct,
        )

    def is_valid_header(header: Column) -> Column:
        years = header["year_columns"]
        label_index = header["category_column"]

        def is_data_row(row: Column) -> Column:
            has_value = exists(
                years, lambda year: to_figure(get(row, year["column"])).isNotNull()
            )
            return _is_category(get(row, label_index)) & has_value

        has_enough_years = size(years) >= greatest(
            lit(_MIN_YEARS), width - _MAX_LABEL_COLUMNS
        )
        return (
            has_enough_years
            & (label_index >= 0)
            & exists(F.slice(rows, header["header_index"] + 2, size(rows)), is_data_row)
        )

    return first_where(transform(rows, parse_header), is_valid_header)


def _is_category(cell: Column) -> Column:
    return ~is_blank(cell) & to_figure(cell).isNull()
