"""Build the medical resources dataset from provincial yearbook snapshots (one row per metric, one column per year)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    element_at,
    exists,
    explode,
    flatten,
    get,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    replace,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wellstrata.functions.documents import parse_object
from wellstrata.functions.expressions import first_match
from wellstrata.functions.numbers import exact_ratio, to_count, to_number
from wellstrata.functions.text import is_blank, null_to_empty, strip
from wellstrata.operators.dedup import keep_last
from wellstrata.plans.warehouse.datasets import MEDICAL, MEDICAL_YEARS
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import write_csv
from wellstrata.sources.schemas import MEDICAL_COUNTS, MEDICAL_RATES
from wellstrata.sources.scratch import frees_stages, materialize, resolve_output_folder
from wellstrata.sources.sinks import write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned
from wellstrata.vocabulary import DEFAULT_RUN_DATE, UNCONFIRMED

SNAPSHOT_SCHEMA = "province string, province_code string, headers array<string>, rows array<array<string>>"

# Yearbook row label for each count metric. A unit containing 万 means the values are in ten thousands.
METRIC_LABELS = {
    "medical_health_institutions": "医疗卫生机构数 (个)",
    "hospitals": "医院数 (个)",
    "primary_healthcare_institutions": "基层医疗卫生机构数 (个)",
    "specialized_public_health_institutions": "专业公共卫生机构数 (个)",
    "medical_health_beds": "医疗卫生机构床位数 (万张)",
    "hospital_beds": "医院床位数 (万张)",
    "primary_healthcare_beds": "基层医疗卫生机构床位数 (万张)",
    "health_technicians": "卫生技术人员数 (万人)",
    "licensed_assistant_physicians": "执业 (助理) 医师数 (万人)",
    "registered_nurses": "注册护士数 (万人)",
    "permanent_population": "年末常住人口 (万人)",
}
# Placeholders the yearbook uses for missing values.
NULL_MARKERS = ("", "-", "--", "...")

# Rate definitions as (numerator, denominator, multiplier).
RATES = {
    "beds_per_1000_people": ("medical_health_beds", "permanent_population", 1_000),
    "physicians_per_1000_people": (
        "licensed_assistant_physicians",
        "permanent_population",
        1_000,
    ),
    "nurses_per_1000_people": ("registered_nurses", "permanent_population", 1_000),
    "institutions_per_10000_people": (
        "medical_health_institutions",
        "permanent_population",
        10_000,
    ),
    "hospital_beds_share": ("hospital_beds", "medical_health_beds", 1),
    "primary_institution_share": (
        "primary_healthcare_institutions",
        "medical_health_institutions",
        1,
    ),
}
SHARES = ("hospital_beds_share", "primary_institution_share")

_VALIDATION_COLUMNS = ("document_id", "province", "problem", "missing_metrics")


def read_snapshots(documents: DataFrame) -> DataFrame:
    """Parse and validate each province document, extracting `years` and `metrics` (label, one cleaned cell per year)."""
    parsed = documents.filter(col("feed") == "province").select(
        "document_id",
        explode(array(parse_object("payload", SNAPSHOT_SCHEMA))).alias("table"),
    )
    year_headers = F.filter(
        "table.headers",
        lambda header, index: (index > 0) & header.rlike(r"\A\d{4}年\z"),
    )
    with_years = parsed.withColumn(
        "years", transform(year_headers, lambda header: header.substr(1, 4).cast("int"))
    )

    def parse_metric_row(row: Column) -> Column:
        cells = transform(
            F.slice(row, 2, size("years")),
            lambda c: replace(strip(null_to_empty(c)), lit(",")),
        )
        return struct(row[0].alias("label"), cells.alias("cells"))

    metric_rows = F.filter(
        "table.rows", lambda row: get(row, 0).isin(*METRIC_LABELS.values())
    )
    with_metrics = with_years.withColumn(
        "metrics", transform(metric_rows, parse_metric_row)
    )

    labels = map_from_arrays(
        lit(list(METRIC_LABELS)), lit(list(METRIC_LABELS.values()))
    )
    missing_metrics = map_keys(
        map_filter(labels, lambda _, label: ~array_contains("metrics.label", label))
    )
    has_bad_number = exists(
        flatten("metrics.cells"),
        lambda cell: ~cell.isin(*NULL_MARKERS) & to_number(cell).isNull(),
    )
    problem = first_match(
        [
            (col("table").isNull(), "unreadable"),
            (
                is_blank("table.province") | is_blank("table.province_code"),
                "unknown_province",
            ),
            (size("years") == 0, "no_years"),
            (size(missing_metrics) > 0, "missing_metrics"),
            (has_bad_number, "bad_number"),
        ]
    )
    validated = with_metrics.select(
        "document_id",
        "table.province",
        "table.province_code",
        "years",
        "metrics",
        problem.alias("problem"),
    )
    missing_names = when(
        col("problem") == "missing_metrics",
        array_join(sort_array(missing_metrics), ", "),
    )
    return validated.withColumn("missing_metrics", missing_names)


def build_yearly_records(snapshots: DataFrame) -> DataFrame:
    """Build ten yearly rows per province from its latest valid snapshot, keeping the last duplicate label or year."""
    valid_snapshots = snapshots.filter(col("problem").isNull()).drop(
        "problem", "missing_metrics"
    )

    def get_metric_cells(label: str) -> Column:
        return element_at(
            F.filter("metrics", lambda metric: metric["label"] == label), -1
        )["cells"]

    latest_snapshots = keep_last(
        valid_snapshots, ["province"], ["document_id"]
    ).withColumns(
        {name: get_metric_cells(label) for name, label in METRIC_LABELS.items()}
    )
    # For a missing year the index is one past the end of the array, so the lookup returns null.
    year_index = size("years") - array_position(reverse("years"), col("year")).cast(
        "int"
    )
    yearly = latest_snapshots.withColumn(
        "year", explode(lit(list(MEDICAL_YEARS)))
    ).withColumn("place", year_index)
    cells = yearly.withColumns({name: get(name, "place") for name in METRIC_LABELS})
    counts = cells.select(
        concat_ws("-", lit("CN"), "province_code", "year").alias("record_id"),
        "year",
        "province_code",
        "province",
        *(
            to_count(name, unit_digits=4 if "万" in label else 0).alias(name)
            for name, label in METRIC_LABELS.items()
        ),
    )
    return counts.withColumns(
        {name: exact_ratio(*terms) for name, terms in RATES.items()}
    )


def validate_records(records: DataFrame) -> dict:
    """Return row and province counts, null counts per measure, and the violation count for each failed check."""
    measures = (*MEDICAL_COUNTS, *MEDICAL_RATES)
    province_count = count_distinct("province")
    row_count = F.count("*")
    checks = {
        "rows_per_province": F.abs(row_count - province_count * len(MEDICAL_YEARS)),
        "duplicate_record_ids": row_count - count_distinct("record_id"),
        **{f"negative:{name}": count_if(col(name) < 0) for name in MEDICAL_COUNTS},
        **{
            f"out_of_range:{name}": count_if(~col(name).between(0, 1))
            for name in SHARES
        },
    }
    stats = records.agg(
        row_count.alias("row_count"),
        province_count.alias("province_count"),
        struct(*(count_if(isnull(name)).alias(name) for name in measures)).alias(
            "missing_values"
        ),
        struct(
            *(violation_count.alias(name) for name, violation_count in checks.items())
        ).alias("checks"),
    )
    report = stats.first().asDict(recursive=True)
    report["failed_checks"] = {
        name: count for name, count in report.pop("checks").items() if count
    }
    return report


def province_snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province snapshot's rejection reason and missing metrics, if any."""
    return (
        read_snapshots(read_repartitioned(spark, data_dir, "source_documents"))
        .select(*_VALIDATION_COLUMNS)
        .distinct()
    )


@frees_stages
def province_snapshot_normalize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    source: str = "provincial yearbook",
) -> DataFrame:
    """Build the medical resources dataset from snapshots: ten years of integer counts and derived rates per province.

    Writes `medical_resources.csv` (the warehouse input), `rejected_snapshots` and `snapshot_report.json`.
    """
    folder = resolve_output_folder(spark, output_dir, "province-snapshots")
    snapshots = materialize(
        read_snapshots(read_repartitioned(spark, data_dir, "source_documents")),
        "snapshots",
    )
    records = materialize(build_yearly_records(snapshots), "province-years")

    def format_measure(name: str) -> Column:
        value = col(name).try_cast("decimal(38,4)") if name in RATES else col(name)
        return coalesce(value.cast("string"), lit(UNCONFIRMED))

    audit_columns = {"source": lit(source), "update_date": lit(run_date)}
    formatted = records.withColumns(
        {
            **{name: format_measure(name) for name in (*METRIC_LABELS, *RATES)},
            **audit_columns,
        }
    )
    invalid_snapshots = (
        snapshots.filter(col("problem").isNotNull())
        .select(*_VALIDATION_COLUMNS)
        .distinct()
    )
    report, rejected_counts, _ = run_concurrently(
        spark,
        lambda: validate_records(records),
        lambda: write_csv(invalid_snapshots, join_path(folder, "rejected_snapshots")),
        lambda: write_csv(
            formatted, join_path(folder, "medical_resources.csv"), MEDICAL.key
        ),
    )
    write_report(
        spark,
        join_path(folder, "snapshot_report.json"),
        {**report, "rejected_snapshots": rejected_counts["rows"]},
    )
    return records
