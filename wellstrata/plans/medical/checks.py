"""Data quality checks for the medical resources file: keys, value ranges, totals and coverage."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    when,
)

from wellstrata.functions.expressions import all_of, any_of, first_match
from wellstrata.functions.numbers import to_integer, to_number
from wellstrata.functions.text import empty_as_null, is_blank
from wellstrata.operators.reshape import union_by_name, aggregate_to_rows
from wellstrata.plans.medical.snapshots import SHARES, read_snapshots
from wellstrata.plans.warehouse.cleaning import read_cleaned
from wellstrata.plans.warehouse.datasets import MEDICAL, MEDICAL_YEARS
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.scratch import resolve_output_folder
from wellstrata.sources.sinks import write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned, read_table

KEY_COLUMNS = ("record_id", "year", "province")
NULL_POLICIES = {"all": all_of, "any": any_of}

_INSTITUTION_SUBTYPE_COLUMNS = (
    "hospitals",
    "primary_healthcare_institutions",
    "specialized_public_health_institutions",
)
_NON_NEGATIVE_COLUMNS = (
    "medical_health_institutions",
    "hospitals",
    "primary_healthcare_institutions",
    "medical_health_beds",
    "health_technicians",
    "permanent_population",
)


def has_missing_keys(policy: Literal["all", "any"]) -> Column:
    """Check whether all (lenient policy) or any (strict policy) of a raw row's key columns are null or empty."""
    return NULL_POLICIES[policy](empty_as_null(name).isNull() for name in KEY_COLUMNS)


def medical_null_policy_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass each null policy, to compare the lenient and strict policies in one scan."""
    passed_policies = array_compact(
        array(*(when(~has_missing_keys(policy), policy) for policy in NULL_POLICIES))
    )
    keys = (empty_as_null(name).alias(name) for name in KEY_COLUMNS)
    return read_table(spark, data_dir, MEDICAL.name).select(
        explode(passed_policies).alias("policy"), LINE_NO, *keys
    )


def medical_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw medical file in one pass: row count, duplicate ids, missing keys and out-of-range values.

    The metrics are also written to `medical_validation.json`.
    """
    province_count = count_distinct(empty_as_null("province"))
    record_id = empty_as_null("record_id")
    metric_exprs = {
        "row_count": count("*"),
        "province_count": province_count,
        "expected_row_count": province_count * len(MEDICAL_YEARS),
        "year_min": F.min(to_integer("year")),
        "year_max": F.max(to_integer("year")),
        "duplicate_record_ids": count(record_id) - count_distinct(record_id),
        **{
            f"identity_{policy}_null": count_if(has_missing_keys(policy))
            for policy in NULL_POLICIES
        },
        **{
            f"negative:{name}": count_if(to_integer(name) < 0)
            for name in _NON_NEGATIVE_COLUMNS
        },
        **{
            f"out_of_range:{name}": count_if(~to_number(name).between(0, 1))
            for name in SHARES
        },
    }
    metrics = dict(
        aggregate_to_rows(
            read_table(spark, data_dir, MEDICAL.name), metric_exprs, "metric"
        ).collect()
    )
    folder = resolve_output_folder(spark, output_dir, "medical-validation")
    write_report(spark, join_path(folder, "medical_validation.json"), metrics)
    return literal_table(spark, metrics.items(), "metric string, value bigint")


def medical_parts_vs_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of the three institution subtypes with the reported total, per year.

    Only reports that include the total and all three subtypes are compared.
    """
    reports = read_cleaned(
        spark,
        data_dir,
        MEDICAL,
        ["medical_health_institutions", *_INSTITUTION_SUBTYPE_COLUMNS],
    )
    reported = F.col("medical_health_institutions")
    subtype_sum = sum(map(F.col, _INSTITUTION_SUBTYPE_COLUMNS))
    is_comparable = reported.isNotNull() & subtype_sum.isNotNull()
    reported_total, subtype_total = (
        F.sum(when(is_comparable, col).otherwise(0)) for col in (reported, subtype_sum)
    )
    return reports.groupBy("year").agg(
        count_if(is_comparable).alias("compared_rows"),
        count_if(~is_comparable).alias("skipped_rows"),
        reported_total.alias("whole_total"),
        subtype_total.alias("parts_total"),
        (reported_total - subtype_total).alias("difference"),
        count_if(subtype_sum > reported).alias("exceeding_rows"),
    )


def province_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which provinces a reload from snapshots would remove from or add to the current dataset.

    `coverage` is `covered` if a known province has a valid snapshot, `only_faulty` if all its snapshots are
    invalid, `missing` if it has none, and `unknown` if a snapshot's province is not in the dataset.
    """
    snapshots = read_snapshots(
        read_repartitioned(spark, data_dir, "source_documents")
    ).filter(~is_blank("province"))
    snapshot_validity = snapshots.select(
        "document_id", "province", isnull("problem").alias("sound")
    ).distinct()
    counts = (
        union_by_name([read_cleaned(spark, data_dir, MEDICAL, []), snapshot_validity])
        .groupBy("province")
        .agg(
            count("year").alias("reported_years"),
            count("document_id").alias("snapshots"),
            count_if("sound").alias("sound_snapshots"),
        )
    )
    status_if_zero = {
        "reported_years": "unknown",
        "snapshots": "missing",
        "sound_snapshots": "only_faulty",
    }
    coverage = first_match(
        ((F.col(name) == 0, status) for name, status in status_if_zero.items()),
        default="covered",
    )
    return counts.withColumn("coverage", coverage)
