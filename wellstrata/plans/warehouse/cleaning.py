"""Cast, validate and deduplicate raw rows. Casting and filtering also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wellstrata.functions.dates import to_date
from wellstrata.functions.expressions import all_of, first_match
from wellstrata.functions.numbers import to_integer, to_number
from wellstrata.functions.text import empty_as_null
from wellstrata.operators.dedup import keep_first
from wellstrata.plans.warehouse.datasets import Dataset
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.tables import read_table

_PARSERS = {
    "string": empty_as_null,
    "int": lambda text: to_integer(text).try_cast("int"),
    "bigint": to_integer,
    "double": to_number,
    "date": to_date,
}


def cast_columns(
    raw_df: DataFrame, dataset: Dataset, keep: Sequence[str] = (LINE_NO,)
) -> DataFrame:
    """Cast the dataset's columns to their declared types. Empty and unparseable values become null."""
    typed_columns = (
        _PARSERS[dataset.type_of(name)](name).alias(name) for name in dataset.columns
    )
    return raw_df.select(*typed_columns, *keep)


def is_valid(dataset: Dataset) -> Column:
    """Return a non-null boolean column indicating whether a typed row passes the dataset's validation rules."""
    not_null_checks = [col(name).isNotNull() for name in dataset.required]
    return all_of(
        [
            *not_null_checks,
            *(col(name).isin(*values) for name, values in dataset.allowed.items()),
        ]
    )


def violation(dataset: Dataset, column: str) -> Column:
    """Return the violation code for a required raw column, such as `unreadable:year`, or null if it is valid."""
    value = _PARSERS[dataset.type_of(column)](column)
    failure_conditions = {
        "missing": empty_as_null(column).isNull(),
        "unreadable": value.isNull(),
    }
    if column in dataset.allowed:
        failure_conditions["not_allowed"] = ~value.isin(*dataset.allowed[column])
    return first_match(
        (condition, f"{reason}:{column}")
        for reason, condition in failure_conditions.items()
    )


def filter_valid_rows(
    raw_df: DataFrame, dataset: Dataset, keep: Sequence[str] = (LINE_NO,)
) -> DataFrame:
    return cast_columns(raw_df, dataset, keep).filter(is_valid(dataset))


def read_cleaned(
    spark: SparkSession, data_dir: str, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Read the dataset's input table and return the key and `columns` of the first valid row per key."""
    raw_df = read_table(spark, data_dir, dataset.name, [*dataset.required, *columns])
    return keep_first(
        filter_valid_rows(raw_df, dataset), dataset.key, [LINE_NO], columns
    )
