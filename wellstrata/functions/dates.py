"""Date parsing and period formatting. Invalid calendar dates always parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    lit,
    quarter,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring,
    translate,
    trunc,
    when,
)

from wellstrata.functions.expressions import ColumnOrName, as_column
from wellstrata.functions.text import WHITESPACE_PATTERN

NUMERIC_DATE_PATTERN = r"\d{4}[-/.]\d\d?[-/.]\d\d?"
CHINESE_DATE_PATTERN = r"\d{4}年\d\d?月\d\d?日"
YEAR_PATTERN = r"(?:19|20)\d\d"


def to_date(text: ColumnOrName) -> Column:
    """Parse `yyyy-M-d`, ignoring any time component; `yyyy-M` and `yyyy` resolve to the first day of the period."""
    pattern = (
        r"(?s)\A *+(?!0000)(\d{4}-\d\d?-\d\d?(?=[ T]|\z)|\d{4}(?:-\d\d?)?(?= *\z))"
    )
    return regexp_extract(text, pattern, 1).try_cast("date")


def written_date(text: ColumnOrName) -> Column:
    """Extract the first `y-m-d`, `y/m/d` or `y.m.d` date from free text, falling back to `y年m月d日`."""
    pattern = rf"(?s)\A(?:.*?(?={NUMERIC_DATE_PATTERN})|.*?(?={CHINESE_DATE_PATTERN}))(\d{{4}}.\d\d?+.\d\d?)"
    return to_date(translate(regexp_extract(text, pattern, 1), "/.年月", "----"))


def parse_registry_date(text: ColumnOrName, min_year: int, max_year: int) -> Column:
    """Parse the entire string as `yyyy-M-d`, `yyyyMMdd`, `yyyy-M` or `yyyy`; return null outside the year range."""
    parsed_date = regexp_extract(
        _normalize_compact_date(text), r"\A\d{4}(?:-\d\d?){0,2}\z", 0
    ).try_cast("date")
    return when(F.year(parsed_date).between(min_year, max_year), parsed_date)


def parse_leading_date(text: ColumnOrName) -> Column:
    """Parse the first ten characters of a timestamp as a date, either `yyyyMMdd` or separated by `-`, `/` or `.`."""
    date_text = regexp_extract(
        _normalize_compact_date(substring(text, 1, 10)),
        rf"\A{NUMERIC_DATE_PATTERN}\z",
        0,
    )
    return to_date(translate(date_text, "/.", "--"))


def local_minute(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-ddTHH:mm` as `timestamp_ntz`, so the session time zone cannot shift it."""
    return regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z", 0).try_cast(
        "timestamp_ntz"
    )


def heading_year(cell: ColumnOrName) -> Column:
    """Parse the year from a column header such as `2019` or `2019年`; return null for other headers."""
    return _extract_year(
        cell, rf"\A{WHITESPACE_PATTERN}*+({YEAR_PATTERN})年?{WHITESPACE_PATTERN}*\z"
    )


def extract_first_year(text: ColumnOrName) -> Column:
    """Extract the first four-digit sequence between 1900 and 2099 from free text."""
    return _extract_year(text, f"({YEAR_PATTERN})")


def years_mentioned(text: ColumnOrName) -> Column:
    """Extract the distinct years that are not adjacent to another digit, sorted ascending and joined with `;`."""
    years = regexp_extract_all(text, lit(rf"(?<!\d){YEAR_PATTERN}(?!\d)"), 0)
    return array_join(sort_array(array_distinct(years)), ";")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or local timestamp to the first day of its month; cheaper to group by than `month_label`."""
    return trunc(as_column(date_col).cast("date"), "month")


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date or local timestamp as `yyyy-MM`."""
    return substring(as_column(date_col).cast("date").cast("string"), 1, 7)


def quarter_label(date_col: ColumnOrName) -> Column:
    """Format a date as `yyyy-Qn`."""
    year = substring(as_column(date_col).cast("string"), 1, 4)
    return concat(year, lit("-Q"), quarter(date_col).cast("string"))


def _normalize_compact_date(text: ColumnOrName) -> Column:
    return regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")


def _extract_year(text: ColumnOrName, pattern: str) -> Column:
    # Cast via float: a failed cast to int throws a costly internal exception, and most cells contain no year.
    return regexp_extract(text, pattern, 1).try_cast("float").cast("int")
