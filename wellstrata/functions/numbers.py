"""Parse numbers from strings. Invalid or out-of-range values return null, regardless of ANSI mode.

Input is validated with a regex before casting, because a plain cast also accepts `3.5d`, `NaN` and `0x1p3`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_mod,
    when,
)

from wellstrata.functions.expressions import ColumnOrName, as_column
from wellstrata.functions.text import WHITESPACE_PATTERN

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite doubles with null. One comparison suffices because Spark orders NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def to_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring leading and trailing spaces."""
    text = as_column(text)
    return when(text.rlike(r"\A *+[+-]?\d++ *\z"), text.try_cast("bigint"))


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign, fraction and exponent, ignoring leading and trailing spaces."""
    return _extract_number(text, rf"\A *+({_NUMBER_PATTERN}) *\z")


def to_figure(cell: ColumnOrName) -> Column:
    """Parse a statistical table cell, allowing comma thousands separators and a trailing percent or per-mille sign.

    The sign only indicates the unit, so the value is not rescaled.
    """
    cleaned = regexp_replace(cell, rf"[,，]|{WHITESPACE_PATTERN}++\z", "")
    return _extract_number(
        cleaned,
        rf"\A{WHITESPACE_PATTERN}*+({_NUMBER_PATTERN}){WHITESPACE_PATTERN}*+[%％‰]?\z",
    )


def to_count(text: ColumnOrName, unit_digits: int = 0) -> Column:
    """Convert a number in units of 10^`unit_digits` to an integer, using decimal arithmetic and half-even rounding."""
    text = as_column(text)
    magnitude = F.abs(to_number(text))
    # Check the magnitude first: casting an extreme exponent such as 1e-99999999 to decimal takes minutes.
    decimal_value = when(magnitude < 1e-18, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,18)")
    )
    return (bround(decimal_value, unit_digits) * 10**unit_digits).try_cast("bigint")


def exact_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    multiplier: int = 1,
    scale: int = 4,
) -> Column:
    """Compute `numerator / denominator * multiplier` for integer columns, rounded half-even to `scale` decimal places.

    Returns null if an operand is null or `denominator` is 0. Floating-point division cannot distinguish exact
    ties from near ties, so the quotient is split into an even integer and a residual between -2 and 2, which
    decimal division computes to 18 places.
    """
    dividend = as_column(numerator).cast("decimal(19,0)") * (multiplier * 10**scale)
    divisor = as_column(denominator).cast("decimal(19,0)")
    remainder = try_mod(dividend, divisor + divisor)
    quotient = bround(try_divide(dividend - remainder, divisor)) + bround(
        try_divide(remainder, divisor)
    )
    return (quotient / 10**scale).cast("double")


def _extract_number(text: ColumnOrName, pattern: str) -> Column:
    # Values such as 1e999 overflow. The modulo preserves finite values and turns infinities into NaN,
    # without evaluating the regex twice as `finite_or_null` would.
    return nanvl(
        regexp_extract(text, pattern, 1).try_cast("double") % math.inf, lit(None)
    )
