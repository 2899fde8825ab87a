"""Small combinators for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching `(condition, value)` rule, or `default` if none match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_values(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up `key` in a small mapping that is inlined into the query plan to avoid a join."""
    return first_match(
        ((as_column(key) == map_key, value) for map_key, value in mapping.items()),
        default,
    )


def classify_by_keyword(
    text: Column, rules: Iterable[tuple[Iterable[str], Any]], default: Any = None
) -> Column:
    """Return the value of the first `(keywords, value)` rule with a keyword contained in `text`."""
    return first_match(
        ((any_of(map(text.contains, keywords)), value) for keywords, value in rules),
        default,
    )


def first_where(items: ColumnOrName, condition: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies `condition`, or null."""
    return get(F.filter(items, condition), 0)


def first_non_null_result(
    items: ColumnOrName, func: Callable[[Column], Column], result_type: str
) -> Column:
    """Apply `func` to array elements in order and return the first non-null result, skipping the remaining elements."""
    typed_null = lit(None).cast(result_type)
    return aggregate(items, typed_null, lambda acc, item: coalesce(acc, func(item)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def explode_if(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Select an expensive `value` and keep only the rows where it satisfies `condition`.

    A projection followed by a filter returns the same rows, but predicate pushdown duplicates the whole
    expression for every reference to it in the condition.
    """
    return explode(F.filter(array(value), condition))
