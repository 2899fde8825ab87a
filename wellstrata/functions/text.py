"""Text cleaning functions. Whitespace always means Unicode whitespace, including no-break and ideographic spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    octet_length,
    reflect,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    when,
)

from wellstrata.functions.expressions import ColumnOrName, as_column

# Use a Unicode property because the (?U) flag would also make \d match non-ASCII digits.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
_CONTROL_CHARS = r"\x00-\x1F\x7F"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def empty_as_null(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text != "", text)


def if_empty(text: ColumnOrName, fallback: Column | str) -> Column:
    """Replace null or empty `text` with `fallback` (a column or a literal)."""
    text = as_column(text)
    return when(text != "", text).otherwise(fallback)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(
        text, rf"(?s){NON_WHITESPACE_PATTERN}(?:.*{NON_WHITESPACE_PATTERN})?", 0
    )


def squeeze(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, WHITESPACE_PATTERN + "+", " "))


def without_spaces(text: ColumnOrName) -> Column:
    return regexp_replace(text, WHITESPACE_PATTERN + "+", "")


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return ~null_to_empty(text).rlike(NON_WHITESPACE_PATTERN)


def clean_text(text: ColumnOrName) -> Column:
    """Remove tags and control characters, collapse whitespace and trim. Null becomes an empty string."""
    text = null_to_empty(text)
    without_tags = regexp_replace(text, "<[^>]++>", "")
    collapsed = regexp_replace(without_tags, WHITESPACE_PATTERN + "+", " ")
    cleaned = trim(regexp_replace(collapsed, f"[{_CONTROL_CHARS}]", ""))
    # Fast path: most text is already clean, and one regex search is much cheaper than three replacements.
    return when(
        text.rlike(f"[<{_CONTROL_CHARS}{WHITESPACE_PATTERN}]"), cleaned
    ).otherwise(text)


def nfkc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFKC, which maps full-width letters and digits to ASCII. Null becomes an empty string.

    Spark has no built-in for this but bundles ICU for collations, so the text never leaves the JVM. ASCII text is
    already normalized and skips the call.
    """
    text = null_to_empty(text)
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return when(octet_length(text) == length(text), text).otherwise(normalized)


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to at most `max_length` characters."""
    return substring(text, 1, max_length)


def truncate_with_ellipsis(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text longer than `max_length` characters and append an ellipsis."""
    text = as_column(text)
    return when(
        length(text) > max_length, concat(truncate_text(text, max_length), lit("…"))
    ).otherwise(text)


def join_non_empty(separator: str, *parts: ColumnOrName) -> Column:
    return concat_ws(separator, array_remove(array(*parts), ""))


def format_serial_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Return `prefix` followed by the zero-padded number. Unlike `lpad`, this never truncates a longer number."""
    return concat(lit(prefix), format_string(f"%0{width}d", number))
