"""DuckDB SQL expressions for the text cleaning and parsing rules.

Each job package has a `duckdb_sql` module that computes its results in SQL, using views over the input tables.
The queries share no logic or constants with the Spark code, so tests can use them as an independent reference.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def text(value: str) -> str:
    return f"nullif({value}, '')"


def strip_whitespace(value: str) -> str:
    return f"regexp_replace({value}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def blank(value: str) -> str:
    return f"regexp_full_match(coalesce({value}, ''), '{WHITESPACE_PATTERN}*')"


def clean(value: str) -> str:
    collapsed = f"regexp_replace(regexp_replace(coalesce({value}, ''), '<[^>]+>', '', 'g'), '{WHITESPACE_PATTERN}+', ' ', 'g')"
    return rf"trim(regexp_replace({collapsed}, '[\x00-\x1f\x7f]', '', 'g'), ' ')"


def normalize_url(value: str) -> str:
    return f"split_part({strip_whitespace(value)}, '#', 1)"


def integer(value: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, ' *[+-]?[0-9]+ *') THEN try_cast({value} AS BIGINT) END"


def number(value: str) -> str:
    matches_format = (
        rf"regexp_full_match({value}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {matches_format} AND isfinite(try_cast({value} AS DOUBLE)) THEN try_cast({value} AS DOUBLE) END"


def try_parse_date(value: str) -> str:
    """Return SQL that parses a date from a year, month and day separated by non-digit characters."""
    date_string = rf"array_to_string(regexp_extract_all({value}, '\d+')[1:3], '-')"
    return f"CASE WHEN NOT starts_with({value}, '0000') THEN try_cast({date_string} AS DATE) END"


def date(value: str) -> str:
    trimmed = f"trim({value}, ' ')"
    matches_format = (
        rf"regexp_full_match({trimmed}, '(?s)\d{{4}}(-\d\d?(-\d\d?([ T].*)?)?)?')"
    )
    padded = f"{trimmed} || '-1-1'"
    return f"CASE WHEN {matches_format} THEN {try_parse_date(padded)} END"


def written_date(value: str) -> str:
    numeric_date = (
        rf"nullif(regexp_extract({value}, '\d{{4}}[-/.]\d\d?[-/.]\d\d?'), '')"
    )
    return try_parse_date(
        rf"coalesce({numeric_date}, regexp_extract({value}, '\d{{4}}年\d\d?月\d\d?日'))"
    )


def apply_to_columns(rule, columns: str) -> str:
    """Build a select list that applies `rule` to each of the space-separated `columns`, preserving their names."""
    return ", ".join(f"{rule(name)} AS {name}" for name in columns.split())
