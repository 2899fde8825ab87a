"""URL validation, normalization and relative link resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    url_encode,
    when,
)

from wellstrata.functions.expressions import ColumnOrName, as_column, bind, first_match
from wellstrata.functions.text import null_to_empty, strip

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?]*+)?+"

# Replacements that convert the form encoding produced by `url_encode` to URL path encoding.
_FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}


def is_web_url(url: ColumnOrName) -> Column:
    """Return whether the URL starts with lowercase `http://` or `https://`. Never returns null."""
    url = null_to_empty(url)
    return url.startswith("http://") | url.startswith("https://")


def strip_fragment(url: ColumnOrName) -> Column:
    return substring_index(url, "#", 1)


def normalize_url(url: ColumnOrName) -> Column:
    """Normalize a URL for comparison by trimming whitespace and removing the fragment."""
    return strip_fragment(strip(url))


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text as UTF-8, leaving ASCII letters, digits and `_.-~/` unchanged."""
    encoded = url_encode(text)
    for form_encoded, path_encoded in _FORM_TO_PATH_ENCODING.items():
        encoded = replace(encoded, lit(form_encoded), lit(path_encoded))
    return encoded


def resolve_link(page_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve a link to an absolute URL per RFC 3986 section 5.2, dropping the fragment."""
    base_url = strip_fragment(page_url)
    link = strip_fragment(href)
    base_without_query = substring_index(base_url, "?", 1)
    base_with_path = regexp_replace(
        base_without_query, rf"\A((?:{_SCHEME})?+//[^/]*+)\z", "$1/"
    )
    prefix = first_match(
        [
            (link.rlike(rf"\A{_SCHEME}"), ""),
            (link.startswith("//"), regexp_extract(base_url, rf"\A{_SCHEME}", 0)),
            (link.startswith("/"), regexp_extract(base_url, rf"\A{_ORIGIN}", 0)),
        ],
        default=regexp_extract(base_with_path, r"(?s)\A.*/", 0),
    )
    return first_match(
        [
            (link == "", base_url),
            (link.startswith("?"), concat(base_without_query, link)),
        ],
        default=bind(concat(prefix, link), _remove_dot_segments),
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path from a URL that has no fragment. Unlike `parse_url`, this also handles malformed URLs."""
    return regexp_extract(url, rf"\A{_ORIGIN}([^?]*)", 1)


def strip_empty_query(url: ColumnOrName) -> Column:
    return regexp_replace(as_column(url), r"\A([^?]*+)\?\z", "$1")


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = regexp_replace(path, r"/[^/]*+\z", "")
        return first_match(
            [(segment == "/.", path), (segment == "/..", parent)], concat(path, segment)
        )

    # A final dot segment refers to a directory, so append a trailing slash first.
    path = regexp_replace(url_path(url), r"(/\.\.?)\z", "$1/")
    resolved_path = aggregate(
        regexp_extract_all(path, lit(r"/[^/]*|[^/]+"), 0), lit(""), apply_segment
    )
    origin = regexp_extract(url, rf"\A{_ORIGIN}", 0)
    query = regexp_extract(url, r"(?s)\?.*", 0)
    return when(url.contains("/."), concat(origin, resolved_path, query)).otherwise(url)
