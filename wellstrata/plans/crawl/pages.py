"""Crawled pages: select the latest fetch of each URL and extract its visible text and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    length,
    posexplode,
    size,
    struct,
    substring,
    transform,
    when,
)

from wellstrata.functions.dates import years_mentioned
from wellstrata.functions.expressions import ColumnOrName, bind
from wellstrata.functions.markup import (
    descendants,
    element_text,
    filter_elements_by_name,
    parse_outline,
)
from wellstrata.functions.text import squeeze
from wellstrata.operators.dedup import keep_last
from wellstrata.sources.tables import read_repartitioned

# Keywords that indicate restricted access to a page's data: "log in" and "apply for data".
LOGIN_TEXT = "登录"
APPLICATION_TEXT = "申请数据"
EXCERPT_LENGTH = 500


def is_page_kind(*kinds: str) -> Column:
    return col("page_kind").isin(*kinds)


def get_latest_pages(
    pages: DataFrame, wanted: Column, *columns: ColumnOrName, page: Column | None = None
) -> DataFrame:
    """Return `url`, `fetch_id` and `columns` for each URL's latest successful fetch, if it matches `wanted`.

    If `page` is given (a `parse_outline` of the body), `columns` can reference it by that name. They are computed
    before deduplication, which parses a few superseded fetches unnecessarily but avoids shuffling HTML.
    Fetches that do not match `wanted` are not parsed, but still supersede earlier ones.
    """
    fetched = pages.filter((col("http_status") == 200) & col("body").isNotNull())
    fetched = fetched.withColumns(
        {"_wanted": wanted, "body": when(wanted, col("body"))}
    )
    if page is not None:
        fetched = fetched.withColumn("page", page)
    latest = keep_last(
        fetched.select("url", "fetch_id", "_wanted", *columns), ["url"], ["fetch_id"]
    )
    return latest.filter("_wanted").drop("_wanted")


def profile_page_text(pages: DataFrame, wanted: Column) -> DataFrame:
    """Profile the visible text of each URL's latest fetch: length, excerpt, years and access restriction flags."""

    def build_profile(text: Column) -> Column:
        return struct(
            length(text).alias("text_length"),
            substring(text, 1, EXCERPT_LENGTH).alias("excerpt"),
            years_mentioned(text).alias("observed_years"),
            text.contains(LOGIN_TEXT).alias("has_login_link"),
            text.contains(APPLICATION_TEXT).alias("has_apply_data_link"),
        )

    profile = bind(squeeze(array_join("page.pieces", " ")), build_profile).alias("text")
    return get_latest_pages(
        pages, wanted, profile, page=parse_outline("body", hidden_tag="noscript")
    ).select("url", "text.*")


def table_width(cells: ColumnOrName) -> Column:
    """Return the number of cells in the table's longest row."""
    return array_max(transform(cells, lambda row: size(row)))


def page_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each HTML page's visible text: length, excerpt, years mentioned and access restriction flags."""
    return profile_page_text(
        read_repartitioned(spark, data_dir, "crawled_pages"), ~is_page_kind("notice")
    )


def page_leaf_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data tables of dataset pages as matrices of cells.

    Skips layout tables (those containing another table) and menus (fewer than two rows or two columns).
    """
    page = col("page")

    def find_descendants(element: Column, *tags: str) -> Column:
        return filter_elements_by_name(descendants(page, element), *tags)

    def extract_cells(row: Column) -> Column:
        return transform(
            find_descendants(row, "th", "td"),
            lambda cell: squeeze(element_text(page, cell)),
        )

    def extract_rows(table: Column) -> Column:
        return F.filter(
            transform(find_descendants(table, "tr"), extract_cells),
            lambda row: array_join(row, "") != "",
        )

    leaf_tables = F.filter(
        filter_elements_by_name(page["elements"], "table"),
        lambda t: size(find_descendants(t, "table")) == 0,
    )
    tables = F.filter(
        transform(leaf_tables, extract_rows),
        lambda rows: (size(rows) >= 2) & (table_width(rows) >= 2),
    )

    pages = read_repartitioned(spark, data_dir, "crawled_pages")
    outline = parse_outline("body", ["table", "tr", "th", "td"])
    latest = get_latest_pages(
        pages, is_page_kind("dataset"), tables.alias("tables"), page=outline
    )
    return latest.select("url", posexplode("tables").alias("index", "cells")).select(
        "url",
        (col("index") + 1).alias("table_no"),
        size("cells").alias("row_count"),
        table_width("cells").alias("width"),
        "cells",
    )
