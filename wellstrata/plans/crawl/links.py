"""Extract article links from crawled pages and compute each page's link depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    explode,
    length,
    lit,
    posexplode,
    regexp_count,
    struct,
    transform,
    when,
)

from wellstrata.functions.expressions import any_of, explode_if
from wellstrata.functions.markup import parse_outline, text_pieces
from wellstrata.functions.text import strip
from wellstrata.functions.urls import resolve_link, url_path, strip_empty_query
from wellstrata.operators.dedup import keep_first
from wellstrata.operators.lookup import salted_join
from wellstrata.operators.numbering import number_within_groups
from wellstrata.operators.reachability import NODES_PER_BLOCK, hop_counts
from wellstrata.plans.crawl.pages import get_latest_pages, is_page_kind
from wellstrata.sources.scratch import frees_stages, materialize
from wellstrata.sources.tables import read_repartitioned

# Substrings that identify article paths, and those that identify script, email and translation links.
ARTICLE_PATH_MARKERS = (".htm", "content_")
NON_ARTICLE_MARKERS = ("javascript:", "mailto:", "english/", "EN/")

# Columns that a link inherits from its list page.
ORIGIN_COLUMNS = ("site", "site_name", "content_type")

# Shorter anchor text is treated as navigation. Policy titles are long, so they use a higher threshold.
_MIN_ANCHOR_LENGTH = 6
_MIN_POLICY_ANCHOR_LENGTH = 10


def titled_anchors() -> Column:
    """Return `href` and `text` of anchors with title-length text. Expects an outline of `a` elements in column `page`."""
    page = col("page")

    def parse_anchor(element: Column) -> Column:
        text = array_join(transform(text_pieces(page, element), strip), "")
        return struct(element["attributes"]["href"].alias("href"), text.alias("text"))

    min_length = when(
        col("content_type") == "policy", _MIN_POLICY_ANCHOR_LENGTH
    ).otherwise(_MIN_ANCHOR_LENGTH)
    return F.filter(
        transform(page["elements"], parse_anchor),
        lambda a: (a.href != "") & (length(a.text) >= min_length),
    )


def extract_article_links(list_pages: DataFrame) -> DataFrame:
    """Return the first article link per site and `link_url`, given the latest list pages with `ORIGIN_COLUMNS` and `anchors`."""
    anchors = list_pages.select(
        "url",
        "fetch_id",
        *ORIGIN_COLUMNS,
        posexplode("anchors").alias("index", "anchor"),
    )
    links = anchors.select(
        *ORIGIN_COLUMNS,
        explode_if(
            strip_empty_query(resolve_link("url", "anchor.href")), _is_article
        ).alias("link_url"),
        col("anchor.text").alias("anchor_text"),
        col("fetch_id").alias("list_fetch_id"),
        "index",
    )
    return keep_first(links, ["site", "link_url"], ["list_fetch_id", "index"]).drop(
        "index"
    )


def page_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract absolute article URLs from list pages, keeping the first occurrence of each per site."""
    pages = read_repartitioned(spark, data_dir, "crawled_pages")
    anchors = titled_anchors().alias("anchors")
    links = extract_article_links(
        get_latest_pages(
            pages,
            is_page_kind("list"),
            *ORIGIN_COLUMNS,
            anchors,
            page=parse_outline("body", ["a"]),
        )
    )
    return links.select(
        "site", "link_url", "anchor_text", "list_fetch_id", "content_type"
    )


@frees_stages
def crawl_link_depth(
    spark: SparkSession, data_dir: str, pages_per_block: int = NODES_PER_BLOCK
) -> DataFrame:
    """Compute each crawled page's shortest-path distance from its site's home page, or null if unreachable.

    Each site's pages are numbered in fetch order, which reflects how the crawler followed links. Most sites fit
    in one `hop_counts` block and finish in a single pass, regardless of depth.
    """
    hrefs = array_distinct(
        array_compact(transform("page.elements", lambda a: a["attributes"]["href"]))
    )
    linked_urls = array_distinct(
        transform(hrefs, lambda href: resolve_link("url", href))
    ).alias("linked")
    pages = read_repartitioned(spark, data_dir, "crawled_pages")
    kind_filter = is_page_kind("home", "list", "article")
    latest_pages = get_latest_pages(
        pages,
        kind_filter,
        "site",
        "page_kind",
        linked_urls,
        page=parse_outline("body", ["a"]),
    )
    nodes = materialize(
        number_within_groups(latest_pages, ["site"], ["fetch_id"], "node"), "site-pages"
    )

    links = nodes.select(
        "site", col("node").alias("source"), explode("linked").alias("url")
    )
    targets = nodes.select("site", "url", col("node").alias("target"))
    edges = salted_join(links, targets, ["site", "url"], row_id=["source"], how="inner")

    graph_id = col("site").alias("graph")
    home_nodes = nodes.filter(is_page_kind("home")).select(graph_id, "node")
    depths = hop_counts(
        edges.select(graph_id, "source", "target"), home_nodes, pages_per_block
    )
    nodes_with_depth = nodes.join(
        depths.withColumnRenamed("graph", "site"), ["site", "node"], "left"
    )
    return nodes_with_depth.select(
        "url", "site", "page_kind", col("hops").cast("int").alias("depth")
    )


def _is_article(link: Column) -> Column:
    path = url_path(link)
    is_section_index = path.endswith("/") & (regexp_count(path, lit("/")) <= 2)
    return (
        link.rlike(r"\A(?i:https?):")
        & link.contains(col("site"))
        & any_of(map(path.contains, ARTICLE_PATH_MARKERS))
        & ~is_section_index
        & ~any_of(map(link.contains, NON_ARTICLE_MARKERS))
    )
