"""Build the raw article dataset from crawled list and article pages, without making network requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    try_divide,
    when,
)

from wellstrata.functions.expressions import bind, explode_if, map_values
from wellstrata.functions.markup import parse_outline
from wellstrata.functions.text import null_to_empty
from wellstrata.operators.reshape import union_by_name
from wellstrata.plans.articles.fields import (
    CRAWLED_CONSTANTS,
    MIN_TITLE_LENGTH,
    clean_title,
)
from wellstrata.plans.crawl import article_pages
from wellstrata.plans.crawl.links import (
    ORIGIN_COLUMNS,
    extract_article_links,
    titled_anchors,
)
from wellstrata.plans.crawl.pages import get_latest_pages, is_page_kind
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import save_csv
from wellstrata.sources.schemas import RAW_COLUMNS
from wellstrata.sources.scratch import frees_stages, materialize, resolve_output_folder
from wellstrata.sources.sinks import write_json
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_repartitioned
from wellstrata.vocabulary import CATEGORY_BY_CONTENT_TYPE, CONTENT_TYPES


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return one record per site and linked article. Links with no saved page are kept without page-level fields."""
    linked_articles = _extract_linked_articles(
        pages,
        publish_date=article_pages.publish_date()["value"],
        source=article_pages.source_name(),
        summary=bind(article_pages.summary(), article_pages.summary_text),
    )
    categories = {name: CATEGORY_BY_CONTENT_TYPE[name] for name in CONTENT_TYPES}
    return linked_articles.select(
        "site",
        col("url").alias("source_url"),
        "title",
        "content_type",
        map_values("content_type", categories, default="").alias("category"),
        "publish_date",
        coalesce("source", "site_name").alias("source"),
        null_to_empty("summary").alias("summary"),
    )


def site_report(pages: DataFrame, articles: DataFrame) -> DataFrame:
    """Count fetches, failed fetches, articles and articles with a publication date per site."""
    is_failed = ~col("http_status").eqNullSafe(200)
    fetches = pages.select("site", "fetch_id", is_failed.alias("failed")).distinct()
    records = articles.select("site", col("publish_date").isNotNull().alias("dated"))
    counts = (
        union_by_name([fetches, records])
        .groupBy("site")
        .agg(
            count("fetch_id").alias("pages_requested"),
            count_if("failed").alias("requests_failed"),
            count("dated").alias("records"),
            count_if("dated").alias("dated_records"),
        )
    )
    return counts.withColumn(
        "dated_pct",
        coalesce(try_divide(100 * counts.dated_records, "records"), lit(0.0)),
    )


@frees_stages
def article_crawl_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract raw articles (URL, cleaned title, date, publisher, summary) from crawled list and article pages.

    Writes `portal_articles.csv` (the input of `article_clean`) and `site_report`.
    """
    folder = resolve_output_folder(spark, output_dir, "crawl")
    pages = read_repartitioned(spark, data_dir, "crawled_pages")
    articles = materialize(extract_articles(pages), "crawled-articles")
    constants = {
        "content_id": "",
        "content": "",
        "status": "published",
        **CRAWLED_CONSTANTS,
    }
    raw_articles = articles.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    sorted_articles = raw_articles.orderBy("site", "source_url").select(
        *RAW_COLUMNS["portal_articles"]
    )
    run_concurrently(
        spark,
        lambda: save_csv(sorted_articles, join_path(folder, "portal_articles.csv")),
        lambda: write_json(
            site_report(pages, articles), join_path(folder, "site_report")
        ),
    )
    return articles


def crawl_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetches, failures, extracted articles and the percentage of articles with a date for each site."""
    pages = read_repartitioned(spark, data_dir, "crawled_pages")
    return site_report(
        pages,
        _extract_linked_articles(
            pages, publish_date=article_pages.publish_date()["value"]
        ),
    )


def _extract_linked_articles(pages: DataFrame, **fields: Column) -> DataFrame:
    """Left-join titled links to `fields` from their target pages. List and article pages are parsed in one scan."""
    is_list = is_page_kind("list")
    is_article = is_page_kind("article")
    outline = coalesce(
        parse_outline(when(is_list, col("body")), ["a"]),
        article_pages.article_outline(when(is_article, col("body")), list(fields)),
    )
    article_columns = [
        when(is_article, value).alias(name) for name, value in fields.items()
    ]
    anchors = when(is_list, titled_anchors()).alias("anchors")
    latest_pages = materialize(
        get_latest_pages(
            pages,
            is_list | is_article,
            *ORIGIN_COLUMNS,
            anchors,
            *article_columns,
            page=outline,
        ),
        "read-pages",
    )
    return _extract_titled_links(latest_pages).join(
        latest_pages.select("url", *fields), "url", "left"
    )


def _extract_titled_links(list_pages: DataFrame) -> DataFrame:
    """Return article links whose cleaned anchor text meets the minimum title length and is not the site name.

    A URL occurs once per site, and only for sites whose domain it contains, so joins on it are not skewed.
    """

    def is_title(text: Column) -> Column:
        return (length(text) >= MIN_TITLE_LENGTH) & (text != col("site_name"))

    title = explode_if(clean_title("anchor_text"), is_title).alias("title")
    return extract_article_links(list_pages).select(
        *ORIGIN_COLUMNS, col("link_url").alias("url"), title
    )
