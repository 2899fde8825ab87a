"""Extract text, tables, links and articles from crawled web pages."""

from wellstrata.plans.crawl.article_pages import (
    page_publish_date,
    page_source_name,
    page_summary,
)
from wellstrata.plans.crawl.extract import article_crawl_extract, crawl_site_report
from wellstrata.plans.crawl.links import crawl_link_depth, page_article_links
from wellstrata.plans.crawl.pages import page_leaf_tables, page_visible_text

__all__ = [
    "page_publish_date",
    "page_source_name",
    "page_summary",
    "article_crawl_extract",
    "crawl_site_report",
    "crawl_link_depth",
    "page_article_links",
    "page_leaf_tables",
    "page_visible_text",
]
