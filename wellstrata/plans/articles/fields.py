"""Article field cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, regexp_replace, trim, when

from wellstrata.functions.dates import (
    CHINESE_DATE_PATTERN,
    NUMERIC_DATE_PATTERN,
    written_date,
)
from wellstrata.functions.expressions import (
    ColumnOrName,
    classify_by_keyword,
    map_values,
)
from wellstrata.functions.text import (
    WHITESPACE_PATTERN,
    truncate_with_ellipsis,
    clean_text,
    empty_as_null,
    nfkc,
    strip,
)
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.tables import read_repartitioned
from wellstrata.vocabulary import CATEGORY_BY_CONTENT_TYPE, PUBLIC

SUMMARY_LENGTH = 200
MIN_TITLE_LENGTH = 6
CRAWLED_CONSTANTS = {"security_level": PUBLIC, "data_source": "crawler"}

# Content type by URL substring. The health ministry must precede the general government domain.
TYPE_BY_DOMAIN = (
    (("health.gov.example",), "news"),
    (("gov.example",), "policy"),
    (("prevent.example",), "knowledge"),
)

# Title prefixes added by list pages, in order: a numeric or Chinese date, then the "home >" breadcrumb.
_TITLE_PREFIXES = rf"\A(?:{NUMERIC_DATE_PATTERN}{WHITESPACE_PATTERN}*)?+(?:{CHINESE_DATE_PATTERN}{WHITESPACE_PATTERN}*)?+(?:首页[>{WHITESPACE_PATTERN}]+)?+"
# The section name "centre news", which can appear anywhere in a breadcrumb.
_SECTION_NAME = rf"[>{WHITESPACE_PATTERN}]*中心要闻[>{WHITESPACE_PATTERN}]*"


def clean_title(title: ColumnOrName) -> Column:
    """Normalize a title's full-width characters and strip its markup, date prefix, breadcrumb and section name."""
    without_prefixes = regexp_replace(clean_text(nfkc(title)), _TITLE_PREFIXES, "")
    return trim(regexp_replace(without_prefixes, _SECTION_NAME, ""))


def with_clean_text(articles: DataFrame) -> DataFrame:
    return articles.withColumns(
        {name: clean_text(name) for name in ("title", "source", "summary", "category")}
    )


def with_normalized_fields(articles: DataFrame) -> DataFrame:
    """Normalize content type, category, date, summary and status in the output of `with_clean_text`.

    An explicit content type is kept even if unrecognized. A blank one is inferred from the category, then the URL.
    """
    content_type = coalesce(
        empty_as_null(strip("content_type")),
        map_values(
            "category",
            {category: name for name, category in CATEGORY_BY_CONTENT_TYPE.items()},
        ),
        classify_by_keyword(col("source_url"), TYPE_BY_DOMAIN, default=""),
    )
    fields = {
        "category": map_values("content_type", CATEGORY_BY_CONTENT_TYPE, default=""),
        "publish_date": written_date("publish_date"),
        "summary": truncate_with_ellipsis("summary", SUMMARY_LENGTH),
        "status": when(strip("status") == "draft", "draft").otherwise("published"),
    }
    return articles.withColumn("content_type", content_type).withColumns(fields)


def article_title_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each article's title and flag whether it meets the minimum length."""
    titles = read_repartitioned(spark, data_dir, "portal_articles").select(
        LINE_NO, clean_title("title").alias("title_clean")
    )
    return titles.withColumn("usable", length("title_clean") >= MIN_TITLE_LENGTH)


def article_field_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the text, date, summary, type, category and status of every raw article."""
    articles = with_normalized_fields(
        with_clean_text(read_repartitioned(spark, data_dir, "portal_articles"))
    )
    return articles.select(
        LINE_NO,
        "title",
        "content_type",
        "category",
        "publish_date",
        "source",
        "summary",
        "status",
    )
