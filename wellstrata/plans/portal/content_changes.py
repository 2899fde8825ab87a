"""Load raw articles into the portal's content table by appending or upserting on URL."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wellstrata.functions.dates import parse_leading_date
from wellstrata.functions.expressions import map_values
from wellstrata.functions.text import truncate_text, is_blank, null_to_empty, strip
from wellstrata.functions.urls import is_web_url, normalize_url
from wellstrata.operators.dedup import keep_last
from wellstrata.operators.mutations import CHANGE, INSERTED
from wellstrata.plans.portal.content_lists import filter_published
from wellstrata.plans.portal.maintenance import PortalTable
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.scratch import frees_stages, materialize
from wellstrata.sources.sinks import Counts, append_to_database, write_json
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import (
    CATEGORY_BY_CONTENT_TYPE,
    CONTENT_DRAFT,
    CONTENT_PUBLISHED,
    CONTENT_TYPES,
    DEFAULT_RUN_DATE,
)

# Maximum column lengths in the content table, in characters.
COLUMN_LIMITS = {"title": 200, "summary": 500, "source": 100, "source_url": 300}

# Chinese content type aliases, the category id for each type, and the status values treated as published.
TYPE_ALIASES = {
    "新闻": "news",
    "政策": "policy",
    "知识": "knowledge",
    "应用": "application",
}
CATEGORY_IDS = {"news": 1, "policy": 2, "knowledge": 3}
PUBLISHED_STATUS_VALUES = ("published", "已发布", "1")
DEFAULT_TYPE = "news"

_REQUIRED_COLUMNS = ("title", "source_url")


def prepare_import_rows(articles: DataFrame) -> DataFrame:
    """Map raw articles to the content schema, dropping rows with a blank or overlong title or an unparseable date."""
    title = strip("title")
    parsed_date = parse_leading_date("publish_date")
    is_valid = length(title).between(1, COLUMN_LIMITS["title"]) & (
        (null_to_empty("publish_date") == "") | parsed_date.isNotNull()
    )
    content_type = map_values(
        "content_type",
        {**{name: name for name in CATEGORY_BY_CONTENT_TYPE}, **TYPE_ALIASES},
        DEFAULT_TYPE,
    )
    batch = articles.filter(is_valid).select(
        LINE_NO,
        content_type.alias("content_type"),
        title.alias("title"),
        *(
            truncate_text(null_to_empty(name), COLUMN_LIMITS[name]).alias(name)
            for name in ("summary", "source", "source_url")
        ),
        parsed_date.alias("publishing_date"),
        when(col("status").isin(*PUBLISHED_STATUS_VALUES), CONTENT_PUBLISHED)
        .otherwise(CONTENT_DRAFT)
        .alias("status"),
    )
    return batch.withColumn(
        "category_id",
        map_values("content_type", CATEGORY_IDS, CATEGORY_IDS[DEFAULT_TYPE]),
    )


def import_articles(
    content: PortalTable, articles: DataFrame, database: Mapping[str, str] | None = None
) -> Counts:
    """Append valid raw articles in file order and return the change counts, including skipped rows.

    Besides the table's change reports, writes post-import published counts to `_reports/published_per_type`.
    To also append the new rows over JDBC, pass `database` with the `url`, `table` and any other connection properties.
    """
    counts = content.insert(
        prepare_import_rows(articles), [LINE_NO], offered=articles.count()
    )
    published_counts = filter_published(content.read()).groupBy("content_type").count()
    write_json(
        published_counts, join_path(content.folder, "_reports", "published_per_type")
    )
    if database:
        properties = dict(database)
        inserted = content.last_written().filter(col(CHANGE) == INSERTED).drop(CHANGE)
        append_to_database(
            inserted,
            properties.pop("url"),
            properties.pop("table", content.name),
            properties,
        )
    return counts


def upsert_articles(content: PortalTable, articles: DataFrame) -> Counts:
    """Upsert raw articles by URL. On a match, update only the title and summary to preserve other editorial changes."""
    valid_articles = articles.filter(
        ~is_blank("title") & is_web_url("source_url")
    ).select(
        LINE_NO,
        normalize_url("source_url").alias("source_url"),
        truncate_text(strip("title"), COLUMN_LIMITS["title"]).alias("title"),
        truncate_text("summary", COLUMN_LIMITS["summary"]).alias("summary"),
        map_values(
            "content_type", {name: name for name in CONTENT_TYPES}, DEFAULT_TYPE
        ).alias("content_type"),
    )
    batch = materialize(
        keep_last(valid_articles, ["source_url"], [LINE_NO]), "article-batch"
    )
    return content.upsert(
        batch, keys=["source_url"], update=["title", "summary"], order=[LINE_NO]
    )


@frees_stages
def content_bulk_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    database: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the raw article file to the stored content table, and return the table.

    See `import_articles` for the reports and the optional `database`.
    """
    content = PortalTable(spark, "portal_content", data_dir, output_dir, run_date)
    import_articles(
        content,
        read_table(spark, data_dir, "portal_articles", _REQUIRED_COLUMNS),
        database,
    )
    return content.read().drop("content", "create_time", "update_time")


@frees_stages
def content_upsert_by_url(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert the raw article file into the stored content table by URL, and return the table."""
    content = PortalTable(spark, "portal_content", data_dir, output_dir, run_date)
    upsert_articles(
        content, read_table(spark, data_dir, "portal_articles", _REQUIRED_COLUMNS)
    )
    return content.read().select(
        "content_id",
        "content_type",
        "title",
        "summary",
        "source_url",
        "status",
        "views",
    )
