"""Portal article queries: home page, paginated lists, topic tabs and the admin view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    when,
)

from wellstrata.functions.expressions import any_of, map_values
from wellstrata.functions.text import if_empty
from wellstrata.operators.numbering import number_within_groups
from wellstrata.operators.ranking import paginate_per_group, top_n_per_group
from wellstrata.plans.portal.categories import with_category_name
from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import CONTENT_PUBLISHED, CONTENT_TYPES

ALL_TYPES = "all"
HOME_PAGE_SLOTS = {"news": 6, "policy": 3, "knowledge": 3}

# Topic tabs for each content type's list page.
TOPICS = {
    "news": ("行业动态", "通知公告"),
    "policy": ("国家政策", "地方政策", "行业规范"),
    "knowledge": ("疾病预防", "营养健康", "心理健康"),
}
# Display placeholders for a missing title, summary, source or date.
PLACEHOLDERS = {
    "title": "未命名内容",
    "summary": "暂无摘要",
    "source": "来源待补充",
    "date": "日期待补充",
}


def filter_published(content: DataFrame) -> DataFrame:
    return content.filter(col("status") == CONTENT_PUBLISHED)


def home_latest_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published articles of each type, up to the limits in `HOME_PAGE_SLOTS`."""
    output_columns = ("content_id", "title", "summary", "publishing_date", "source")
    content = filter_published(read_table(spark, data_dir, "portal_content"))
    candidates = content.filter(col("content_type").isin(*HOME_PAGE_SLOTS)).select(
        "content_type", *output_columns
    )
    latest = top_n_per_group(
        candidates,
        ["content_type"],
        _newest_first(),
        max(HOME_PAGE_SLOTS.values()),
        "position",
    )
    return latest.filter(
        col("position") <= map_values("content_type", HOME_PAGE_SLOTS)
    ).select("content_type", col("position").cast("int"), *output_columns)


def content_list_page(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[str] = (ALL_TYPES, *CONTENT_TYPES),
    page: int = 2,
    page_size: int = 12,
) -> DataFrame:
    """Return one page of published articles and the total count for each request (a content type or `all`)."""
    output_columns = (
        "content_id",
        "content_type",
        "title",
        "summary",
        "source",
        "source_url",
        "publishing_date",
        "views",
    )
    matching_requests = (
        (
            lit(request)
            if request == ALL_TYPES
            else when(col("content_type") == request, request)
        )
        for request in dict.fromkeys(requests)
    )
    content = filter_published(read_table(spark, data_dir, "portal_content"))
    exploded = content.select(
        explode(array(*matching_requests)).alias("request"),
        *output_columns,
        "category_id",
    )
    page_rows = paginate_per_group(
        exploded.filter(isnotnull("request")),
        ["request"],
        _newest_first(),
        page,
        page_size,
    )
    with_category = with_category_name(
        page_rows, read_table(spark, data_dir, "catalog_categories"), "content"
    )
    return with_category.select(
        "request", "position", "total", *output_columns, "category"
    )


def content_topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published articles under each topic tab of their type, with placeholders for missing fields.

    An article matches a topic if its category, title or summary contains the topic name.
    """
    content = filter_published(read_table(spark, data_dir, "portal_content"))
    with_category = with_category_name(
        content, read_table(spark, data_dir, "catalog_categories"), "content"
    )
    topic_tabs = map_values(
        "content_type",
        {content_type: lit(list(topics)) for content_type, topics in TOPICS.items()},
    )
    contains_topic = any_of(
        col(field).contains(col("topic")) for field in ("category", "title", "summary")
    )
    matches = with_category.withColumn("topic", explode(topic_tabs)).filter(
        contains_topic
    )
    display_columns = (
        if_empty(field, placeholder).alias(f"display_{field}")
        for field, placeholder in PLACEHOLDERS.items()
    )
    return matches.withColumn("date", col("publishing_date").cast("string")).select(
        "topic", "content_id", "content_type", *display_columns
    )


def admin_content_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles for the admin view, including drafts, ranked by most recent update within each type."""
    content = read_table(spark, data_dir, "portal_content").select(
        "content_id",
        "content_type",
        "title",
        "category_id",
        "status",
        "views",
        "update_time",
    )
    latest_first = [desc_nulls_last("update_time"), "content_id"]
    ranked = number_within_groups(content, ["content_type"], latest_first, "position")
    with_category = with_category_name(
        ranked, read_table(spark, data_dir, "catalog_categories"), "content"
    )
    return with_category.select(
        "content_id",
        "content_type",
        "position",
        "title",
        "category",
        "status",
        "views",
        "update_time",
    )


def _newest_first() -> list[Column]:
    """Return the newest-first sort order, with the id as a tiebreaker for deterministic pagination."""
    return [desc_nulls_last("publishing_date"), asc("content_id")]
