"""Publishing activity in the editorial categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, count_distinct, expr

from wellstrata.functions.dates import month_label
from wellstrata.plans.warehouse.cleaning import read_cleaned
from wellstrata.plans.warehouse.datasets import ARTICLES

# Controlled vocabulary of categories: nine health topics, two kinds of news and three kinds of policy text.
CONTROLLED_CATEGORIES = (
    "传染病",
    "慢性非传染性疾病",
    "免疫规划",
    "公共卫生事件",
    "烟草控制",
    "营养与健康",
    "环境健康",
    "职业健康与中毒控制",
    "放射卫生",
    "中心要闻",
    "工作动态",
    "政策文件",
    "规范性文件",
    "政策解读",
)


def article_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CONTROLLED_CATEGORIES,
) -> DataFrame:
    """Return the article count, date range, source count and active days per month, type and controlled category."""
    dataset = replace(ARTICLES, allowed={**ARTICLES.allowed, "category": categories})
    articles = read_cleaned(
        spark, data_dir, dataset, ["publish_date", "content_type", "category", "source"]
    )
    # Count distinct days with a bitset. A second distinct count would double the rows before the shuffle.
    active_days = bit_count(bit_or(expr("shiftleft(1L, dayofmonth(publish_date))")))
    return articles.groupBy(
        month_label("publish_date").alias("publish_month"), "content_type", "category"
    ).agg(
        count("*").alias("article_total"),
        F.min("publish_date").alias("first_publish_date"),
        F.max("publish_date").alias("last_publish_date"),
        count_distinct("source").alias("source_count"),
        active_days.cast("bigint").alias("record_days"),
    )
