"""Reject invalid raw articles and detect duplicates by URL or by title, publisher and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from wellstrata.functions.expressions import first_match
from wellstrata.functions.text import is_blank, null_to_empty
from wellstrata.functions.urls import is_web_url, normalize_url
from wellstrata.operators.components import find_component_roots
from wellstrata.operators.dedup import keep_first
from wellstrata.operators.lookup import salted_join
from wellstrata.plans.articles.fields import with_clean_text
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.scratch import frees_stages, materialize
from wellstrata.sources.tables import read_repartitioned

REJECTION_REASONS = ("empty_title", "empty_url", "invalid_url")

# Dedup key for copies of an article at different URLs. Dates are compared as raw text, so formats must match.
STORY_KEY = ("title", "source", "date_text")


def with_dedup_keys(articles: DataFrame) -> DataFrame:
    """Add deduplication columns and a `rejection` reason (null if valid) to the output of `with_clean_text`."""
    rejection_conditions = (
        col("title") == "",
        is_blank("source_url"),
        ~is_web_url("source_url"),
    )
    dedup_columns = {
        "url": when(col("rejection").isNull(), normalize_url("source_url")),
        "date_text": null_to_empty("publish_date"),
        "summary_length": length("summary"),
    }
    return articles.withColumn(
        "rejection", first_match(zip(rejection_conditions, REJECTION_REASONS))
    ).withColumns(dedup_columns)


def deduplicate_by_url(keyed_articles: DataFrame) -> DataFrame:
    """Keep the first row per URL, with the original row count in `rows`.

    Rejected rows have a null URL. They are reduced to one row per reason so they can still be counted.
    """
    return keep_first(keyed_articles, ["rejection", "url"], [LINE_NO], rows=count("*"))


def deduplicate_by_story(url_deduped: DataFrame) -> DataFrame:
    """Keep the row with the longest summary per story, counting URLs in `addresses` and raw rows in `story_rows`."""
    longest_first = [-col("summary_length"), "url"]
    totals = {"addresses": count("*"), "story_rows": F.sum("rows")}
    return keep_first(
        url_deduped, ["rejection", *STORY_KEY], longest_first, **totals
    ).drop("rows")


def article_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw article as kept, or with the cleaning rule that removes it.

    Retained rows are selected by aggregation and joined back on line number to avoid skew from frequent duplicates.
    """
    articles = _load_keyed_articles(spark, data_dir)
    url_deduped = deduplicate_by_url(articles)
    first_per_url = url_deduped.select(
        LINE_NO, lit("duplicate_combo").alias("if_first")
    )
    best_per_story = deduplicate_by_story(url_deduped).select(
        LINE_NO, lit("kept").alias("if_best")
    )
    flagged = articles.join(first_per_url, LINE_NO, "left").join(
        best_per_story, LINE_NO, "left"
    )
    outcome = coalesce("rejection", "if_best", "if_first", lit("duplicate_url"))
    return flagged.select(LINE_NO, outcome.alias("outcome"), "url")


@frees_stages
def article_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into connected components by shared URL or story key.

    Each row adds a single edge, from the first row with its URL to the first row with its story key. There are
    therefore at most as many edges as rows, and articles without duplicates never enter the graph.
    """
    articles = _load_keyed_articles(spark, data_dir).filter(col("rejection").isNull())

    def with_first_line_no(
        df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        key_stats = articles.groupBy(*keys).agg(
            F.min(LINE_NO).alias(output_col), count("*").alias("rows")
        )
        duplicate_keys = key_stats.filter(col("rows") > 1).drop("rows")
        return salted_join(
            df, duplicate_keys, keys, [LINE_NO], keys_from=articles
        ).withColumn(output_col, coalesce(output_col, LINE_NO))

    linked_articles = with_first_line_no(
        with_first_line_no(articles, STORY_KEY, "mirror"), ["url"], "node"
    )
    edges = materialize(
        linked_articles.select(LINE_NO, "node", "mirror"), "article-links"
    )
    roots = find_component_roots(edges.select("node", "mirror"))

    # Aggregate to one node per URL so that only the final join processes every row again.
    nodes = (
        edges.groupBy("node").agg(count("*").alias("rows")).join(roots, "node", "left")
    )
    nodes = materialize(
        nodes.select("node", "rows", coalesce("root", "node").alias("group_line_no")),
        "addresses",
    )
    group_sizes = nodes.groupBy("group_line_no").agg(F.sum("rows").alias("group_size"))
    duplicate_nodes = salted_join(
        nodes,
        group_sizes.filter(col("group_size") > 1),
        ["group_line_no"],
        ["node"],
        "inner",
    )
    return salted_join(edges, duplicate_nodes, ["node"], [LINE_NO]).select(
        LINE_NO,
        coalesce("group_line_no", LINE_NO).alias("group_line_no"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _load_keyed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load articles with dedup keys, materialized because text cleaning is expensive and the result is reused."""
    articles = with_dedup_keys(
        with_clean_text(read_repartitioned(spark, data_dir, "portal_articles"))
    )
    return materialize(
        articles.select(LINE_NO, "rejection", "url", *STORY_KEY, "summary_length"),
        "article-identities",
    )
