"""Streaming monthly article counts per content type, deduplicated by content id."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, stack, when
from pyspark.sql.streaming import DataStreamWriter

from wellstrata.functions.dates import month_label
from wellstrata.operators.dedup import keep_first
from wellstrata.operators.reshape import union_by_name
from wellstrata.plans.warehouse.cleaning import filter_valid_rows
from wellstrata.plans.warehouse.datasets import ARTICLES
from wellstrata.sources.schemas import LINE_NO
from wellstrata.sources.scratch import (
    frees_stages,
    materialize,
    materialize_counted,
    resolve_output_folder,
)
from wellstrata.sources.storage import join_path
from wellstrata.streaming.arrivals import (
    DEFAULT_BATCHES,
    build_foreach_batch_writer,
    run_available_now,
    read_table_as_stream,
)
from wellstrata.streaming.upsert_table import CounterTable, UpsertTable

_GROUP_KEY_SCHEMA = {"publish_month": "string", "content_type": "string"}
_MONTHLY_SCHEMA = {
    **_GROUP_KEY_SCHEMA,
    "article_total": "bigint",
    "source_count": "bigint",
}
_COUNT_KEY_SCHEMA = {**_GROUP_KEY_SCHEMA, "source": "string"}
_VERSION_SCHEMA = {LINE_NO: "bigint", "content_id": "string", **_COUNT_KEY_SCHEMA}
_COUNT_SCHEMA = {**_COUNT_KEY_SCHEMA, "articles": "bigint"}
_DELTA_SCHEMA = {**_VERSION_SCHEMA, "articles": "bigint"}
# Sentinel that makes rows with a null line number sort last.
_MAX_LINE_NO = 2**63 - 1


def article_months(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored monthly counts, excluding groups whose articles have all been retracted."""
    return _article_months_table(spark, folder).read().where(col("article_total") > 0)


def build_articles_writer(articles: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that incrementally updates `article_months` from a stream of raw articles.

    A duplicate with a lower line number replaces the counted version and may belong to a different month. Each batch
    therefore emits +1 per added row and -1 per retracted row. These deltas are summed per row, and per month, type
    and source. The state store tracks content ids, so a new article is counted without scanning earlier ones.
    """
    spark = articles.sparkSession
    monthly_table = _article_months_table(spark, folder)
    counts_table = CounterTable(
        spark,
        join_path(folder, "tallies"),
        _COUNT_SCHEMA,
        list(_COUNT_KEY_SCHEMA),
        compact_every=1,
    )
    versions_table = CounterTable(
        spark,
        join_path(folder, "counted_articles"),
        _DELTA_SCHEMA,
        list(_VERSION_SCHEMA),
    )

    @frees_stages
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = _compute_count_deltas(batch_df, versions_table)
        net_deltas = deltas.groupBy(*_COUNT_KEY_SCHEMA).agg(
            F.sum("articles").alias("articles")
        )
        monthly_counts = (
            counts_table.revise(net_deltas, batch_id)
            .groupBy(*_GROUP_KEY_SCHEMA)
            .agg(
                F.sum("articles").alias("article_total"),
                count_if(col("articles") > 0).alias("source_count"),
            )
        )
        monthly_table.upsert(monthly_counts, batch_id)
        # Commit this last, so an interrupted batch computes the same deltas when it is replayed.
        versions_table.upsert(deltas, batch_id)

    derived_columns = {
        "publish_month": month_label("publish_date"),
        LINE_NO: coalesce(LINE_NO, lit(_MAX_LINE_NO)),
    }
    versions = (
        filter_valid_rows(articles, ARTICLES)
        .withColumns(derived_columns)
        .select(*_VERSION_SCHEMA)
    )
    # Both uses of `by_id` share its scan and its shuffle.
    by_id = versions.mapInArrow(
        _deduplicate_within_partition, versions.schema
    ).repartition("content_id")
    first_seen = by_id.dropDuplicates(["content_id"]).withColumn("is_new", lit(True))
    return build_foreach_batch_writer(
        union_by_name([by_id.withColumn("is_new", lit(False)), first_seen]),
        folder,
        apply_batch,
    )


def stream_article_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update monthly article counts per content type, resuming from the last checkpoint."""
    folder = resolve_output_folder(spark, output_dir, "article-stream")
    run_available_now(
        build_articles_writer(
            read_table_as_stream(spark, data_dir, ARTICLES.name, folder, batches),
            folder,
        )
    )
    return article_months(spark, folder)


def _article_months_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        join_path(folder, "article_months"),
        _MONTHLY_SCHEMA,
        list(_GROUP_KEY_SCHEMA),
    )


def _deduplicate_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by content id before the shuffle, to limit skew from heavily duplicated ids."""
    for batch in batches:
        sorted_batch = batch.sort_by(LINE_NO)
        yield sorted_batch.filter(
            ~sorted_batch["content_id"].to_pandas().duplicated().to_numpy()
        )


def _compute_count_deltas(
    batch_df: DataFrame, versions_table: CounterTable
) -> DataFrame:
    """Return +1 for each newly counted row in the batch and -1 for each row it replaces in `versions_table`."""
    is_duplicate = ~col("is_new")
    deduped_df = keep_first(
        batch_df,
        ["content_id"],
        [LINE_NO, *_COUNT_KEY_SCHEMA],
        list(_VERSION_SCHEMA),
        is_new=F.max("is_new"),
    )
    deduped_df, metrics = materialize_counted(
        deduped_df,
        "first-versions",
        repeats=count_if(is_duplicate),
        lowest_repeat=F.min(when(is_duplicate, col(LINE_NO))),
    )
    insert_deltas = deduped_df.where("is_new").select(
        *_VERSION_SCHEMA, lit(1).cast("bigint").alias("articles")
    )
    if not metrics["repeats"]:
        return insert_deltas
    replacement_deltas = _compute_replacement_deltas(
        deduped_df.where(is_duplicate), metrics["lowest_repeat"], versions_table
    )
    return union_by_name(
        [insert_deltas, materialize(replacement_deltas, "displacements")]
    )


def _compute_replacement_deltas(
    repeats: DataFrame, min_line_no: int, versions_table: CounterTable
) -> DataFrame:
    """Return a +1/-1 pair for each id whose row in `repeats` has a lower line number than the counted version."""
    # Only rows with higher line numbers can be replaced, so the scan skips every file when articles arrive in order.
    is_replaceable = (col(LINE_NO) > min_line_no) & (col("articles") > 0)
    existing_df = versions_table.read_sifted("content_id", repeats).where(
        is_replaceable
    )
    joined_df = repeats.alias("repeat").join(existing_df.alias("rival"), "content_id")
    insert_cols = [
        *(f"repeat.{name}" for name in _VERSION_SCHEMA),
        lit(1).cast("bigint"),
    ]
    retract_cols = [
        *(f"rival.{name}" for name in _VERSION_SCHEMA),
        lit(-1).cast("bigint"),
    ]
    is_earlier = col(f"repeat.{LINE_NO}") < col(f"rival.{LINE_NO}")
    return joined_df.where(is_earlier).select(
        stack(lit(2), *insert_cols, *retract_cols).alias(*_DELTA_SCHEMA)
    )
