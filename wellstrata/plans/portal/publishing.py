"""End-to-end publishing pipeline for crawled articles: clean, load and register in the catalog."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from wellstrata.operators.mutations import CHANGE, INSERTED, next_id
from wellstrata.operators.numbering import number_in_file_order
from wellstrata.operators.reshape import union_by_name
from wellstrata.plans.articles.cleaning import ENTRY_FILE, article_clean
from wellstrata.plans.portal.content_changes import import_articles
from wellstrata.plans.portal.maintenance import PortalTable
from wellstrata.sources.csv_files import read_csv, build_string_schema
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import LINE_NO, RAW_COLUMNS, TABLES
from wellstrata.sources.scratch import frees_stages, resolve_output_folder
from wellstrata.sources.sinks import Counts
from wellstrata.sources.storage import join_path, read_small_file
from wellstrata.vocabulary import (
    CATEGORY_BY_CONTENT_TYPE,
    CONTENT_TYPES,
    DEFAULT_RUN_DATE,
)

CLEANED_FILE = "data/clean/portal_contents.csv"
# Default catalog metadata for articles: public internet information, web-crawled, updated on demand.
_ENTRY_DEFAULTS = {
    "resource_type": "互联网公开信息",
    "source_type": "网页采集",
    "update_frequency": "按需更新",
}
_UPDATE_COLUMNS = ("record_count", "update_time", "resource_status", "description")


def register_cleaned_articles(catalog: PortalTable, entry: Mapping[str, Any]) -> Counts:
    """Idempotently upsert the cleaning job's catalog entry by name. Existing entries keep their storage location."""
    type_summaries = (
        f"{CATEGORY_BY_CONTENT_TYPE[name]}({entry['type_counts'][name]}条)"
        for name in CONTENT_TYPES
    )
    description = "、".join(type_summaries) + "。"
    values = {
        **entry,
        "update_time": datetime.fromisoformat(entry["update_time"]),
        "description": description,
    }
    column_types = {
        name: dtype for name, dtype in TABLES[catalog.name].items() if name in values
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    batch = literal_table(
        catalog.spark, [[values[name] for name in column_types]], schema
    )
    return catalog.upsert(
        batch, ["resource_name"], _UPDATE_COLUMNS, ["resource_name"], _ENTRY_DEFAULTS
    )


@frees_stages
def article_portal_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    byte_order_mark: bool = False,
    database: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the raw articles, append the cleaned file to the content table, and register it in the catalog.

    Returns the resulting rows of both tables with their change type. Writes the outputs of `article_clean`, with
    the file at `data/clean/portal_contents.csv`, and both stored tables. See `import_articles` for `database`.
    """
    folder = resolve_output_folder(spark, output_dir, "publishing")
    article_clean(
        spark,
        data_dir,
        folder,
        run_date,
        byte_order_mark=byte_order_mark,
        file_name=CLEANED_FILE,
    )
    entry = json.loads(read_small_file(spark, join_path(folder, ENTRY_FILE)))
    cleaned = read_csv(
        spark,
        join_path(folder, entry["storage_location"]),
        build_string_schema(RAW_COLUMNS["portal_articles"]),
    )

    content = PortalTable(spark, "portal_content", data_dir, folder, run_date)
    first_new_id = next_id(content.read(), content.id_column)
    import_articles(
        content, number_in_file_order(cleaned.drop("content"), LINE_NO), database
    )
    catalog = PortalTable(spark, "data_resource", data_dir, folder, run_date)
    register_cleaned_articles(catalog, entry)

    def build_change_report(
        table: PortalTable, df: DataFrame, *columns: str
    ) -> DataFrame:
        output_columns = (
            "target",
            "row_id",
            "action",
            "name",
            "location",
            "note",
            "record_count",
        )
        projected = df.select(
            lit(table.name),
            table.id_column,
            coalesce(CHANGE, lit("unchanged")),
            *columns,
        )
        return projected.toDF(*output_columns[: len(projected.columns)])

    articles = content.read().withColumn(
        CHANGE, when(col(content.id_column) >= first_new_id, INSERTED)
    )
    entries = catalog.last_written()
    return union_by_name(
        [
            build_change_report(content, articles, "title", "source_url", "summary"),
            build_change_report(
                catalog,
                entries,
                "resource_name",
                "storage_location",
                "description",
                "record_count",
            ),
        ]
    )
