"""Batch operations on portal tables: insert, upsert, update, delete and full reload."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wellstrata.functions.expressions import ColumnOrName
from wellstrata.operators import mutations
from wellstrata.operators.dedup import keep_last
from wellstrata.operators.mutations import CHANGE, DELETED, INSERTED, UPDATED
from wellstrata.operators.numbering import number_in_file_order
from wellstrata.operators.reshape import union_by_name
from wellstrata.sources.csv_files import read_csv
from wellstrata.sources.schemas import (
    LINE_NO,
    TABLES,
    InputError,
    require_columns,
    build_schema,
    table_schema,
)
from wellstrata.sources.scratch import frees_stages, resolve_output_folder
from wellstrata.sources.sinks import Counts, counting, write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.stored_table import StoredTable
from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import (
    CONTENT_PUBLISHED,
    DEFAULT_RUN_DATE,
    ENABLED,
    PUBLIC,
    RESOURCE_PUBLISHED,
)

# Default column values for new rows in each portal table.
COLUMN_DEFAULTS = {
    "portal_content": {"status": CONTENT_PUBLISHED, "views": 0},
    "data_resource": {
        "record_count": 0,
        "security_level": PUBLIC,
        "resource_status": RESOURCE_PUBLISHED,
    },
    "catalog_categories": {"sort_rank": 0, "status": ENABLED},
    "application_info": {"sort_rank": 0, "status": ENABLED},
}
# Columns that default to the run date on insert.
TIMESTAMP_COLUMNS = {
    "portal_content": ("create_time", "update_time"),
    "data_resource": ("create_time",),
}

ACTIONS = ("insert", "update", "upsert", "delete", "reload")


class PortalTable:
    """A versioned portal table. Each write is atomic and returns the affected row counts.

    The initial state comes from the input, which is never modified. Writes go to `<output_dir>/<name>`, with their
    counts in `_reports/<version>.json`. Other jobs can read the updated table by using that folder as their input.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None = None,
        run_date: date = DEFAULT_RUN_DATE,
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = join_path(
            resolve_output_folder(spark, output_dir, "portal"), name
        )
        self.id_column = next(iter(TABLES[name]))
        self.now = lit(run_date).cast("timestamp_ntz")
        self._data_dir = data_dir
        self._defaults = {
            **COLUMN_DEFAULTS[name],
            **dict.fromkeys(TIMESTAMP_COLUMNS.get(name, ()), self.now),
        }
        self._stored = StoredTable(
            spark, self.folder, build_schema({**TABLES[name], CHANGE: "string"})
        )

    def read(self) -> DataFrame:
        if self._stored.version() is None:
            return read_table(self.spark, self._data_dir, self.name)
        return self._stored.read().drop(CHANGE)

    def last_written(self) -> DataFrame:
        """Return the rows from the latest write, with each row's change type in the `change` column."""
        return self._stored.read_last_written()

    def insert(
        self,
        batch: DataFrame,
        order: Sequence[ColumnOrName],
        offered: int | None = None,
    ) -> Counts:
        """Append `batch`, assigning ids in `order`. Pass the pre-filter row count as `offered` to report skipped rows."""
        current = self.read()
        new_rows = self._new_rows(
            batch, mutations.next_id(current, self.id_column), order
        )
        if self._stored.version() is None:
            counts = self._rewrite(union_by_name([current, new_rows]))
        else:
            counts = {
                INSERTED: counting(new_rows, self._stored.append)["rows"],
                UPDATED: 0,
                DELETED: 0,
            }
        return self._report(
            counts
            if offered is None
            else {**counts, "skipped": offered - counts[INSERTED]}
        )

    def update(self, changes: DataFrame, keys: Sequence[str]) -> Counts:
        """Update all matching rows with the non-null values in `changes` (one row per key). Unmatched keys are ignored."""
        return self._report(
            self._rewrite(
                mutations.update_rows(self.read(), changes, keys, [self.id_column])
            )
        )

    def upsert(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        update: Sequence[str],
        order: Sequence[ColumnOrName],
        defaults: Mapping[str, Any] | None = None,
    ) -> Counts:
        """Upsert `batch` (one row per key): set the `update` columns on matched rows and insert unmatched rows."""
        defaults = {**self._defaults, **(defaults or {})}
        merged = mutations.upsert_rows(
            self.read(), batch, keys, update, self.id_column, order, defaults
        )
        return self._report(self._rewrite(merged))

    def delete(self, ids: DataFrame, protected: Sequence[int] = ()) -> Counts:
        """Delete the rows whose id is in `ids`, except `protected` ones. Unknown ids are ignored."""
        return self._report(
            self._rewrite(
                mutations.delete_rows(self.read(), ids, self.id_column, protected)
            )
        )

    def reload(self, batch: DataFrame, order: Sequence[ColumnOrName]) -> Counts:
        """Overwrite the table with `batch`, assigning ids from 1 in `order`."""
        return self._report(self._rewrite(self._new_rows(batch, 1, order)))

    def _new_rows(
        self, batch: DataFrame, first_id: int, order: Sequence[ColumnOrName]
    ) -> DataFrame:
        rows = mutations.build_insert_rows(
            batch,
            table_schema(self.name),
            self.id_column,
            first_id,
            order,
            self._defaults,
        )
        return rows.withColumn(CHANGE, lit(INSERTED))

    def _rewrite(self, df: DataFrame) -> Counts:
        def write(rows: DataFrame) -> None:
            self._stored.replace(rows.filter(~col(CHANGE).eqNullSafe(DELETED)))

        change_types = (INSERTED, UPDATED, DELETED)
        counts = counting(
            df,
            write,
            **{change: count_if(col(CHANGE) == change) for change in change_types},
        )
        return {change: counts[change] for change in change_types}

    def _report(self, counts: Counts) -> Counts:
        write_report(
            self.spark,
            join_path(self.folder, "_reports", f"{self._stored.version():08d}.json"),
            counts,
        )
        return counts


@frees_stages
def apply_change_list(
    table: PortalTable,
    action: str,
    path: str,
    keys: Sequence[str] = (),
    protected: Sequence[int] = (),
) -> Counts:
    """Apply one of `ACTIONS` using the rows of a CSV file that contains a subset of the table's columns.

    Updates and upserts match on `keys` (the id column by default) and keep the last row for each duplicate key.
    """
    if action not in ACTIONS:
        raise InputError(f"Unknown action {action}; choose from {', '.join(ACTIONS)}")
    raw_changes = read_csv(table.spark, path)
    column_types = TABLES[table.name]
    require_columns(column_types, raw_changes.columns, table.name)
    rows = number_in_file_order(raw_changes, LINE_NO).withColumns(
        {c: col(c).cast(column_types[c]) for c in raw_changes.columns}
    )
    if action == "insert":
        return table.insert(rows, [LINE_NO])
    if action == "reload":
        return table.reload(rows, [LINE_NO])

    keys = list(keys) if keys and action != "delete" else [table.id_column]
    require_columns(raw_changes.columns, keys, path)
    if action == "delete":
        return table.delete(rows, protected)
    deduplicated = keep_last(rows.dropna(subset=keys), keys, [LINE_NO])
    update_columns = [
        name for name in raw_changes.columns if name not in (*keys, table.id_column)
    ]
    if action == "update":
        return table.update(deduplicated.select(*keys, *update_columns), keys)
    return table.upsert(deduplicated, keys, update_columns, [LINE_NO])
