"""Export the five dashboard charts as CSV files and JSON payloads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
)

from wellstrata.operators.reshape import union_by_name
from wellstrata.plans.charts import tables
from wellstrata.plans.warehouse.datasets import ARTICLES, MEDICAL, Dataset
from wellstrata.plans.warehouse.layers import (
    build_layers,
    read_cleaned_layer,
    read_summary_layer,
)
from wellstrata.session import run_concurrently
from wellstrata.sources.csv_files import read_csv, save_csv, write_csv_file
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import InputError
from wellstrata.sources.scratch import (
    frees_stages,
    new_intermediate_folder,
    resolve_output_folder,
)
from wellstrata.sources.sinks import write_report
from wellstrata.sources.storage import join_path
from wellstrata.sources.tables import read_table
from wellstrata.vocabulary import CONTENT_TYPES

log = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Chart:
    """A chart's output columns (a label followed by metrics) and the queries that compute it.

    Attributes:
        from_inputs: Computes the chart from the input tables, given `(spark, data_dir)`.
        from_layers: Computes the chart from the warehouse layers, given `(spark, warehouse_dir)`; None for a
            chart that does not depend on the warehouse.
        slice_order: Returns the sort key for a pie chart's slices. Other charts are series, sorted by label.
        least_total: Optional exclusive lower bound. A total at or below it indicates incomplete input.
    """

    columns: Sequence[str]
    from_inputs: Callable[[SparkSession, str], DataFrame]
    from_layers: Callable[[SparkSession, str], DataFrame] | None = None
    slice_order: Callable[[], Column] | None = None
    least_total: int | None = None

    def order(self) -> Column:
        return self.slice_order() if self.slice_order else col(self.columns[0])


def _make_layer_query(
    read_layer, dataset: Dataset, transform: Callable[[DataFrame], DataFrame]
):
    return lambda spark, warehouse_dir: transform(
        read_layer(spark, dataset, warehouse_dir)
    )


CHARTS = {
    "institution_by_region": Chart(
        columns=("region", "count"),
        from_inputs=tables.chart_institution_by_region,
        from_layers=_make_layer_query(
            read_summary_layer, MEDICAL, tables.institutions_by_region
        ),
    ),
    "institution_type": Chart(
        columns=("name", "value"),
        from_inputs=tables.chart_institution_type,
        from_layers=_make_layer_query(
            read_cleaned_layer, MEDICAL, tables.institutions_by_type
        ),
        slice_order=lambda: array_position(
            lit(list(tables.INSTITUTION_TYPES)), col("name")
        ),
        least_total=1_000_000,
    ),
    "medical_resources": Chart(
        columns=("region", "beds", "doctors", "nurses"),
        from_inputs=tables.chart_medical_resources,
        from_layers=_make_layer_query(
            read_summary_layer, MEDICAL, tables.resources_by_region
        ),
    ),
    "content_trend": Chart(
        columns=("month", *CONTENT_TYPES),
        from_inputs=tables.chart_content_trend,
        from_layers=_make_layer_query(
            read_summary_layer, ARTICLES, tables.content_trend
        ),
    ),
    "resource_category": Chart(
        columns=("name", "value"),
        from_inputs=tables.chart_resource_category,
        slice_order=lambda: col("position"),
    ),
}


def chart_json_payloads(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Serialize each chart to the dashboard's JSON format: parallel arrays, or a list of slices for a pie chart.

    Range partitions are sorted and serialized in parallel. A payload is a single value, so one task concatenates
    the fragments. For large charts, `in_parts` skips that step and returns one payload per partition in the same
    format. `place` then gives the order of a chart's partitions, and an empty chart produces no rows.
    """

    def build_payload(name: str, chart: Chart) -> DataFrame:
        expressions = (
            {"slices": struct(*chart.columns)}
            if chart.slice_order
            else {c: col(c) for c in chart.columns}
        )
        arrays = _collect_json_arrays(
            chart.from_inputs(spark, data_dir).orderBy(chart.order()),
            expressions,
            in_parts,
        )
        json_fields = (
            format_string(f'"{column}":%s', column) for column in chart.columns
        )
        payload = (
            col("slices")
            if chart.slice_order
            else format_string("{%s}", concat_ws(",", *json_fields))
        )
        return arrays.select(
            lit(name).alias("chart"),
            *(["place"] if in_parts else []),
            payload.alias("payload"),
        )

    return union_by_name(
        run_concurrently(
            spark,
            *(partial(build_payload, name, chart) for name, chart in CHARTS.items()),
        )
    )


@frees_stages
def chart_bridge_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Rebuild the five `<chart>.csv` files, read them back and return a validation summary.

    Layers are read from `warehouse_dir` (the output of `warehouse_refresh_all`), or built first if it is None.
    If a chart's input is missing, its existing file is kept and the failure is reported in the result and in
    `chart_report.json`. Placeholder data is never written.

    For large charts, `in_parts` writes each chart to a new folder of unmerged CSV part files, ordered by file name.
    The report records the folder name under `folder`.
    """
    folder = resolve_output_folder(spark, output_dir, "charts")
    if warehouse_dir is None:
        warehouse_dir = new_intermediate_folder(spark, "chart-layers")
        run_concurrently(
            spark,
            *(
                partial(_try_build_layers, spark, data_dir, warehouse_dir, d)
                for d in (MEDICAL, ARTICLES)
            ),
        )

    def refresh_chart(name: str, chart: Chart) -> dict:
        try:
            chart_df = (
                chart.from_layers(spark, warehouse_dir)
                if chart.from_layers
                else chart.from_inputs(spark, data_dir)
            )
        except (InputError, AnalysisException) as error:
            log.error("Chart %s was not refreshed: %s", name, error)
            return {
                "header": None,
                "row_count": 0,
                "total": 0,
                "ok": False,
                "error": str(error),
            }
        if in_parts:
            parts_dir = f"{name}-{uuid4().hex[:12]}"
            save_csv(
                chart_df.orderBy(chart.order()).select(*chart.columns),
                join_path(folder, parts_dir),
            )
            return {
                **_verify_chart_output(
                    read_csv(spark, join_path(folder, parts_dir)), chart
                ),
                "folder": parts_dir,
            }
        path = join_path(folder, f"{name}.csv")
        write_csv_file(chart_df, path, chart.columns, [chart.order()])
        return _verify_chart_output(read_csv(spark, path), chart)

    results = dict(
        zip(
            CHARTS,
            run_concurrently(
                spark, *(partial(refresh_chart, *entry) for entry in CHARTS.items())
            ),
        )
    )
    write_report(spark, join_path(folder, "chart_report.json"), results)
    rows = [
        (name, r["header"], r["row_count"], r["total"], r["ok"])
        for name, r in results.items()
    ]
    return literal_table(
        spark,
        rows,
        "chart string, header string, row_count bigint, total bigint, ok boolean",
    )


def _collect_json_arrays(
    sorted_df: DataFrame, expressions: Mapping[str, Column], in_parts: bool
) -> DataFrame:
    """Collect each expression into an ordered JSON array, returning one row, or one per partition if `in_parts`."""

    def collect_ordered(name: str) -> Column:
        return sort_array(collect_list(struct("place", name)))[name]

    position_columns = {
        "stretch": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed_df = sorted_df.withColumns({**expressions, **position_columns})
    json_fragments = (
        regexp_extract(to_json(collect_ordered(name)), r"(?s)\[(.*)\]", 1).alias(name)
        for name in expressions
    )
    fragments_df = indexed_df.groupBy("stretch").agg(
        F.min("place").alias("place"), *json_fragments
    )
    if in_parts:
        return fragments_df.withColumns(
            {name: format_string("[%s]", name) for name in expressions}
        )
    return fragments_df.agg(
        *(
            format_string("[%s]", array_join(collect_ordered(name), ",")).alias(name)
            for name in expressions
        )
    )


def _try_build_layers(
    spark: SparkSession, data_dir: str, warehouse_dir: str, dataset: Dataset
) -> None:
    try:
        build_layers(
            read_table(spark, data_dir, dataset.name, dataset.columns),
            dataset,
            warehouse_dir,
        )
    except InputError as error:
        log.error("The layers of %s were not built: %s", dataset.name, error)


def _verify_chart_output(output_df: DataFrame, chart: Chart) -> dict:
    row_total = sum(col(name).cast("bigint") for name in output_df.columns[1:])
    row_count, total = output_df.agg(
        count("*"), coalesce(F.sum(row_total), lit(0))
    ).first()
    passes_threshold = chart.least_total is None or total > chart.least_total
    is_valid = (
        output_df.columns == list(chart.columns) and row_count > 0 and passes_threshold
    )
    return {
        "header": ",".join(output_df.columns),
        "row_count": row_count,
        "total": total,
        "ok": is_valid,
    }
