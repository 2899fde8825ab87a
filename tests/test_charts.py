"""Tests for chart outputs, including builds from warehouse layers and missing inputs."""

import json

from tests.support.comparing import assert_rows
from tests.support.examples import article, medical_row
from tests.support.tables import read_report
from wellstrata.plans import charts, warehouse

TABLES = {
    "medical_resources": [
        medical_row("甲省", count="400000"),
        medical_row("乙省"),
        medical_row("乙省", "2021"),
    ],
    "portal_articles": [
        article("a"),
        article("b", content_type="policy", publish_date="2023-12-31"),
    ],
    "data_resource": [
        {"resource_name": "甲集", "category_id": 1, "resource_status": "已发布"}
    ],
    "catalog_categories": [
        {"cate_kind": "resource", "cate_name": "甲, 乙", "sort_rank": 2, "status": 1},
        {"cate_kind": "resource", "cate_name": "空", "sort_rank": 1, "status": 1},
    ],
}
EXPECTED_FILES = {
    "institution_by_region.csv": "region,count\n乙省,20\n甲省,400000\n",
    "institution_type.csv": "name,value\n医院,400020\n基层医疗卫生机构,400020\n专业公共卫生机构,400020\n",
    "medical_resources.csv": "region,beds,doctors,nurses\n乙省,20,20,20\n甲省,400000,400000,400000\n",
    "content_trend.csv": "month,news,policy,knowledge\n2023-12,0,1,0\n2024-01,1,0,0\n",
    "resource_category.csv": 'name,value\n空,0\n"甲, 乙",1\n',
}


def read_chart_files(directory) -> dict[str, str]:
    return {path.name: path.read_text("utf-8") for path in directory.glob("*.csv")}


def test_charts_are_built_from_warehouse_layers(
    spark, inputs, many_partitions, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    warehouse.warehouse_refresh_all(
        spark, inputs(**TABLES), warehouse_dir, ["medical_resources", "portal_articles"]
    )
    catalog_dir = inputs(
        **{name: TABLES[name] for name in ("data_resource", "catalog_categories")}
    )
    assert all(
        chart.ok
        for chart in charts.chart_bridge_refresh(
            spark, catalog_dir, tmp_path, warehouse_dir
        ).collect()
    )
    assert read_chart_files(tmp_path) == EXPECTED_FILES


def test_missing_input_fails_only_dependent_charts(spark, inputs, tmp_path):
    charts.chart_bridge_refresh(spark, inputs(**TABLES), tmp_path)
    status_df = charts.chart_bridge_refresh(
        spark, inputs(portal_articles=[article()]), tmp_path
    )
    assert_rows(status_df.filter("ok").select("chart"), [("content_trend",)])
    assert read_chart_files(tmp_path) == {
        **EXPECTED_FILES,
        "content_trend.csv": "month,news,policy,knowledge\n2024-01,1,0,0\n",
    }
    assert (
        "data_resource not found"
        in read_report(tmp_path / "chart_report.json")["resource_category"]["error"]
    )


def test_partitioned_output_matches_unpartitioned_output(
    spark, inputs, many_partitions, tmp_path
):
    data_dir = inputs(**TABLES)
    assert all(
        chart.ok
        for chart in charts.chart_bridge_refresh(
            spark, data_dir, tmp_path, in_parts=True
        ).collect()
    )
    for name, entry in read_report(tmp_path / "chart_report.json").items():
        parts = [
            part.read_text("utf-8").splitlines()
            for part in sorted((tmp_path / entry["folder"]).glob("part-*"))
        ]
        assert [
            parts[0][0],
            *(line for part in parts for line in part[1:]),
        ] == EXPECTED_FILES[f"{name}.csv"].splitlines()

    part_rows = sorted(
        charts.chart_json_payloads(spark, data_dir, in_parts=True).collect()
    )
    assert len(part_rows) > len(EXPECTED_FILES)
    for name, payload in charts.chart_json_payloads(spark, data_dir).collect():
        expected, parts = json.loads(payload), [
            json.loads(row.payload) for row in part_rows if row.chart == name
        ]
        if isinstance(expected, list):
            assert [entry for part in parts for entry in part] == expected
        else:
            assert {
                key: [entry for part in parts for entry in part[key]]
                for key in expected
            } == expected
