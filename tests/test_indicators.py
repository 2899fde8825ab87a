"""Tests for indicator load outputs and the cases that leave the existing dataset unchanged."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    spark_partition_id,
)

from tests.support.comparing import assert_rows
from tests.support.examples import feed_document, export_row, page_row
from tests.support.tables import read_csv_rows, write_csv_input
from wellstrata.plans import indicators, warehouse
from wellstrata.plans.warehouse.datasets import INDICATORS
from wellstrata.sources.schemas import RAW_COLUMNS, InputError

EXPORTS = [
    export_row(
        "糖尿病.csv",
        '地区,2021年,2020\n"乙\n县","1,200",--\n,3‰,4\n',
        "gb18030",
        indicator_name="甲率",
    ),
    export_row("census.csv", "年份,数值\n2019,5\n"),
    export_row("notes.csv", "备注\n无\n", indicator_name="乙率"),
    export_row("chronic.csv", "年份,数值\n"),
]
REPORT = feed_document(
    "report",
    dataset="糖尿病",
    tables=[[["地区", "2020", "2021"], ["甲县", "1", "1001"], ["乙县", "2"]]],
)


def status(output_dir) -> tuple:
    (row,) = read_csv_rows(output_dir / "load_status")
    return row["status"], int(row["records"]), int(row["skipped_inputs"])


@pytest.mark.parametrize(
    ("load", "name"),
    [
        (indicators.export_manifest_normalize, "甲率"),
        (indicators.export_folder_normalize, "糖尿病患病率"),
    ],
)
def test_invalid_exports_are_skipped_and_reported(
    spark, inputs, many_partitions, tmp_path, load, name
):
    load(spark, inputs(export_files=EXPORTS), tmp_path)
    rows = read_csv_rows(tmp_path / "health_statistics.csv")
    assert tuple(rows[0]) == RAW_COLUMNS["health_statistics"]
    expected = [
        ("2020", "全国", name, "4.0"),
        ("2021", "乙\n县", name, "1200.0"),
        ("2021", "全国", name, "3.0"),
    ]
    assert [tuple(row.values())[:4] for row in rows] == expected
    skip_reasons = {
        row["file_name"]: row["reason"]
        for row in read_csv_rows(tmp_path / "skipped_inputs")
    }
    assert skip_reasons == {"census.csv": "no_indicator_name", "notes.csv": "unusable"}
    assert status(tmp_path) == ("partial_success", 3, 2)


def test_large_export_is_unpivoted_across_partitions(spark, inputs, many_partitions):
    text = "地区,2020\n" + "".join(f"第{n}县,{n}\n" for n in range(1, 80_001))
    records_df = indicators.export_records_unpivot(
        spark, inputs(export_files=[export_row("large.csv", text)])
    )
    match_count = count_if(col("row_no") == col("indicator_value"))
    totals_df = records_df.withColumn("task", spark_partition_id()).agg(
        count("*"), match_count, count_distinct("task")
    )
    assert_rows(totals_df, [(80_000, 80_000, 8)])


def test_empty_loads_preserve_existing_dataset(spark, inputs, tmp_path):
    indicators.report_tables_reparse(
        spark, inputs(source_documents=[REPORT, feed_document("report")]), tmp_path
    )
    existing_rows = read_csv_rows(tmp_path / "health_statistics.csv")
    assert [(row["category"], row["indicator_value"]) for row in existing_rows] == [
        ("乙县", "2.0"),
        ("甲县", "1.0"),
    ]
    assert status(tmp_path) == ("reparsed_from_diagnostics", 2, 1)

    indicators.report_tables_reparse(
        spark, inputs(source_documents=[feed_document("report")]), tmp_path
    )
    assert status(tmp_path) == ("input_parse_failed", 0, 1)
    indicators.export_folder_normalize(
        spark, inputs(export_files=EXPORTS[1:]), tmp_path
    )
    assert status(tmp_path) == ("input_parse_failed", 0, 2)

    dataset_page = page_row("/data", "dataset", "<p>1998至2002年</p><a>申请数据</a>")
    catalog = [{"resource_name": "甲集", "page_url": dataset_page["url"]}]
    indicators.dataset_page_audit(
        spark, inputs(data_resource=catalog, crawled_pages=[dataset_page]), tmp_path
    )
    (audit_row,) = read_csv_rows(tmp_path / "dataset_catalog")
    assert (audit_row["observed_years"], audit_row["checked_date"]) == (
        "1998;2002",
        "2026-07-01",
    )
    assert status(tmp_path) == ("public_metadata_only", 0, 0)
    assert read_csv_rows(tmp_path / "health_statistics.csv") == existing_rows


@pytest.mark.parametrize("encoding", ["gb18030", "utf-8-sig"])
def test_directory_and_table_inputs_load_identically(spark, inputs, tmp_path, encoding):
    files = [
        export_row(
            "sub/chronic.csv",
            "年份,数值\n2019,1\n",
            indicator_name="糖尿病患病率",
            unit="‰",
        ),
        export_row("_diabetes.csv", "年份,数值\n2020,2\n", indicator_name="乙率"),
        export_row("empty.csv", ""),
        export_row("chronic.csv", "年份,数值\n2021,3\n", in_manifest=False),
    ]
    export_dir = tmp_path / "export_files"
    (export_dir / "sub").mkdir(parents=True)
    for file in files:
        (export_dir / file["file_name"]).write_bytes(file["content"])
    manifest = "unit,file,indicator_name\n‰,./sub/chronic.csv,糖尿病患病率\n,_diabetes.csv, 乙率 \n,empty.csv\n"
    (export_dir / "manifest.csv").write_text(manifest, encoding)

    expected_statuses = [
        ("manifest", "partial_success", 3, 1, 2),
        ("folder", "partial_success", 4, 1, 3),
    ]
    for data_dir in (str(tmp_path), inputs(export_files=files)):
        assert_rows(indicators.export_ingest_status(spark, data_dir), expected_statuses)
    loaded_df = indicators.export_manifest_normalize(spark, str(tmp_path))
    assert_rows(
        loaded_df.select("year", "indicator_name", "unit"),
        [(2019, "糖尿病患病率", "‰"), (2020, "乙率", "")],
    )


def test_intake_lists_all_files_and_raises_on_missing_file(spark, tmp_path):
    export_dir = tmp_path / "export_files"
    manifest_rows = [
        ("b/_e.csv", " 甲率 ", " "),
        ("a/_e.csv", "乙率", "‰"),
        ("b/_e.csv", "丙率", ""),
    ]
    write_csv_input(
        export_dir / "manifest.csv", ["file", "indicator_name", "unit"], manifest_rows
    )
    contents = {"b/_e.csv": b"", "a/_e.csv": b"\xff", "字 1%20.txt": b"note"}
    for name, content in contents.items():
        if name == "a/_e.csv":
            with pytest.raises(InputError, match="a/_e.csv"):
                indicators.export_delivery_intake(spark, str(tmp_path))
        (export_dir / name).parent.mkdir(exist_ok=True)
        (export_dir / name).write_bytes(content)
    entries = [(1, "甲率", None), (2, "乙率", "‰"), (None, None, None)]
    expected = [
        (name, len(content), sha256(content).hexdigest(), *entry, None, None)
        for (name, content), entry in zip(contents.items(), entries)
    ]
    assert_rows(indicators.export_delivery_intake(spark, str(tmp_path)), expected)


def test_intake_lists_and_reads_files_on_executors(spark, tmp_path, monkeypatch):
    names = ["top.csv", "a/b/c/deep.csv", "_a/.hidden", "字 %20/e.csv"]
    for name in (*names, ".top.csv.crc"):
        (tmp_path / "export_files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "export_files" / name).write_bytes(b"abc")
    monkeypatch.delattr("wellstrata.sources.storage.list_files")
    intake_df = indicators.export_delivery_intake(spark, str(tmp_path))
    assert_rows(intake_df.select("path", "size_bytes"), [(name, 3) for name in names])
    assert not any("export_files" in file for file in intake_df.inputFiles())


def test_warehouse_keeps_first_ingested_record_when_sources_conflict(
    spark, inputs, tmp_path
):
    values_by_source = {"m": 5, "a": 1, "z": 9}
    texts = [
        f"年份,数值,来源\n2019,{value},{source}\n"
        for source, value in values_by_source.items()
    ]
    files = [export_row("e.csv", text, indicator_name="甲率") for text in texts]
    indicators.export_manifest_normalize(spark, inputs(export_files=files), tmp_path)
    warehouse.indicator_warehouse(spark, str(tmp_path), tmp_path / "warehouse")
    (stored_row,) = read_csv_rows(tmp_path / "warehouse" / INDICATORS.cleaned_layer)
    assert (stored_row["indicator_value"], stored_row["source_url"]) == ("5.0", "m")


def test_reparsed_reports_load_into_warehouse(spark, inputs, tmp_path):
    indicators.report_tables_reparse(spark, inputs(source_documents=[REPORT]), tmp_path)
    typed_df = warehouse.indicator_table_chain(
        spark, str(tmp_path), tmp_path / "warehouse"
    )
    url = "https://share.opendata.example/diabetes"
    assert_rows(
        typed_df.select("category", "indicator_value", "source_url"),
        [("甲县", 1.0, url), ("乙县", 2.0, url)],
    )
