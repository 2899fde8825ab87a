"""Tests for input formats, stored tables and scratch storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, spark_partition_id

from tests.support.comparing import assert_rows
from tests.support.tables import write_csv_input
from wellstrata.session import run_concurrently
from wellstrata.sources import scratch
from wellstrata.sources.csv_files import read_csv, save_csv
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import InputError
from wellstrata.sources.sinks import append_to_database
from wellstrata.sources.stored_table import StoredTable
from wellstrata.sources.tables import read_with_source_schema, read_table


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    # Synthetic values that incorrect CSV options would corrupt.
    values = [
        "a,b",
        '"',
        "cr\rlf\r\n",
        " padded ",
        "back\\",
        "#1",
        "nul\x00",
        "\N{BYTE ORDER MARK}x",
        "😀",
        "",
        None,
    ]
    save_csv(
        literal_table(spark, enumerate(values), "id int, value string").repartition(3),
        str(tmp_path),
    )
    assert_rows(
        read_csv(spark, str(tmp_path)),
        [(str(n), value or None) for n, value in enumerate(values)],
    )


def test_csv_input_resolves_columns_by_name_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    table_dir = tmp_path / "weather_environment.csv"
    write_csv_input(
        table_dir / "b.csv",
        ["source", "region"],
        [("x" * 500, "丙"), ("two\nlines", "丁")],
    )
    write_csv_input(
        table_dir / "a.csv", ["source", "region"], [("", "甲"), ("a,b", "乙")]
    )
    df = read_table(spark, str(tmp_path), "weather_environment", required=["region"])
    expected = [(line_no, region, None) for line_no, region in enumerate("甲乙丙丁", 1)]
    assert_rows(df.select("line_no", "region", "humidity"), expected)


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "weather_environment.csv").write_text(
        "region,source\n甲,站\n", encoding="utf-8-sig"
    )
    assert_rows(
        read_table(spark, str(tmp_path), "weather_environment", ["region"]).select(
            "region"
        ),
        [("甲",)],
    )


@pytest.mark.parametrize("breaks", ["", "\n", "\r\n", "\r"])
def test_splitting_large_csv_preserves_rows_and_order(
    spark, configure, tmp_path, breaks
):
    # Synthetic fields with quotes and commas at every position in a line, plus one field spanning several splits.
    rng = Random(0)
    sources = [
        "".join(rng.choices(['"', ",", "字", " ", breaks], k=rng.randrange(9)))
        for _ in range(1_500)
    ]
    sources[700] = f'line "{breaks},' * 2_000
    rows = [(f"r{n}", source, source[:3]) for n, source in enumerate(sources)]
    write_csv_input(
        tmp_path / "weather_environment.csv", ["region", "source", "humidity"], rows
    )
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    raw_df = read_with_source_schema(spark, str(tmp_path), "weather_environment")
    assert raw_df.select(spark_partition_id()).distinct().count() > 3
    actual_df = read_table(spark, str(tmp_path), "weather_environment", ["region"])
    expected = [(n, *(cell or None for cell in row)) for n, row in enumerate(rows, 1)]
    assert_rows(actual_df.select("line_no", "region", "source", "humidity"), expected)


def test_input_files_may_differ_in_columns_and_csv_dialect(spark, tmp_path):
    table_dir = tmp_path / "weather_environment.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_bytes(
        '\N{BYTE ORDER MARK}region,source\n甲,5" pipe\n\n乙,"two\nlines"\n'.encode()
    )
    (table_dir / "b.csv").write_bytes("source,a.b,region\r\n站,,丙".encode())
    df = read_table(spark, str(tmp_path), "weather_environment", ["region"]).select(
        "line_no", "region", "source"
    )
    assert_rows(df, [(1, "甲", '5" pipe'), (2, "乙", "two\nlines"), (3, "丙", "站")])


def test_csv_supports_carriage_return_line_endings(spark, tmp_path):
    (tmp_path / "weather_environment.csv").write_bytes("region\r甲\r乙\r".encode())
    assert_rows(
        read_table(spark, str(tmp_path), "weather_environment", ["region"]).select(
            "region"
        ),
        ["甲", "乙"],
    )


def test_mismatched_part_file_headers_fail_instead_of_shifting_columns(spark, tmp_path):
    write_csv_input(tmp_path / "a.csv", ["one", "two"], [(1, 2)])
    write_csv_input(tmp_path / "b.csv", ["two", "one"], [(2, 1)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_errors_name_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="health_industry not found"):
        read_table(spark, str(tmp_path), "health_industry")
    write_csv_input(tmp_path / "health_industry.csv", ["industry_id"], [])
    with pytest.raises(InputError, match="lacks the required columns status"):
        read_table(spark, str(tmp_path), "health_industry", ["industry_id", "status"])


def test_export_directory_is_read_in_manifest_order(spark, tmp_path):
    export_dir = tmp_path / "export_files"
    manifest_rows = [("z.csv", "甲率", "‰"), ("gone.csv", "", "")]
    write_csv_input(
        export_dir / "manifest.csv", ["file", "indicator_name", "unit"], manifest_rows
    )
    for name in ("a", "z"):
        (export_dir / f"{name}.csv").write_text(name)
    files_df = read_table(spark, str(tmp_path), "export_files").drop(
        "unit", "source_url", "update_date"
    )
    expected = [
        (1, "z.csv", b"z", True, "甲率"),
        (2, "gone.csv", b"", True, None),
        (3, "a.csv", b"a", False, None),
    ]
    assert_rows(files_df, expected)

    write_csv_input(export_dir / "manifest.csv", ["file", "indicator_name"], [])
    with pytest.raises(InputError, match="unit"):
        read_table(spark, str(tmp_path), "export_files")


def test_stored_table_ignores_uncommitted_and_replayed_writes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), spark.range(0).schema)
    assert table.read().count() == 0
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert not table.append(spark.range(50), version=1)
    assert_rows(table.read(), [(0,), (1,), (2,)])

    table.replace(table.read().filter("id > 0"))
    assert_rows(table.read(), [(1,), (2,)])


def test_scratch_uses_shared_directory_and_removes_only_its_own_files(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "foreign.txt").write_text("kept")
    materialized_df = scratch.materialize(spark.range(3), "test")
    files = [
        Path(path.removeprefix("file://")) for path in materialized_df.inputFiles()
    ]
    assert files and all(file.is_relative_to(tmp_path) for file in files)
    scratch.remove_intermediates(spark)
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "foreign.txt"
    ]


def test_step_removes_intermediates_not_referenced_by_its_result(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    upstream_df = scratch.materialize(spark.range(3), "earlier")

    @scratch.frees_stages
    def run_step():
        (stage_df,) = run_concurrently(
            spark, lambda: scratch.materialize(upstream_df, "stage")
        )
        return scratch.materialize(stage_df, "result").filter("id > 0")

    assert run_step().count() == 2
    assert sorted(
        path.name.split("-")[0] for path in tmp_path.glob("*/intermediate/*")
    ) == ["earlier", "result"]


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_jdbc_append_limits_connections(spark, monkeypatch, tmp_path):
    calls = []

    def fake_jdbc(writer, url, table, mode, properties):
        calls.append((url, table, mode))
        writer.parquet(str(tmp_path / table))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    counts = append_to_database(
        spark.range(0, 100, 1, 20), "jdbc:example:", "target", {}, connections=2
    )
    assert (counts, calls) == ({"rows": 100}, [("jdbc:example:", "target", "append")])
    assert len(list(tmp_path.glob("target/part-*"))) == 2
