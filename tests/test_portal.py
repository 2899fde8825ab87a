"""Tests for batch changes to the portal tables and for list query parameters."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.comparing import assert_rows
from tests.support.examples import article
from tests.support.tables import read_json_rows, read_report, write_csv_input
from wellstrata.plans import portal
from wellstrata.plans.portal.maintenance import PortalTable, apply_change_list
from wellstrata.plans.portal.publishing import register_cleaned_articles
from wellstrata.sources import storage
from wellstrata.sources.schemas import RAW_COLUMNS, InputError

CONTENT = [
    {
        "content_id": 7,
        "content_type": "policy",
        "title": "旧",
        "summary": "旧摘要",
        "status": 1,
        "views": 9,
    }
    | {"source_url": article("a")["source_url"]}
]
APPLICATIONS = [
    {"app_name": "甲", "app_url": "#", "sort_rank": 2, "status": 1},
    {"app_name": "乙", "app_url": "#", "sort_rank": 1, "status": 1},
    {"app_name": "丙", "app_url": "#", "sort_rank": 3, "status": 0},
]


def test_bulk_import_appends_and_skips_invalid_rows(spark, inputs, tmp_path):
    raw = [
        article("a", content_type="知识"),
        article("b", publish_date="昨天"),
        article("c", status="draft"),
    ]
    data_dir = inputs(portal_content=CONTENT, portal_articles=raw)
    portal.content_bulk_import(spark, data_dir, tmp_path)
    loaded_df = portal.content_bulk_import(spark, data_dir, tmp_path)
    assert_rows(
        loaded_df.select("content_id", "title"),
        enumerate(["旧", "标题a", "标题c", "标题a", "标题c"], 7),
    )

    reports_dir = tmp_path / "portal_content/_reports"
    counts = {"inserted": 2, "updated": 0, "deleted": 0, "skipped": 1}
    assert (
        read_report(reports_dir / "00000000.json")
        == read_report(reports_dir / "00000001.json")
        == counts
    )
    published_counts = {
        row["content_type"]: row["count"]
        for row in read_json_rows(reports_dir / "published_per_type")
    }
    assert published_counts == {"policy": 1, "knowledge": 2}
    assert_rows(
        portal.home_latest_contents(spark, str(tmp_path)).select("content_id"),
        [(7,), (8,), (10,)],
    )


def test_content_upsert_is_idempotent(spark, inputs, many_partitions, tmp_path):
    data_dir = inputs(
        portal_content=CONTENT,
        portal_articles=[article("a", summary=None), article("b")],
    )
    for version, inserted in enumerate([1, 0]):
        merged_df = portal.content_upsert_by_url(spark, data_dir, tmp_path)
        expected = [(7, "标题a", "旧摘要", 9), (8, "标题b", "摘要", 0)]
        assert_rows(
            merged_df.select("content_id", "title", "summary", "views"), expected
        )
        counts = read_report(tmp_path / f"portal_content/_reports/{version:08d}.json")
        assert counts == {"inserted": inserted, "updated": 2 - inserted, "deleted": 0}


def test_resource_registration_is_idempotent(spark, inputs, tmp_path):
    data_dir = inputs(
        data_resource=[{"resource_name": "health_industry"}],
        **dict.fromkeys(RAW_COLUMNS, [{}]),
    )
    first_run_rows = portal.resource_register_upsert(
        spark, data_dir, tmp_path
    ).collect()
    assert len(first_run_rows) == 5
    assert_rows(
        portal.resource_register_upsert(spark, data_dir, tmp_path), first_run_rows
    )


def test_failure_before_commit_leaves_table_unchanged(
    spark, inputs, monkeypatch, tmp_path
):
    table = PortalTable(
        spark, "application_info", inputs(application_info=APPLICATIONS), tmp_path
    )
    table.delete(spark.range(1, 2).toDF("app_id"))

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_small_file", fail_write)
        table.delete(spark.range(9).toDF("app_id"))
    assert_rows(table.read().select("app_id"), [(2,), (3,)])
    assert table.delete(spark.range(3, 9).toDF("app_id"))["deleted"] == 1
    assert_rows(table.read().select("app_id"), [(2,)])


@pytest.mark.parametrize(
    ("action", "expected"),
    [
        (
            "insert",
            [
                (4, "甲", "/old"),
                (5, "丁", "/d"),
                (6, "甲", "/a"),
                (2, "乙", "#"),
                (1, "甲", "#"),
            ],
        ),
        ("update", [(2, "乙", "#"), (1, "甲", "/a")]),
        ("upsert", [(4, "丁", "/d"), (2, "乙", "#"), (1, "甲", "/a")]),
        ("delete", [(1, "甲", "#")]),
        ("reload", [(1, "甲", "/old"), (2, "丁", "/d"), (3, "甲", "/a")]),
    ],
)
def test_apply_change_list(spark, inputs, tmp_path, action, expected):
    changes = [(1, "甲", "/old"), (2, "丁", "/d"), (99, "甲", "/a")]
    path = write_csv_input(
        tmp_path / "list.csv", ["app_id", "app_name", "app_url"], changes
    )
    table = PortalTable(
        spark, "application_info", inputs(application_info=APPLICATIONS), tmp_path
    )
    apply_change_list(table, action, path, keys=["app_name"], protected=[1])
    menu_df = portal.application_menu(spark, str(tmp_path)).select(
        "app_id", "app_name", "app_url"
    )
    assert list(map(tuple, menu_df.collect())) == expected


def test_change_list_must_match_table_schema(spark, inputs, tmp_path):
    table = PortalTable(
        spark, "application_info", inputs(application_info=APPLICATIONS), tmp_path
    )
    with pytest.raises(InputError, match="colour"):
        apply_change_list(
            table, "insert", write_csv_input(tmp_path / "a.csv", ["colour"], [("red",)])
        )
    with pytest.raises(InputError, match="app_id"):
        apply_change_list(
            table,
            "delete",
            write_csv_input(tmp_path / "b.csv", ["app_name"], [("甲",)]),
        )


def test_insert_sets_create_time_to_run_date(spark, inputs, tmp_path):
    table = PortalTable(
        spark, "data_resource", inputs(data_resource=[]), tmp_path, date(2027, 1, 2)
    )
    table.insert(
        spark.range(1).selectExpr("'甲集' AS resource_name"), ["resource_name"]
    )
    inserted_df = table.read().select(
        "resource_id", "record_count", "create_time", "update_time"
    )
    assert_rows(inserted_df, [(1, 0, datetime(2027, 1, 2), None)])


def test_content_list_accepts_type_and_pagination_parameters(spark, inputs):
    content = [
        {"content_type": "news", "status": 1, "publishing_date": date(2026, 1, day)}
        for day in (1, 3, 3, 2)
    ]
    data_dir = inputs(portal_content=content, catalog_categories=[])
    page_df = portal.content_list_page(
        spark, data_dir, requests=["news"], page=2, page_size=3
    )
    assert_rows(
        page_df.select("request", "position", "total", "content_id"),
        [("news", 4, 4, 1)],
    )


def test_category_menu_excludes_disabled_entries(spark, inputs):
    entries = [
        ("content", 5, 1),
        ("resource", 1, 1),
        ("content", None, 1),
        ("content", 1, 0),
    ]
    categories = [
        {"cate_kind": kind, "cate_name": "类", "sort_rank": rank, "status": status}
        for kind, rank, status in entries
    ]
    menu_df = portal.category_menu(spark, inputs(catalog_categories=categories)).select(
        "cate_kind", "position", "cate_id"
    )
    assert list(map(tuple, menu_df.collect())) == [
        ("content", 1, 3),
        ("content", 2, 1),
        ("resource", 1, 2),
    ]


def test_publish_cleans_loads_and_registers_articles(
    spark, inputs, many_partitions, monkeypatch, tmp_path
):
    def fake_jdbc(writer, url, table, mode, properties):
        assert (url, mode, properties) == (
            "jdbc:example:",
            "append",
            {"user": "editor"},
        )
        writer.json(str(tmp_path / table))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    raw = [
        article("b"),
        article("c", content_type="policy", publish_date="2025-1-1"),
        article("d", title="长" * 201),
    ]
    data_dir = inputs(
        portal_articles=raw,
        portal_content=CONTENT,
        data_resource=[{"resource_name": "甲集"}],
    )
    # Dummy connection settings; the test never connects to a database.
    database = {"url": "jdbc:example:", "table": "mirror", "user": "editor"}
    published_df = portal.article_portal_publish(
        spark, data_dir, tmp_path, byte_order_mark=True, database=database
    )
    entry = (
        "门户内容数据",
        "data/clean/portal_contents.csv",
        "新闻公告(2条)、政策资讯(1条)、健康知识(0条)。",
        3,
    )
    expected = [
        (
            "portal_content",
            7,
            "unchanged",
            "旧",
            "https://site.example/a.html",
            "旧摘要",
            None,
        ),
        (
            "portal_content",
            8,
            "inserted",
            "标题c",
            "https://site.example/c.html",
            "摘要",
            None,
        ),
        (
            "portal_content",
            9,
            "inserted",
            "标题b",
            "https://site.example/b.html",
            "摘要",
            None,
        ),
        ("data_resource", 1, "unchanged", "甲集", None, None, None),
        ("data_resource", 2, "inserted", *entry),
    ]
    assert_rows(published_df, expected)
    assert {
        part.read_bytes()[:14] for part in (tmp_path / entry[1]).glob("part-*")
    } == {b"\xef\xbb\xbfcontent_id,"}
    assert sorted(row["content_id"] for row in read_json_rows(tmp_path / "mirror")) == [
        8,
        9,
    ]
    assert (
        read_report(tmp_path / "portal_content" / "_reports" / "00000000.json")[
            "skipped"
        ]
        == 1
    )

    catalog = PortalTable(spark, "data_resource", data_dir, tmp_path)
    first_run_rows = catalog.read().collect()
    assert (
        register_cleaned_articles(
            catalog, read_report(tmp_path / "catalog_entry.json")
        )["updated"]
        == 1
    )
    assert_rows(catalog.read(), first_run_rows)
