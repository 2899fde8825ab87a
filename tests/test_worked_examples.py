"""Tests for reports and list queries on small synthetic inputs with hand-computed expected results."""

from datetime import date, datetime

from tests.support.comparing import assert_rows
from tests.support.examples import article, medical_row, weather_row
from tests.test_charts import TABLES as CHART_TABLES
from wellstrata.plans import articles, charts, medical, portal, quality
from wellstrata.sources.schemas import RAW_COLUMNS

EARLY = datetime(2025, 1, 1)
LATE = datetime(2026, 1, 1)
CATEGORIES = [
    {"cate_id": 1, "cate_kind": "content", "cate_name": "各地行业动态", "status": 0},
    {"cate_id": 2, "cate_kind": "resource", "cate_name": "统计", "status": 1},
    {"cate_id": 3, "cate_kind": "resource", "cate_name": "闲置", "status": 1},
    {"cate_id": 4, "cate_kind": "other", "cate_name": "其他", "status": 1},
]
CONTENT = [
    {
        "content_type": "news",
        "category_id": 1,
        "title": "行业动态与通知公告",
        "status": 1,
        "update_time": EARLY,
    },
    {
        "content_type": "news",
        "category_id": 2,
        "title": "通知公告",
        "status": 0,
        "views": 5,
    },
    {
        "content_type": "news",
        "category_id": 2,
        "title": "国家政策",
        "status": 1,
        "update_time": LATE,
    },
    {
        "content_type": "policy",
        "title": "",
        "summary": "地方政策",
        "source": " ",
        "status": 1,
    }
    | {"publishing_date": date(2024, 2, 3)},
]
RESOURCES = [
    {"resource_name": "甲", "category_id": 2, "security_level": "内部"},
    {"resource_name": "乙", "category_id": 1, "record_count": 9, "update_time": EARLY},
]


def write_raw_tables(inputs, **tables) -> str:
    return inputs(**dict.fromkeys(RAW_COLUMNS, []) | tables)


def test_component_sums_are_reconciled_with_totals(spark, inputs):
    rows = [
        medical_row("甲省", medical_health_institutions="35"),
        medical_row("甲省", " 2020", medical_health_institutions="1"),
        medical_row("乙省", medical_health_institutions="15", hospitals="-2"),
        medical_row("乙省", "2021", hospitals="1.5"),
        medical_row("乙省", "2024"),
    ]
    reconciliation_df = medical.medical_parts_vs_whole(
        spark, inputs(medical_resources=rows)
    )
    assert_rows(
        reconciliation_df, [(2020, 2, 0, 50, 48, 2, 1), (2021, 0, 1, 0, 0, 0, 0)]
    )


def test_province_profile_uses_first_complete_row_per_year(spark, inputs):
    rows = [
        medical_row(hospital_beds="无法确认"),
        medical_row(count="4"),
        medical_row(),
    ]
    rows.append(medical_row(year="2021", hospital_beds="7"))
    profile_df = medical.medical_province_profile(spark, inputs(medical_resources=rows))
    assert_rows(profile_df, [("甲省", 5.5, 7, 4, 14, 7.0, 14, 7.0, 14, 7.0, 2)])


def test_latest_year_is_not_forward_filled_from_earlier_years(spark, inputs):
    rows = [
        medical_row(),
        medical_row(year="2023", count="3", registered_nurses="1,000"),
        medical_row(year="2023"),
    ]
    latest_df = charts.chart_latest_year_resources(
        spark, inputs(medical_resources=[*rows, medical_row(year="2024")])
    )
    assert_rows(latest_df, [("甲省", 2023, 3, 3, 3, None)])


def test_monthly_activity_counts_days_across_date_formats(spark, inputs):
    rows = [
        article("a", category="杂谈"),
        article("a"),
        article("b", publish_date="2024-1-5 08:00", source="乙报"),
    ]
    rows += [
        article("c", publish_date="2024-01"),
        article("c", publish_date="2024-1-31"),
        article("d", status="draft"),
    ]
    activity_df = articles.article_monthly_activity(spark, inputs(portal_articles=rows))
    assert_rows(
        activity_df,
        [("2024-01", "news", "传染病", 3, date(2024, 1, 1), date(2024, 1, 5), 2, 2)],
    )


def test_orphan_check_matches_references_within_category_kind(spark, inputs):
    data_dir = inputs(
        portal_content=CONTENT, data_resource=RESOURCES, catalog_categories=CATEGORIES
    )
    expected = [
        ("content", 2, "unknown", 2),
        ("resource", 1, "unknown", 1),
        ("resource", 3, "unused", 0),
    ]
    assert_rows(portal.catalog_orphan_check(spark, data_dir), expected)


def test_topics_match_published_articles_of_their_type(spark, inputs):
    first_article = (
        1,
        "news",
        "行业动态与通知公告",
        "暂无摘要",
        "来源待补充",
        "日期待补充",
    )
    expected = [
        ("行业动态", *first_article),
        ("通知公告", *first_article),
        ("地方政策", 4, "policy", "未命名内容", "地方政策", " ", "2024-02-03"),
    ]
    data_dir = inputs(portal_content=CONTENT, catalog_categories=CATEGORIES)
    assert_rows(portal.content_topic_filter(spark, data_dir), expected)


def test_admin_lists_include_all_rows_with_latest_update_first(spark, inputs):
    data_dir = inputs(
        portal_content=CONTENT, data_resource=RESOURCES, catalog_categories=CATEGORIES
    )
    expected = [
        (3, "news", 1, "国家政策", None, 1, None, LATE),
        (1, "news", 2, "行业动态与通知公告", "各地行业动态", 1, None, EARLY),
        (2, "news", 3, "通知公告", None, 0, 5, None),
        (4, "policy", 1, "", None, 1, None, None),
    ]
    assert_rows(portal.admin_content_list(spark, data_dir), expected)
    expected = [
        (2, 1, None, "乙", None, 9, None, None, EARLY),
        (1, 2, "统计", "甲", None, None, "内部", None, None),
    ]
    assert_rows(portal.admin_resource_list(spark, data_dir), expected)


def test_public_catalog_paginates_ten_rows_per_page(spark, inputs):
    public_resource = {
        "resource_name": "甲",
        "security_level": "公开",
        "resource_status": "已发布",
    }
    update_times = [None, *10 * [EARLY], LATE]
    resources = [
        public_resource | {"update_time": update_time} for update_time in update_times
    ]
    data_dir = inputs(
        data_resource=[*resources, public_resource | {"security_level": None}]
    )
    pages_df = portal.public_resource_pages(spark, data_dir).select(
        "resource_id", "page", "slot", "total"
    )
    assert_rows(
        pages_df,
        [
            (12, 1, 1, 12),
            *((n, 1, n, 12) for n in range(2, 11)),
            (11, 2, 1, 12),
            (1, 2, 2, 12),
        ],
    )
    second_page_df = portal.resource_list_page(spark, data_dir, page=2).select(
        "position", "total", "resource_id"
    )
    assert_rows(second_page_df, [(11, 12, 11), (12, 12, 1)])


def test_chart_json_payloads_match_exactly(spark, inputs, many_partitions):
    expected_payloads = {
        "institution_by_region": '{"region":["乙省","甲省"],"count":[20,400000]}',
        "institution_type": (
            '[{"name":"医院","value":400020},{"name":"基层医疗卫生机构","value":400020},'
            '{"name":"专业公共卫生机构","value":400020}]'
        ),
        "medical_resources": '{"region":["乙省","甲省"],"beds":[20,400000],"doctors":[20,400000],"nurses":[20,400000]}',
        "content_trend": '{"month":["2023-12","2024-01"],"news":[0,1],"policy":[1,0],"knowledge":[0,0]}',
        "resource_category": '[{"name":"空","value":0},{"name":"甲, 乙","value":1}]',
    }
    assert_rows(
        charts.chart_json_payloads(spark, inputs(**CHART_TABLES)),
        expected_payloads.items(),
    )


def test_one_unparseable_value_makes_inferred_type_string(spark, inputs):
    rows = [
        weather_row("2020", temperature="1e2", wind_speed="NaN"),
        weather_row(source=""),
        {"humidity": " 7 "},
    ]
    profile_df = quality.column_type_profile(
        spark, write_raw_tables(inputs, weather_environment=rows)
    )
    expected = [
        ("record_date", 2, 1, 1, 2, "date"),
        ("region", 2, 0, 0, 0, "string"),
        ("temperature", 2, 1, 2, 0, "double"),
        ("humidity", 3, 3, 3, 0, "bigint"),
        ("precipitation", 2, 2, 2, 0, "bigint"),
        ("wind_speed", 2, 1, 1, 0, "string"),
        ("source", 1, 0, 0, 0, "string"),
    ]
    assert_rows(profile_df.filter("value_count > 0").drop("dataset"), expected)


def test_duplicate_key_report_distinguishes_exact_duplicates_from_versions(
    spark, inputs
):
    rows = [
        weather_row(),
        weather_row("2025-07-01"),
        weather_row(),
        weather_row(region=""),
        weather_row(region=""),
    ]
    versions = [
        article("a", summary=None),
        article("a", summary=""),
        article("a", summary=None),
    ]
    data_dir = write_raw_tables(
        inputs, weather_environment=rows, portal_articles=versions
    )
    duplicates_df = quality.duplicate_key_report(spark, data_dir)
    assert_rows(
        duplicates_df,
        [
            ("weather_environment", 1, ["2025-07", "甲市"], 2, 1),
            ("portal_articles", 1, ["a"], 3, 2),
        ],
    )


def test_missing_values_are_counted_by_kind(spark, inputs):
    rows = [
        {"source": value}
        for value in (None, "", "\u3000", " N/A ", "n/a", "站", "--", "---")
    ]
    profile_df = quality.missing_value_profile(
        spark, write_raw_tables(inputs, weather_environment=rows)
    )
    empty_profiles = [
        (name, "source", 0, 0, 0, 0, 0.0)
        for name in ("medical_resources", "health_industry", "portal_articles")
    ]
    assert_rows(
        profile_df.filter("column_name = 'source'"),
        [("weather_environment", "source", 8, 1, 2, 2, 37.5), *empty_profiles],
    )
