"""Tests on physical plans to catch performance problems that small inputs would not reveal."""

import re

import pytest

from wellstrata.plans import (
    articles,
    charts,
    crawl,
    indicators,
    industry,
    medical,
    portal,
    weather,
)
from wellstrata.plans.crawl import extract


@pytest.fixture
def plan(spark, samples, configure, capsys):
    """Return a helper that captures a job's physical plan, with several splits per file to simulate large inputs."""
    configure({"spark.sql.files.maxPartitionBytes": "256k"})

    def explain_job(job) -> str:
        result_df = job(spark, str(samples / "sf0.1"))
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_job


def find_plan_nodes(plan_text: str, node_type: str) -> list[str]:
    """Return the descriptions of all plan nodes of the given type."""
    return re.findall(
        rf"^\(\d+\) {node_type}\b.*?(?=\n\n)", plan_text, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (articles.article_field_normalize, 1, 0),
        (medical.medical_null_policy_filter, 1, 0),
        (portal.content_topic_filter, 2, 0),
        (medical.hospital_notice_validation, 1, 1),
        (industry.industry_status_rules, 1, 1),
        (weather.weather_hourly_flatten, 1, 1),
        (crawl.page_publish_date, 1, 1),
        (indicators.export_records_unpivot, 1, 1),
        (charts.chart_content_trend, 1, 2),
        (portal.home_latest_contents, 1, 2),
    ],
)
def test_scan_and_shuffle_counts(plan, job, scans, shuffles):
    plan_text = plan(job)
    assert (
        len(find_plan_nodes(plan_text, "Scan parquet")),
        len(find_plan_nodes(plan_text, "Exchange")),
    ) == (scans, shuffles)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan_text
    )


def test_predicate_pushdown_and_column_pruning(plan):
    (scan,) = find_plan_nodes(plan(portal.home_latest_contents), "Scan parquet")
    assert "EqualTo(status,1)" in scan and "content:string" not in scan
    (scan,) = find_plan_nodes(plan(charts.chart_institution_by_region), "Scan parquet")
    assert (
        "struct<line_no:bigint,year:string,province:string,medical_health_institutions:string>"
        in scan
    )
    (scan,) = find_plan_nodes(plan(industry.device_records_flatten), "Scan parquet")
    assert "EqualTo(feed,device)" in scan


def test_pages_are_parsed_once_and_never_shuffled(plan):
    plan_text = plan(crawl.page_summary)
    assert len(find_plan_nodes(plan_text, "ArrowEvalPython")) == 1
    assert not any(
        re.search(r"\b(body|page)#", shuffle)
        for shuffle in find_plan_nodes(plan_text, "Exchange")
    )


def test_list_and_article_pages_are_read_in_one_scan(plan, monkeypatch):
    captured_dfs = []
    original_materialize = extract.materialize
    monkeypatch.setattr(
        extract,
        "materialize",
        lambda df, label: captured_dfs.append(df) or original_materialize(df, label),
    )
    plan_text = plan(crawl.crawl_site_report) + plan(lambda *_: captured_dfs.pop())
    assert (
        not captured_dfs
        and sum(
            "body:string" in scan for scan in find_plan_nodes(plan_text, "Scan parquet")
        )
        == 1
    )
    assert len(find_plan_nodes(plan_text, "ArrowEvalPython")) == 1


def test_partial_aggregation_and_group_limit_run_before_shuffle(plan):
    assert "partial_max_by" in plan(weather.weather_region_report)
    assert any(
        "Partial" in node
        for node in find_plan_nodes(plan(portal.content_list_page), "WindowGroupLimit")
    )


def test_products_are_aggregated_before_metrics_are_exploded(plan):
    generate_nodes = find_plan_nodes(
        plan(industry.industry_cleaning_report), "Generate"
    )
    assert generate_nodes and not any(
        re.search(r"\b(industry_id|product_name)#", node) for node in generate_nodes
    )


def test_products_are_never_broadcast(plan):
    assert not find_plan_nodes(
        plan(industry.industry_cleaning_report), "BroadcastExchange"
    )
