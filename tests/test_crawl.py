"""Tests for article extraction from crawled pages, link depth on long chains, and the payload manifest."""

import re
import time
from datetime import date
from hashlib import sha256
from itertools import combinations
from random import Random

from tests.support.comparing import assert_rows
from tests.support.examples import page_row
from tests.support.tables import read_csv_rows, read_json_rows
from wellstrata.functions.dates import CHINESE_DATE_PATTERN, NUMERIC_DATE_PATTERN
from wellstrata.operators import reachability
from wellstrata.plans import crawl, quality
from wellstrata.plans.crawl import text_spans
from wellstrata.sources.schemas import RAW_COLUMNS

PAGES = [
    page_row(
        "/news/",
        "list",
        '<a href="b.html">首页 &gt; 没有保存的文章</a><a href="a.html#top">2024-1-5 已经保存的文章</a>',
    ),
    page_row("/news/a.html", "article", "<p>旧的版本</p>"),
    # Synthetic, deliberately malformed HTML.
    page_row(
        "/news/a.html",
        "article",
        "<div class=date>2024年1月5日</i></div><span>来源：甲报。</span><p <",
    ),
    page_row("/news/a.html", "article", "<p>服务器忙</p>", http_status=503),
]


def test_extracted_articles_are_written_with_raw_schema(spark, inputs, tmp_path):
    crawl.article_crawl_extract(spark, inputs(crawled_pages=PAGES), tmp_path)
    rows = read_csv_rows(tmp_path / "portal_articles.csv")
    assert tuple(rows[0]) == RAW_COLUMNS["portal_articles"]
    actual = [(row["title"], row["publish_date"], row["source"]) for row in rows]
    assert actual == [
        ("已经保存的文章", "2024-01-05", "甲报"),
        ("没有保存的文章", "", "甲站"),
    ]
    assert {tuple(row.values())[-3:] for row in rows} == {
        ("published", "公开", "crawler")
    }
    metrics = {
        "pages_requested": 4,
        "requests_failed": 1,
        "records": 2,
        "dated_records": 1,
        "dated_pct": 50.0,
    }
    assert read_json_rows(tmp_path / "site_report") == [
        {"site": "site.example", **metrics}
    ]


def test_link_depth_has_no_limit(spark, inputs):
    chain = [
        page_row(
            f"/{n}", "list" if n else "home", f'<a href="{n + 1}"></a><a href="/0"></a>'
        )
        for n in range(900)
    ]
    chain[800]["http_status"] = 404
    depths_df = crawl.crawl_link_depth(
        spark, inputs(crawled_pages=chain), pages_per_block=400
    )
    expected = [
        (page["url"], n if n < 800 else None)
        for n, page in enumerate(chain)
        if n != 800
    ]
    assert_rows(depths_df.select("url", "depth"), expected)


def test_long_pages_with_unclosed_and_hidden_elements_are_fully_parsed(spark, inputs):
    body = (
        "<noscript>1999</noscript><p>一段没有结束标签的正文" * 20_000
        + "发布时间：2024-1-5"
    )
    data_dir = inputs(crawled_pages=[page_row("/long.html", "article", body)])
    assert_rows(
        crawl.page_publish_date(spark, data_dir).drop("url"),
        [(date(2024, 1, 5), "label")],
    )
    assert_rows(
        crawl.page_visible_text(spark, data_dir).select("observed_years"), [("2024",)]
    )


def test_unclosed_elements_without_valid_values_parse_within_time_limit(spark, inputs):
    bodies = [
        "<p>一段没有结束标签的正文" * 20_000 + "图片来源：甲社 发布时间：2024-13-45",
        "<div class=info style='display:none'>来源：甲社\n发布 2024-13-45 图片"
        * 20_000,
        "<p>\n" * 20_000 + "短",
    ]
    data_dir = inputs(
        crawled_pages=[
            page_row(f"/{n}.html", "article", body) for n, body in enumerate(bodies)
        ]
    )
    start_time = time.monotonic()
    assert_rows(
        crawl.page_publish_date(spark, data_dir).drop("url"), 3 * [(None, None)]
    )
    assert_rows(crawl.page_source_name(spark, data_dir).drop("url"), 3 * [(None,)])
    assert_rows(
        crawl.page_summary(spark, data_dir).select("found_by"),
        [("paragraph",), (None,), (None,)],
    )
    assert time.monotonic() - start_time < 90


def test_span_matchers_agree_with_regex_search():
    patterns = {
        text_spans.source_labels: r"(?<!图片)(来源)[：:]\s*.+?(?:\s+发布时间|\s+\d{4}|\s*\Z)",
        text_spans.labelled_dates: rf"发布时间[：:]\s*({NUMERIC_DATE_PATTERN})",
        text_spans.written_dates: rf"(?s)\A(?:.*?({NUMERIC_DATE_PATTERN})|.*?({CHINESE_DATE_PATTERN}))",
    }
    rng = Random(0)
    tokens = [
        "来源：",
        "图片",
        "发布时间:",
        "2024-1-15",
        "2024年1月5日",
        "20",
        "甲",
        " ",
        "\n",
        "\n",
    ]
    for _ in range(1_000):
        text = "".join(rng.choices(tokens, k=8))
        for build_matcher, pattern in patterns.items():
            matcher = build_matcher(text)
            for start, end in combinations(range(len(text) + 1), 2):
                match = re.search(pattern, text[start:end])
                assert matcher(start, end) == (match and match[match.lastindex]), (
                    text,
                    start,
                    end,
                )


def test_link_depth_pass_count_is_bounded_for_random_urls_and_fetch_order(
    spark, inputs, monkeypatch
):
    paths = [f"/{sha256(bytes(n)).hexdigest()}" for n in range(600)]
    bodies = [
        f'<a href="{prev_path}"></a><a href="{next_path}"></a>'
        for prev_path, next_path in zip(["/", *paths], [*paths[1:], "/"])
    ]
    chain = [
        page_row(path, "list" if n else "home", body)
        for n, (path, body) in enumerate(zip(paths, bodies))
    ]
    passes = []
    original_degrees = reachability._degrees
    original_write = reachability.write_parquet
    monkeypatch.setattr(
        reachability,
        "_degrees",
        lambda df: passes.append("thin") or original_degrees(df),
    )
    monkeypatch.setattr(
        reachability,
        "write_parquet",
        lambda *args, **kwargs: passes.append("search")
        or original_write(*args, **kwargs),
    )
    depths_df = crawl.crawl_link_depth(
        spark, inputs(crawled_pages=Random(0).sample(chain, 600)), pages_per_block=100
    )
    assert_rows(
        depths_df.select("url", "depth"),
        [(page["url"], n) for n, page in enumerate(chain)],
    )
    assert len(passes) <= 8


def test_payload_manifest_is_written_as_json(spark, inputs, tmp_path):
    page = page_row("/", "home", "首页", fetch_id=1)
    quality.payload_manifest(
        spark,
        inputs(crawled_pages=[page] * 2, source_documents=[], export_files=[]),
        tmp_path,
    )
    (entry,) = read_json_rows(tmp_path / "payload_manifest")
    assert (entry["size_bytes"], entry["sha256"], entry["deliveries"]) == (
        6,
        sha256("首页".encode()).hexdigest(),
        2,
    )
