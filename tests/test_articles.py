"""Tests for the article cleaning outputs and the held-out accuracy of the content type classifier."""

import pytest

from tests.brute_force.values import clean_text
from tests.support.comparing import assert_rows
from tests.support.examples import article
from tests.support.tables import (
    read_csv_rows,
    read_input_rows,
    read_report,
    write_csv_input,
)
from wellstrata.plans import articles
from wellstrata.sources.schemas import InputError
from wellstrata.vocabulary import CONTENT_TYPES

RAW_ARTICLES = [
    article("a", publish_date="不详", summary="很长的摘要"),
    article("b", content='两行,\n"正文"'),
    article("b", title="改过的标题"),
    article("c", title="标题b", publish_date="2024/1/5", summary=""),
    article("d", publish_date="2025年2月3日", content_type=" ", category="健康知识"),
    article("e", title="<b></b>"),
]


def test_article_clean_writes_csv_report_and_catalog_entry(
    spark, inputs, many_partitions, tmp_path
):
    articles.article_clean(spark, inputs(portal_articles=RAW_ARTICLES), tmp_path)
    rows = read_csv_rows(tmp_path / "portal_articles.csv")
    assert [row["content_id"][-2:] + row["source_url"][-6] for row in rows] == [
        "03d",
        "02b",
        "04c",
        "01a",
    ]
    assert rows[1]["content"] == RAW_ARTICLES[1]["content"]

    report_lines = set(
        (tmp_path / "cleaning_report.txt").read_text("utf-8").splitlines()
    )
    assert {
        "raw_total: 6",
        "empty_title: 1",
        "duplicate_url: 1",
        "kept: 4",
        "date_unparseable: 1",
    } <= report_lines
    entry = read_report(tmp_path / "catalog_entry.json")
    assert entry["record_count"] == 4
    assert entry["type_counts"] == {
        "news": 3,
        "policy": 0,
        "knowledge": 1,
        "application": 0,
    }


def test_article_clean_can_deduplicate_by_parsed_date(spark, inputs, tmp_path):
    cleaned_df = articles.article_clean(
        spark, inputs(portal_articles=RAW_ARTICLES), tmp_path, match_parsed_dates=True
    )
    assert_rows(
        cleaned_df.select("source_url"),
        [(article(name)["source_url"],) for name in "abd"],
    )


def test_article_clean_requires_only_title_type_and_url(spark, tmp_path):
    raw_file = tmp_path / "in/portal_articles.csv"
    data_dir = str(tmp_path / "in")
    rows = [("http://a.example", "news", "先"), ("http://a.example#x", "news", "后")]
    write_csv_input(raw_file, ["source_url", "content_type", "title"], rows)
    cleaned_df = articles.article_clean(spark, data_dir, tmp_path / "out")
    assert_rows(
        cleaned_df.select("title", "summary", "content", "publish_date"),
        [("先", "", "", None)],
    )

    with pytest.raises(InputError, match="folder of its own"):
        articles.article_clean(spark, data_dir, data_dir)
    write_csv_input(raw_file, ["title", "content_type"], [])
    with pytest.raises(InputError, match="source_url"):
        articles.article_clean(spark, data_dir, tmp_path / "out")


def test_classifier_predicts_type_for_every_titled_article(spark, on_all_inputs):
    def check(data_dir, output_dir):
        predictions_df = articles.article_type_classifier(spark, data_dir, output_dir)
        rows = read_input_rows(data_dir, "portal_articles")
        raw_labels = {
            row["line_no"]: row["content_type"]
            for row in rows
            if clean_text(row["title"])
        }
        labels = [
            (line_no, label if label in CONTENT_TYPES else None)
            for line_no, label in raw_labels.items()
        ]
        assert_rows(predictions_df.select("line_no", "label"), labels)
        assert {row.predicted_type for row in predictions_df.collect()} <= set(
            CONTENT_TYPES
        )

    on_all_inputs(check)


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.65), ("sf0.1", 0.75)]
)
def test_held_out_accuracy(spark, samples, tmp_path, scale, least_accuracy):
    predictions = (
        articles.article_type_classifier(spark, str(samples / scale), tmp_path)
        .dropna()
        .collect()
    )
    assert (
        sum(row.label == row.predicted_type for row in predictions) / len(predictions)
        >= least_accuracy
    )
    news_correct = [
        row.predicted_type == "news" for row in predictions if row.label == "news"
    ]
    assert read_report(tmp_path / "accuracy.json")["news"] == {
        "labelled": len(news_correct),
        "accuracy": sum(news_correct) / len(news_correct),
    }


def test_duplicate_titles_do_not_leak_labels(spark, inputs, tmp_path):
    # Each synthetic title uses a unique character, so only a model trained on that title could beat chance.
    rows = [
        {"title": chr(ord("一") + n) * 8, "content_type": CONTENT_TYPES[n % 3]}
        for n in range(150)
    ]
    data_dir = inputs(portal_articles=rows * 10)
    predictions = articles.article_type_classifier(spark, data_dir, tmp_path).collect()
    assert (
        sum(row.label == row.predicted_type for row in predictions) / len(predictions)
        < 0.45
    )
    assert_rows(
        articles.article_type_classifier(spark, data_dir, tmp_path), predictions
    )
