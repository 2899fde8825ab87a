"""Compare jobs that have no SQL equivalent against brute-force Python reference implementations."""

import pytest

from tests.brute_force import articles as plain_articles
from tests.brute_force import indicators as plain_indicators
from tests.brute_force import industry as plain_industry
from tests.brute_force import medical as plain_medical
from tests.brute_force import pages as plain_pages
from tests.support.comparing import assert_rows, job_name, run_job
from wellstrata.plans import articles, crawl, indicators, industry, medical

CASES = [
    (medical.province_snapshot_validation, plain_medical.snapshots),
    (medical.province_snapshot_normalize, plain_medical.province_years),
    (medical.province_coverage_check, plain_medical.coverage),
    (medical.hospital_notice_parse, plain_medical.hospitals),
    (medical.hospital_notice_validation, plain_medical.notice_verdicts),
    (industry.industry_category_rules, plain_industry.records),
    (industry.industry_status_rules, plain_industry.records),
    (industry.industry_collect_and_clean, plain_industry.products),
    (industry.industry_cleaning_report, plain_industry.cleaning_report),
    (indicators.export_file_layouts, plain_indicators.layouts),
    (indicators.export_records_unpivot, plain_indicators.export_records),
    (indicators.export_manifest_normalize, plain_indicators.manifest_indicators),
    (indicators.export_folder_normalize, plain_indicators.folder_indicators),
    (indicators.export_ingest_status, plain_indicators.load_states),
    (indicators.report_table_detection, plain_indicators.report_tables),
    (indicators.report_tables_reparse, plain_indicators.report_indicators),
    (indicators.dataset_page_audit, plain_pages.audit),
    (crawl.page_visible_text, plain_pages.visible_texts),
    (crawl.page_leaf_tables, plain_pages.leaf_tables),
    (crawl.page_publish_date, plain_pages.publish_dates),
    (crawl.page_source_name, plain_pages.sources),
    (crawl.page_summary, plain_pages.summaries),
    (crawl.page_article_links, plain_pages.article_links),
    (crawl.article_crawl_extract, plain_pages.crawled_articles),
    (crawl.crawl_site_report, plain_pages.site_reports),
    (crawl.crawl_link_depth, plain_pages.depths),
    (articles.article_title_clean, plain_articles.titles),
    (articles.article_duplicate_groups, plain_articles.duplicate_groups),
]
FEEDS = [
    (industry.device_records_flatten, plain_industry.device),
    (industry.drug_products_flatten, plain_industry.drug),
    (industry.listing_records_flatten, plain_industry.listing),
    (industry.trial_records_flatten, plain_industry.trial),
]


@pytest.mark.parametrize(("job", "expected"), CASES, ids=job_name)
def test_job_matches_brute_force(spark, on_all_inputs, job, expected):
    on_all_inputs(
        lambda data_dir, output_dir: assert_rows(
            run_job(job, spark, data_dir, output_dir), expected(data_dir)
        )
    )


@pytest.mark.parametrize(("job", "feed"), FEEDS, ids=job_name)
def test_feed_matches_brute_force(spark, on_all_inputs, job, feed):
    on_all_inputs(
        lambda data_dir, _: assert_rows(
            job(spark, data_dir), plain_industry.records(data_dir, feed)
        )
    )


def test_feed_sample_matches_brute_force(spark, on_all_inputs):
    def check(data_dir, output_dir):
        expected = plain_industry.sample(
            data_dir, {"device": 150, "drug": 150, "listing": 100, "trial": 100}
        )
        assert_rows(industry.industry_feed_quota(spark, data_dir, output_dir), expected)

    on_all_inputs(check)
