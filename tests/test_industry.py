"""Tests for product job outputs, feed quotas, and the error bound of the approximate distinct product count."""

from tests.support.comparing import assert_rows
from tests.support.examples import feed_document
from tests.support.tables import read_csv_rows, read_json_rows, read_report
from wellstrata.plans import industry
from wellstrata.plans.industry import products as product_jobs
from wellstrata.sources.schemas import RAW_COLUMNS
from wellstrata.vocabulary import NOT_PUBLIC

DOCUMENTS = [
    feed_document("device", k_number="k1", device_name="Undated"),
    feed_document(
        "device", k_number="K1", device_name="Ｐｕｍｐ", decision_date="20210203"
    ),
    feed_document("device", k_number="k1", device_name="Later", decision_date="2022"),
    feed_document("device", k_number="K2", device_name="Valve", decision_date="1999-5"),
    feed_document(
        "listing", product_ndc="7", generic_name="salt", marketing_start_date="1990"
    ),
    # Synthetic truncated payload.
    {**feed_document("trial"), "payload": '{"protocolSection": '},
]


def test_publishes_clean_products_and_reports_dropped_records(
    spark, inputs, many_partitions, tmp_path
):
    industry.industry_collect_and_clean(
        spark, inputs(source_documents=DOCUMENTS), tmp_path
    )

    clean_rows = read_csv_rows(tmp_path / "health_industry.csv")
    raw_rows = read_csv_rows(tmp_path / "raw_products")
    assert [row["product_name"] for row in clean_rows] == ["Valve", "Pump", "salt"]
    assert len(raw_rows) == 5
    assert tuple(raw_rows[0]) == tuple(clean_rows[0]) == RAW_COLUMNS["health_industry"]
    corrupt_record = {
        "document_id": 6,
        "feed": "trial",
        "payload": DOCUMENTS[-1]["payload"],
    }
    assert read_json_rows(tmp_path / "unreadable_documents") == [corrupt_record]
    metrics = read_report(tmp_path / "industry_report.json")
    expected_counts = {
        "raw": 5,
        "clean": 3,
        "duplicates_removed": 1,
        "dropped_incomplete": 1,
        "region_not_public": 3,
    }
    assert (metrics["rows"], metrics["unreadable_documents"]) == (expected_counts, 1)


def test_cleaning_report_does_not_materialize_long_strings(spark, inputs, monkeypatch):
    materialized_dfs = []
    original_materialize = product_jobs.materialize

    def materialize_spy(df, label):
        materialized_dfs.append(original_materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(product_jobs, "materialize", materialize_spy)
    long_document = feed_document(
        "device",
        k_number="K1",
        device_name="Pump" * 99,
        city="Town" * 99,
        decision_date="2021",
    )
    industry.industry_cleaning_report(spark, inputs(source_documents=[long_document]))
    assert max(len(str(value)) for df in materialized_dfs for value in df.first()) < 20


def test_cleaning_report_counts_malformed_and_duplicate_documents(
    spark, inputs, many_partitions
):
    def make_device(document_id: int, **fields) -> dict:
        fields = {"k_number": "K1", "decision_date": "2021", **fields}
        return {**feed_document("device", **fields), "document_id": document_id}

    def collect_metrics(documents: list[dict]) -> dict:
        report_df = industry.industry_cleaning_report(
            spark, inputs(source_documents=documents)
        )
        return {(section, name): value for section, name, value in report_df.collect()}

    documents = [
        *[make_device(1, device_name=None)] * 2,
        *[make_device(2, device_name="Pump A", city=f"{NOT_PUBLIC}市")] * 3,
        make_device(2, device_name="Pump B", city=f"{NOT_PUBLIC}市"),
        make_device(3, device_name="Undated", decision_date=""),
        make_device(4, device_name="Unnumbered", k_number=None),
        {**make_device(5), "payload": None},
        {**make_device(6), "payload": ""},
    ]
    zero_metrics = collect_metrics([])
    assert len(zero_metrics) == 5 + 9 + 9 and set(zero_metrics.values()) == {0}
    assert collect_metrics(documents) == zero_metrics | {
        ("rows", "raw"): 5,
        ("rows", "clean"): 2,
        ("rows", "duplicates_removed"): 2,
        ("rows", "dropped_incomplete"): 1,
        ("rows", "region_not_public"): 1,
        ("raw_type", "医疗器械"): 5,
        ("raw_missing", "product_name"): 1,
        ("raw_missing", "approval_date"): 1,
        ("clean_type", "医疗器械"): 2,
        ("clean_category", "其他或未知"): 2,
        ("clean_status", "其他"): 2,
    }


def test_feeds_below_quota_are_reported(spark, inputs, tmp_path):
    quotas = {"device": 2, "listing": 3, "trial": 1}
    sample_df = industry.industry_feed_quota(
        spark, inputs(source_documents=DOCUMENTS), tmp_path, quotas=quotas
    )
    expected = [
        ("device", 1, "DEV-K1"),
        ("device", 2, "DEV-k1"),
        ("listing", 1, "MFG-7"),
    ]
    assert_rows(sample_df.select("feed", "pick_no", "industry_id"), expected)
    assert read_report(tmp_path / "quota_report.json")["short_by"] == {
        "listing": 2,
        "trial": 1,
    }


def test_approx_distinct_count_is_within_tolerance_and_ignores_duplicates(
    spark, inputs
):
    cardinalities = {"few": 3, "some": 900, "many": 70_000}
    rows = [
        {
            "industry_type": "医疗器械",
            "category": category,
            "product_name": f"{'Pp'[n % 2]}{n // 2}",
        }
        for category, cardinality in cardinalities.items()
        for n in range(cardinality)
    ]
    invalid_rows = [
        {},
        {**rows[0], "product_name": ""},
        {**rows[0], "industry_type": "保健品"},
    ]

    def estimate_by_category(products: list[dict]) -> dict:
        estimates = industry.approx_industry_distinct_products(
            spark, inputs(health_industry=products)
        ).collect()
        return {row.category: row for row in estimates}

    baseline = estimate_by_category(rows + invalid_rows)
    duplicated = estimate_by_category(rows[::-1] + rows)
    assert baseline.keys() == cardinalities.keys()
    for category, cardinality in cardinalities.items():
        assert (baseline[category].row_count, duplicated[category].row_count) == (
            cardinality,
            2 * cardinality,
        )
        assert (
            abs(baseline[category].distinct_products - cardinality)
            <= 0.05 * cardinality
        )
        assert (
            duplicated[category].distinct_products
            == baseline[category].distinct_products
        )
