"""Factories for valid input rows, with per-test overrides. All names, URLs and values are synthetic."""

import json
from datetime import datetime

from tests.support.tables import HOURLY_FIELDS
from wellstrata.plans.medical.snapshots import METRIC_LABELS
from wellstrata.sources.schemas import MEDICAL_COUNTS

FETCHED_AT = datetime(2026, 6, 1)


def medical_row(province="甲省", year="2020", count="10", **overrides) -> dict:
    counts = dict.fromkeys(MEDICAL_COUNTS, count)
    return {
        "record_id": f"{province}{year}",
        "province": province,
        "year": year,
        **counts,
        **overrides,
    }


def indicator_row(value="1.5", **overrides) -> dict:
    return {
        "year": "2020",
        "category": "全国",
        "indicator_name": "甲率",
        "indicator_value": value,
        **overrides,
    }


def weather_row(
    record_date="2025-07", region="甲市", temperature="20", **overrides
) -> dict:
    measures = {
        "temperature": temperature,
        "humidity": "50",
        "precipitation": "3",
        "wind_speed": "2",
    }
    return {
        "record_date": record_date,
        "region": region,
        **measures,
        "source": "站",
        **overrides,
    }


def article(name="a", **overrides) -> dict:
    return {
        "content_id": name,
        "title": f"标题{name}",
        "content_type": "news",
        "category": "传染病",
        "publish_date": "2024-01-05",
        "source": "甲报",
        "source_url": f"https://site.example/{name}.html",
        "summary": "摘要",
        "content": "正文",
        "status": "published",
        "security_level": "公开",
        "data_source": "crawler",
        **overrides,
    }


def weather_response(readings: dict[str, float | None], **overrides) -> dict:
    """Build a weather response with all four measures set to the reading given for each timestamp."""
    hourly = {
        "time": list(readings),
        **{name: list(readings.values()) for name in HOURLY_FIELDS[1:]},
    }
    location = {
        "region": "甲市",
        "representative_station": "甲站",
        "timezone": "Asia/Shanghai",
    }
    return {**location, "retrieved_at": FETCHED_AT, "hourly": hourly, **overrides}


def feed_document(feed: str, **fields) -> dict:
    return {"feed": feed, "fetched_at": FETCHED_AT, "payload": json.dumps(fields)}


def province_snapshot(province="甲省", code="51", **metrics) -> dict:
    """Build a province snapshot for 2020 only. Counts not given in `metrics` default to 1."""
    rows = [[label, metrics.get(name, "1")] for name, label in METRIC_LABELS.items()]
    return feed_document(
        "province",
        province=province,
        province_code=code,
        headers=["指标", "2020年"],
        rows=rows,
    )


def export_row(file_name: str, text: str, encoding="utf-8", **overrides) -> dict:
    return {
        "file_name": file_name,
        "content": text.encode(encoding),
        "in_manifest": True,
        **overrides,
    }


def page_row(path: str, kind: str, body: str, **overrides) -> dict:
    site = {
        "url": f"https://site.example{path}",
        "site": "site.example",
        "site_name": "甲站",
        "content_type": "news",
    }
    return {
        **site,
        "page_kind": kind,
        "fetched_at": FETCHED_AT,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def notice_page(path: str, *records: str) -> dict:
    """Build a hospital notice page from records of space-separated cells."""
    return page_row(
        path,
        "notice",
        "\n".join(["2020年度三级医院复审名单", *" ".join(records).split()]),
    )
