"""Reference implementation of product record parsing and cleaning for the registry feeds."""

import re
from collections import Counter
from datetime import date
from urllib.parse import quote

from tests.brute_force.values import (
    documents,
    get_json_array,
    get_json_field,
    nfkc,
    try_make_date,
    squeeze,
)

FIELDS = "industry_id industry_type product_name category registrant_region approval_date status source_url".split()

# Per-feed regexes that map raw values to the controlled vocabulary. The first match wins.
CATEGORY_PATTERNS = {
    "device": {
        "^(General, Plastic Surgery|General Hospital|Anesthesiology)$": "外科与综合医疗",
        "^(Clinical Chemistry|Microbiology|Hematology|Immunology|Clinical Toxicology)$": "医学检验与诊断",
        "^(Orthopedic|Physical Medicine)$": "骨科与康复",
        "^(Cardiovascular|Neurology)$": "心脑血管",
        "^Radiology$": "医学影像",
        "^Dental$": "口腔医疗",
        "^Gastroenterology, Urology$": "消化与泌尿",
        "^(Ophthalmic|Ear, Nose, Throat)$": "眼耳鼻喉",
        "^Obstetrics/Gynecology$": "妇产科",
        "": "其他或未知",
    },
    "drug": {
        "(?i)^ANDA": "获批仿制药",
        "(?i)^NDA": "获批新药",
        "(?i)^BLA": "获批生物制品",
        "": "获批其他药品",
    },
    "listing": {
        "(?i)BULK|INGREDIENT": "原料药制造",
        "(?i)BIOLOG|VACCINE|PLASMA": "生物制品制造",
        "(?i)OTC": "非处方药制造",
        "(?i)PRESCRIPTION": "处方药制造",
        "": "其他药品制造",
    },
    "trial": {
        "(^| / )PHASE4($| / )": "四期临床",
        "(^| / )PHASE3($| / )": "三期临床",
        "(^| / )PHASE2($| / )": "二期临床",
        "(^| / )(EARLY_)?PHASE1($| / )": "一期临床",
        "": "未分期研发",
    },
}
STATUS_PATTERNS = {
    "device": {
        "not substantially equivalent": "未通过",
        "substantially equivalent": "有效",
        "withdraw": "已撤回",
        "delete|rescind": "已撤销",
        "": "其他",
    },
    "drug": {
        "discontinued": "已停产",
        "tentative": "暂定批准",
        "prescription|over-the-counter": "有效",
        "": "其他",
    },
    "listing": {"过期": "已过期", "": "有效"},
    "trial": {
        "^not_yet_recruiting$": "尚未招募",
        "^recruiting$": "招募中",
        "^enrolling_by_invitation$": "邀请招募",
        "^active_not_recruiting$": "进行中（不再招募）",
        "^suspended$": "已暂停",
        "^terminated$": "已终止",
        "^completed$": "已完成",
        "^withdrawn$": "已撤回",
        "": "状态未知",
    },
}


def text(value, path=""):
    return squeeze(nfkc(get_json_field(value, path)))


def parse_date_field(value, path):
    for pattern in (
        r"(\d{4})-(\d\d?)-(\d\d?)",
        r"(\d{4})(\d\d)(\d\d)",
        r"(\d{4})-(\d\d?)",
        r"(\d{4})",
    ):
        if (
            match := re.fullmatch(pattern, text(value, path), re.ASCII)
        ) and 1900 <= int(match[1]) <= 2031:
            return try_make_date(*match.groups())
    return None


def join_with_slashes(*parts):
    return " / ".join(filter(None, parts))


def device(doc):
    key = text(doc, "k_number")
    product_code = text(doc, "product_code")
    yield (
        "DEV-" + key,
        "医疗器械",
        text(doc, "device_name"),
        (text(doc, "advisory_committee_description") or "Unknown")
        + (product_code and f" ({product_code})"),
        join_with_slashes(
            *(text(doc, name) for name in ("country_code", "state", "city"))
        )
        or "未公开",
        parse_date_field(doc, "decision_date"),
        text(doc, "decision_description") or "Unknown",
        "https://registry.example/device?ID=" + quote(key),
    )


def drug(doc):
    key = text(doc, "application_number").upper()
    approved = [
        s
        for s in get_json_array(doc, "submissions")
        if text(s, "submission_status").lower() == "ap"
    ]
    approval_dates = sorted(
        filter(
            None,
            (
                parse_date_field(submission, "submission_status_date")
                for submission in approved
            ),
        )
    )
    for product in get_json_array(doc, "products") if key and approval_dates else []:
        ingredients = get_json_array(product, "active_ingredients") or [None]
        yield (
            f"DRUG-{key}-{text(product, 'product_number') or '001'}",
            "药品制造",
            text(product, "brand_name") or text(ingredients[0], "name"),
            join_with_slashes(
                key, text(product, "dosage_form"), text(product, "route")
            ),
            "未公开",
            approval_dates[0],
            text(product, "marketing_status") or "Unknown",
            "https://registry.example/drug?ApplNo=" + re.sub("[^0-9]", "", key),
        )


def listing(doc):
    key = text(doc, "product_ndc")
    expiry = parse_date_field(doc, "listing_expiration_date") or date.min
    yield (
        "MFG-" + key,
        "药品制造",
        text(doc, "brand_name") or text(doc, "generic_name"),
        join_with_slashes(
            text(doc, "product_type") or "Unknown", text(doc, "marketing_category")
        ),
        "未公开",
        parse_date_field(doc, "marketing_start_date"),
        "目录已过期" if expiry < date(2026, 7, 1) else f"有效至 {expiry}",
        "https://registry.example/listing/" + quote(key),
    )


def trial(doc):
    doc = doc.get("protocolSection")
    key = text(doc, "identificationModule.nctId").upper()
    interventions = get_json_array(doc, "armsInterventionsModule.interventions")
    types_and_names = [
        (text(i, "type").lower(), text(i, "name")) for i in interventions
    ]
    drug_names = [
        name
        for kind, name in types_and_names
        if name and kind in ("drug", "biological")
    ][:3]
    countries = [
        text(location, "country")
        for location in get_json_array(doc, "contactsLocationsModule.locations")
    ]
    yield (
        "RND-" + key,
        "药品研发",
        ";".join(sorted(set(drug_names), key=drug_names.index)),
        " / ".join(
            text(phase).upper()
            for phase in get_json_array(doc, "designModule.phases") or ["NA"]
        ),
        join_with_slashes(*sorted(set(countries) - {""}, key=countries.index)[:3])
        or "未公开",
        parse_date_field(doc, "statusModule.startDateStruct.date"),
        text(doc, "statusModule.overallStatus") or "UNKNOWN",
        "https://registry.example/study/" + quote(key),
    )


def map_to_vocabulary(patterns, raw_value):
    return next(
        value for pattern, value in patterns.items() if re.search(pattern, raw_value)
    )


def records(data_dir, *readers):
    for reader in readers or (device, drug, listing, trial):
        feed = reader.__name__
        for document_id, doc in documents(data_dir, feed):
            for position, values in enumerate([] if doc is None else reader(doc), 1):
                record = dict(
                    zip(FIELDS, values),
                    document_id=document_id,
                    position=position,
                    feed=feed,
                    source=feed,
                )
                category = (
                    re.sub(r" ?\([^()]+\)$", "", record["category"])
                    if reader is device
                    else record["category"]
                )
                record["category_group"] = map_to_vocabulary(
                    CATEGORY_PATTERNS[feed], category
                )
                record["status_group"] = map_to_vocabulary(
                    STATUS_PATTERNS[feed], record["status"].lower()
                )
                yield record


def is_complete(record):
    return record["product_name"] and record["approval_date"]


def clean_industry_records(data_dir):
    clean_by_id, row_counts = {}, Counter()
    for record in records(data_dir):
        key = record["industry_id"].upper()
        outcome = (
            "duplicates_removed"
            if key in clean_by_id
            else "clean" if is_complete(record) else "dropped_incomplete"
        )
        row_counts.update(["raw", outcome])
        if outcome == "clean":
            clean_by_id[key] = dict(
                record,
                industry_id=key,
                category=record["category_group"],
                status=record["status_group"],
            )
    return list(clean_by_id.values()), row_counts


def products(data_dir):
    return clean_industry_records(data_dir)[0]


def cleaning_report(data_dir):
    clean_records, row_counts = clean_industry_records(data_dir)
    row_counts["region_not_public"] = sum(
        product["registrant_region"] == "未公开" for product in clean_records
    )
    for name in (
        "raw",
        "clean",
        "duplicates_removed",
        "dropped_incomplete",
        "region_not_public",
    ):
        yield "rows", name, row_counts[name]
    rows_by_stage = {"raw": list(records(data_dir)), "clean": clean_records}
    for section in ("raw_type", "clean_type", "clean_category", "clean_status"):
        stage, column = section.split("_")
        value_counts = Counter(
            row["industry_type" if column == "type" else column]
            for row in rows_by_stage[stage]
        )
        yield from ((section, *value_count) for value_count in value_counts.items())
    for stage, rows in rows_by_stage.items():
        yield from (
            (f"{stage}_missing", name, sum(not row[name] for row in rows))
            for name in [*FIELDS, "source"]
        )


def sample(data_dir, quotas):
    records_by_feed = {feed: {} for feed in quotas}
    for record in filter(is_complete, records(data_dir)):
        if record["feed"] in quotas:
            records_by_feed[record["feed"]].setdefault(record["industry_id"], record)
    for feed, quota in quotas.items():
        yield from (
            dict(record, pick_no=n)
            for n, record in enumerate(list(records_by_feed[feed].values())[:quota], 1)
        )
