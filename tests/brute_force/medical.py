"""Reference implementations for parsing and validating province snapshots and hospital notices."""

import re
from collections import defaultdict
from fractions import Fraction

from tests.brute_force.pages import load_latest_pages
from tests.brute_force.values import (
    WHITESPACE_PATTERN,
    get_cell,
    documents,
    get_json_field,
    parse_number,
    trim,
)
from tests.support.tables import read_input_rows

# Maps yearbook row labels to metric names.
LABELS = {
    "医疗卫生机构数 (个)": "medical_health_institutions",
    "医院数 (个)": "hospitals",
    "基层医疗卫生机构数 (个)": "primary_healthcare_institutions",
    "专业公共卫生机构数 (个)": "specialized_public_health_institutions",
    "医疗卫生机构床位数 (万张)": "medical_health_beds",
    "医院床位数 (万张)": "hospital_beds",
    "基层医疗卫生机构床位数 (万张)": "primary_healthcare_beds",
    "卫生技术人员数 (万人)": "health_technicians",
    "执业 (助理) 医师数 (万人)": "licensed_assistant_physicians",
    "注册护士数 (万人)": "registered_nurses",
    "年末常住人口 (万人)": "permanent_population",
}
NOTICE_MARKER = "年度三级医院复审名单"


def snapshots(data_dir):
    for document_id, doc in documents(data_dir, "province"):
        years = [
            int(h[:4])
            for h in get_json_field(doc, "headers", 1)[1:]
            if re.fullmatch("[0-9]{4}年", h or "")
        ]
        rows = [
            row for row in get_json_field(doc, "rows", 2) if get_cell(row, 0) in LABELS
        ]
        cells = [
            (row[0], year, trim(get_cell(row, index)).replace(",", ""))
            for row in rows
            for index, year in enumerate(years, 1)
        ]
        missing_metrics = sorted(
            LABELS[label] for label in LABELS.keys() - {row[0] for row in rows}
        )
        error_checks = {
            "unreadable": doc is None,
            "unknown_province": not trim(get_json_field(doc, "province"))
            or not trim(get_json_field(doc, "province_code")),
            "no_years": not years,
            "missing_metrics": missing_metrics,
            "bad_number": any(
                cell not in ("", "-", "--", "...") and parse_number(cell) is None
                for _, _, cell in cells
            ),
        }
        error = next((name for name, failed in error_checks.items() if failed), None)
        yield {
            "document_id": document_id,
            "province": get_json_field(doc, "province"),
            "code": get_json_field(doc, "province_code"),
            "problem": error,
            "missing_metrics": (
                ", ".join(missing_metrics) if error == "missing_metrics" else None
            ),
            "cells": {(label, year): cell for label, year, cell in cells},
        }


def province_years(data_dir):
    def parse_count(cell, label):
        if not parse_number(cell):
            return None if parse_number(cell) is None else 0
        return round(Fraction(cell) * (10_000 if "万" in label else 1))

    def compute_rate(numerator, denominator, scale=1):
        return (
            None
            if numerator is None or not denominator
            else float(round(Fraction(numerator * scale, denominator), 4))
        )

    latest_snapshots = {
        snapshot["province"]: snapshot
        for snapshot in snapshots(data_dir)
        if not snapshot["problem"]
    }
    for province, snapshot in latest_snapshots.items():
        for year in range(2014, 2024):
            counts = [
                parse_count(snapshot["cells"].get((label, year), ""), label)
                for label in LABELS
            ]
            (
                institutions,
                _,
                primary_care,
                _,
                beds,
                hospital_beds,
                _,
                _,
                doctors,
                nurses,
                population,
            ) = counts
            yield (
                f"CN-{snapshot['code']}-{year}",
                year,
                snapshot["code"],
                province,
                *counts,
                *(
                    compute_rate(count, population, 1_000)
                    for count in (beds, doctors, nurses)
                ),
                compute_rate(institutions, population, 10_000),
                compute_rate(hospital_beds, beds),
                compute_rate(primary_care, institutions),
            )


def coverage(data_dir):
    years = defaultdict(set)
    validity_by_province = defaultdict(list)
    for row in read_input_rows(data_dir, "medical_resources"):
        if row["province"] and re.fullmatch(
            r" *\+?0*20(1[4-9]|2[0-3]) *", row["year"] or ""
        ):
            years[row["province"]].add(int(row["year"]))
    for snapshot in snapshots(data_dir):
        if trim(snapshot["province"]):
            validity_by_province[snapshot["province"]].append(not snapshot["problem"])
    for province in years.keys() | validity_by_province.keys():
        valid_flags = validity_by_province[province]
        status = (
            "covered"
            if any(valid_flags)
            else "only_faulty" if valid_flags else "missing"
        )
        yield province, len(years[province]), len(valid_flags), sum(valid_flags), (
            status if years[province] else "unknown"
        )


def parse_notice_records(page):
    body_parts = page["body"].partition(NOTICE_MARKER)
    remaining = [
        token
        for line in "".join(body_parts[1:]).splitlines()
        if (token := re.sub(WHITESPACE_PATTERN, "", line))
    ]
    records, region = [], None
    while (row_no := str(len(records) + 1)) in remaining:
        remaining = remaining[remaining.index(row_no) :]
        grade_indexes = [
            index for index, token in enumerate(remaining) if token in ("甲等", "乙等")
        ]
        if not grade_indexes:
            break
        tokens, remaining = (
            remaining[: grade_indexes[0] + 1],
            remaining[grade_indexes[0] + 1 :],
        )
        region = next((token for token in tokens if token[-1] in "市州"), region)
        record = {
            "url": page["url"],
            "row_no": int(row_no),
            "institution_id": "SC-HOSP-" + row_no.zfill(3),
            "institution_name": next(
                (token for token in reversed(tokens) if "医院" in token), None
            ),
            "region": region,
            "grade": tokens[-1],
        }
        records.append(
            dict(record, institution_type="综合医院", institution_level="三级")
        )
    return records


def hospitals(data_dir):
    return [
        record
        for page in load_latest_pages(data_dir, "notice")
        for record in parse_notice_records(page)
    ]


def notice_verdicts(data_dir):
    for page in load_latest_pages(data_dir, "notice"):
        records = parse_notice_records(page)
        names = [
            record["institution_name"]
            for record in records
            if record["institution_name"]
        ]
        regions = sorted({record["region"] for record in records} - {None})
        incomplete_count = sum(
            None in (record["institution_name"], record["region"]) for record in records
        )
        duplicate_count = len(names) - len(set(names))
        is_valid = bool(records) and not incomplete_count and not duplicate_count
        yield page["url"], NOTICE_MARKER in page["body"], len(
            records
        ), regions, incomplete_count, duplicate_count, is_valid
