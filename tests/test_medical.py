"""Tests for the output files of the province snapshot and hospital notice jobs."""

from datetime import date
from functools import partial

import pytest

from tests.support.comparing import assert_rows
from tests.support.examples import medical_row, notice_page, province_snapshot
from tests.support.tables import (
    read_csv_rows,
    read_json_rows,
    read_report,
    write_csv_input,
)
from wellstrata.plans import medical
from wellstrata.sources.literals import literal_table
from wellstrata.sources.schemas import RAW_COLUMNS, InputError

NOTICES = [
    notice_page("/sound", "1 甲市 第一医院 甲等", "7", "2 第二医院 乙等"),
    notice_page("/flawed", "1 乙州 卫生院 甲等", "3 第三医院 甲等"),
]
SOUND, FLAWED = (page["url"] for page in NOTICES)


def test_normalizes_snapshots_to_warehouse_input(spark, inputs, tmp_path):
    snapshots = [
        province_snapshot(hospitals="999"),
        province_snapshot(
            hospitals="-1,234.5",
            hospital_beds="2",
            permanent_population="32",
            registered_nurses="--",
        ),
        province_snapshot(hospitals="约3"),
    ]
    medical.province_snapshot_normalize(
        spark, inputs(source_documents=snapshots), tmp_path, date(2027, 1, 2)
    )

    rows = read_csv_rows(tmp_path / "medical_resources.csv")
    assert tuple(rows[0]) == RAW_COLUMNS["medical_resources"]
    assert [row["record_id"] for row in rows] == [
        f"CN-51-{year}" for year in range(2014, 2024)
    ]
    expected = {
        "hospitals": "-1234",
        "hospital_beds": "20000",
        "beds_per_1000_people": "31.2500",
        "registered_nurses": "无法确认",
        "nurses_per_1000_people": "无法确认",
        "update_date": "2027-01-02",
    }
    assert expected.items() <= rows[6].items()
    assert [
        row["problem"] for row in read_csv_rows(tmp_path / "rejected_snapshots")
    ] == ["bad_number"]
    report = read_report(tmp_path / "snapshot_report.json")
    assert report["failed_checks"] == {
        "negative:hospitals": 1,
        "out_of_range:hospital_beds_share": 1,
    }
    assert (report["row_count"], report["missing_values"]["hospitals"]) == (10, 9)


def test_only_valid_notices_are_published(spark, inputs, tmp_path):
    records_df = medical.hospital_notice_parse(
        spark, inputs(crawled_pages=NOTICES), tmp_path
    )
    expected = [
        (SOUND, 1, "第一医院", "甲市"),
        (SOUND, 2, "第二医院", "甲市"),
        (FLAWED, 1, None, "乙州"),
    ]
    assert_rows(
        records_df.select("url", "row_no", "institution_name", "region"), expected
    )

    published = read_csv_rows(tmp_path / "hospitals.csv")
    assert [(len(row), row["source"], row["open_beds"]) for row in published] == [
        (13, SOUND, "无法确认")
    ] * 2
    assert [
        entry["url"] for entry in read_json_rows(tmp_path / "rejected_notices")
    ] == [FLAWED]


def test_corrections_apply_to_matching_notice_before_validation(
    spark, inputs, tmp_path
):
    records_df = medical.hospital_notice_parse(
        spark,
        inputs(crawled_pages=NOTICES),
        tmp_path,
        name_corrections=literal_table(
            spark,
            [(FLAWED, 1, "更正医院")],
            "url string, row_no int, institution_name string",
        ),
        region_ranges=write_csv_input(
            tmp_path / "r.csv",
            ["url", "first", "last", "region"],
            [(SOUND, 2, 40, "丙市")],
        ),
    )
    expected = [("第一医院", "甲市"), ("第二医院", "丙市"), ("更正医院", "乙州")]
    assert_rows(records_df.select("institution_name", "region"), expected)
    assert {"hospitals": 3, "rejected_notices": 0}.items() <= read_report(
        tmp_path / "notice_report.json"
    ).items()


def test_validates_region_ranges_and_name_corrections(spark, inputs):
    parse = partial(
        medical.hospital_notice_parse, spark, inputs(crawled_pages=NOTICES[:1])
    )
    make_ranges_df = partial(
        literal_table, spark, schema="first int, last int, region string"
    )
    for invalid_ranges in (
        [(1, 2, "甲"), (2, 5, "乙")],
        [(3, 2, "甲")],
        [(1, None, "甲")],
    ):
        with pytest.raises(InputError, match="empty or overlaps"):
            parse(region_ranges=make_ranges_df(invalid_ranges))
    with pytest.raises(InputError, match="more than one correction"):
        parse(
            name_corrections=literal_table(
                spark,
                [(1, "甲医院"), (1, "乙医院")],
                "row_no int, institution_name string",
            )
        )
    assert_rows(
        parse(region_ranges=make_ranges_df([(2, 2**31 - 1, "丙市")])).select(
            "row_no", "region"
        ),
        [(1, "甲市"), (2, "丙市")],
    )


def test_writes_validation_report_as_json(spark, inputs, tmp_path):
    data_dir = inputs(
        medical_resources=[medical_row(), medical_row(hospitals="-1"), {}]
    )
    metrics = dict(
        medical.medical_validation_report(spark, data_dir, tmp_path).collect()
    )
    assert {
        "duplicate_record_ids": 1,
        "negative:hospitals": 1,
        "identity_all_null": 1,
    }.items() <= metrics.items()
    assert read_report(tmp_path / "medical_validation.json") == metrics
