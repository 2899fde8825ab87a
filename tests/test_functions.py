"""Tests for column-level parsing and cleaning. All test data is synthetic, and much of it is deliberately malformed."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, split

from wellstrata.functions import dates, markup, numbers, text, urls
from wellstrata.functions.documents import parse_object
from wellstrata.sources.literals import literal_table

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column function maps each key of `expected` to its value."""

    def assert_mapping(column_fn, expected: dict) -> None:
        df = literal_table(spark, [(value,) for value in expected], "value string")
        rows = df.select("value", column_fn(col("value")).alias("result")).collect()
        assert {
            row["value"]: row.asDict(recursive=True)["result"] for row in rows
        } == expected

    return assert_mapping


def make_null_cases(*values) -> dict:
    return dict.fromkeys((None, "", *values))


def test_strip_and_squeeze_handle_unicode_whitespace(check):
    padded_text = f"{WIDE_SPACE} a{NO_BREAK_SPACE}\n b\t"
    check(
        text.strip, {padded_text: f"a{NO_BREAK_SPACE}\n b", WIDE_SPACE: "", None: None}
    )
    check(text.squeeze, {padded_text: "a b", "": ""})
    check(text.is_blank, {None: True, "": True, WIDE_SPACE: True, " a": False})


def test_clean_text_handles_tags_then_whitespace_then_control_characters(check):
    expected = {
        "<b>粗</b>\r\n体": "粗 体",
        "a \x01 b": "a  b",
        "1 <> 2 &amp;": "1 <> 2 &amp;",
        "干净": "干净",
        None: "",
    }
    check(text.clean_text, expected)


def test_nfkc_normalizes_fullwidth_and_compatibility_characters(check):
    check(text.nfkc, {"ＡＢ１２（㎎）": "AB12(mg)", "😀": "😀", None: ""})


def test_truncate_with_ellipsis_counts_code_points(check):
    check(
        lambda value: text.truncate_with_ellipsis(value, 2),
        {"😀😀": "😀😀", "😀😀😀": "😀😀…"},
    )


def test_serial_ids_are_padded_but_never_truncated(check):
    check(
        lambda value: text.format_serial_id("N", value.cast("bigint"), 3),
        {"7": "N007", "12345": "N12345"},
    )


def test_to_integer_accepts_only_valid_bigints(check):
    valid_cases = {" +7 ": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    check(
        numbers.to_integer,
        {
            **valid_cases,
            **make_null_cases(str(2**63), "1,200", "12.0", "1e2", "１２", "无法确认"),
        },
    )


def test_to_number_accepts_only_finite_decimal_or_scientific_values(check):
    valid_cases = {" -1.5e2 ": -150.0, ".5": 0.5, "5.": 5.0}
    check(
        numbers.to_number,
        {
            **valid_cases,
            **make_null_cases(
                "NaN", "Infinity", "1e999", "3.5d", "0x10", "1,204.5", "3‰"
            ),
        },
    )


def test_to_figure_strips_commas_and_one_unit_suffix(check):
    check(
        numbers.to_figure,
        {
            "1，204.5 ‰": 1204.5,
            f"{WIDE_SPACE}120% ": 120.0,
            **make_null_cases("6%%", "%", "--", "暂无"),
        },
    )


def test_to_count_rounds_half_to_even(check):
    check(
        lambda value: numbers.to_count(value, 4),
        {"0.00005": 0, "0.00015": 2, "1.23456": 12346, "1e-999999999": 0},
    )
    check(numbers.to_count, {"2.5": 2, "3.5": 4, "-2.5": -2, "1e30": None})


def test_exact_ratio_rounds_half_to_even(check):
    def parse_ratio(value):
        numerator, denominator = (
            split(value, "/")[index].cast("bigint") for index in (0, 1)
        )
        return numbers.exact_ratio(numerator, denominator)

    near_half = f"{10**14 + 1}/{2 * 10**18}"
    check(
        parse_ratio,
        {
            "1/32": 0.0312,
            "3/32": 0.0938,
            "-1/32": -0.0312,
            near_half: 0.0001,
            "1/0": None,
            None: None,
        },
    )


def test_to_date_accepts_partial_dates_and_timestamps(check):
    valid_cases = {
        " 2024-1-5T09:00": date(2024, 1, 5),
        "2024-7": date(2024, 7, 1),
        "2024": date(2024, 1, 1),
    }
    check(
        dates.to_date,
        {
            **valid_cases,
            **make_null_cases(
                "2023-02-29", "2024/1/5", "20240105", "2024-01-05x", "2024-01 10"
            ),
        },
    )


def test_date_extraction_uses_first_match_even_if_invalid(check):
    valid_cases = {
        "2023年3月4日 或 2024.1/5": date(2024, 1, 5),
        "于2023年3月4日发布": date(2023, 3, 4),
    }
    check(
        dates.written_date,
        {**valid_cases, **make_null_cases("2024-13-45 2024-01-05", "20240105")},
    )


def test_parse_registry_date_enforces_year_range(check):
    valid_cases = {"20240105": date(2024, 1, 5), "2031-12": date(2031, 12, 1)}
    check(
        lambda v: dates.parse_registry_date(v, 1900, 2031),
        {**valid_cases, **make_null_cases("2032", "1899-12-31", "2024-01-05 10:00")},
    )


def test_local_times_ignore_session_time_zone(check):
    dst_gap_cases = {"2026-03-08T02:30": datetime(2026, 3, 8, 2, 30)}
    check(
        dates.local_minute,
        {**dst_gap_cases, **make_null_cases("2025-07-01T24:00", "2025-7-1T1:00")},
    )


def test_period_labels(check):
    check(
        lambda value: dates.quarter_label(value.cast("date")),
        {"2025-09-30": "2025-Q3", "2025-10-01": "2025-Q4"},
    )
    check(
        lambda value: dates.month_label(value.cast("date")),
        {"2025-09-30": "2025-09", None: None},
    )


def test_years_mentioned_ignores_matches_inside_longer_numbers(check):
    check(
        dates.years_mentioned,
        {"2002年, 1998-2002, 120199, 2100": "1998;2002", "无": ""},
    )


def test_resolve_link_matches_rfc_3986_examples(check):
    expected = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    check(lambda href: urls.resolve_link(lit("http://a/b/c/d;p?q"), href), expected)


def test_percent_encoding_preserves_path_characters(check):
    check(urls.percent_encode, {"a b/é~*+%2F": "a%20b/%C3%A9~%2A%2B%252F"})


def test_json_type_mismatch_is_treated_as_missing(check):
    expected = {
        '{"name": 7, "tags": ["a", 1, "b"]}': {"name": None, "tags": ["a", None, "b"]},
        '{"name": "x", "tags": "a"}': {"name": "x", "tags": []},
        '{"name": "x", "name": "y"}': {"name": "y", "tags": []},
        **make_null_cases(
            '{"name": "x"', '{"name": "x"} tail', '[{"name": "x"}]', "null"
        ),
    }
    check(
        lambda payload: parse_object(payload, "name string, tags array<string>"),
        expected,
    )


def test_invalid_array_element_does_not_affect_other_elements(check):
    def parse_item_names(payload):
        return parse_object(payload, "items array<struct<name string>>")["items"][
            "name"
        ]

    check(
        parse_item_names,
        {
            '{"items": [3, [{"name": "x"}], "{\\"name\\": \\"y\\"}", {"name": "z"}]}': [
                None,
                None,
                None,
                "z",
            ]
        },
    )


@pytest.mark.parametrize("escaped", [False, True])
def test_json_strings_round_trip(check, escaped):
    texts = ["中文😀", "_", "", 'a "b": \\', "7", "{}", '\n"' * 20_000]
    payloads = {
        json.dumps({"rows": [[value]]}, ensure_ascii=escaped): {"rows": [[value]]}
        for value in texts
    }
    check(lambda payload: parse_object(payload, "rows array<array<string>>"), payloads)


@pytest.mark.parametrize(
    ("html", "selector", "expected"),
    [
        ("<DIV CLASS='a info'><span>甲<b>&amp;</b></span></DIV>", ".info span", "甲&"),
        ("<div><p>unclosed</div>after", "p", "unclosed"),
        ("<p>to the <i>end", "p", "to the end"),
        (
            "<!-- <p>no</p> --><script>'<p>no</p>'</script><p title='a>b'>yes</p>",
            "p",
            "yes",
        ),
        ("<p class=Date>case matters</p>", ".date", None),
    ],
)
def test_extracts_element_text_from_malformed_html(spark, html, selector, expected):
    pages_df = literal_table(spark, [(html,)], "body string").select(
        markup.parse_outline("body", [selector]).alias("page")
    )
    element = markup.first_matches(col("page"), [selector])[0]
    assert (
        pages_df.select(markup.element_text(col("page"), element)).first()[0]
        == expected
    )
