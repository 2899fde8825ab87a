"""Reference implementation of indicator extraction from CSV exports and saved reports."""

import csv
import io
import re
from contextlib import suppress

from tests.brute_force.values import (
    WHITESPACE_PATTERN,
    get_cell,
    documents,
    get_json_field,
    parse_numeric_cell,
    parse_header_year,
    trim,
)
from tests.support.tables import read_input_rows

# Accepted header names for each logical column.
COLUMN_ALIASES = {
    "year": "year 年份 年度 调查年份 时间 数据时间",
    "region": "region 地区 地区别 区域 地域 城乡 地域别",
    "indicator": "indicator_name 指标名称 指标 疾病 疾病别 病种 统计指标",
    "value": "indicator_value 指标值 数值 值 患病率 发病率 死亡率",
    "unit": "unit 单位 计量单位",
    "source": "data_source 数据来源 来源",
    "date": "update_date 更新日期 发布日期 采集日期",
}
# Default indicator name and unit for each file name pattern.
NAME_PATTERNS = {
    "hypertension|high_blood_pressure|高血压": (
        "35岁以上人口医生诊断高血压患病率",
        "‰",
    ),
    "chronic|慢性病": ("慢性病患病率", "‰"),
    "diabetes|糖尿病": ("糖尿病患病率", "‰"),
    "infectious|传染病": (None, "1/10万"),
}
# Indicator name, unit and source page for each queried dataset.
REPORT_INDICATORS = {
    "高血压病": ("高血压患病率", "‰", "hypertension"),
    "慢性病患病率": ("慢性病患病率", "‰", "chronic"),
    "糖尿病": ("糖尿病患病率", "‰", "diabetes"),
    "法定报告传染病": ("法定报告传染病发病率", "1/10万", "infectious"),
}


def layouts(data_dir):
    for export in read_input_rows(data_dir, "export_files"):
        encoding, text = None, ""
        for candidate_encoding in ("gb18030", "utf-8"):
            with suppress(UnicodeDecodeError):
                encoding, text = candidate_encoding, export["content"].decode(
                    candidate_encoding
                )
        lines = [
            line
            for line in csv.reader(io.StringIO(re.sub("^\ufeff", "", text), newline=""))
            if line
        ]
        headers = [
            re.sub(WHITESPACE_PATTERN, "", header)
            for header in get_cell(lines, 0) or []
        ]
        col_indexes = {
            field: next(
                (
                    index
                    for index, header in enumerate(headers)
                    if header.lower() in aliases.split()
                ),
                None,
            )
            for field, aliases in COLUMN_ALIASES.items()
        }
        years = [
            (parse_header_year(header), index)
            for index, header in enumerate(headers)
            if parse_header_year(header)
        ]
        layout = (
            "wide"
            if years
            else (
                "unusable"
                if None in (col_indexes["year"], col_indexes["value"])
                else "long"
            )
        )
        yield dict(
            export,
            encoding=encoding,
            layout=layout,
            years=years,
            year_columns=len(years),
            places=col_indexes,
            lines=lines[1:],
            data_rows=len(lines[1:]),
            **{
                f"{field}_header": get_cell(headers, col_indexes[field])
                for field in COLUMN_ALIASES
            },
        )


def parse_export_records(export):
    for row_no, line in enumerate(
        export["lines"] if export["layout"] != "unusable" else [], 1
    ):
        cells = {
            field: trim(get_cell(line, index)) or None
            for field, index in export["places"].items()
        }
        raw_values = [(year, get_cell(line, index)) for year, index in export["years"]]
        raw_values = raw_values or [
            (int(y), cells["value"])
            for y in re.findall("(?:19|20)[0-9]{2}", cells["year"] or "")[:1]
        ]
        for year, value in {
            year: parse_numeric_cell(text)
            for year, text in raw_values
            if parse_numeric_cell(text) is not None
        }.items():
            yield {
                "file_id": export["file_id"],
                "row_no": row_no,
                "year": year,
                "category": cells["region"] or "全国",
                "indicator_name": cells["indicator"],
                "indicator_value": value,
                "unit": cells["unit"],
                "source": cells["source"],
                "update_date": cells["date"],
            }


def export_records(data_dir):
    return [
        record
        for export in layouts(data_dir)
        for record in parse_export_records(export)
    ]


def load(exports, get_defaults):
    """Return the deduplicated indicator rows, the total file count and the skipped file count."""
    latest, skipped_count = {}, 0
    for export in exports:
        name, unit, url, default_date = get_defaults(export)
        records = list(parse_export_records(export))
        if export["layout"] == "unusable" or not all(
            record["indicator_name"] or name for record in records
        ):
            skipped_count += 1
            continue
        for r in records:
            key = (r["year"], r["category"], r["indicator_name"] or name)
            source = r["source"] or url
            update_date = r["update_date"] or default_date or "2026-07-01"
            latest[key, source] = (
                *key,
                r["indicator_value"],
                r["unit"] or unit,
                source,
                update_date,
            )
    return list(latest.values()), len(exports), skipped_count


def load_from_manifest(data_dir):
    exports = sorted(
        (export for export in layouts(data_dir) if export["in_manifest"]),
        key=lambda e: e["file_id"],
    )
    manifest_columns = ("indicator_name", "unit", "source_url", "update_date")
    return load(exports, lambda export: [trim(export[c]) for c in manifest_columns])


def load_from_folder(data_dir):
    def infer_defaults(export):
        for pattern, name_and_unit in NAME_PATTERNS.items():
            if re.search(pattern, export["file_name"].lower()):
                return (
                    *name_and_unit,
                    "https://share.opendata.example/" + pattern.split("|")[0],
                    None,
                )
        return None, "", "", None

    reserved_names = r"(?i:health_statistics|crawl_status|dataset_catalog|manifest|manifest\.example)"
    exports = [
        e
        for e in layouts(data_dir)
        if re.fullmatch(rf"(?s)(?!{reserved_names}\.csv$).*\.csv", e["file_name"])
    ]
    return load(
        sorted(exports, key=lambda export: (export["file_name"], export["file_id"])),
        infer_defaults,
    )


def manifest_indicators(data_dir):
    return load_from_manifest(data_dir)[0]


def folder_indicators(data_dir):
    return load_from_folder(data_dir)[0]


def load_states(data_dir):
    for mode, (rows, file_count, skipped_count) in {
        "manifest": load_from_manifest(data_dir),
        "folder": load_from_folder(data_dir),
    }.items():
        conditions = {
            "no_input_exports": not file_count,
            "input_parse_failed": not rows,
            "partial_success": skipped_count,
        }
        status = next(
            (name for name, applies in conditions.items() if applies),
            "normalized_from_legal_exports",
        )
        yield mode, status, file_count, skipped_count, len(rows)


def extract_values_below_header(table, header_index, year_columns):
    for row in table[header_index + 1 :]:
        category = trim(get_cell(row, year_columns[0] - 1))
        for column in (
            year_columns if category and parse_numeric_cell(category) is None else []
        ):
            if (value := parse_numeric_cell(get_cell(row, column))) is not None:
                yield parse_header_year(table[header_index][column]), category, value


def report_tables(data_dir):
    for document_id, doc in documents(data_dir, "report"):
        candidates = []
        for table_index, table in enumerate(get_json_field(doc, "tables", 3)):
            for header_index, row in enumerate(table if 3 <= len(table) <= 30 else []):
                width = max(map(len, table))
                year_columns = [
                    index for index, cell in enumerate(row) if parse_header_year(cell)
                ]
                is_header = len(year_columns) >= max(2, width - 2) and year_columns[0]
                if is_header and (
                    values := list(
                        extract_values_below_header(table, header_index, year_columns)
                    )
                ):
                    years = [parse_header_year(row[column]) for column in year_columns]
                    candidates.append(
                        (
                            len(table) * width,
                            table_index,
                            header_index,
                            year_columns[0] - 1,
                            years,
                            values,
                        )
                    )
        if candidates:
            field_names = (
                "area",
                "table_index",
                "header_index",
                "category_column",
                "years",
                "figures",
            )
            yield dict(
                zip(field_names, min(candidates)), document_id=document_id, doc=doc
            )


def report_indicators(data_dir):
    latest = {}
    for table in report_tables(data_dir):
        dataset = get_json_field(table["doc"], "dataset")
        result = get_json_field(table["doc"], "result")
        for year, category, value in (
            table["figures"] if dataset in REPORT_INDICATORS else []
        ):
            base_name, unit, page = REPORT_INDICATORS[dataset]
            name = (
                base_name
                if result in (None, "", "合计", "全部", "全国", base_name)
                else f"{base_name}（{result}）"
            )
            if unit != "‰" or 0 <= value <= 1000:
                url = f"https://share.opendata.example/{page}"
                latest[year, category, name] = (
                    year,
                    category,
                    name,
                    value,
                    unit,
                    url,
                    "2026-07-01",
                    dataset,
                )
    return latest.values()
