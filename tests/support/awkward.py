"""Small input tables in which odd values are the rule. All of it is made up, and much is deliberately corrupt."""

import csv
import io
import json
import math
from datetime import date, datetime
from functools import partial
from random import Random

from tests.support.tables import HOURLY_FIELDS
from wellstrata.plans.medical.snapshots import METRIC_LABELS
from wellstrata.sources.schemas import EXPORT_DEFAULTS, MEDICAL_COUNTS, MEDICAL_RATES

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "\u3000",
    "\xa0\t",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "#1",
    "\ufeffmark",
    "nul\x00",
    "😀𠀀",
    "ｆｕｌｌ",
    " 无法确认\u3000",
    "N/A",
    "n/a",
    "—",
    "<b>粗</b> \x01 体",
    "a\u2028b",
    "a\x1fb",
]
EDGE_CASE_NUMBERS = [
    "1,200",
    "12.5",
    "12.50",
    " 7 ",
    "+3",
    "-4",
    "-0.0",
    "1e2",
    "1E-2",
    ".5",
    "5.",
    "1e999",
    "NaN",
    "Infinity",
    "3.5d",
    "0x10",
    "１２",
    "3‰",
    "--",
    "1 2",
    "7\n",
    "\t7",
    "+",
    ".",
    "1e",
    "007",
]
EDGE_CASE_DATES = [
    "2024-1-5",
    " 2024-01-05 ",
    "2024-01-05T09:00",
    "2024-1-5 x\ny",
    "2024-01",
    "2024-1",
    "2024",
    "2024-02-30",
    "2024-13-01",
    "2024/1/5",
    "2024.01.05",
    "2024-1/5",
    "20240105",
    "20240230",
    "2024年1月5日",
    "2024年2月30日",
    "发布 2023年3月4日 2024-01-05",
    "2024-99-99 2023年3月4日",
    "0000-01-01",
    "2024-01-055",
    "12024-01-05",
    "2024-01 10",
    "2024-01-05x",
    "２０２４-01-05",
    "1582-10-10",
    "2024-01-05\n",
    "1899-12-31",
    "2031-12-31",
    "2032",
]
EDGE_CASE_YEARS = [
    "2013",
    "2014",
    " 2023 ",
    "+2015",
    "02015",
    "2024",
    "1989",
    "2026",
    "2019年",
    "2019.0",
    "4294969311",
    "9" * 20,
]
EDGE_CASE_CELLS = [
    "1,204.5",
    "1，016",
    " 3.2% ",
    "4 ‰",
    "5％",
    "6%%",
    "%",
    "1001",
    "-1",
    "0",
    "1000",
    "暂无",
    *EDGE_CASE_NUMBERS,
]


class Picker(Random):
    def mostly(self, usual, odd=(), share=0.2):
        """One of the `usual` values, or now and then an odd one."""
        if self.random() >= share:
            return self.choice(usual)
        return self.choice(odd if odd and self.random() < 0.7 else EDGE_CASE_TEXTS)

    def some(self, make, most: int, least: int = 0) -> list:
        return [make() for _ in range(self.randint(least, most))]

    def with_repeats(
        self, rows: list[dict], id_column: str | None = None
    ) -> list[dict]:
        """Deliver some rows again: under the same id if `id_column` is given, else as new lines."""
        if id_column:
            rows = [{**row, id_column: number} for number, row in enumerate(rows, 1)]
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows


def generate_all_tables(seed) -> dict[str, list[dict]]:
    builders = (
        medical_resources,
        health_statistics,
        health_industry,
        weather_environment,
        portal_articles,
        weather_responses,
        source_documents,
        export_files,
        crawled_pages,
        portal_content,
        data_resource,
        catalog_categories,
    )
    return {
        build.__name__: build(Picker(f"{seed}/{build.__name__}")) for build in builders
    }


def medical_resources(pick: Picker) -> list[dict]:
    def row():
        return {
            "record_id": pick.mostly([f"R{n}" for n in range(80)]),
            "year": pick.mostly(
                [str(year) for year in range(2014, 2024)], EDGE_CASE_YEARS
            ),
            "province": pick.mostly(["甲省", "乙省", "甲省 ", "Ｂ省", "𠀀省", "～省"]),
            **{
                name: pick.mostly(
                    [str(n) for n in range(0, 90_000, 997)], EDGE_CASE_NUMBERS, 0.1
                )
                for name in MEDICAL_COUNTS
            },
            **{
                name: pick.mostly(["0", "0.5", "1", "1.01"], EDGE_CASE_NUMBERS)
                for name in MEDICAL_RATES
            },
            **{
                name: pick.mostly(["x"], share=0.5)
                for name in ("province_code", "source", "update_date")
            },
        }

    return pick.with_repeats([{}, *pick.some(row, 150, 150)])


def health_statistics(pick: Picker) -> list[dict]:
    def row():
        return {
            "year": pick.mostly(["1990", "2015", "2025"], EDGE_CASE_YEARS),
            "category": pick.mostly(["全国", "城市"]),
            "indicator_name": pick.mostly(["患病率", "Rate", "rate"]),
            "indicator_value": pick.mostly(["12.5", "0", "3"], EDGE_CASE_NUMBERS, 0.5),
            "unit": pick.mostly(["‰", None, ""]),
        }

    return pick.with_repeats([{}, *pick.some(row, 200, 200)])


def health_industry(pick: Picker) -> list[dict]:
    def row():
        return {
            "industry_id": pick.mostly(["A", "a", "B", "C"]),
            "industry_type": pick.mostly(
                ["医疗器械", "药品制造", "药品研发", "保健品"]
            ),
            "product_name": pick.mostly(["Pill", "pill", "Ｐｉｌｌ"]),
            "category": pick.mostly(["一类", "二类"]),
            "approval_date": pick.mostly(
                ["2024-01-05", "1999-12-31"], EDGE_CASE_DATES, 0.6
            ),
            "status": pick.mostly(["有效"]),
            "source": pick.mostly([None, ""]),
        }

    return pick.with_repeats([{}, *pick.some(row, 250, 250)])


def weather_environment(pick: Picker) -> list[dict]:
    def row():
        measures = ("temperature", "humidity", "precipitation", "wind_speed")
        return {
            "record_date": pick.mostly(
                ["2025-07", "2025-07-01", "2025-09-30", "2025-10"], EDGE_CASE_DATES, 0.4
            ),
            "region": pick.mostly(["甲市", "乙市"]),
            **{
                name: pick.mostly(
                    ["-50", "50", "50.1", "0", "100", "21.3", "8"], EDGE_CASE_NUMBERS
                )
                for name in measures
            },
            "source": pick.mostly([None, "站, 甲"]),
        }

    return pick.with_repeats([{}, *pick.some(row, 250, 250)])


def _random_url(pick: Picker) -> str:
    host = pick.choice(
        ["a.health.gov.example", "www.gov.example", "prevent.example", "other.example"]
    )
    return f"https://{host}/{pick.randrange(40)}.html"


def portal_articles(pick: Picker) -> list[dict]:
    odd_titles = [
        "2024-13-5 标题标题标题",
        "2024.1.5  2024年1月5日 首页 > 中心要闻 > 正文标题很长",
        "首页正文标题很长",
        "长" * 200,
        "长" * 201,
        "２０２４－１－５\u3000ＡＢＣ１２３",
        "甲 > 中心要闻 中心要闻> 乙",
        "<p></p>",
        " 标题3 ",
        "＜b＞全角标签＜/b＞",
        "首页 2024-1-5 标题",
        "a<b &amp; c",
    ]

    def row():
        address = _random_url(pick)
        odd_addresses = [
            f" {address}",
            f"{address}\u3000",
            f"{address} #top",
            address.upper(),
            "ftp://x",
            address * 12,
        ]
        return {
            "content_id": pick.mostly([f"W{n}" for n in range(90)], share=0.1),
            "title": pick.mostly([f"标题{n}" for n in range(25)], odd_titles, 0.3),
            "content_type": pick.mostly(
                ["news", "policy", "knowledge"],
                ["application", " news ", "政策", "News", " "],
                0.3,
            ),
            "category": pick.mostly(
                ["传染病", "政策解读"],
                ["应用", " <i>健康知识</i>", "新闻公告", "政策资讯"],
                0.4,
            ),
            "publish_date": pick.mostly(
                ["2024-01-05", "2024-03-31"], EDGE_CASE_DATES, 0.4
            ),
            "source": pick.mostly(["甲报", "乙报"], ["<b>甲报</b>", "报" * 101]),
            "source_url": pick.mostly([address], odd_addresses),
            "summary": pick.mostly(
                ["短", "稍长", "😀" * 200, "😀" * 201, "摘 \n要" * 200]
            ),
            "content": pick.mostly(["正文"], share=0.6),
            "status": pick.mostly(
                ["published"], ["draft", " draft\u3000", "Draft", "已发布", "1"]
            ),
            "security_level": pick.mostly(["公开", "内部"]),
            "data_source": pick.mostly(["crawler"]),
        }

    return pick.with_repeats([{}, *pick.some(row, 260, 260)])


def weather_responses(pick: Picker) -> list[dict]:
    times = [
        "2025-07-31T23:00",
        "2025-08-01T00:00",
        "2025-08-01T00:30",
        "2025-11-02T01:00",
        "2026-03-08T02:00",
    ]
    odd_times = [
        "2025-02-30T00:00",
        "2025-07-01T24:00",
        "2025-7-1T1:00",
        "2025-07-01 01:00",
        "2025-07-01T01:00:00",
    ]

    def row():
        hours = pick.randint(0, 6)
        values = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -999.0,
            0.0,
            50.0,
            *(pick.uniform(0, 45) for _ in range(25)),
        ]
        hourly = {name: pick.choices(values, k=hours) for name in HOURLY_FIELDS}
        hourly["time"] = [pick.mostly(times, odd_times) for _ in range(hours)]
        for name in HOURLY_FIELDS:
            hourly[name] = pick.choices(
                [hourly[name], None, hourly[name][1:]], [30, 1, 1]
            )[0]
        return {
            "region": pick.mostly([f"{n}市" for n in range(8)]),
            "representative_station": pick.mostly(["站"]),
            "latitude": pick.choice([None, 30.5]),
            "retrieved_at": datetime(2026, 3, 8, pick.randint(1, 3)),
            "timezone": pick.mostly(
                ["Asia/Shanghai"], ["asia/shanghai", "UTC", None], 0.1
            ),
            "hourly": hourly if pick.random() < 0.95 else None,
        }

    return pick.with_repeats(pick.some(row, 120, 120), "response_id")


def source_documents(pick: Picker) -> list[dict]:
    def leaf(*usual, odd=()):
        return pick.mostly(
            usual,
            [
                *odd,
                7,
                True,
                {"a": "b"},
                ["x"],
                " Ｗｉｄｅ\u3000 ﬁ㎎ ",
                "a*~/ é+%",
                "＂ß",
            ],
        )

    def day():
        return leaf("20200105", "2026-07-01", "2026-6-30", "2027", odd=EDGE_CASE_DATES)

    def part(**fields):
        present = {
            name: value for name, value in fields.items() if pick.random() < 0.97
        }
        return pick.mostly([present], [3, [], "text"], 0.04)

    def items(make, most):
        return pick.mostly([pick.some(make, most)], [{}, "text", 1], 0.06)

    def identifier(prefix):
        return leaf(
            *(f"{case(prefix)}{n}" for n in range(9) for case in (str.upper, str.lower))
        )

    def device():
        return part(
            k_number=identifier("k"),
            device_name=leaf("Pump", ""),
            product_code=leaf("ABC", "", "A(B)"),
            advisory_committee_description=leaf(
                "Dental", "dental", "Ear, Nose, Throat", "Radiology (old)", ""
            ),
            country_code=leaf("US", ""),
            state=leaf("CA", " "),
            city=leaf("Town", None),
            decision_date=day(),
            decision_description=leaf(
                "Substantially Equivalent",
                "NOT substantially  equivalent",
                "Rescinded",
                "Withdrawn",
            ),
        )

    def drug():
        def product():
            return part(
                product_number=leaf("001", "002", ""),
                brand_name=leaf("Brand", ""),
                route=leaf("ORAL", ""),
                active_ingredients=items(lambda: part(name=leaf("Salt", "")), 2),
                dosage_form=leaf("TABLET", ""),
                marketing_status=leaf(
                    "Prescription",
                    "None (Tentative Approval)",
                    "Discontinued",
                    "Over-the-counter",
                ),
            )

        return part(
            application_number=identifier(pick.choice(["anda", "nda", "bla", "x-"])),
            products=items(product, 4),
            submissions=items(
                lambda: part(
                    submission_status=leaf("AP", " ap", "TA"),
                    submission_status_date=day(),
                ),
                4,
            ),
        )

    def listing():
        return part(
            product_ndc=identifier("n"),
            product_type=leaf("Human OTC Drug", "VACCINE", "prescription", ""),
            marketing_category=leaf("Bulk Ingredient", "NDA", ""),
            brand_name=leaf("Brand", ""),
            generic_name=leaf("generic", ""),
            listing_expiration_date=day(),
            marketing_start_date=day(),
        )

    def trial():
        def intervention():
            return part(
                type=leaf("DRUG", "biological", "DEVICE"),
                name=leaf("A", "B", "a", "C", ""),
            )

        protocol = part(
            identificationModule=part(nctId=identifier("nct")),
            statusModule=part(
                overallStatus=leaf("recruiting", "COMPLETED", "OTHER"),
                startDateStruct=part(date=day()),
            ),
            designModule=part(
                phases=items(
                    lambda: leaf(
                        "phase1", "PHASE2", "PHASE3", "PHASE4", "EARLY_PHASE1"
                    ),
                    2,
                )
            ),
            armsInterventionsModule=part(interventions=items(intervention, 7)),
            contactsLocationsModule=part(
                locations=items(lambda: part(country=leaf("X", "x", "Y", "Z", "")), 7)
            ),
        )
        return part(protocolSection=protocol)

    def report():
        def table():
            years = pick.some(
                lambda: leaf("2019", " 2020年 ", "2021年", odd=["1899", "2020 年"]),
                4,
                1,
            )
            header = pick.some(lambda: "地区", 3) + years
            cell = partial(leaf, "甲县", " 乙县 ", "12.5", "7", odd=EDGE_CASE_CELLS)
            body = pick.some(lambda: pick.some(cell, len(header) + 1), 6)
            return (
                pick.some(lambda: ["标题"], 1)
                + [header]
                + body * pick.choice([1, 1, 1, 6])
            )

        dataset = leaf("高血压病", "糖尿病", "法定报告传染病", "慢性病患病率")
        return part(
            dataset=dataset,
            result=leaf("合计", "男", "糖尿病患病率", None),
            tables=items(table, 4),
        )

    def province():
        def cell():
            return pick.mostly(
                [
                    "1,000",
                    "2.5",
                    "3.5",
                    "0.00005",
                    "0.00015",
                    "32",
                    "8",
                    "0",
                    "-1.5",
                    "1e1",
                    " - ",
                    "...",
                    "",
                    None,
                ],
                ["约3", "1，0", 5, "1e-999999999"],
                0.005,
            )

        headers = [
            "2016年",
            *pick.some(
                lambda: leaf(
                    *(f"{year}年" for year in range(2012, 2025)), odd=[" 2015年"]
                ),
                6,
            ),
        ]
        labels = [
            label
            for label in METRIC_LABELS.values()
            for _ in range(pick.choices([0, 1, 2], [1, 40, 4])[0])
        ]
        rows = [[label, *pick.some(cell, 7, 3)] for label in labels] + [
            [],
            None,
            ["其他", "缺"],
        ]
        pick.shuffle(rows)
        name = leaf(*(f"{n}省" for n in range(25)))
        return part(
            province=name, province_code=leaf("51", " 52"), headers=headers, rows=rows
        )

    def document(build):
        payload = json.dumps(build(), ensure_ascii=pick.random() < 0.5)
        broken = [
            payload[:-1],
            f"{payload} x",
            f"[{payload}]",
            f"{payload},{payload}",
            "null",
            "{'a': 1}",
            f" {payload}\n",
        ]
        delivered = pick.mostly([payload], broken, 0.08)
        return {
            "feed": build.__name__,
            "fetched_at": datetime(2026, 1, 1),
            "payload": delivered,
        }

    builders = pick.choices([device, drug, listing, trial, report, province], k=450)
    return pick.with_repeats([document(build) for build in builders], "document_id")


def export_files(pick: Picker) -> list[dict]:
    cells = {
        "Year": ["2019", "截至2020-12", "120199", "不详"],
        "年 份": ["2021年度"],
        "地区": ["甲县", " ", "乙县\u3000"],
        "REGION": ["丙县"],
        "病种": ["甲病", "乙病"],
        "单位": ["%", ""],
        "来源": ["年鉴", ""],
        "更新日期": ["2026-01-01", ""],
        **dict.fromkeys(
            ["数值", "值", "2019", "2019年", "2020 年", "1899", "备注"],
            ["1.5", "2", *EDGE_CASE_CELLS],
        ),
    }

    def content() -> bytes:
        long = ["Year", "数值"] * (pick.random() < 0.5)
        headers = long + pick.sample(
            list(cells)[: 10 if long else None], pick.randint(1, 7)
        )
        lines = io.StringIO()
        writer = csv.writer(lines, lineterminator=pick.choice(["\r\n", "\n", "\r"]))
        writer.writerows([[]] * (pick.random() < 0.1) + [headers])
        for _ in range(pick.choices([0, 5, 500, 1100], [3, 40, 1, 1])[0]):
            record = [pick.mostly(cells[header], share=0.05) for header in headers] + [
                "surplus"
            ]
            writer.writerow(record[: pick.choices([-1, None, 1, 0], [20, 1, 1, 1])[0]])
        text = pick.choice(["", "\ufeff"]) + lines.getvalue()
        return pick.choices(
            [text.encode(), text.encode("gb18030"), b"", b"\xff\xff,\x81"],
            [10, 8, 1, 1],
        )[0]

    def row():
        stem = pick.choice(
            [
                "Hypertension",
                "慢性病_diabetes",
                "糖尿病",
                "infectious",
                "census",
                "Manifest",
                "高血压",
            ]
        )
        return {
            "file_name": stem + pick.choice([".csv"] * 6 + [".CSV", ".txt"]),
            "content": content(),
            "in_manifest": pick.random() < 0.7,
            **{name: pick.mostly([" 默认 "], share=0.5) for name in EXPORT_DEFAULTS},
        }

    return pick.some(row, 90, 90)


def crawled_pages(pick: Picker) -> list[dict]:
    paths = [
        "/",
        "/s/",
        "/s/t/",
        *(f"/s/content_{n}" for n in range(9)),
        *(f"/s/t/{n}.html" for n in range(25)),
    ]
    paths += [
        "/s/v.htm?a=1&copy=2",
        "/s/v.htm?",
        "/s/v.htm",
        "/english/1.html",
        "/content_a/",
        "/s/content_a/",
    ]
    words = [
        "这是一段足够长的正文内容，用来充当摘要和标题。",
        "短文",
        " 五个字标题 ",
        "首页 &gt; 中心要闻 &gt; 很长的文章标题",
        "\n",
        "登录",
        "申请数据",
        "来源：甲报。",
        "图片来源：乙社",
        "来源: Daily News 2024",
        "来源：本站稿件",
        "来源：丙\n",
        "来源：",
        "发布时间：2024-1-5",
        "发布时间: 2024/2/30",
        "2023年3月4日",
        "2022.5.6",
        "120199 1999",
        "&nbsp;&amp;&#65306;",
        "ＡＢＣ\u3000１",
        "1 < 2",
        "&lt;b&gt;",
        "长" * 260,
        "甲地卫生网站",
    ]
    markings = [
        "",
        "",
        ' class="date"',
        " CLASS='left info'",
        " class=source",
        ' class="Date"',
        ' class="article-info"',
        ' id="xw_box"',
        ' class="content con"',
        ' class="article-source time"',
        ' style="color:red;display:none"',
        ' title="a>b" class="text"',
    ]

    def href(site):
        path = pick.choice(paths)
        name = path.rsplit("/", 1)[1]
        forms = [
            path,
            f"https://{site}{path}",
            f"//{site}/x/..{path}",
            name,
            f"./{name}#top",
            f"../{name}",
            f"../../..{path}",
            f"t/{name}",
            f"https://other.example{path}",
            f"ftp://{site}{path}",
            "",
            "#top",
            "?",
            "..",
            "mailto:a@b.example",
        ]
        return pick.choice(forms).replace("&", "&amp;")

    def table(depth):
        def cell():
            tag = pick.choice(["td", "TH"])
            inner = (
                table(depth - 1)
                if depth and pick.random() < 0.08
                else pick.choice(["", *words[1:12]])
            )
            return f"<{tag}>{inner}</{tag}>"

        return (
            "<table>"
            + "".join(pick.some(lambda: f"<tr>{''.join(pick.some(cell, 3))}</tr>", 4))
            + "</table>"
        )

    def fragment(site, depth):
        def inner():
            return "".join(pick.some(lambda: fragment(site, depth - 1), 3, 1))

        tag = pick.choice(
            ["div", "DIV", "p", "p", "span", "h5", "h6", "time", "b", "noscript"]
        )
        name = pick.choice(
            ["description", "PubDate", "pubdate", "publishdate", "firstpublishedtime"]
        )
        forms = [
            lambda: pick.choice(words),
            lambda: f"<{tag}{pick.choice(markings)}>{inner()}{pick.choice([f'</{tag.lower()}>'] * 6 + ['', '</i>'])}",
            lambda: f'<a href="{href(site)}">{pick.choice(words)}<b> {pick.choice(words)}</b></a>',
            lambda: f'<meta name="{name}" content="{pick.choice(words)}">',
            lambda: pick.choice(
                [
                    "<!-- <p>2001年1月1日</p> -->",
                    "<script>a='<a href=x.htm>登录</a>'</script>",
                    "<br/>",
                ]
            ),
            lambda: table(1),
        ]
        return (
            pick.choices(forms, [8, 9, 5, 1, 1, 1])[0]()
            if depth
            else pick.choice(words)
        )

    def notice():
        lines = [
            "1",
            "甲等",
            pick.choices(["2020年度三级医院复审名单", "名单"], [9, 1])[0],
        ]
        for number in range(1, pick.choice([1, 3, 3, 50])):
            names = pick.choices(
                [[f"第{number}人民医 院"], [], ["医院集团", "中心医院"]], [12, 1, 2]
            )[0]
            record = [
                f" {number}\u3000",
                *pick.some(lambda: pick.choice(["甲市", "𠀀州", "～市"]), 2),
                *names,
            ]
            lines += [
                *record,
                pick.choice(["甲等", "乙 等"]),
                *pick.some(lambda: pick.choice(["", "1", "市（州）", "甲等"]), 1),
            ]
        return pick.choice(["\n", "\r\n"]).join(
            line for line in lines if pick.random() < 0.995
        )

    def row():
        site = pick.choice(["a.example", "b.example", "c.example"])
        path = pick.choice(paths)
        usual_kind = (
            "home" if path == "/" else "list" if path.endswith("/") else "article"
        )
        kind = pick.choice([usual_kind] * 6 + ["list", "list", "dataset", "notice"])
        body = (
            notice()
            if kind == "notice"
            else "".join(pick.some(lambda: fragment(site, 3), 10))
        )
        return {
            "url": f"https://{site}{path}",
            "site": site,
            "site_name": "甲地卫生网站",
            "page_kind": kind,
            "content_type": pick.choice(["news", "policy", "application", None]),
            "fetched_at": datetime(2026, 1, 1),
            "http_status": pick.choice([200] * 12 + [404, None]),
            "body": body if pick.random() < 0.95 else None,
        }

    return pick.with_repeats(pick.some(row, 260, 260), "fetch_id")


def _random_timestamp(pick: Picker) -> datetime | None:
    return pick.choice(
        [
            None,
            datetime(2026, 3, 8, 2, 30),
            datetime(2026, 1, 1),
            datetime(2025, 1, 1, 0, 0, 0, 1),
        ]
    )


def portal_content(pick: Picker) -> list[dict]:
    def row(content_id):
        return {
            "content_id": content_id,
            "content_type": pick.choice(
                [
                    "news",
                    "news",
                    "policy",
                    "knowledge",
                    "application",
                    "News",
                    "all",
                    "",
                ]
            ),
            "category_id": pick.choice([None, 1, 2, 3, 11, 99]),
            "title": pick.choice(
                ["", " ", "行业动态与通知公告", "国家政策", "心理", "标题"]
            ),
            "summary": pick.mostly(["健康", "疾病预防, 行业动态"], share=0.4),
            "source": pick.mostly(["甲报"], share=0.5),
            "source_url": pick.mostly([_random_url(pick)]),
            "publishing_date": pick.choice([None, date(2026, 1, 1), date(2026, 1, 2)]),
            "status": pick.choice([1, 1, 1, 1, 0, 2, None]),
            "views": pick.choice([None, 5]),
            "update_time": _random_timestamp(pick),
        }

    return [row(content_id) for content_id in pick.sample(range(-5, 900), 160)]


def data_resource(pick: Picker) -> list[dict]:
    def row(resource_id):
        return {
            "resource_id": resource_id,
            "resource_name": pick.choice(
                [
                    "health_industry",
                    "Portal_Articles",
                    "",
                    *(f"集{n}" for n in range(25)),
                ]
            ),
            "category_id": pick.choice([None, 1, 11, 12, 14, 98]),
            "hdfs_path": pick.mostly(["/lake/a"], [None], 0.3),
            "record_count": pick.choice([None, 0, 7]),
            "update_time": _random_timestamp(pick),
            "security_level": pick.mostly(["公开"], ["内部", None]),
            "resource_status": pick.mostly(["已发布"], ["草稿", None], 0.3),
            "description": pick.mostly(["说明"]),
            "page_url": pick.mostly(
                [f"https://a.example/s/t/{n}.html" for n in range(30)]
            ),
            "coverage_years": pick.choice([None, "1998;2002"]),
            "access_status": pick.choice([None, "open"]),
        }

    return [row(resource_id) for resource_id in pick.sample(range(1, 500), 90)]


def catalog_categories(pick: Picker) -> list[dict]:
    kinds = {
        **dict.fromkeys([1, 2, 4], "content"),
        **dict.fromkeys([11, 12, 13, 14], "resource"),
        20: "other",
    }
    return [
        {
            "cate_id": cate_id,
            "cate_kind": kind,
            "cate_name": pick.choice(["行业动态速览", "地方政策", 'A "B", C']),
            "sort_rank": pick.choice([None, 1, 2]),
            "status": pick.choice([1, 1, 1, 1, 0, None]),
        }
        for cate_id, kind in kinds.items()
    ]
