"""Reference extractors for crawled pages, using a full element tree built with the standard library's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser

from tests.brute_force.articles import title
from tests.brute_force.values import (
    WHITESPACE_CHARS,
    WHITESPACE_PATTERN,
    clean_text,
    nfkc,
    squeeze,
    trim,
    parse_date_text,
)
from tests.support.tables import read_input_rows


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.children = []

    def get(self, name):
        return self.attributes.get(name) or ""

    def lineage(self):
        return [self, *self.parent.lineage()] if self.parent else []

    def matches(self, selector):
        return selector in (
            self.tag,
            "#" + self.get("id"),
            *("." + css_class for css_class in self.get("class").split()),
        )

    def below(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.below()

    def select(self, *selectors):
        def matches_selector(element, *parts):
            ancestors_match = all(
                any(ancestor.matches(part) for ancestor in element.lineage()[1:])
                for part in parts[:-1]
            )
            return ancestors_match and element.matches(parts[-1])

        return [
            element
            for element in self.below()
            if any(matches_selector(element, *s.split()) for s in selectors)
        ]

    def first_of_each(self, selectors):
        return [
            element
            for selector in selectors.split(",")
            for element in self.select(selector)[:1]
        ]

    def pieces(self, skipped=("script", "style")):
        for child in self.children if self.tag not in skipped else []:
            yield from child.pieces(skipped) if isinstance(child, Element) else [child]

    @property
    def text(self):
        return "".join(self.pieces())


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element("", [], None)
        self.in_text = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        self.open.children.append(Element(tag, attrs, self.open))
        if tag not in ("br", "img", "meta"):
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        self.in_text = False
        self.open = next(
            (element.parent for element in self.open.lineage() if element.tag == tag),
            self.open,
        )

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        self.open.children.append(
            self.open.children.pop() + data if self.in_text else data
        )
        self.in_text = True


def load_latest_pages(data_dir, *kinds):
    fetches = sorted(
        read_input_rows(data_dir, "crawled_pages"), key=lambda page: page["fetch_id"]
    )
    latest_by_url = {
        page["url"]: page
        for page in fetches
        if page["http_status"] == 200 and page["body"] is not None
    }
    matching_pages = [
        page
        for page in latest_by_url.values()
        if not kinds or page["page_kind"] in kinds
    ]
    return [dict(page, root=TreeBuilder(page["body"]).root) for page in matching_pages]


def split_address(address):
    return re.match(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?", address
    ).groups("")


def resolve_url(base_url, href):
    """Resolve `href` against `base_url` following RFC 3986 section 5.2, dropping the fragment."""
    (base_scheme, base_host, base_path, base_query), (scheme, host, path, query) = map(
        split_address, (base_url, href)
    )
    if not scheme and not host:
        if not path:
            return base_scheme + base_host + base_path + (query or base_query)
        if not path.startswith("/"):
            path = (
                "/"
                if base_host and not base_path
                else base_path[: base_path.rfind("/") + 1]
            ) + path
        host = base_host
    output_path = ""
    while path:
        if dot_segment := re.match(r"/(\.\.?)(/|\Z)", path):
            path = "/" + path[dot_segment.end() :]
            output_path = (
                output_path[: max(output_path.rfind("/"), 0)]
                if dot_segment[1] == ".."
                else output_path
            )
        else:
            segment = re.match("/?[^/]*", path)[0]
            output_path = output_path + segment
            path = path[len(segment) :]
    return (scheme or base_scheme) + host + output_path + query


def summarize_page(page):
    text = " ".join(
        filter(None, map(squeeze, page["root"].pieces(("script", "style", "noscript"))))
    )
    years = {
        digits
        for digits in re.findall("[0-9]+", text)
        if len(digits) == 4 and 1900 <= int(digits) <= 2099
    }
    return (
        page["url"],
        len(text),
        text[:500],
        ";".join(sorted(years)),
        "登录" in text,
        "申请数据" in text,
    )


def visible_texts(data_dir):
    return [
        summarize_page(page)
        for page in load_latest_pages(data_dir)
        if page["page_kind"] != "notice"
    ]


def audit(data_dir):
    metadata_by_url = {
        page["url"]: summarize_page(page)[3:] for page in load_latest_pages(data_dir)
    }
    for entry in read_input_rows(data_dir, "data_resource"):
        years, *access_flags = metadata_by_url.get(entry["page_url"], [""])
        if entry["page_url"] is not None:
            yield dict(
                entry,
                page_status=(
                    "public_metadata_fetched"
                    if entry["page_url"] in metadata_by_url
                    else "fetch_failed"
                ),
                observed_years=years or entry["coverage_years"],
                access_status=(
                    "requires_login_or_application"
                    if any(access_flags)
                    else entry["access_status"]
                ),
            )


def leaf_tables(data_dir):
    for page in load_latest_pages(data_dir, "dataset"):
        leaves = [
            table for table in page["root"].select("table") if not table.select("table")
        ]
        matrices = [
            [
                [squeeze(c.text) for c in row.select("th", "td")]
                for row in leaf.select("tr")
            ]
            for leaf in leaves
        ]
        cleaned_matrices = [list(filter(any, matrix)) for matrix in matrices]
        valid_matrices = [
            matrix
            for matrix in cleaned_matrices
            if len(matrix) > 1 and max(map(len, matrix)) > 1
        ]
        yield from (
            (page["url"], n, len(matrix), max(map(len, matrix)), matrix)
            for n, matrix in enumerate(valid_matrices, 1)
        )


def get_meta_content(root, name):
    return next(
        (
            element.get("content")
            for element in root.select("meta")
            if element.get("name") == name
        ),
        "",
    )


def first_capture(pattern, text):
    return "".join(re.findall(pattern, text, re.ASCII)[:1])


def publish_dates(data_dir):
    for page in load_latest_pages(data_dir, "article"):
        root = page["root"]
        label_pattern = (
            rf"发布时间[:：]{WHITESPACE_PATTERN}*(\d{{4}}[-/.]\d\d?[-/.]\d\d?)"
        )
        date_elements = root.first_of_each(
            ".pages-date,.date,.info span,.source span,.article-info time,.time,.pubTime"
        )
        candidates = {
            "meta": [
                get_meta_content(root, name)
                for name in (
                    "firstpublishedtime",
                    "lastmodifiedtime",
                    "publishdate",
                    "PubDate",
                )
            ],
            "marked": [element.text for element in date_elements],
            "hidden": [
                div.text
                for div in root.select("div")
                if "display:none" in div.get("style")
            ],
            "label": [
                first_capture(label_pattern, e.text)
                for e in root.select("h4", "h5", "h6", "span", "p", "div")
            ],
            "text": [first_capture(r"\d{4}年\d\d?月\d\d?日", root.text)],
        }
        matches = [
            (parse_date_text(text), stage)
            for stage, texts in candidates.items()
            for text in texts
            if parse_date_text(text)
        ]
        yield page["url"], *(matches[0] if matches else (None, None))


def sources(data_dir):
    for page in load_latest_pages(data_dir, "article"):
        label_pattern = rf"(?<!图片)来源[：:]{WHITESPACE_PATTERN}*"
        text_elements = page["root"].select("h4", "h5", "span", "div", "p")
        source_elements = page["root"].first_of_each(
            ".source,.info span,.article-source"
        )[:1]
        matches = [
            first_capture(
                rf"{label_pattern}(.+?)(?:{WHITESPACE_PATTERN}+发布时间|{WHITESPACE_PATTERN}+\d{{4}}|{WHITESPACE_PATTERN}*\Z)",
                e.text,
            )
            for e in text_elements
        ]
        matches += [
            first_capture(f"{label_pattern}([^{WHITESPACE_CHARS}]+)", element.text)
            for element in source_elements
        ]
        name = trim(next(filter(None, matches), ""))[:50].rstrip("，。、,.")
        is_latin = (
            not re.search("[一-鿿]", name)
            and len(re.findall("[A-Za-z]", name)) > len(name) / 2
        )
        yield page["url"], (
            None
            if len(name) < 2
            or is_latin
            or re.search("版权|免责|所有文字|音视频|稿件", name)
            else name
        )


def summaries(data_dir):
    for page in load_latest_pages(data_dir, "article"):
        root = page["root"]
        containers = root.first_of_each(
            ".pages-content,.TRS_Editor,.trs_editor_view,.wzboxtext,.article,.article-content,.content,.con,#xw_box,"
            ".text,.detail-con"
        )
        candidates = [("meta", 0, get_meta_content(root, "description"))]
        candidates += [
            ("container", 10, paragraph.text)
            for container in containers
            for paragraph in container.select("p")[:1]
        ]
        candidates += [
            ("paragraph", 15, paragraph.text) for paragraph in root.select("p")
        ]
        matches = [
            (text, stage)
            for stage, threshold, raw in candidates
            if len(text := clean_text(nfkc(raw))) > threshold
        ]
        text, stage = matches[0] if matches else ("", None)
        yield page["url"], text[:200] + "…" * (len(text) > 200), stage


def article_links(data_dir):
    links = {}
    for page in sorted(
        load_latest_pages(data_dir, "list"), key=lambda page: page["fetch_id"]
    ):
        for anchor in page["root"].select("a"):
            scheme, host, path, query = split_address(
                resolve_url(page["url"], anchor.get("href"))
            )
            link = scheme + host + path + query * (query != "?")
            text = "".join(map(trim, anchor.pieces()))
            conditions = [
                anchor.get("href")
                and len(text) >= (10 if page["content_type"] == "policy" else 6),
                scheme.lower() in ("http:", "https:") and page["site"] in link,
                re.search(r"\.htm|content_", path)
                and not (path.endswith("/") and path.count("/") <= 2),
                not re.search("javascript:|mailto:|english/|EN/", link),
            ]
            if all(conditions):
                link_record = dict(
                    page,
                    link_url=link,
                    anchor_text=text,
                    list_fetch_id=page["fetch_id"],
                )
                links.setdefault((page["site"], link), link_record)
    return links.values()


def crawled_articles(data_dir):
    date_by_url, source_by_url, summary_by_url = (
        {row[0]: row[1] for row in extract(data_dir)}
        for extract in (publish_dates, sources, summaries)
    )
    for link in article_links(data_dir):
        url = link["link_url"]
        article_title = title(link["anchor_text"])
        content_type = link["content_type"]
        category = {
            "news": "新闻公告",
            "policy": "政策资讯",
            "knowledge": "健康知识",
        }.get(content_type, "")
        if len(article_title) >= 6 and article_title != link["site_name"]:
            source = source_by_url.get(url) or link["site_name"]
            yield link[
                "site"
            ], url, article_title, content_type, category, date_by_url.get(
                url
            ), source, summary_by_url.get(
                url, ""
            )


def site_reports(data_dir):
    fetches = {
        page["fetch_id"]: page for page in read_input_rows(data_dir, "crawled_pages")
    }.values()
    failure_counts = Counter(
        page["site"] for page in fetches if page["http_status"] != 200
    )
    articles = list(crawled_articles(data_dir))
    article_counts = Counter(row[0] for row in articles)
    dated_counts = Counter(row[0] for row in articles if row[5])
    for site, request_count in Counter(page["site"] for page in fetches).items():
        yield site, request_count, failure_counts[site], article_counts[
            site
        ], dated_counts[site], 100 * dated_counts[site] / max(article_counts[site], 1)


def depths(data_dir):
    pages = {
        (page["site"], page["url"]): page
        for page in load_latest_pages(data_dir, "home", "list", "article")
    }
    depth_by_page, level, frontier = (
        {},
        0,
        {key for key, page in pages.items() if page["page_kind"] == "home"},
    )
    while frontier:
        depth_by_page.update(dict.fromkeys(frontier, level))
        anchors = [
            (key, anchor)
            for key in frontier
            for anchor in pages[key]["root"].select("a")
        ]
        outlinks = {
            (site, resolve_url(url, anchor.get("href")))
            for (site, url), anchor in anchors
        }
        level, frontier = level + 1, outlinks & pages.keys() - depth_by_page.keys()
    return [dict(page, depth=depth_by_page.get(key)) for key, page in pages.items()]
