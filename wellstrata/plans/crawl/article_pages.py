"""Extract the publication date, publisher and summary from article pages.

Markup varies by site, so each field uses a fallback chain ordered from most to least reliable.
The extractors return expressions over the parsed outline in column `page`. These are large, so they are memoized.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    rtrim,
    struct,
    transform,
    when,
)

from wellstrata.functions.dates import CHINESE_DATE_PATTERN, written_date
from wellstrata.functions.expressions import (
    ColumnOrName,
    any_of,
    bind,
    first_non_null_result,
    first_where,
)
from wellstrata.functions.markup import (
    descendants,
    element_text,
    filter_elements_by_name,
    first_matches,
    parse_outline,
)
from wellstrata.functions.text import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    truncate_with_ellipsis,
    clean_text,
    truncate_text,
    empty_as_null,
    nfkc,
    null_to_empty,
    strip,
)
from wellstrata.plans.articles.fields import SUMMARY_LENGTH
from wellstrata.plans.crawl import text_spans
from wellstrata.plans.crawl.pages import get_latest_pages, is_page_kind
from wellstrata.plans.crawl.text_spans import DATE_WORD, PICTURE_WORD, SOURCE_WORD
from wellstrata.sources.tables import read_repartitioned

# Where the content management systems of public-health sites put each field, in priority order.
DATE_META_NAMES = ("firstpublishedtime", "lastmodifiedtime", "publishdate", "PubDate")
DATE_ELEMENTS = (
    ".pages-date",
    ".date",
    ".info span",
    ".source span",
    ".article-info time",
    ".time",
    ".pubTime",
)
DATE_LABEL_TAGS = ("h4", "h5", "h6", "span", "p", "div")
SOURCE_LABEL_TAGS = ("h4", "h5", "span", "div", "p")
SOURCE_ELEMENTS = (".source", ".info span", ".article-source")
BODY_ELEMENTS = (
    ".pages-content",
    ".TRS_Editor",
    ".trs_editor_view",
    ".wzboxtext",
    ".article",
    ".article-content",
    ".content",
    ".con",
    "#xw_box",
    ".text",
    ".detail-con",
)

SOURCE_LABEL = rf"(?<!{PICTURE_WORD}){SOURCE_WORD}[：:]{WHITESPACE_PATTERN}*"
# Keywords of legal notices, which often follow the source label, and punctuation to strip from the end of a name.
LEGAL_WORDS = ("版权", "免责", "所有文字", "音视频", "稿件")
TRAILING_PUNCTUATION = "，。、,."

# The element selectors and text annotations that the outline needs for each field.
_OUTLINE_PARTS = {
    "publish_date": (
        ("meta", *DATE_ELEMENTS, *DATE_LABEL_TAGS),
        {
            "written_date": text_spans.written_dates,
            "labelled_date": text_spans.labelled_dates,
        },
    ),
    "source": (
        (*SOURCE_LABEL_TAGS, *SOURCE_ELEMENTS),
        {"source_label": text_spans.source_labels},
    ),
    "summary": (("meta", "p", *BODY_ELEMENTS), {"extent": text_spans.printed_extents}),
}

_SOURCE_LENGTHS = (2, 50)
_MIN_LEAD_LENGTH, _MIN_PARAGRAPH_LENGTH = 11, 16


def article_outline(body: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse `body` into the outline needed to extract `fields` (any of `publish_date`, `source`, `summary`)."""
    selectors, readers = zip(*(_OUTLINE_PARTS[name] for name in fields))
    return parse_outline(
        body, list(chain(*selectors)), readers=dict(ChainMap(*readers))
    )


@cache
def publish_date() -> Column:
    """Return `struct(value, found_by)` for the first candidate with a valid date, or null if there is none."""

    def parse_first_annotated_date(elements: Column, annotation: str) -> Column:
        dates = array_compact(
            transform(elements, lambda element: element["notes"][annotation])
        )
        return first_non_null_result(dates, written_date, "date")

    hidden_divs = F.filter(
        _elements("div"),
        lambda div: div["attributes"]["style"].contains("display:none"),
    )
    return _coalesce_stages(
        meta=first_non_null_result(
            _meta_contents(DATE_META_NAMES), written_date, "date"
        ),
        marked=_first_in_text(
            first_matches(col("page"), DATE_ELEMENTS), written_date, "date"
        ),
        hidden=parse_first_annotated_date(hidden_divs, "written_date"),
        label=parse_first_annotated_date(_elements(*DATE_LABEL_TAGS), "labelled_date"),
        text=written_date(
            regexp_extract(array_join("page.pieces", ""), CHINESE_DATE_PATTERN, 0)
        ),
    )


@cache
def source_name() -> Column:
    """Return the publisher name after the first source label, or null if it is missing or invalid."""

    def extract_first_match(elements: Column, pattern: str) -> Column:
        return _first_in_text(
            elements,
            lambda text: empty_as_null(regexp_extract(text, pattern, 1)),
            "string",
        )

    source_pattern = rf"{SOURCE_LABEL}([^\n]+?)(?:{WHITESPACE_PATTERN}+{DATE_WORD}|{WHITESPACE_PATTERN}+\d{{4}}|{WHITESPACE_PATTERN}*\z)"
    selector_match = F.slice(
        array_compact(first_matches(col("page"), SOURCE_ELEMENTS)), 1, 1
    )
    label_matches = _filter_by_annotation(_elements(*SOURCE_LABEL_TAGS), "source_label")
    raw_name = coalesce(
        extract_first_match(label_matches, source_pattern),
        extract_first_match(
            selector_match, f"{SOURCE_LABEL}({NON_WHITESPACE_PATTERN}+)"
        ),
    )
    min_length, max_length = _SOURCE_LENGTHS

    def null_if_invalid(name: Column) -> Column:
        is_mostly_latin = ~name.rlike("[一-鿿]") & (
            2 * regexp_count(name, lit("[A-Za-z]")) > length(name)
        )
        return when(
            (length(name) >= min_length)
            & ~any_of(map(name.contains, LEGAL_WORDS))
            & ~is_mostly_latin,
            name,
        )

    return bind(
        rtrim(truncate_text(strip(raw_name), max_length), lit(TRAILING_PUNCTUATION)),
        null_if_invalid,
    )


@cache
def summary() -> Column:
    """Return `struct(value, found_by)` from the meta description, lead or first long enough paragraph, else null."""

    def make_text_cleaner(min_length: int) -> Callable[[Column], Column]:
        return lambda raw: bind(
            clean_text(nfkc(raw)), lambda text: when(length(text) >= min_length, text)
        )

    def get_lead_paragraph(body: Column) -> Column:
        return get(filter_elements_by_name(descendants(col("page"), body), "p"), 0)

    def drop_consecutive_duplicates(paragraphs: Column) -> Column:
        """Deduplicate adjacent paragraphs by text span, since unclosed `p` tags can all share the same text."""

        def differs_from_previous(paragraph: Column, index: Column) -> Column:
            return ~paragraph["notes"]["extent"].eqNullSafe(
                get(paragraphs, index - 1)["notes"]["extent"]
            )

        return F.filter(paragraphs, differs_from_previous)

    paragraphs = bind(
        _filter_by_annotation(_elements("p"), "extent"), drop_consecutive_duplicates
    )
    lead_paragraphs = transform(
        first_matches(col("page"), BODY_ELEMENTS), get_lead_paragraph
    )
    return _coalesce_stages(
        meta=bind(_meta_contents(["description"])[0], make_text_cleaner(1)),
        container=_first_in_text(
            lead_paragraphs, make_text_cleaner(_MIN_LEAD_LENGTH), "string"
        ),
        paragraph=_first_in_text(
            paragraphs, make_text_cleaner(_MIN_PARAGRAPH_LENGTH), "string"
        ),
    )


def summary_text(found: Column) -> Column:
    """Return the truncated text of a `summary` result for the article dataset, or an empty string if it is null."""
    return truncate_with_ellipsis(null_to_empty(found["value"]), SUMMARY_LENGTH)


def page_publish_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article page's publication date from its metadata, date elements or text."""
    pages = _load_article_pages(spark, data_dir, publish_date(), "publish_date")
    return pages.select(
        "url", col("found.value").alias("publish_date"), "found.found_by"
    )


def page_source_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article page's publisher, rejecting photo credits and legal notices."""
    pages = _load_article_pages(spark, data_dir, source_name(), "source")
    return pages.select("url", col("found").alias("source"))


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article page's summary from its meta description or first sufficiently long paragraph."""
    pages = _load_article_pages(spark, data_dir, summary(), "summary")
    return pages.select(
        "url", summary_text(col("found")).alias("summary"), "found.found_by"
    )


def _load_article_pages(
    spark: SparkSession, data_dir: str, found: Column, field_name: str
) -> DataFrame:
    pages = read_repartitioned(spark, data_dir, "crawled_pages")
    return get_latest_pages(
        pages,
        is_page_kind("article"),
        found.alias("found"),
        page=article_outline("body", [field_name]),
    )


def _coalesce_stages(**stages: Column) -> Column:
    """Return the value and name of the first non-null fallback stage. Later stages are not evaluated."""

    def tag_with_stage(stage: str) -> Callable[[Column], Column]:
        return lambda value: when(
            value.isNotNull(),
            struct(value.alias("value"), lit(stage).alias("found_by")),
        )

    return coalesce(
        *(bind(value, tag_with_stage(stage)) for stage, value in stages.items())
    )


def _elements(*tags: str) -> Column:
    return filter_elements_by_name(col("page.elements"), *tags)


def _filter_by_annotation(elements: Column, annotation: str) -> Column:
    return F.filter(elements, lambda element: element["notes"][annotation].isNotNull())


def _first_in_text(
    elements: Column, extract: Callable[[Column], Column], result_type: str
) -> Column:
    """Return the first non-null result of `extract` on the elements' text, holding one text in memory at a time."""
    non_null_elements = array_compact(elements)
    return first_non_null_result(
        non_null_elements,
        lambda element: bind(element_text(col("page"), element), extract),
        result_type,
    )


def _meta_contents(names: Sequence[str]) -> Column:
    """Return the `content` attribute of the first matching meta element for each name."""

    def get_content(name: Column) -> Column:
        return first_where(
            _elements("meta"), lambda meta: meta["attributes"]["name"] == name
        )["attributes"]["content"]

    return transform(lit(list(names)), get_content)
