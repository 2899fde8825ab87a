"""Match patterns in an element's text by offset, without extracting that text.

Nested elements repeat each other's text, so searching each of them takes quadratic time on a page of unclosed tags.
These `SpanReader`s scan the page once to index match offsets, then look up each element's span in that index.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

from wellstrata.functions.dates import CHINESE_DATE_PATTERN, NUMERIC_DATE_PATTERN

SpanMatcher = Callable[[int, int], str | None]

# The labels "published on" and "source". "Picture source" is a photo credit.
DATE_WORD = "发布时间"
SOURCE_WORD = "来源"
PICTURE_WORD = "图片"

# Unicode whitespace, listed explicitly because Python's whitespace class matches four extra control characters.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LABELLED_DATE = re.compile(
    f"{DATE_WORD}[：:][{_SPACES}]*+(?={NUMERIC_DATE_PATTERN})", re.ASCII
)
_NUMERIC_DATE = re.compile(NUMERIC_DATE_PATTERN, re.ASCII)
_CHINESE_DATE = re.compile(CHINESE_DATE_PATTERN, re.ASCII)
_SOURCE_LABEL = re.compile(rf"{SOURCE_WORD}[：:](?=\n*+()[{_SPACES}]*+())")
_AFTER_NAME = re.compile(f"[{_SPACES}](?:{DATE_WORD}|[0-9]{{4}})")
_LINE_BREAK = re.compile(rf"\n[{_SPACES}]*+")
_PRINTABLE_RUN = re.compile(rf"[^{_SPACES}\x00-\x1f\x7f]+")


def labelled_dates(text: str) -> SpanMatcher:
    """Build a matcher for the first numeric date that follows the date label in a span."""
    return _first_match(
        text, _NUMERIC_DATE, [label.span() for label in _LABELLED_DATE.finditer(text)]
    )


def written_dates(text: str) -> SpanMatcher:
    """Build a matcher for a span's first numeric date, falling back to its first Chinese-format date."""

    def build_matcher(pattern: re.Pattern) -> SpanMatcher:
        return _first_match(
            text,
            pattern,
            [
                match.span()
                for match in re.finditer(f"(?={pattern.pattern})", text, re.ASCII)
            ],
        )

    match_numeric = build_matcher(_NUMERIC_DATE)
    match_chinese = build_matcher(_CHINESE_DATE)
    return lambda start, end: match_numeric(start, end) or match_chinese(start, end)


def source_labels(text: str) -> SpanMatcher:
    """Build a matcher that returns `SOURCE_WORD` if a span contains the source label followed by a name.

    The name's line must be terminated by a date or by the end of the span.
    """
    labels = list(_SOURCE_LABEL.finditer(text))
    if not labels:
        return lambda start, end: None
    line_breaks = [match.span() for match in _LINE_BREAK.finditer(text)]
    terminators = [match.span() for match in _AFTER_NAME.finditer(text)]

    def find_next_span_end(spans: list[tuple[int, int]], offset: int) -> float:
        index = bisect_left(spans, (offset,))
        return spans[index][1] if index < len(spans) else math.inf

    def get_offsets(label: re.Match) -> tuple[int, int, float, float]:
        """Return the start offsets of the label, name and next line's text, and the end offset of the date marker."""
        next_line = find_next_span_end(line_breaks, label.start(2))
        marker_end = find_next_span_end(terminators, label.start(1) + 1)
        return (
            label.start(),
            label.start(1),
            next_line,
            marker_end if marker_end - len(DATE_WORD) <= next_line else math.inf,
        )

    photo_credits = {
        label.start(): get_offsets(label)
        for label in labels
        if text.endswith(PICTURE_WORD, 0, label.start())
    }
    sources = [
        get_offsets(label) for label in labels if label.start() not in photo_credits
    ]
    suffix_min_ends = list(
        accumulate((marker_end for *_, marker_end in reversed(sources)), min)
    )[::-1]

    def match_span(start: int, end: int) -> str | None:
        # A photo credit counts as a source label if the span truncates its "picture" prefix.
        candidates = [
            photo_credits[offset][1:]
            for offset in range(start, start + len(PICTURE_WORD))
            if offset in photo_credits
        ]
        first = bisect_left(sources, (start,))
        last = bisect_left(sources, end, key=lambda label: label[1]) - 1
        if first <= last:
            candidates.append((*sources[last][1:3], suffix_min_ends[first]))
        found = any(
            name_start < end and (end <= next_line or marker_end <= end)
            for name_start, next_line, marker_end in candidates
        )
        return SOURCE_WORD if found else None

    return match_span


def printed_extents(text: str) -> SpanMatcher:
    """Build a matcher that returns the offset range of a span's printable characters.

    Spans that differ only in leading or trailing whitespace return the same range.
    """
    runs = [run.span() for run in _PRINTABLE_RUN.finditer(text)]

    def match_span(start: int, end: int) -> str | None:
        first = bisect_right(runs, start, key=lambda run: run[1])
        last = bisect_left(runs, (end,)) - 1
        return (
            f"{max(runs[first][0], start)}-{min(runs[last][1], end)}"
            if first <= last
            else None
        )

    return match_span


def _first_match(
    text: str, pattern: re.Pattern, prefix_spans: list[tuple[int, int]]
) -> SpanMatcher:
    """Build a matcher for the first occurrence of `pattern` directly after one of `prefix_spans`.

    Only the first candidate is checked: if the end of the span truncates it, it is also the span's last.
    """

    def match_span(start: int, end: int) -> str | None:
        index = bisect_left(prefix_spans, (start,))
        match = index < len(prefix_spans) and pattern.match(
            text, prefix_spans[index][1], end
        )
        return match[0] if match else None

    return match_span
