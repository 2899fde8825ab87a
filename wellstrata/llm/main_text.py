"""Extract the main text of web pages by diffing each page against the page with the nearest URL on its host.

Neighbouring pages share a template, so lines in their longest common subsequence are removed as boilerplate. One
alignment, on line text, finds the static text. A second, on the layout slots that contain the lines, finds the menus,
ads and footers that surround the content and whose text varies between pages.

The result is then checked against explicit markup. This restores paragraphs that both articles quote, and drops
boilerplate that the other page lacks.

Pages are paired and aligned as lists of line hashes, and their text is only joined to the resulting deletion mask.
Identical pages on a host are deduplicated to their first path before pairing, so that a run of duplicates cannot mask
the template. A page in a run of near-duplicates is also compared with the pages bordering that run, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, pairwise
from os.path import commonprefix
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    explode,
    floor,
    length,
    lower,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wellstrata.llm.alignment import longest_common_subsequence
from wellstrata.llm.batches import map_slices
from wellstrata.llm.documents import text_or_empty
from wellstrata.llm.page_lines import LINKS, PROSE, TITLE, extract_page_lines
from wellstrata.operators.lookup import salted_join
from wellstrata.operators.numbering import number_rows
from wellstrata.sources.scratch import frees_stages, materialize

_HOST_AND_PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_TEXT_FIELDS = {
    "text": pa.string(),
    "is_furniture": pa.bool_(),
    "is_article": pa.bool_(),
}
_LAYOUT_FIELDS = {
    "form": pa.int8(),
    "slot": pa.int64(),
    "depth": pa.int32(),
    "joint": pa.int32(),
}
_LINES_TYPE = pa.list_(pa.struct(_TEXT_FIELDS | _LAYOUT_FIELDS))
# A neighbour sharing this fraction of a page's text may be a duplicate, which reveals nothing about the template.
_DUPLICATE_THRESHOLD = 0.9
# Lines are variants of each other if they share a prefix or suffix of this length, ignoring digits.
_AFFIX_LENGTH = 24
# Minimum number of pages with unique text needed to classify most of each page as template.
_MIN_SIBLINGS = 3
# A slot with this many characters of unique, non-link text counts as content even if it has no paragraphs.
_PASSAGE_SIZE = 200
# Pages are aligned in chunks of this size to distribute a large host or a long run across many tasks.
_PAGES_PER_CHUNK = 64
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@frees_stages
def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Return `page_id`, `url` and `text` for each row of `page_id`, `url` and `html`. Blocks are joined by newlines.

    Null HTML produces empty text. Pages with no host, no other page on their host, or only near-duplicate neighbours
    are classified by markup alone. Duplicate rows and identical pages on a host produce the same text, and ids are
    only passed through. If `trust_markup` is false, visible text is filtered by diffing alone. Ties between equally
    near pages go to the earlier one. Pages are never truncated, extra columns are ignored, and empty input produces
    no rows.
    """
    parsed = _parse_pages(pages, trust_markup)
    outlines = materialize(_build_outlines(parsed), "outlines")
    with _shuffle_cleanup(pages.sparkSession):
        template_masks = materialize(_find_template_lines(outlines), "template-lines")
    rows = parsed.withColumn(
        "lines", transform("lines", lambda line: line.dropFields(*_LAYOUT_FIELDS))
    )
    # The masks scale with the input, so they are not broadcast. A hash join avoids sorting and spilling the text.
    joined = salted_join(
        rows,
        template_masks.hint("shuffle_hash"),
        ["page"],
        ["page_id", "url"],
        keys_from=outlines,
    )
    content_lines = zip_with("lines", coalesce("shared", array()), _remaining_text)
    return joined.select(
        "page_id", "url", array_join(content_lines, "\n").alias("text")
    )


def _remaining_text(line: Column, is_shared: Column) -> Column:
    """Return the line's text, or null if it is boilerplate. Explicit markup overrides the diff result."""
    is_content = when(is_shared, line.is_article).otherwise(~line.is_furniture)
    return when(is_content, line.text)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, unless the session configures it explicitly.

    Otherwise the outlines' shuffle files would still be on disk when the text is shuffled.
    """
    if is_unset := spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _parse_pages(pages: DataFrame, trust_markup: bool) -> DataFrame:
    """Parse each row's HTML into `lines` and add a `page` key shared by rows with the same host and HTML."""

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = [
            extract_page_lines(html, trust_markup) for html in batch["text"].to_pylist()
        ]
        return batch.drop_columns("text").append_column(
            "lines", pa.array(lines, _LINES_TYPE)
        )

    html = text_or_empty("html")
    page_key = struct(
        xxhash64(_extract_host(), html).alias("on_host"),
        xxhash64(html).alias("content"),
    )
    rows = pages.select("page_id", "url", page_key.alias("page"), html.alias("text"))
    layout_ddl = "form: byte, slot: long, depth: int, joint: int"
    lines_ddl = f"lines array<struct<text: string, is_furniture: boolean, is_article: boolean, {layout_ddl}>>"
    return map_slices(
        rows,
        parse_batch,
        f"{rows.drop('text').schema.toNullable().toDDL()}, {lines_ddl}",
    )


def _extract_host() -> Column:
    return lower(regexp_extract("url", _HOST_AND_PATH, 1))


def _hash_line_affixes(start: int) -> Column:
    def hash_affix(line: Column) -> Column:
        return F.hash(
            substring(regexp_replace(line.text, "[0-9]+", ""), start, _AFFIX_LENGTH)
        )

    return transform(
        "lines", lambda line: when(line.is_furniture, 0).otherwise(hash_affix(line))
    )


def _build_outlines(parsed: DataFrame) -> DataFrame:
    """Project each row to the features needed for diffing, which are much smaller than its text."""
    return parsed.select(
        "page",
        _extract_host().alias("host"),
        regexp_extract("url", _HOST_AND_PATH, 2).alias("path"),
        transform("lines", lambda line: xxhash64(line.text)).alias("hashes"),
        transform(
            "lines",
            lambda line: when(line.is_furniture, 0).otherwise(length(line.text)),
        ).alias("sizes"),
        _hash_line_affixes(1).alias("heads"),
        _hash_line_affixes(-_AFFIX_LENGTH).alias("tails"),
        *(col("lines")[name].alias(f"{name}s") for name in _LAYOUT_FIELDS),
    )


def _find_template_lines(outlines: DataFrame) -> DataFrame:
    """Return `page` and the per-line deletion mask `shared` for pages with at least one template line."""
    # Pages without visible text give their neighbours no information about the template.
    page_groups = outlines.filter("host != '' and size(hashes) > 0").groupBy(
        "page", "host"
    )
    line_aggs = (
        F.first(name).alias(name)
        for name in outlines.drop("page", "host", "path").columns
    )
    # Pair pages by a global row number across all hosts, so a large host can span as many tasks as it needs.
    numbered = number_rows(
        page_groups.agg(F.min("path").alias("path"), *line_aggs),
        ["host", "path", "page"],
        "place",
    )
    outline = struct("place", "path", "hashes", "heads", "tails", "slots")

    def join_neighbour(
        df: DataFrame, position_col: str, offset: int, output_col: str
    ) -> DataFrame:
        neighbours = numbered.select(
            "host",
            (col("place") - offset).alias(position_col),
            outline.alias(output_col),
        )
        return df.join(neighbours, ["host", position_col], "left")

    def group_by_chunk(df: DataFrame, first: Column, last: Column) -> GroupedData:
        chunk_ids = sequence(
            floor(first / _PAGES_PER_CHUNK), floor(last / _PAGES_PER_CHUNK)
        )
        return df.withColumn("stretch", explode(chunk_ids)).groupBy("stretch")

    def mark_run_starts(pages: pa.Table) -> pa.Table:
        records = [
            {
                "host": page["host"],
                "place": page["place"],
                "kinds": _detect_run_starts(page, page["before"]),
            }
            for page in _with_neighbours(pages)
        ]
        columns = {
            "host": pa.string(),
            "place": pa.int64(),
            "kinds": pa.list_(pa.string()),
        }
        return pa.Table.from_pylist(records, pa.schema(columns))

    def diff_pages(pages: pa.Table, runs: pa.Table) -> pa.Table:
        run_ranges = runs.to_pylist()
        records = [
            {"page": page["page"], "shared": _find_shared_lines(page, run_ranges)}
            for page in _with_neighbours(pages)
        ]
        return pa.Table.from_pylist(
            records,
            pa.schema({"page": pages["page"].type, "shared": pa.list_(pa.bool_())}),
        )

    neighbour_range = col("place") - 1, col("place") + 1
    text_features = numbered.select(
        "host", "place", "hashes", "sizes", "heads", "tails"
    )
    run_starts = group_by_chunk(text_features, *neighbour_range).applyInArrow(
        mark_run_starts, "host string, place long, kinds array<string>"
    )
    runs = join_neighbour(
        join_neighbour(
            _build_run_ranges(run_starts, numbered.count()), "first", -1, "before"
        ),
        "last",
        1,
        "after",
    )
    cogrouped = group_by_chunk(numbered, *neighbour_range).cogroup(
        group_by_chunk(runs, col("first"), col("last"))
    )
    masks = cogrouped.applyInArrow(
        diff_pages, "page struct<on_host: long, content: long>, shared array<boolean>"
    )
    return masks.filter(array_contains("shared", True))


def _with_neighbours(stretch: pa.Table) -> Iterator[dict[str, Any]]:
    """Yield each page in a chunk with its same-host neighbours as `before` and `after`.

    The chunk includes one overlapping page at each end, which is only used as a neighbour.
    """
    pages = chain([None], _records(stretch.sort_by("place")), [None])
    for (before, page), (_, after) in pairwise(pairwise(pages)):
        if page["place"] // _PAGES_PER_CHUNK == page["stretch"]:
            before, after = (
                other if other and other["host"] == page["host"] else None
                for other in (before, after)
            )
            yield {**page, "before": before, "after": after}


def _records(table: pa.Table) -> Iterator[dict[str, Any]]:
    """Iterate over rows as dicts. Numeric lists are converted via NumPy, which is much faster than `as_py`."""

    def to_python_values(column: pa.Array) -> Iterable[Any]:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        flat_values = column.values.to_numpy()
        return (
            flat_values[start:stop].tolist()
            for start, stop in pairwise(column.offsets.to_numpy().tolist())
        )

    names = table.column_names
    columns = (to_python_values(column.combine_chunks()) for column in table.columns)
    return (dict(zip(names, row)) for row in zip(*columns))


def _build_run_ranges(run_starts: DataFrame, last_position: int) -> DataFrame:
    """Return the `host` and the `first` and `last` positions of each multi-page run.

    A run ends where the next run of the same kind begins.
    """
    starts = materialize(
        run_starts.select(
            "host", col("place").alias("first"), explode("kinds").alias("kind")
        ),
        "runs",
    )
    starts = number_rows(starts, ["kind", "first"], "run")
    ends = starts.select(
        "kind", (col("run") - 1).alias("run"), (col("first") - 1).alias("last")
    )
    runs = starts.join(ends, ["kind", "run"], "left").fillna({"last": last_position})
    return runs.filter(col("last") > col("first")).select("host", "first", "last")


def _detect_run_starts(
    page: dict[str, Any], before: dict[str, Any] | None
) -> list[str]:
    """Return the kinds of run that start at `page`.

    An `alike` run continues while shared lines cover most of both adjacent pages. A `copies` run continues while they
    cover most of one page and that page has no unique text.
    """
    if before is None:
        return ["alike", "copies"]
    pairs = [(page, before), (before, page)]
    common_hashes = set(page["hashes"]).intersection(before["hashes"])
    covered = [
        _covers_most_text(
            side,
            (
                pos
                for pos, line_hash in enumerate(side["hashes"])
                if line_hash in common_hashes
            ),
        )
        for side, _ in pairs
    ]
    is_duplicate = any(
        is_covered and not _unique_text_size(*pair)
        for is_covered, pair in zip(covered, pairs)
    )
    return [
        kind
        for kind, continues_run in (("alike", all(covered)), ("copies", is_duplicate))
        if not continues_run
    ]


def _covers_most_text(page: dict[str, Any], places: Iterable[int]) -> bool:
    return sum(page["sizes"][pos] for pos in places) >= _DUPLICATE_THRESHOLD * sum(
        page["sizes"]
    )


def _unique_text_size(page: dict[str, Any], other: dict[str, Any]) -> int:
    """Return the total length of the page's lines that share no prefix or suffix hash with a line in `other`."""
    prefixes = set(other["heads"])
    suffixes = set(other["tails"])
    lines = zip(page["sizes"], page["heads"], page["tails"])
    return sum(
        size
        for size, prefix, suffix in lines
        if prefix not in prefixes and suffix not in suffixes
    )


def _find_shared_lines(
    page: dict[str, Any], run_ranges: list[dict[str, Any]]
) -> list[bool]:
    """Flag template lines by aligning the page with its nearest non-duplicate page.

    A sibling shares most of the page's text but lacks its unique lines. It is used as the reference page, unless a
    dissimilar page yields a different template and the extra lines the sibling matches are too long, relative to the
    page's unique text, to be menus.
    """

    def distance_key(other: dict[str, Any]) -> tuple[int, int, int]:
        is_nonadjacent = abs(other["place"] - page["place"]) > 1
        return (
            is_nonadjacent,
            -len(commonprefix([page["path"], other["path"]])),
            other["place"],
        )

    runs = [run for run in run_ranges if run["first"] <= page["place"] <= run["last"]]
    candidates = {
        other["place"]: other
        for span in (page, *runs)
        for other in (span["before"], span["after"])
        if other
    }
    group_size = max(
        [len(candidates) + 1, *(run["last"] - run["first"] + 1 for run in runs)]
    )
    template, sibling_template, unique_size = set(), set(), 0
    reference = sibling = None
    for other in sorted(candidates.values(), key=distance_key):
        aligned = set(longest_common_subsequence(page["hashes"], other["hashes"]))
        if not _covers_most_text(page, aligned):
            reference, template = reference or other, template or aligned
        elif not unique_size and group_size >= _MIN_SIBLINGS:
            sibling, sibling_template, unique_size = (
                other,
                aligned,
                _unique_text_size(page, other),
            )
    if unique_size and (
        not template
        or all(
            2 * page["sizes"][pos] < unique_size for pos in sibling_template - template
        )
    ):
        reference, template = sibling, sibling_template
    if reference:
        template |= _find_shared_slot_lines(page, reference, template)
    return [pos in template for pos in range(len(page["hashes"]))]


def _find_shared_slot_lines(
    page: dict[str, Any], other: dict[str, Any], static_lines: set[int]
) -> set[int]:
    """Return positions of non-content lines whose slots align with `other`, regardless of each slot's line count."""
    slots = [
        list(positions)
        for _, positions in groupby(
            range(len(page["slots"])), lambda pos: page["slots"][pos]
        )
    ]
    aligned = longest_common_subsequence(
        *([slot for slot, _ in groupby(side["slots"])] for side in (page, other))
    )
    content_range = _find_content_range(page, slots, static_lines)
    return {
        pos for index in aligned for pos in slots[index] if pos not in content_range
    }


def _find_content_range(
    page: dict[str, Any], slots: list[list[int]], static_lines: set[int]
) -> range:
    """Return the line range of the smallest element enclosing the non-static title, prose and longest passages.

    If no title is found, any line could be the title, so the range covers the whole page.
    """
    line_types = page["forms"]
    ancestor_depths = page["joints"]
    passages = [
        [
            pos
            for pos in positions
            if pos not in static_lines and line_types[pos] != LINKS
        ]
        for positions in slots
    ]
    sizes = [sum(page["sizes"][pos] for pos in positions) for positions in passages]
    min_size = min(max(sizes), _PASSAGE_SIZE)
    content_lines = [
        pos
        for positions, size in zip(passages, sizes)
        for pos in positions
        if page["sizes"][pos]
        and (size >= min_size or line_types[pos] in (PROSE, TITLE))
    ]
    if all(line_types[pos] != TITLE for pos in content_lines):
        return range(len(line_types))
    start = content_lines[0]
    stop = content_lines[-1] + 1
    depth = min(
        [
            *(page["depths"][pos] - 1 for pos in content_lines),
            *ancestor_depths[start + 1 : stop],
        ]
    )
    while start and ancestor_depths[start] >= depth:
        start -= 1
    while stop < len(ancestor_depths) and ancestor_depths[stop] >= depth:
        stop += 1
    return range(start, stop)
