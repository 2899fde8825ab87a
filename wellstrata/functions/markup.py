"""Parse and query HTML columns.

Matching start and end tags requires a stack, which column expressions lack. A small Python UDF therefore
parses each page into an *outline* struct; element selection and text extraction are expressions over it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    arrays_overlap,
    arrow_udf,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from wellstrata.functions.expressions import ColumnOrName, first_where

# Takes a page's text and returns a function that maps a `(start, end)` span to an annotation or None.
SpanReader = Callable[[str], Callable[[int, int], str | None]]

_ELEMENT_TYPE = pa.struct(
    {
        "position": pa.int32(),
        "names": pa.list_(pa.string()),
        "attributes": pa.map_(pa.string(), pa.string()),
        "first_piece": pa.int32(),
        "piece_count": pa.int32(),
        "descendant_count": pa.int32(),
        "notes": pa.map_(pa.string(), pa.string()),
    }
)
_OUTLINE_TYPE = pa.struct(
    {"pieces": pa.list_(pa.string()), "elements": pa.list_(_ELEMENT_TYPE)}
)

# Elements that HTML defines as having no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Unterminated markup extends to the end of the page, as in a browser. This also keeps the scan linear.
_MARKUP = re.compile(
    r"""  <!--.*?(?:-->|\Z)
        | <(?P<code>script|style)(?=[\s/>]) .*? (?:</(?P=code)(?=[\s/>])[^>]*>?|\Z)
        | <(?P<closing>/)? (?P<tag>[a-z][^\s/>]*) (?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
        | <[!?/][^>]*>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
# Named entities in attributes require a semicolon, so query parameters such as `&copy=2` are not decoded.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)", re.ASCII)


def parse_outline(
    body: ColumnOrName,
    selectors: Collection[str] = (),
    hidden_tag: str | None = None,
    readers: Mapping[str, SpanReader] | None = None,
) -> Column:
    """Parse a page into its text nodes and the elements referenced by `selectors`, both in document order.

    `pieces` holds the text nodes with entities decoded, excluding comments, scripts, styles and the content of
    any `hidden_tag`. Each entry in `elements` has the selector `names` it matches (`div`, `.info`, `#main`), its
    `attributes`, and the ranges of its text nodes and descendants. An element ends at its own end tag, an
    ancestor's end tag, or the end of the page, so malformed HTML always parses.
    An element's `notes` map the name of each of the `readers` to its annotation of the element's text.
    """
    selector_names = frozenset(
        name for selector in selectors for name in selector.split()
    )

    def page_outline(bodies: pa.Array) -> pa.Array:
        outlines = [
            None if html is None else _scan_html(html, selector_names, hidden_tag)
            for html in bodies.to_pylist()
        ]
        for outline in filter(None, outlines if readers else ()):
            _annotate_elements(outline, readers)
        return pa.array(outlines, _OUTLINE_TYPE)

    return arrow_udf(page_outline, from_arrow_type(_OUTLINE_TYPE))(body)


def filter_elements_by_name(elements: Column, *names: str) -> Column:
    """Return the `elements` that match any of the given tag, `.class` or `#id` names."""
    return F.filter(
        elements, lambda element: arrays_overlap(element["names"], lit(list(names)))
    )


def descendants(outline: Column, element: Column) -> Column:
    return F.slice(
        outline["elements"], element["position"] + 2, element["descendant_count"]
    )


def text_pieces(outline: Column, element: Column) -> Column:
    return F.slice(
        outline["pieces"], element["first_piece"] + 1, element["piece_count"]
    )


def element_text(outline: Column, element: Column) -> Column:
    return array_join(text_pieces(outline, element), "")


def first_matches(outline: Column, selectors: Sequence[str]) -> Column:
    """Return the first matching element, or null, for each CSS selector (`name` or `ancestor-name name`)."""

    def has_name(name: Column):
        return lambda element: array_contains(element["names"], name)

    def find_first_match(parts: Column) -> Column:
        def search_descendants(acc: Column, ancestor: Column) -> Column:
            """Search the descendants of `ancestor`, skipping it if it is inside a subtree already searched."""
            match_position = first_where(
                descendants(outline, ancestor), has_name(parts[1])
            )["position"]
            next_acc = array(
                match_position, ancestor["position"] + ancestor["descendant_count"]
            )
            return when(
                acc[0].isNull() & (ancestor["position"] > acc[1]), next_acc
            ).otherwise(acc)

        candidates = F.filter(outline["elements"], has_name(parts[0]))
        descendant_position = aggregate(
            candidates, array(lit(None).cast("int"), lit(-1)), search_descendants
        )[0]
        return when(size(parts) == 1, get(candidates, 0)).otherwise(
            get(outline["elements"], descendant_position)
        )

    return transform(
        lit([selector.split() for selector in selectors]), find_first_match
    )


def _scan_html(
    html: str, selector_names: frozenset[str], hidden_tag: str | None
) -> dict:
    text_nodes = []
    elements = []
    stack = []
    open_tags = Counter()
    has_class_or_id_selector = any(name[0] in ".#" for name in selector_names)

    def add_text(text: str) -> None:
        if text and not open_tags.get(hidden_tag):
            text_nodes.append(unescape(text))

    def close_innermost() -> str:
        tag, element = stack.pop()
        open_tags[tag] -= 1
        if element:
            element["piece_count"] = len(text_nodes) - element["first_piece"]
            element["descendant_count"] = len(elements) - element["position"] - 1
        return tag

    def open_element(tag: str, raw_attributes: str) -> None:
        element = None
        if tag in selector_names or (has_class_or_id_selector and raw_attributes):
            attributes = _parse_attributes(raw_attributes)
            names = [tag, "#" + attributes.get("id", "")]
            names += ["." + name for name in attributes.get("class", "").split()]
            if names := [name for name in names if name in selector_names]:
                element = {"position": len(elements), "first_piece": len(text_nodes)}
                element.update(names=names, attributes=attributes)
                elements.append(element)
        stack.append((tag, element))
        open_tags[tag] += 1
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and _SELF_CLOSING.search(raw_attributes)
        ):
            close_innermost()

    offset = 0
    for markup in _MARKUP.finditer(html):
        add_text(html[offset : markup.start()])
        offset = markup.end()
        if tag := (markup["tag"] or "").lower():
            if not markup["closing"]:
                open_element(tag, markup["rest"])
            elif open_tags[tag]:
                while close_innermost() != tag:
                    pass
    add_text(html[offset:])
    while stack:
        close_innermost()
    return {"pieces": text_nodes, "elements": elements}


def _annotate_elements(outline: dict, readers: Mapping[str, SpanReader]) -> None:
    text = "".join(outline["pieces"])
    offsets = list(accumulate(map(len, outline["pieces"]), initial=0))
    annotators = [(name, reader(text)) for name, reader in readers.items()]
    for element in outline["elements"]:
        start, end = (
            offsets[element["first_piece"]],
            offsets[element["first_piece"] + element["piece_count"]],
        )
        element["notes"] = [
            (name, annotation)
            for name, annotate in annotators
            if (annotation := annotate(start, end))
        ]


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(raw_attributes):
        value = _ATTRIBUTE_ENTITY.sub(
            lambda entity: unescape(entity[0]), "".join(value_groups)
        )
        attributes.setdefault(name.lower(), value)
    return attributes
