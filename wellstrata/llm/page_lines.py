"""Extract the visible text blocks of an HTML page along with their markup features. Runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Values of `Line.form`: links only, text in a generic container, prose, and the page title.
LINKS, BARE, PROSE, TITLE = range(4)

# Matches comments, elements with no visible text, tags and declarations. Any may be truncated by the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1(?![\w-])[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_TITLE = re.compile(r"<title(?![\w-])[^<>]*+>([^<]*+)", re.IGNORECASE | re.ASCII)
# Python refuses to parse integers with thousands of digits, and seven digits cover every code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote li dd dt td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# A start tag implicitly closes these elements if one of them is the innermost open block.
_CELLS, _DEFINITIONS = {"td", "th"}, {"dd", "dt"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _DEFINITIONS,
    "dt": _DEFINITIONS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {*_CELLS, "tr"},
}

# Tags, ARIA roles, and class or id words that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Classes like `has-sidebar` or `tag-cookies` describe the content, as do all classes and ids on the page and headings.
_CLASS_HINT_EXEMPT_TAGS = _HEADING_TAGS | {"html", "body"}
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Line(NamedTuple):
    """A text block, which the markup may flag as boilerplate (`is_furniture`), article prose (`is_article`) or neither.

    `slot` is a hash of its DOM path through the `depth` enclosing block elements. `joint` is the number of those
    ancestors shared with the previous line.
    """

    text: str
    is_furniture: bool
    is_article: bool
    form: int
    slot: int
    depth: int
    joint: int


class _ElementContext(NamedTuple):
    """An open element and the properties inherited by the text inside it."""

    tag: str = ""
    block: str = ""
    furniture: bool = False
    header: bool = False
    main: bool = False
    article: bool = False
    link: bool = False
    slot: int = 0
    depth: int = 0


def extract_page_lines(html: str, trust_markup: bool = True) -> list[Line]:
    """Return the non-empty text blocks in document order, with entities decoded and whitespace collapsed.

    `<br>` ends a block. If `trust_markup` is false, no line is flagged as boilerplate or as article content.
    """
    blocks = _LineParser().read(html)
    title = (
        " ".join(_decode_entities(title_match[1]).split())
        if (title_match := _TITLE.search(html))
        else ""
    )
    content_contexts = [context for _, context, _ in blocks if not context.furniture]
    has_article = any(context.article for context in content_contexts)
    has_main = any(context.main for context in content_contexts)
    lines = []
    for text, context, shared_depth in blocks:
        in_content = trust_markup and (context.article if has_article else context.main)
        is_link = context.link and context.block not in _HEADING_TAGS
        outside_content = not in_content and (has_article or has_main or is_link)
        is_boilerplate = (
            context.furniture
            or outside_content
            or context.header
            and not (in_content and context.block in _HEADING_TAGS)
        )
        if is_link and not in_content:
            form = LINKS
        elif context.block == "h1" or title.startswith(text) or title.endswith(text):
            form = TITLE
        else:
            form = PROSE if in_content or context.block in _PROSE_TAGS else BARE
        is_article = in_content and not is_boilerplate and context.block in _PROSE_TAGS
        lines.append(
            Line(
                text,
                trust_markup and is_boilerplate,
                is_article,
                form,
                context.slot,
                context.depth,
                shared_depth,
            )
        )
    return lines


class _LineParser:
    def __init__(self) -> None:
        self._open = [_ElementContext()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _ElementContext]] = []
        self._blocks: list[tuple[str, _ElementContext, int]] = []
        self._joint = 0

    def read(self, html: str) -> list[tuple[str, _ElementContext, int]]:
        parts = _MARKUP.split(html)
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._pieces.append((text, self._open[-1]))
            if tag:
                tag = tag.lower()
                if tag in _BLOCK_TAGS:
                    self._end_block()
                if not closing:
                    self._start(tag, attributes)
                elif self._open_tags[tag]:
                    self._close(tag)
        self._pieces.append((parts[-1], self._open[-1]))
        self._end_block()
        return self._blocks

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        while tag in _BLOCK_TAGS and (
            self._open[-1].block == "p"
            or self._open[-1].block in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._open[-1].block)
        parent = self._open[-1]
        role, words, is_hidden = (
            _extract_hints(tag, attributes) if attributes else ("", (), False)
        )
        is_main = tag == "main" or role == "main"
        has_boilerplate_hint = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        context = _ElementContext(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            # Whole pages can be wrapped in a form or a sidebar class, so the main element resets the inherited flags.
            is_hidden or not is_main and (parent.furniture or has_boilerplate_hint),
            not is_main and (parent.header or tag == "header" or "header" in words),
            parent.main or is_main,
            parent.article or tag == "article",
            parent.link or tag == "a" and "href" in attributes.lower(),
            _hash_slot(parent.slot, tag, words) if tag in _BLOCK_TAGS else parent.slot,
            parent.depth + (tag in _BLOCK_TAGS),
        )
        self._open.append(context)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                self._joint = min(self._joint, self._open[-1].depth)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        # Classify the block by its highest-priority fragment: content over boilerplate, then plain text over links.
        contexts = (context for text, context in fragments if not text.isspace())
        block_context = min(
            contexts,
            key=lambda context: (context.furniture, context.link),
            default=None,
        )
        if block_context is not None:
            joined = "".join(
                _decode_entities(text)
                for text, context in fragments
                if block_context.furniture or not context.furniture
            )
            if normalized := " ".join(joined.split()):
                self._blocks.append((normalized, block_context, self._joint))
                self._joint = block_context.depth


def _hash_slot(parent_hash: int, tag: str, words: Sequence[str]) -> int:
    """Hash an element's DOM path. Words with digits are skipped, as they identify pages rather than template parts."""
    name = " ".join(filter(str.isalpha, words)) if words else ""
    return crc32(f"/{tag} {name}".encode(), parent_hash)


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _extract_hints(tag: str, attributes: str) -> tuple[str, list[str], bool]:
    """Return an element's role, the words in its classes and id, and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = (
        []
        if tag in _CLASS_HINT_EXEMPT_TAGS
        else f"{values.get('class', '')} {values.get('id', '')}".split()
    )
    words = [
        word
        for name in names
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
        for word in re.split("[-_]", name)
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    # Treat `html` and `body` as visible, since scripts reveal pages that start out hidden.
    return values.get("role", ""), words, is_hidden and tag not in ("html", "body")
