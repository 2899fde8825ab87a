"""Helpers for cleaning text and parsing numbers, dates and JSON."""

import json
import math
import re
import unicodedata
from datetime import date

from tests.support.tables import read_input_rows

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"


def trim(text):
    return (text or "").strip(WHITESPACE_CHARS)


def squeeze(text):
    return re.sub(WHITESPACE_PATTERN + "+", " ", trim(text))


def nfkc(text):
    return unicodedata.normalize("NFKC", text or "")


def clean_text(text):
    collapsed = re.sub(WHITESPACE_PATTERN + "+", " ", re.sub("<[^>]+>", "", text or ""))
    return trim("".join(c for c in collapsed if c >= " " and c != "\x7f"))


def parse_number(text):
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def parse_numeric_cell(cell):
    cleaned = trim(cell).replace(",", "").replace("，", "")
    return parse_number(
        trim(cleaned[:-1] if cleaned.endswith(("%", "％", "‰")) else cleaned)
    )


def try_make_date(year, month=1, day=1):
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_date_text(text):
    for pattern in (r"(\d{4})[-/.](\d\d?)[-/.](\d\d?)", r"(\d{4})年(\d\d?)月(\d\d?)日"):
        if match := re.search(pattern, text or "", re.ASCII):
            return try_make_date(*match.groups())
    return None


def parse_header_year(cell):
    match = re.fullmatch("((?:19|20)[0-9][0-9])年?", trim(cell))
    return int(match[1]) if match else None


def get_cell(cells, index):
    return cells[index] if index is not None and index < len(cells) else None


def documents(data_dir, feed):
    """Yield `(document_id, parsed payload)` in id order, using None for any payload that is not a JSON object."""
    payloads = {
        r["document_id"]: r["payload"]
        for r in read_input_rows(data_dir, "source_documents")
        if r["feed"] == feed
    }
    for document_id in sorted(payloads):
        try:
            parsed = json.loads(payloads[document_id] or "")
        except ValueError:
            parsed = None
        yield document_id, parsed if isinstance(parsed, dict) else None


def get_json_field(value, path="", depth=0):
    """Return the string at a dotted path, or string lists nested `depth` deep. Other JSON types count as missing."""
    for key in filter(None, path.split(".")):
        value = value.get(key) if isinstance(value, dict) else None
    if depth is None:
        return value if isinstance(value, list) else []
    if depth:
        return [
            get_json_field(item, depth=depth - 1)
            for item in get_json_field(value, depth=None)
        ]
    return value if isinstance(value, str) else None


def get_json_array(value, path):
    return get_json_field(value, path, depth=None)
