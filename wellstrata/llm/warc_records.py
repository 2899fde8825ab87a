"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from base64 import b32encode
from collections.abc import Mapping
from string import punctuation
from typing import Any
from urllib.parse import quote

from wellstrata.llm.task_files import CorruptFileError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r]*chunked", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]+)(?:;[^\r]*)?\r\n")
_HOST_AND_REST = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)([^#]*)")


def encode_target_uri(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in `url` so that it cannot break a header."""
    return quote(url, safe=punctuation)


def format_digest(sha1: bytes) -> str:
    return f"sha1:{b32encode(sha1).decode()}"


def build_http_headers(payload_size: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_size
    )


def pack_record(headers: Mapping[str, Any], block: bytes, gzip_level: int) -> bytes:
    """Serialize a record as a standalone gzip member, so that it can be read independently."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        b"".join([header_bytes, block, _BLANK_LINE]), gzip_level, _GZIP_WINDOW
    )


def unpack_record(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an optionally gzipped record into its headers, keyed by lowercase name, and its payload.

    The payload excludes any HTTP headers and chunk framing. It must match the SHA-1 digest, if one is declared.
    """
    try:
        record = (
            zlib.decompress(raw_record, _GZIP_WINDOW)
            if raw_record.startswith(_GZIP_MAGIC)
            else raw_record
        )
    except zlib.error as error:
        raise CorruptFileError(f"A record cannot be unpacked: {error}") from error
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(rest)
    ):
        raise CorruptFileError("An index entry points to no whole WARC record")

    payload = raw_body = rest[: int(content_length)]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, raw_body = raw_body.partition(_BLANK_LINE)
        payload = (
            _decode_chunked_body(raw_body)
            if _CHUNKED.search(http_headers)
            else raw_body
        )
    expected_digest = headers.get("warc-payload-digest", "")
    if (
        expected_digest.startswith("sha1:")
        and headers.get("warc-type") != "revisit"
        and "warc-truncated" not in headers
    ):
        # Crawlers disagree on whether the digest includes the chunk framing.
        digests = (hashlib.sha1(content).digest() for content in (payload, raw_body))
        if not any(
            expected_digest in (format_digest(sha1), f"sha1:{sha1.hex()}")
            for sha1 in digests
        ):
            raise CorruptFileError(
                f"The payload of {headers.get('warc-record-id')} does not match its digest"
            )
    return headers, payload


def format_index_line(timestamp: str, fields: Mapping[str, Any]) -> str:
    """Format a CDXJ line whose sort key is the `url` field in SURT form (host reversed): `org,example)/path`."""
    key = fields["url"].lower()
    if parts := _HOST_AND_REST.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return f"{key} {timestamp} {json.dumps(fields)}\n"


def index_fields(line: bytes) -> dict[str, Any] | None:
    """Parse the JSON fields of a CDXJ line. Return None for blank and metadata lines."""
    if not line.strip() or line.startswith((b"!", b"@")):
        return None
    return json.loads(line.split(b" ", 2)[2])


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Unframed bodies pass through, since some crawlers decode them but keep the header."""
    chunks, pos = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, pos):
        end = min(chunk_header.end() + int(chunk_header[1], 16), len(body))
        chunks.append(body[chunk_header.end() : end])
        pos = end + len(b"\r\n")
    return b"".join(chunks) if chunks else body
