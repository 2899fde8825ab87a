"""Web archives packaged as ZIP files in the WACZ layout, read by byte ranges without extraction.

A package holds WARC files under `archive/`, stored without ZIP compression, and their CDXJ indexes under `indexes/`.
`read_index` turns the ZIP directories and indexes into a table of byte ranges. Filter it as needed, and `read_records`
fetches only those ranges.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    encode,
    floor,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wellstrata.llm import warc_records, zip_directory
from wellstrata.llm.documents import text_or_empty
from wellstrata.llm.task_files import CorruptFileError, write_task_files
from wellstrata.operators.lookup import salted_join
from wellstrata.session import get_shuffle_partitions
from wellstrata.sources import storage
from wellstrata.sources.scratch import frees_stages, materialize
from wellstrata.sources.task_storage import open_on_executor

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_ROWS_PER_BATCH = 256
# Large packages are divided into splits of this many bytes, so that multiple tasks can read them.
_SPLIT_BYTES = 4 << 20


@frees_stages
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    least_revisit_bytes: int = 1000,
    gzip_level: int = 1,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to the new `folder`, in one package per task.

    The payload is the UTF-8 encoded HTML, empty for null. Identical payloads of at least `least_revisit_bytes` are
    deduplicated: the page with the largest id gets a response record, and the others get revisit records without a
    payload. Duplicate rows each get a record. Null ids sort first, and a null or empty URL is written as `about:blank`.
    `captured_at` is in UTC. Extra columns are ignored, payloads are never truncated, and empty input writes no package.
    """
    payload = encode(text_or_empty("html"), "UTF-8")
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    rows = pages.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))

    sizes = materialize(
        rows.withColumn("payload", F.length("payload")), "payload-sizes"
    )
    groups = sizes.where(col("payload") >= least_revisit_bytes).groupBy("content")
    originals = groups.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    originals = materialize(originals.where("pages > 1").drop("pages"), "originals")
    joined = salted_join(
        rows, originals, ["content"], ["page_id", "url"], keys_from=sizes
    )
    revisit_target = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )

    def write_partition(
        batches: Iterator[pa.RecordBatch], stream: BinaryIO
    ) -> dict[str, int]:
        return {
            "records": _write_package(
                _iter_rows(batches), stream, captured_at, gzip_level
            )
        }

    write_task_files(
        joined.select("page_id", "url", "payload", revisit_target.alias("original")),
        folder,
        ".wacz",
        write_partition,
    )


def list_packages(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of the `.wacz` and `.zip` files in `folder`."""
    names = storage.list_names(spark, folder)
    return [
        storage.join_path(folder, name)
        for name in names
        if name.endswith((".wacz", ".zip"))
    ]


def read_index(spark: SparkSession, packages: Sequence[str]) -> DataFrame:
    """Return one row per indexed record, with its `package`, `url`, and byte `offset` and `length` in the package."""
    folders = {
        folder: storage.absolute_path(spark, folder or ".")
        for folder in map(posixpath.dirname, packages)
    }
    paths = [
        storage.join_path(folders[folder], name)
        for folder, name in map(posixpath.split, packages)
    ]

    def scan_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from _iter_batches(
                _read_index_entries(paths[row["id"]]), _INDEX_SCHEMA
            )

    package_ids = spark.range(0, len(paths), 1, max(len(paths), 1))
    return package_ids.mapInArrow(scan_indexes, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`. A corrupt record fails the job.

    Returns `record_id`, `record_type`, `page_id` (null unless `write_archives` wrote it), `url`, `date`,
    `refers_to_record` and `payload`, which is empty for a revisit.
    """

    def fetch_records(entries: Iterable[dict[str, Any]]) -> Iterator[dict[str, Any]]:
        for package, package_entries in groupby(entries, itemgetter("package")):
            with open_on_executor(package) as file:
                for entry in package_entries:
                    yield _parse_record(
                        zip_directory.read_range(file, entry["offset"], entry["length"])
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(fetch_records(_iter_rows(batches)), _RECORD_SCHEMA)

    # Set the partition count explicitly, or Spark would size partitions by the small index rows instead of the records.
    split_id = floor(col("offset") / _SPLIT_BYTES)
    byte_ranges = index.select("package", "offset", "length")
    partitioned = byte_ranges.repartition(
        get_shuffle_partitions(index.sparkSession), "package", split_id
    )
    return partitioned.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Replace `payload` with the named expressions over it. Revisits take the values of the response they refer to.

    Also adds `refers_to`, the response's `page_id`. All added columns are null for a revisit whose response is not in
    `records`. Only the expression results are shuffled; pass `payload=col("payload")` to keep the payload itself.
    """
    derived_fields = struct(*(expr.alias(name) for name, expr in payload_exprs.items()))
    projected = materialize(
        records.withColumn("facts", derived_fields).drop("payload"), "records"
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = projected.where(~is_revisit)
    responses = non_revisits.select("record_id", "page_id", "facts").toDF(
        "refers_to_record", "refers_to", "facts"
    )
    revisits = projected.where(is_revisit).drop("facts")
    revisits = salted_join(
        revisits,
        responses.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        ["record_id"],
    )
    return (
        non_revisits.unionByName(revisits, allowMissingColumns=True)
        .select("*", "facts.*")
        .drop("facts")
    )


def _write_package(
    pages: Iterable[dict[str, Any]],
    stream: BinaryIO,
    captured_at: datetime,
    gzip_level: int,
) -> int:
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    timestamp = captured_at.strftime("%Y%m%d%H%M%S")
    index_lines = []
    offset = 0
    warc_hash = hashlib.sha256()
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(zipfile.ZipInfo(_WARC_MEMBER), "w", force_zip64=True) as warc:
            for page in pages:
                headers, block = _build_warc_record(page, date)
                record = warc_records.pack_record(headers, block, gzip_level)
                warc.write(record)
                warc_hash.update(record)
                entry = {
                    "url": headers["WARC-Target-URI"],
                    "mime": "warc/revisit" if page["original"] else "text/html",
                    "status": 200,
                    "digest": headers["WARC-Payload-Digest"],
                    "length": len(record),
                    "offset": offset,
                    "filename": posixpath.basename(_WARC_MEMBER),
                }
                index_lines.append(warc_records.format_index_line(timestamp, entry))
                offset += len(record)
        index = "".join(sorted(index_lines)).encode()
        package.writestr(
            zipfile.ZipInfo(_INDEX_MEMBER), index, zipfile.ZIP_DEFLATED, gzip_level
        )
        members = (_WARC_MEMBER, warc_hash, offset), (
            _INDEX_MEMBER,
            hashlib.sha256(index),
            len(index),
        )
        resources = [
            {
                "name": posixpath.basename(path),
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for path, digest, size in members
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(index_lines)


def _build_warc_record(page: dict[str, Any], date: str) -> tuple[dict[str, Any], bytes]:
    sha1 = hashlib.sha1(page["payload"]).digest()
    http_headers = warc_records.build_http_headers(len(page["payload"]))
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, sha1, date),
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": warc_records.format_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
        "Source-Page-ID": page["page_id"],
    }
    if not page["original"]:
        return headers, http_headers + page["payload"]
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], sha1, date),
            "WARC-Refers-To-Target-URI": warc_records.encode_target_uri(
                page["original"]["url"]
            ),
            "WARC-Refers-To-Date": date,
        },
        http_headers,
    )


def _record_id(page: dict[str, Any], sha1: bytes, date: str) -> str:
    """Derive a deterministic id from the capture, so a revisit can reference a response written by another task."""
    capture_key = f"{page['page_id']} {date} {page['url']}".encode() + sha1
    return f"<urn:capture:{hashlib.blake2b(capture_key, digest_size=16).hexdigest()}>"


def _parse_record(raw_record: bytes) -> dict[str, Any]:
    headers, payload = warc_records.unpack_record(raw_record)
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": (
            int(headers["source-page-id"]) if "source-page-id" in headers else None
        ),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
    }


def _read_index_entries(package: str) -> Iterator[dict[str, Any]]:
    with open_on_executor(package) as file:
        members = zip_directory.read_directory(file)
        indexes = [
            member
            for name, member in members.items()
            if name.removesuffix(".gz").endswith((".cdxj", ".cdx"))
        ]
        warc_ranges = {
            name.removeprefix("archive/"): (
                zip_directory.read_data_offset(file, member),
                member.packed_size,
            )
            for name, member in members.items()
            if name.startswith("archive/") and member.method == zip_directory.STORED
        }
        if not indexes:
            raise CorruptFileError(f"{package} has no index")
        for index in indexes:
            chunks = zip_directory.iter_member_chunks(file, index)
            lines = _iter_lines(
                _decompress_gzip_members(chunks)
                if index.name.endswith(".gz")
                else chunks
            )
            for entry in filter(None, map(warc_records.index_fields, lines)):
                start, size = warc_ranges.get(entry["filename"], (0, 0))
                offset, length = int(entry["offset"]), int(entry["length"])
                if not 0 <= offset <= size - length:
                    raise CorruptFileError(
                        f"{package} stores no bytes {offset}+{length} of {entry['filename']}"
                    )
                yield {
                    "package": package,
                    "url": entry.get("url"),
                    "offset": start + offset,
                    "length": length,
                }


def _decompress_gzip_members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members, as used by compressed indexes."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_batches(
    rows: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
