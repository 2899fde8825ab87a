"""Tests for ZIP directories, WARC records, and the archive round trip. All pages and corrupt files are synthetic."""

import gzip
import io
import json
import zipfile
from datetime import datetime
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import decode

from tests.support.comparing import assert_matches_sql, assert_rows
from wellstrata.llm import warc_records, zip_directory
from wellstrata.llm.duckdb_sql import ARCHIVED_RECORDS
from wellstrata.llm.queries import archive_round_trip
from wellstrata.llm.task_files import CorruptFileError, write_task_files
from wellstrata.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from wellstrata.sources.literals import literal_table

MEMBERS = {
    "first": b"stored bytes",
    "字/second": bytes(range(256)) * 3000,
    "empty": b"",
}


def zip_members(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def unzip_members(package: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(package)
    members = zip_directory.read_directory(file)
    return {
        name: b"".join(zip_directory.iter_member_chunks(file, member))
        for name, member in members.items()
    }


def test_archive_round_trip_matches_sql(spark, on_all_corpora):
    on_all_corpora(
        lambda folder: assert_matches_sql(
            archive_round_trip(spark, folder), ARCHIVED_RECORDS, folder
        )
    )


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 100, 0])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    package = zip_members(
        MEMBERS,
        deflated=["字/second"],
        comment=b"PK\x05\x06 is no record, only text in a comment",
    )
    assert (b"PK\x06\x06" in package) == (limit <= 100)
    assert unzip_members(package) == MEMBERS
    assert unzip_members(zip_members({})) == {}


def test_reads_members_at_offsets_beyond_4_gib(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        member = zip_directory.read_directory(file)["far"]
        assert member.header_offset == 5 << 30 and list(
            zip_directory.iter_member_chunks(file, member)
        ) == [b"away"]


def test_corrupt_zip_or_warc_record_raises():
    package = zip_members(MEMBERS)
    for corrupted in (
        b"",
        package[:-5],
        package[40:],
        package.replace(b"stored bytes", b"stolen bytes"),
    ):
        with pytest.raises(CorruptFileError):
            unzip_members(corrupted)
    record = warc_records.pack_record(
        {"WARC-Payload-Digest": warc_records.format_digest(bytes(20))}, b"page", 1
    )
    for corrupted in (record, record[:-3], b"no record"):
        with pytest.raises(CorruptFileError):
            warc_records.unpack_record(corrupted)


@pytest.mark.parametrize("body", [b"2;x=1\r\npa\r\n3\r\nge!\r\n0\r\n\r\n", b"page!"])
def test_decodes_chunked_http_responses(body):
    for digest_input in (body, b"page!"):
        headers = {
            "Content-Type": "application/http",
            "WARC-Payload-Digest": f"sha1:{sha1(digest_input).hexdigest()}",
        }
        record = warc_records.pack_record(
            headers, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body, 1
        )
        assert warc_records.unpack_record(record)[1] == b"page!"


def test_packages_are_interoperable_and_round_trip_payloads(
    spark, many_partitions, tmp_path
):
    html = "é" * 500
    folder = tmp_path / "with space%20"
    rows = [
        (1, "http://a.example", html),
        (None, None, html),
        *2 * [(2, "http://b.example", html)],
        (3, "x", None),
    ]
    pages_df = literal_table(spark, rows, "page_id long, url string, html string")
    write_archives(pages_df, str(folder), datetime(2026, 1, 2))
    packages = map(zipfile.ZipFile, folder.glob("*.wacz"))
    warcs = b"".join(
        gzip.decompress(package.read("archive/data.warc.gz")) for package in packages
    )
    assert (warcs.count(b"WARC-Type: revisit"), warcs.count(html.encode())) == (2, 2)

    index_df = read_index(spark, list_packages(spark, str(folder)))
    resolved_df = resolve_revisits(
        read_records(index_df), html=decode("payload", "UTF-8")
    )
    expected = [
        (1, 2, html),
        (None, 2, html),
        (2, None, html),
        (2, None, html),
        (3, None, ""),
    ]
    assert_rows(resolved_df.select("page_id", "refers_to", "html"), expected)
    assert_rows(
        read_records(index_df.filter("url = 'x'")).select("page_id", "date"),
        [(3, "2026-01-02T00:00:00Z")],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(folder), datetime(2026, 1, 2))


def test_reads_only_indexed_byte_ranges_from_third_party_package(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:note\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    entry = json.dumps(
        {
            "url": "urn:note",
            "filename": "two.warc",
            "offset": "9",
            "length": str(len(record)),
        }
    )
    index = gzip.compress(b'!meta 0 {"format": "cdxj"}\n') + gzip.compress(
        f"urn:note 2026 {entry}".encode()
    )
    members = {
        "archive/one.warc": b"unread",
        "archive/two.warc": b"not WARC " + record,
        "indexes/all.cdx.gz": index,
    }
    (tmp_path / "foreign.zip").write_bytes(zip_members(members))
    records_df = read_records(read_index(spark, list_packages(spark, str(tmp_path))))
    assert_rows(
        records_df.select("record_type", "page_id", "payload"),
        [("resource", None, b"hello")],
    )


def test_failed_task_attempt_leaves_no_partial_file(spark, tmp_path):
    def flaky_write(batches, stream):
        stream.write(b"begin ")
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        stream.write(b"end")
        return {"rows": sum(map(len, batches))}

    entries = write_task_files(
        spark.range(0, 10, 1, 2), str(tmp_path), ".txt", flaky_write
    )
    assert [entry["rows"] for entry in entries] == [5, 5]
    assert [path.read_bytes() for path in tmp_path.glob("part-*")] == 2 * [b"begin end"]
