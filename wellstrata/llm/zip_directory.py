"""Locate the members of a ZIP or ZIP64 file using range reads, following PKWARE's APPNOTE specification."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from wellstrata.llm.task_files import CorruptFileError

STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_IN_ZIP64_FIELD, _ZIP64_FIELD_ID = 0xFFFFFFFF, 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_CHUNK_BYTES = 1 << 18


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise CorruptFileError(f"Expected the ZIP record {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)


# Layouts of the fixed-size part of each ZIP record. Unused fields are skipped as padding.
_END = _RecordLayout(b"PK\x05\x06", "<10xHIIH")
_END_LOCATOR_64 = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_END_64 = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


class Member(NamedTuple):
    name: str
    method: int
    crc32: int
    packed_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Return the members keyed by name. Only the file's tail and its central directory are read."""
    num_entries, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = {}
    for _ in range(num_entries):
        (
            flags,
            method,
            crc32,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = _CENTRAL_HEADER.fields(directory, pos)
        name_start = pos + _CENTRAL_HEADER.size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptFileError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset],
            directory[extra_start : extra_start + lengths[1]],
        )
        members[name] = Member(name, method, crc32, compressed_size, header_offset)
    return members


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its central directory entry."""
    name_size, extra_size = _LOCAL_HEADER.fields(
        read_range(file, member.header_offset, _LOCAL_HEADER.size)
    )
    return member.header_offset + _LOCAL_HEADER.size + name_size + extra_size


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's decompressed content in chunks, verifying its CRC after the last one."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptFileError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start, crc32 = read_data_offset(file, member), 0
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress
        if member.method == DEFLATED
        else bytes
    )
    for bytes_read in range(0, member.packed_size, _CHUNK_BYTES):
        chunk = decompress(
            read_range(
                file,
                start + bytes_read,
                min(_CHUNK_BYTES, member.packed_size - bytes_read),
            )
        )
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise CorruptFileError(f"{member.name} fails its checksum")


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or offset + length > file.size():
        raise CorruptFileError(
            f"Bytes {offset} to {offset + length} lie outside the file"
        )
    return file.read_at(length, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(file.size(), _END_LOCATOR_64.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature. The real end record is the one whose comment ends at EOF.
    pos = len(tail) - _END.size + 1
    while (
        pos > 0
        and (pos := tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)) >= 0
    ):
        *directory_fields, comment_size = _END.fields(tail, pos)
        if pos + _END.size + comment_size != len(tail):
            continue
        locator_pos = pos - _END_LOCATOR_64.size
        if locator_pos < 0 or not tail.startswith(
            _END_LOCATOR_64.signature, locator_pos
        ):
            return tuple(directory_fields)
        (offset,) = _END_LOCATOR_64.fields(tail, locator_pos)
        return _END_64.fields(read_range(file, offset, _END_64.size))
    raise CorruptFileError("The file has no ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Read the values that overflowed 32 bits from the ZIP64 extra field, which stores only those values."""
    num_overflowed = values.count(_IN_ZIP64_FIELD)
    pos = 0
    if not num_overflowed:
        return values
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD_ID and 8 * num_overflowed <= min(
            size, len(extra) - pos - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflowed}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        pos += 4 + size
    raise CorruptFileError("A directory entry lacks its ZIP64 field")
