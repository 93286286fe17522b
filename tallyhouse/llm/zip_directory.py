"""Locate and read ZIP members using byte-range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyarrow import NativeFile

STORED, DEFLATED = 0, 8

# (signature, struct format) for each record type. The formats skip unused fields.
_EOCD = b"PK\x05\x06", "<4xHH2xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<16xII8xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<8xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_READ_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support byte-range reads."""


class ZipMember(NamedTuple):
    """A ZIP entry, where ``method`` is the compression method and ``size`` the compressed size."""

    name: str
    method: int
    crc: int
    size: int
    header_offset: int


def list_members(archive: NativeFile) -> list[ZipMember]:
    """List the central directory entries without reading member contents."""
    entry_count, size, offset = _find_central_directory(archive)
    directory = archive.read_at(size, offset)
    members = []
    pos = 0
    for _ in range(entry_count):
        fields, pos = _parse_record(_CENTRAL_HEADER, directory, pos)
        flags, method, crc, size, uncompressed_size, *lengths, header_offset = fields
        name, extra, _ = struct.unpack_from(
            "{}s{}s{}s".format(*lengths), directory, pos
        )
        pos += sum(lengths)
        if flags & _ENCRYPTED:
            raise ArchiveError("the archive is encrypted")
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        members.append(ZipMember(name, method, crc, size, header_offset))
    return members


def content_offset(archive: NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Reads the local header, as its length is stored only there."""
    header = archive.read_at(_record_size(_LOCAL_HEADER), member.header_offset)
    lengths, fixed_size = _parse_record(_LOCAL_HEADER, header)
    return member.header_offset + fixed_size + sum(lengths)


def read_member(archive: NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = content_offset(archive, member)
    crc = 0
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.size, _READ_BYTES):
        chunk = archive.read_at(
            min(_READ_BYTES, member.size - bytes_read), start + bytes_read
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ArchiveError(f"{member.name} fails its CRC")


def _find_central_directory(archive: NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        archive.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_EOCD) + _MAX_COMMENT_BYTES,
    )
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    # The signature can also appear in the ZIP comment. The real EOCD's comment ends exactly at EOF.
    pos = max(tail_size - _record_size(_EOCD) + len(_EOCD[0]), 0)
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        (*fields, comment_length), record_end = _parse_record(_EOCD, tail, pos)
        if record_end + comment_length == tail_size:
            break
    else:
        raise ArchiveError("there is no end of a central directory")
    locator_pos = pos - _record_size(_ZIP64_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (offset,), _ = _parse_record(_ZIP64_LOCATOR, tail, locator_pos)
        fields, _ = _parse_record(
            _ZIP64_EOCD, archive.read_at(_record_size(_ZIP64_EOCD), offset)
        )
    disk_number, start_disk, entry_count, size, offset = fields
    if disk_number or start_disk or offset + size > archive.size():
        raise ArchiveError("the central directory lies outside this file")
    return entry_count, size, offset


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Resolve sentinels from the ZIP64 extra field, which holds only values overflowing 32 bits."""
    if _ZIP64_SENTINEL not in values:
        return values
    pos = 0
    while pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID and length >= 8 * values.count(
            _ZIP64_SENTINEL
        ):
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + length
    raise ArchiveError("a member lacks its ZIP64 field")


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _parse_record(
    record_spec: tuple[bytes, str], data: bytes, pos: int = 0
) -> tuple[tuple, int]:
    """Parse the record at ``pos`` and return its fields and end offset."""
    signature, struct_format = record_spec
    if not data.startswith(signature, pos) or pos + _record_size(record_spec) > len(
        data
    ):
        raise ArchiveError(f"a record with the signature {signature!r} is missing")
    return struct.unpack_from(struct_format, data, pos), pos + _record_size(record_spec)
