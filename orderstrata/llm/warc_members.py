"""Encode and parse WARC records as gzip members (ISO 28500), and find record boundaries from any file offset."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
# Maximum size of a Deflate stored block, which copies payload bytes into the file uncompressed.
STORED_BLOCK_BYTES = 65_535

_INFLATE_BYTES = 8_192
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class GzipMember:
    """The byte range ``offset:end`` of an archive. ``headers`` is None if the range is not a valid record."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""


def format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the start line and headers of a WARC or HTTP message, omitting fields that are None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def content_length(fields: Mapping[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    record = (
        format_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, level, mtime=0)


class ArchiveReader:
    """Reader for an archive with one record per gzip member. Keeps one read buffer and one record in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_offset = b"", 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members that start in the split. Across all splits of a file, each byte is in exactly one member.

        Reading starts at the first confirmed record boundary and stops at the boundary where a later split starts.
        Records that cannot be confirmed because corrupt data closely follows them are read by the preceding split.
        """
        offset = start
        while start > 0 and offset < end and not self._is_confirmed(offset):
            offset = self._next_magic(offset + 1, end)
        if offset >= end:
            return
        while offset < self._size and (offset < end or not self._is_confirmed(offset)):
            member = self._record_at(offset) or self._damage_at(offset)
            yield member
            offset = member.end

    def _is_confirmed(self, offset: int) -> bool:
        """Return whether ``offset`` starts a top-level record, rather than one from an archive nested in a payload.

        Nested records can appear verbatim only within one stored block, so a longer run of valid records is top-level.
        """
        position = offset
        while position < self._size and position - offset <= STORED_BLOCK_BYTES:
            member = self._record_at(position)
            if member is None:
                return False
            position = member.end
        return True

    def _record_at(self, offset: int) -> GzipMember | None:
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        record = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _INFLATE_BYTES)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                record[: len(_VERSION_PREFIX)]
            ):
                return None
            position += len(compressed) - len(decompressor.unused_data)
        headers, body = parse_message(bytes(record))
        length = content_length(headers)
        if (
            length is None
            or length > len(body)
            or body[length:].strip()
            or "warc-type" not in headers
        ):
            return None
        return GzipMember(offset, position, headers, body[:length])

    def _damage_at(self, offset: int) -> GzipMember:
        end = self._next_magic(offset + 1, self._size)
        while end < self._size and self._record_at(end) is None:
            end = self._next_magic(end + 1, self._size)
        return GzipMember(offset, end)

    def _next_magic(self, offset: int, limit: int) -> int:
        """Return the position of the first gzip magic bytes in ``[offset, limit)``, or ``limit`` if there are none."""
        for position in range(offset, limit, _INFLATE_BYTES):
            index = self._read(position, _INFLATE_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if index >= 0:
                return min(position + index, limit)
        return limit

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        if (
            not self._buffer_offset
            <= offset
            <= self._buffer_offset + len(self._buffer) - count
        ):
            self._buffer, self._buffer_offset = (
                self._file.read_at(min(READ_BYTES, self._size - offset), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_offset : offset - self._buffer_offset + count
        ]
