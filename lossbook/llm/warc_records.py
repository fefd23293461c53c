"""Serialise and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the extra field "sl", which stores the member's length so that readers can skip it.
_GZIP_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + 8
_MAX_HEADER_LINE = 1 << 20
_READ_CHUNK_BYTES = 1 << 12


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record. Control characters in headers are percent-encoded to prevent header injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return b"".join(["\r\n".join(escaped).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member whose header stores the member's length."""
    body = zlib.compress(record, 3, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _GZIP_HEADER_PREFIX
        + struct.pack("<II", _GZIP_HEADER_BYTES + len(body), len(record))
        + body
    )


class WarcRecord:
    """A record with parsed ``headers``, keyed by lowercase name, and a lazily read content block."""

    def __init__(self, stream: BinaryIO, offset: int, headers: dict[str, str]):
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no valid Content-Length")
        self.offset, self.headers = offset, headers
        self._stream = stream
        self._unread = int(headers["content-length"])

    def read_block(self) -> bytes:
        """Read the content block. It can be read only once, and only before advancing to the next record."""
        return self._read(self._unread)

    def skip_block(self) -> None:
        """Advance to the end of the content block, seeking if the stream supports it."""
        if self._unread and self._stream.seekable():
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._read(min(self._unread, 1 << 20))

    def _read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise ValueError(f"the record at byte {self.offset} is cut short")
        self._unread -= size
        return data


def scan_records(archive: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield the records that begin in the byte range ``[start, end)``.

    Unread content blocks are skipped. They only need decompressing when a gzip member does not store its length,
    in order to locate the next record.
    """
    archive.seek(start)
    while (offset := archive.tell()) < end and (
        prefix := archive.read(_GZIP_HEADER_BYTES)
    ):
        archive.seek(offset)
        if not prefix.startswith(_GZIP_MAGIC):
            yield from _scan_uncompressed_records(archive, end)
            return
        member = io.BufferedReader(_GzipMemberReader(archive), 512)
        has_length = (
            prefix[3:4] == _GZIP_HEADER_PREFIX[3:4]
            and prefix[10 : len(_GZIP_HEADER_PREFIX)] == _GZIP_HEADER_PREFIX[10:]
        )
        while headers := _read_headers(member, offset):
            yield (record := WarcRecord(member, offset, headers))
            if has_length and (length := int.from_bytes(prefix[-8:-4], "little")):
                if archive.seek(offset + length) > end:
                    raise ValueError(f"the record at byte {offset} is cut short")
                break
            record.skip_block()


def _scan_uncompressed_records(archive: BinaryIO, end: int) -> Iterator[WarcRecord]:
    while True:
        while archive.peek(1)[:1] in (b"\r", b"\n"):
            archive.read(1)
        if (offset := archive.tell()) >= end:
            return
        yield (record := WarcRecord(archive, offset, _read_headers(archive, offset)))
        record.skip_block()


def _read_headers(stream: BinaryIO, offset: int) -> dict[str, str]:
    """Parse the next record's headers (empty at EOF), unfolding lines and joining repeated headers with commas."""
    lines = (
        line.decode(errors="replace")
        for line in iter(lambda: stream.readline(_MAX_HEADER_LINE), b"")
    )
    version = next((line for line in lines if line.strip()), "WARC/")
    if not version.startswith("WARC/"):
        raise ValueError(f"no record begins at byte {offset}")
    headers, name = {}, None
    for line in lines:
        if not line.strip("\r\n"):
            break
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t\r\n")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t\r\n")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the archive's current position."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            chunk = self._inflater.unconsumed_tail or self._archive.read(
                _READ_CHUNK_BYTES
            )
            data = self._inflater.decompress(chunk, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not chunk and not data:
                raise ValueError("the last gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)
