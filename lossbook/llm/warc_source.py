"""The ``warc`` data source, for directories of ``.warc`` and ``.warc.gz`` files on any PyArrow-supported file system.

Each row is one record. Columns omitted from the schema are pruned, and any extra string or integer column maps to the
header of the same name: ``warc_ip_address`` maps to ``WARC-IP-Address``. An integer column is null if its header is not
an integer in the type's range. Predicates on header columns are evaluated before the content block is read.

Options: ``split_bytes``, the target input size per read task; for writes, ``compression`` (``gzip`` or ``none``) and
``file_bytes``. Let ``read_warc`` set ``push_filters``, as it prevents one scan's filters from leaking into the next.
"""

from __future__ import annotations

import itertools
import operator
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BufferedReader
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.llm.warc_records import (
    WarcRecord,
    encode_record,
    gzip_member,
    scan_records,
)

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, content_type string, content_length bigint, "
    "payload_digest string, refers_to string, headers map<string,string>, http_headers string, payload binary, "
    "file string, offset bigint"
)
_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
}
_BLOCK_COLUMNS = {"http_headers", "payload"}
_OTHER_COLUMNS = {"headers", "file", "offset"} | _BLOCK_COLUMNS
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
# Each archive has a sidecar index of record offsets at which readers can split it.
_SPLITS_SUFFIX = ".splits"
_SPLIT_INTERVAL_BYTES = 1 << 20
_UNCOMMITTED_SUFFIX = ".open"
_BATCH_BYTES = 4 << 20


class WarcSource(datasource.DataSource):
    """Reads and writes web archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        reader_cls = (
            FilteringWarcReader
            if self.options.get("push_filters", "false").lower() == "true"
            else WarcReader
        )
        return reader_cls(
            self.options["path"], schema, int(self.options.get("split_bytes", 16 << 20))
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; write with the mode 'append'."
            )
        if compression not in ("gzip", "none"):
            raise ValueError(f"Unknown compression {compression!r}.")
        return WarcWriter(
            self.options["path"],
            compression == "gzip",
            int(self.options.get("file_bytes", 1 << 30)),
        )


class _FileSplit(NamedTuple):
    file: str
    start: int
    end: int


class WarcReader(datasource.DataSourceReader):
    """Plans partitions by file size, and parses each record's headers before reading or skipping its content block."""

    def __init__(self, path: str, schema: StructType, split_bytes: int):
        self._files, self._path = _resolve_filesystem(path)
        self._schema = to_arrow_schema(schema)
        self._split_bytes = split_bytes
        self._headers = {
            name: _header_name(name).lower()
            for name in schema.names
            if name not in _OTHER_COLUMNS
        }
        header_types = {name: self._schema.field(name).type for name in self._headers}
        self._integer_bits = {
            name: dtype.bit_width
            for name, dtype in header_types.items()
            if pa.types.is_integer(dtype)
        }
        self._filters: list[datasource.Filter] = []

    def partitions(self) -> list[datasource.InputPartition]:
        """Plan partitions of about ``split_bytes`` by splitting large files and combining small ones."""
        tasks, task_bytes = [[]], 0
        for split in self._stretches():
            if task_bytes >= self._split_bytes:
                tasks.append([])
                task_bytes = 0
            task_bytes += split.end - split.start
            if tasks[-1] and tasks[-1][-1].file == split.file:
                split = split._replace(start=tasks[-1].pop().start)
            tasks[-1].append(split)
        return [
            datasource.InputPartition([tuple(split) for split in task])
            for task in tasks
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in itertools.chain.from_iterable(
            itertools.starmap(self._rows, partition.value)
        ):
            rows.append(row)
            batch_bytes += 1_000 + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _stretches(self) -> Iterator[_FileSplit]:
        """Yield file splits. Archives without an index are not split, as a payload can look like a record boundary."""
        file_infos = self._files.get_file_info(
            [self._path, self._path + _SPLITS_SUFFIX]
        )
        if file_infos[0].type != FileType.File:
            file_infos = self._files.get_file_info(
                FileSelector(self._path, recursive=True)
            )
        sizes = {info.path: info.size for info in file_infos if info.is_file}
        for file in sorted(
            name
            for name in sizes
            if name.endswith((".warc", ".warc.gz")) or name == self._path
        ):
            split_offsets = []
            if sizes[file] > self._split_bytes and file + _SPLITS_SUFFIX in sizes:
                with self._files.open_input_file(file + _SPLITS_SUFFIX) as index_file:
                    split_offsets = [
                        int(offset) for offset in index_file.read().split()
                    ]
            yield from (
                _FileSplit(file, start, end)
                for start, end in itertools.pairwise([0, *split_offsets, sizes[file]])
            )

    def _rows(self, file: str, start: int, end: int) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with BufferedReader(self._files.open_input_file(file), 1 << 18) as archive:
            try:
                for record in scan_records(archive, start, end):
                    row = {
                        name: record.headers.get(header)
                        for name, header in self._headers.items()
                    }
                    row |= {
                        name: _parse_integer(row[name], bits)
                        for name, bits in self._integer_bits.items()
                    }
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._filters
                    ):
                        row |= {
                            "headers": record.headers,
                            "file": file,
                            "offset": record.offset,
                        }
                        yield row | _parse_record_block(record) if needs_block else row
            except (ValueError, zlib.error) as error:
                raise ValueError(f"The archive {file} is damaged: {error}.") from error


class FilteringWarcReader(WarcReader):
    """A reader that supports predicate pushdown on header columns."""

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for predicate in filters:
            if self._can_decide(predicate):
                self._filters.append(predicate)
            else:
                yield predicate

    def _can_decide(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._can_decide(predicate.child)
        supported_types = (
            *_COMPARISONS,
            datasource.IsNull,
            datasource.IsNotNull,
            datasource.EqualNullSafe,
        )
        return (
            isinstance(predicate, supported_types)
            and ".".join(predicate.attribute) in self._headers
        )


def _evaluate_predicate(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate against a row using SQL three-valued logic."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _parse_record_block(record: WarcRecord) -> dict:
    """Split an HTTP message into its headers and raw body. For non-HTTP records, the whole block is the payload."""
    block = record.read_block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    http_headers, _, body = block.partition(
        b"\r\n\r\n" if block[: block.find(b"\n") + 1].endswith(b"\r\n") else b"\n\n"
    )
    return {"http_headers": http_headers.decode(errors="replace"), "payload": body}


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    files: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes separate staging files for each task attempt, which readers ignore until the job commits."""

    def __init__(self, path: str, compress: bool, file_bytes: int):
        self._files, self._path = _resolve_filesystem(path)
        self._compress = compress
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        self._files.create_dir(self._path)
        chunks = (
            chunk
            for batch in iterator
            for chunk in pa.table(batch).to_batches(max_chunksize=100)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        written_files = []
        for first_record in records:
            file = posixpath.join(
                self._path,
                uuid.uuid4().hex + (".warc.gz" if self._compress else ".warc"),
            )
            self._fill(file, itertools.chain([first_record], records))
            written_files += [file + _SPLITS_SUFFIX, file]
        return _WarcCommitMessage(written_files)

    def commit(self, messages: Sequence[_WarcCommitMessage]) -> None:
        self._files.create_dir(self._path)
        for file in (file for message in messages for file in message.files):
            self._files.move(file + _UNCOMMITTED_SUFFIX, file)

    def abort(self, messages: Sequence[_WarcCommitMessage | None]) -> None:
        for file in (file for message in messages if message for file in message.files):
            self._files.delete_file(file + _UNCOMMITTED_SUFFIX)

    def _encode(self, row: dict) -> bytes:
        headers = {
            _header_name(name): value
            for name, value in row.items()
            if value is not None
            and name not in _OTHER_COLUMNS
            and name != "content_length"
        }
        reserved_names = {"content-length", *map(str.lower, headers)}
        headers |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        http_headers = (
            b""
            if row.get("http_headers") is None
            else row["http_headers"].encode() + b"\r\n\r\n"
        )
        record = encode_record(headers, http_headers + (row.get("payload") or b""))
        return gzip_member(record) if self._compress else record

    def _fill(self, file: str, records: Iterator[bytes]) -> None:
        """Write records until the file reaches its target size, then write its split index."""
        split_offsets, bytes_written = [0], 0
        with self._files.open_output_stream(
            file + _UNCOMMITTED_SUFFIX, buffer_size=1 << 18
        ) as archive:
            for record in records:
                if bytes_written - split_offsets[-1] >= _SPLIT_INTERVAL_BYTES:
                    split_offsets.append(bytes_written)
                bytes_written += archive.write(record)
                if bytes_written >= self._file_bytes:
                    break
        with self._files.open_output_stream(
            file + _SPLITS_SUFFIX + _UNCOMMITTED_SUFFIX
        ) as index_file:
            index_file.write("\n".join(map(str, split_offsets[1:])).encode())


def _header_name(column: str) -> str:
    return _HEADER_NAMES.get(column) or column.replace("_", "-").title()


def _parse_integer(text: str | None, bits: int) -> int | None:
    """Parse a header value as a signed integer of width ``bits``. Return None if it is invalid or out of range."""
    match = re.fullmatch("(-?)0*([1-9][0-9]{0,18}|0)", text or "")
    if not match:
        return None
    number = int(match[1] + match[2])
    return number if -(1 << bits - 1) <= number < 1 << bits - 1 else None


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and path."""
    path = re.sub("^s3[an]:", "s3:", re.sub("^file:(//)?", "", path))
    return (
        FileSystem.from_uri(path)
        if "://" in path
        else (LocalFileSystem(), os.path.abspath(path))
    )
