"""Test WARC round trips, third-party archives, filter pushdown and column pruning."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from lossbook.llm import queries
from lossbook.llm.corpus import read_table
from lossbook.llm.warc import (
    PUSHDOWN_CONF_KEY,
    archive_pages,
    list_archived_pages,
    read_warc,
)
from lossbook.llm.warc_records import encode_record, gzip_member, scan_records
from lossbook.llm.warc_source import FilteringWarcReader, WarcWriter
from lossbook.session import session_settings
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import NOW, values

PAGE_SCHEMA = "page_id bigint, url string, html string"
# These records, the injected header and the corrupt archives below are synthetic test data.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nhi\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-IP-Address: 192.0.2.1\r\nNote: one\r\n two\r\n"
    b"Content-Type: application/http\r\ncontent-length: 27\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbo\r\n\r\ndy\r\n\r\n",
]
PAGES = [
    (5, "http://example.org/a", "<p>é</p>"),
    (2, "http://example.org/b\r\nWARC-Type: forged", "<p>é</p>"),
    *[(9, None, "<p>é</p>")] * 2,
    *[(-1, "http://example.org/c", None)] * 2,
    (3, "http://example.org/d", ""),
    (4, "http://example.org/nested", "\r\n\r\n" + THIRD_PARTY_RECORDS[1].decode()),
    (6, "http://example.org/long", generate_text(1, 300_000)),
    (None, "http://example.org/e", "<p>é</p>"),
]


def reference_listing(pages, min_bytes=0):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        )
        is_revisit = page_id not in (None, canonical_id) and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, refers_to = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        rows.append(
            {
                "id": page_id,
                "bytes": len(payload),
                "digest": digest,
                "kind": record_type,
                "original": refers_to,
            }
        )
    return values(rows)


def read_partitions_locally(path, schema, *filters, split_bytes=1 << 20):
    """Run a scan in the current process and return one list of rows per input partition."""
    reader = FilteringWarcReader(str(path), StructType.fromDDL(schema), split_bytes)
    assert list(reader.pushFilters(list(filters))) == []
    partition_batches = map(reader.read, reader.partitions())
    return [
        [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        for batches in partition_batches
    ]


@pytest.mark.parametrize(("compression", "min_bytes"), [("gzip", 0), ("none", 1)])
def test_pages_round_trip_through_archives(spark, output, compression, min_bytes):
    pages = with_clashing_columns(spark.createDataFrame(PAGES, PAGE_SCHEMA).coalesce(2))
    archive_pages(pages, output, NOW, min_bytes, compression=compression)
    assert values(list_archived_pages(spark, output)) == reference_listing(
        PAGES, min_bytes
    )

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output).glob("*.warc.gz")
    )
    archive_bytes += b"".join(file.read_bytes() for file in Path(output).glob("*.warc"))
    assert archive_bytes.count("<p>é</p>".encode()) == 2
    assert (
        b"WARC-Date: 2025-08-15T09:30:00Z\r\n" in archive_bytes
        and b"/b%0D%0AWARC-Type: forged\r\n" in archive_bytes
    )


def test_empty_table_produces_empty_archive(spark, output):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA).coalesce(1), output, NOW)
    assert values(read_warc(spark, output)) == []


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("per_record", "per_file"),
    [(bytes, bytes), (gzip.compress, bytes), (bytes, gzip.compress)],
)
def test_reads_and_filters_third_party_archives(tmp_path, per_record, per_file):
    (tmp_path / "crawl.warc.gz").write_bytes(
        per_file(b"".join(map(per_record, THIRD_PARTY_RECORDS)))
    )
    schema = "record_type string, warc_ip_address string, note string, content_length int, payload binary"
    warcinfo = ("warcinfo", None, None, 3, b"hi\n")
    response = ("response", "192.0.2.1", "one two", 27, b"bo\r\n\r\ndy")
    assert read_partitions_locally(tmp_path, schema) == [[warcinfo, response]]
    for predicate, expected in [
        (datasource.GreaterThan(("content_length",), 4), [response]),
        (datasource.Not(datasource.StringStartsWith(("note",), "two")), [response]),
        (datasource.Not(datasource.In(("record_type",), ("request", None))), []),
        (datasource.Not(datasource.EqualNullSafe(("note",), "one two")), [warcinfo]),
        (datasource.IsNull(("warc_ip_address",)), [warcinfo]),
    ]:
        assert read_partitions_locally(
            tmp_path / "crawl.warc.gz", schema, predicate
        ) == [expected]


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_member = bytearray(
        gzip_member(
            encode_record({"WARC-Type": "resource"}, generate_text(1, 50_000).encode())
        )
    )
    corrupt_member[-2_000:] = bytes(2_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(encode_record({"WARC-Type": "metadata"}, b"fine"))
    )
    assert values(
        read_warc(
            spark, str(tmp_path), "record_type != 'resource' AND length(payload) > 0"
        ),
        "payload",
    ) == [b"fine"]
    assert read_partitions_locally(tmp_path, "record_type string") == [
        [("resource",), ("metadata",)]
    ]
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_partitions_locally(tmp_path, "payload binary")


@pytest.mark.parametrize("pushdown", ["true", "false"])
def test_filters_do_not_leak_between_scans(spark, tmp_path, pushdown):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    with session_settings(spark, {PUSHDOWN_CONF_KEY: pushdown}):
        records = read_warc(spark, str(tmp_path), "content_length > 0")
        assert values(records.filter("record_type = 'warcinfo'"), "offset") == [0]
        assert values(records, "offset") == [0, len(THIRD_PARTY_RECORDS[0])]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("compress", [True, False])
def test_large_files_are_split_and_uncommitted_writes_are_ignored(tmp_path, compress):
    rows = [
        (page_id, random.Random(page_id).randbytes(100_000)) for page_id in range(70)
    ]
    batch = pa.record_batch(list(map(list, zip(*rows))), ["page_id", "payload"])
    writer = WarcWriter(str(tmp_path), compress, file_bytes=4_000_000)
    writer.write(iter([batch[:5]]))
    assert read_partitions_locally(tmp_path, "page_id bigint") == [[]]
    writer.commit([writer.write(iter([batch]))])

    assert len([*tmp_path.glob("*.warc"), *tmp_path.glob("*.warc.gz")]) == 2
    partitions = read_partitions_locally(tmp_path, "page_id bigint, payload binary")
    assert (
        len(partitions) >= 6
        and sorted(row for partition in partitions for row in partition) == rows
    )
    assert (
        len(read_partitions_locally(tmp_path, "page_id bigint", split_bytes=10**9)) == 1
    )


@pytest.mark.parametrize("wrap", [bytes, gzip.compress, gzip_member])
def test_truncated_archive_raises_error(wrap):
    content = wrap(
        encode_record({"WARC-Type": "resource"}, generate_text(1, 5_000).encode())
    )[:-50]
    with pytest.raises(ValueError, match="cut short"):
        list(scan_records(io.BufferedReader(io.BytesIO(content)), 0, len(content)))


def test_archived_pages_query_matches_reference(spark, tiny_folder):
    actual = queries.archived_pages(spark, tiny_folder)
    assert actual.columns == [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert values(actual) == reference_listing(
        values(read_table(spark, tiny_folder, "pages"))
    )


def test_invalid_or_out_of_range_integer_headers_are_null(spark, tmp_path):
    header_values = ["-0007", 2**31 - 1, 2**31, -(2**63), 2**63, "9" * 5_000, "1e3"]
    records = (
        encode_record({"Small": value, "Large": value}, b"") for value in header_values
    )
    (tmp_path / "numbers.warc").write_bytes(b"".join(records))
    expected = [
        (-7, -7),
        (2**31 - 1, 2**31 - 1),
        (None, 2**31),
        (None, -(2**63)),
        *[(None, None)] * 3,
    ]
    assert read_partitions_locally(tmp_path, "small int, large bigint") == [expected]
