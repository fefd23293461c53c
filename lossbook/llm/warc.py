"""Archive web pages as WARC files with deduplicated payloads, and read archives as DataFrames."""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.warc_source import SCHEMA, WarcSource
from lossbook.operators.skew import lookup_join
from lossbook.session import materialize, temporary_tables

PUSHDOWN_CONF_KEY = "spark.sql.python.filterPushdown.enabled"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    schema: str = SCHEMA,
    **options: str,
) -> DataFrame:
    """Read the WARC records at ``path`` that match ``where``, with the columns in ``schema``.

    If ``PUSHDOWN_CONF_KEY`` is enabled in the session, header predicates are pushed down to the reader, which skips
    decoding non-matching payloads. A directory without archives returns no rows; a corrupt archive raises an error.
    """
    spark.dataSource.register(WarcSource)
    use_pushdown = (
        where is not None and spark.conf.get(PUSHDOWN_CONF_KEY).lower() == "true"
    )
    records = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(push_filters=use_pushdown, **options)
        .load(path)
    )
    if where is None:
        return records
    # Spark reuses the filters last pushed into a loaded source for all later scans. Filters on a generator's output
    # cannot be pushed below it, so inline() acts as a pushdown barrier and the reader only receives this filter.
    return records.filter(where).select(F.inline(F.array(F.struct("*"))))


def write_warc(records: DataFrame, path: str, **options: str) -> None:
    """Append rows in the ``read_warc`` format to a directory of archives. Null headers are omitted."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format(WarcSource.name()).options(**options).mode("append").save(path)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    **options: str,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, with the UTC timestamp ``captured_at``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a ``response``, and the others become
    ``revisit`` records that reference it. The id is stored in the ``Page-Id`` header. A null URL defaults to
    ``about:blank``, a page with a null id is always a response, and duplicate rows are written once per occurrence.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        payload.alias("payload"),
    )
    pages = pages.withColumn("sha1", F.sha1("payload"))
    with temporary_tables(pages.sparkSession):
        joined = pages.join(
            _find_revisits(pages, min_revisit_bytes), ["page_id", "sha1"], "left"
        )
        is_revisit = F.col("original").isNotNull()
        http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        records = joined.select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id", captured_at).alias("record_id"),
            F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias(
                "target_uri"
            ),
            F.concat(F.lit("sha1:"), hex_to_base32(F.col("sha1"))).alias(
                "payload_digest"
            ),
            F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
            F.when(is_revisit, _record_id("original", captured_at)).alias("refers_to"),
            "page_id",
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.concat(F.lit(http_headers), F.length("payload").cast("string")).alias(
                "http_headers"
            ),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
        write_warc(records, path, **options)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """List the pages written by ``archive_pages``, computing sizes and digests from stored bytes rather than headers.

    Returns one row per record with ``page_id``, the ``payload_bytes`` and ``payload_digest`` of its own or referenced
    payload, ``record_type``, and ``refers_to``: the id of the page that stores a revisit's payload. The size, digest
    and reference are null for a revisit whose response is missing.
    """
    base_schema = "record_type string, record_id string, page_id bigint, "
    responses = read_warc(
        spark, path, "record_type = 'response'", base_schema + "payload binary"
    )
    with_stats = responses.selectExpr(
        "*", "bigint(length(payload)) AS payload_bytes", "sha1(payload) AS sha1"
    )
    responses = materialize(
        with_stats.withColumn("payload_digest", hex_to_base32(F.col("sha1"))).drop(
            "payload", "sha1"
        )
    )
    revisits = materialize(
        read_warc(
            spark, path, "record_type = 'revisit'", base_schema + "refers_to string"
        )
    )

    payload_lookup = responses.selectExpr(
        "record_id AS refers_to",
        "page_id AS original",
        "payload_bytes",
        "payload_digest",
    )
    resolved = lookup_join(revisits, payload_lookup.distinct(), ["refers_to"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return responses.selectExpr(*columns, "bigint(NULL) AS refers_to").union(
        resolved.select(*columns, "original")
    )


def hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-character hex digest to 32 Base32 characters, 40 bits at a time."""
    parts = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*parts),
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to their ``original``. Only digests are grouped, to avoid shuffling payloads on a hot key."""
    digests = materialize(
        pages.filter(F.length("payload") >= min_bytes)
        .select("page_id", "sha1")
        .distinct()
    )
    originals = digests.groupBy("sha1").agg(
        F.min("page_id").alias("original"), F.count("page_id").alias("pages")
    )
    duplicates = lookup_join(
        digests, originals.filter("pages > 1").drop("pages"), ["sha1"]
    )
    return materialize(duplicates.filter("page_id != original"))


def _record_id(page_id_col: str, captured_at: datetime) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    digest = F.md5(
        F.concat_ws(
            " ",
            F.lit(captured_at.isoformat()),
            F.col(page_id_col).cast("string"),
            "sha1",
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
