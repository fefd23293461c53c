"""Parse uploaded batch files of the form ``{"batchdata": [request, ...]}``. Other keys are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.json_values import (
    as_boolean,
    as_list,
    as_text,
    as_text_list,
    get_field,
)
from lossbook.session import spread
from lossbook.sources.files import decode_files, with_parsed_json

UPLOAD_REQUEST_KEY = ("upload_id", "set_id")


def validate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Add a rejection reason (``refusal``) for invalid uploads and a ``request_count`` for valid ones."""
    request_count = F.array_size("requests").alias("request_count")
    return _parse_uploads(uploads_df).select(
        *uploads_df.columns, "refusal", request_count
    )


def read_batch_requests(uploads_df: DataFrame) -> DataFrame:
    """Return one unvalidated row per request in each accepted upload; ``set_id`` is its zero-based position.

    A non-object element or a value of the wrong type produces nulls in that row only.
    """
    exploded_df = _parse_uploads(uploads_df).selectExpr(
        "upload_id", "uploaded_ts", "posexplode(requests) AS (position, request)"
    )
    # Repartition to avoid skew: one file may hold a large share of all requests.
    return spread(exploded_df).select(
        "upload_id",
        *_batch_request_columns(F.col("request"), F.col("position")),
        "uploaded_ts",
    )


def decode_batch_files(files_df: DataFrame) -> DataFrame:
    """Parse each upload's raw ``content`` into ``encoding`` and ``requests``, or set ``refusal`` if it is invalid."""
    requests = F.transform(
        "requests",
        lambda request, position: F.struct(*_batch_request_columns(request, position)),
    )
    encoding = F.when(F.isnull("refusal"), F.col("encoding"))
    return (
        _parse_uploads(decode_files(files_df))
        .withColumns({"encoding": encoding, "requests": requests})
        .drop("document")
    )


def request_columns(
    request: Column, position: Column, numbers_key: str
) -> list[Column]:
    """Build the columns common to all request file formats from a JSON request and its position in the file."""
    return [
        position.cast("bigint").alias("set_id"),
        as_text_list(get_field(request, numbers_key)).alias("grpnums"),
        *(
            as_text(get_field(request, name)).alias(name)
            for name in ("fromdate", "thrudate", "title")
        ),
        as_boolean(get_field(request, "runSeparate")).alias("run_separate"),
    ]


def _batch_request_columns(request: Column, position: Column) -> list[Column]:
    return [
        *request_columns(request, position, "grpnums"),
        as_text(get_field(request, "reportType")).alias("report_type"),
    ]


def _parse_uploads(uploads_df: DataFrame) -> DataFrame:
    is_json_file = F.col("file_name").rlike(r"(?i)\.json\z")
    requests = F.when(is_json_file, as_list(get_field("document", "batchdata")))
    rejection_reason = (
        F.when(~is_json_file, "bad_extension")
        .when(F.isnull("document"), "bad_json")
        .when(requests.isNull(), "no_batch_list")
    )
    return with_parsed_json(uploads_df, integers_are_text=True).withColumns(
        {"requests": requests, "refusal": rejection_reason}
    )
