"""Read JSON files into rows with a ``payload`` column and parse them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.json_values import quote_long_integers
from lossbook.session import materialize, session_settings, spread

_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Variant shredding would change an integer's type to decimal when it is stored alongside decimals.
_PARSING_SETTINGS = {
    _ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.sql.variant.writeShredding.enabled": "false",
}

# Hex patterns for a file's leading bytes: a byte-order mark (BOM), or the zero bytes around its first character.
_ENCODING_SIGNATURES = (
    ("UTF-32LE", "FFFE0000"),
    ("UTF-16LE", "FFFE"),
    ("UTF-16BE", "FEFF"),
    ("UTF-32BE", "0000...."),
    ("UTF-16BE", "00.."),
    ("UTF-32LE", "..000000"),
    ("UTF-16LE", "..00"),
)


def read_payload_files(
    spark: SparkSession, paths: Sequence[str], id_column: str
) -> DataFrame:
    """Return one row per file with ``id_column``, ``file_name``, ``uploaded_ts`` and the ``decode_files`` columns.

    ``uploaded_ts`` is the modification time in the session time zone. The ID is a hash of the path
    and modification time, so it is stable until the file changes.
    """
    source_df = spark.read.format("binaryFile").load(list(paths))
    contents_df = source_df.withColumn(
        "path", F.regexp_replace("path", _SCHEME_AND_HOST, "")
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so they are rejected, not skipped.
    listed_paths = pa.array(
        [unquote(re.sub(_SCHEME_AND_HOST, "", uri)) for uri in source_df.inputFiles()],
        pa.string(),
    )
    empty_files_df = spark.createDataFrame(pa.table({"path": listed_paths})).join(
        contents_df, "path", "left_anti"
    )
    files_df = contents_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).selectExpr(
        f"shiftrightunsigned(xxhash64(path, modificationTime), 1) AS {id_column}",
        "substring_index(path, '/', -1) AS file_name",
        "coalesce(CAST(modificationTime AS TIMESTAMP_NTZ), localtimestamp()) AS uploaded_ts",
        "coalesce(content, X'') AS content",
    )
    return decode_files(files_df)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode binary ``content`` into a string ``payload``, detecting ``encoding`` from the leading bytes.

    One leading BOM is stripped. If decoding fails, ``payload`` is null and the raw bytes are kept in ``undecoded``.
    """

    def decode_strict(contents: pa.Array, encodings: pa.Array) -> pa.Array:
        payloads = []
        for content, encoding in zip(contents, encodings.to_pylist()):
            try:
                payloads.append(
                    (content.as_py() or b"").decode(encoding).removeprefix("\ufeff")
                )
            except UnicodeDecodeError:
                payloads.append(None)
        return pa.array(payloads, pa.string())

    prefix_hex = F.hex(F.substring("content", 1, 4))
    encoding = F.coalesce(
        *(
            F.when(prefix_hex.rlike(f"^({pattern})"), name)
            for name, pattern in _ENCODING_SIGNATURES
        ),
        F.lit("UTF-8"),
    )
    payload = F.arrow_udf(decode_strict, "string")("content", "encoding")
    decoded_df = files_df.withColumn("encoding", encoding).withColumn(
        "payload", payload
    )
    return decoded_df.withColumn(
        "undecoded", F.when(F.isnull("payload"), F.col("content"))
    ).drop("content")


def with_parsed_json(files_df: DataFrame, integers_are_text: bool = False) -> DataFrame:
    """Parse ``payload`` into a variant column ``document``, null unless the entire payload is strictly valid JSON.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the payload
    is wrapped in an array with its own hash appended as a sentinel: the hash is the second element only
    if the payload is exactly one value. With ``integers_are_text``, long integers are quoted to preserve their digits.

    JSON allows duplicate keys (the last value is used), but Spark requires a setting to accept them.
    If it is disabled, it is enabled temporarily and the result is materialized eagerly.
    """
    json_text = (
        quote_long_integers(F.col("payload")) if integers_are_text else F.col("payload")
    )
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.expr("',' || xxhash64(payload) || ']'"))
    )
    is_single_value = "try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(payload)"
    spark = files_df.sparkSession
    allows_duplicate_keys = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF).lower() == "true"
    with session_settings(spark, {} if allows_duplicate_keys else _PARSING_SETTINGS):
        # Use explode so each file is parsed once; a plain column would be re-parsed by every filter on it.
        parsed_df = (
            spread(files_df)
            .withColumn("_sealed", F.explode(F.array(wrapped_json)))
            .selectExpr(
                "* EXCEPT (_sealed)",
                f"if({is_single_value}, variant_get(_sealed, '$[0]'), NULL) AS document",
            )
        )
        return parsed_df if allows_duplicate_keys else materialize(parsed_df)
