"""Detect licences by hashing normalized text, using only native DataFrame operations.

Normalization roughly follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, comment
markers, copyright lines and spelling variants. Each full text is looked up by its digest, as is each paragraph and
line, because notices are usually embedded in a longer document. Matching is exact after normalization: changing
even one word makes it a different licence, which will not match.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LONG_TEXT_DIGESTS,
    iter_license_texts,
)
from lossbook.session import materialize

SCOPES = ("text", "paragraph", "line")

# Maps spelling variants to their canonical form. Applied as substring replacements after whitespace is removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line up to any "all rights reserved", or just the first sentence of a very long line. Wrapped
# licence text can also start a line with "copyright"; the negative lookahead excludes those lines by the next word.
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+(?:©|\(c\) *\d{4}|copyright\b[ :]*+"
    r"(?!(?:notices?|holders?|owners?|licen[cs]es?|laws?|statements?|interest|and|or|in|on|to)\b)[^\s.,;])"
    r"(?:.{0,200}?(?=all rights reserved|$)|.{0,200}?\. )"
)
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Return each ``license_id`` with the ``digest`` of its normalized ``text``, dropping rows missing either."""
    normalized = _normalize_lines(texts, "license_id").select(
        "license_id", _join_normalized_lines(F.col("lines")).alias("piece")
    )
    return normalized.select("license_id", _digest_column("piece")).dropna()


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Load the catalogue of common licences and notices. To extend it, union it with ``build_catalogue`` output."""
    texts, digests = (
        spark.createDataFrame(
            pa.table(list(map(list, zip(*pairs))), ["license_id", name])
        )
        for name, pairs in (
            ("text", iter_license_texts()),
            ("digest", LONG_TEXT_DIGESTS.items()),
        )
    )
    return build_catalogue(texts).union(digests)


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match text, paragraph and line digests against ``catalogue``, which defaults to the built-in catalogue.

    Returns one row per ``doc_id``, with the sorted ``licenses`` found and the ``digest`` of the full normalized
    text. ``license_id`` is the primary match, and ``scope`` is the entry of ``SCOPES`` it matched at. Licences rank
    above a bare "all rights reserved", with ties broken by widest scope and then alphabetically. Both columns are
    null if nothing matches. Text that is null or has no letters or digits never matches and has a null digest.
    """
    catalogue = (
        load_builtin_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    known_digests = materialize(
        catalogue.select("license_id", "digest").distinct().hint("rebalance")
    )

    segments_by_scope = F.array(
        F.array("lines"), F.split("lines", "\n\n+"), F.split("lines", "\n+")
    )
    segments = (
        _normalize_lines(documents, "doc_id")
        .select("doc_id", F.posexplode_outer(segments_by_scope).alias("rank", "pieces"))
        .select("doc_id", "rank", F.explode_outer("pieces").alias("piece"))
        .select("doc_id", "rank", _join_normalized_lines(F.col("piece")).alias("piece"))
    )
    matches = segments.select("doc_id", "rank", _digest_column("piece")).join(
        known_digests, "digest", "left"
    )
    match_priority = F.struct(
        F.col("license_id") == ALL_RIGHTS_RESERVED, "rank", "license_id"
    )
    matches_by_doc = (
        matches.filter("rank = 0 OR license_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("license_id").isNotNull(), match_priority)).alias(
                "main"
            ),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
            F.min(F.when(F.col("rank") == 0, F.col("digest"))).alias("digest"),
        )
    )
    scope = F.get(F.lit(list(SCOPES)), F.col("main.rank")).alias("scope")
    # When the full text matches a licence, "all rights reserved" is just part of its copyright notice.
    is_full_text_license = (F.col("main.rank") == 0) & (
        F.col("main.license_id") != ALL_RIGHTS_RESERVED
    )
    licenses = F.when(
        is_full_text_license, F.array_remove("licenses", ALL_RIGHTS_RESERVED)
    ).otherwise(F.col("licenses"))
    return matches_by_doc.select(
        "doc_id", "main.license_id", scope, licenses.alias("licenses"), "digest"
    )


def _normalize_lines(df: DataFrame, key_column: str) -> DataFrame:
    """Normalize ``text`` into ``lines``: lowercase, strip copyright lines, and keep letters, digits and newlines."""
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    text = F.replace(
        F.regexp_replace(text, _COPYRIGHT_LINE, ""), F.lit("&"), F.lit("and")
    )
    return df.select(
        key_column,
        F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "").alias(
            "lines"
        ),
    )


def _join_normalized_lines(lines: Column) -> Column:
    """Concatenate normalized lines and standardize spelling. Remove "all rights reserved" unless it ends the text."""
    text = F.regexp_replace(
        F.replace(lines, F.lit("\n")), f"{_RIGHTS_RESERVED_TEXT}(?!$)", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _digest_column(column: str) -> Column:
    return F.when(F.col(column) != "", F.sha2(column, 256)).alias("digest")
