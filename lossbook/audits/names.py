"""Fuzzy matching of family names to detect employers that may be split across reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import STATE_CODE, ascii_upper
from lossbook.operators.families import filter_not_null
from lossbook.operators.similarity import similar_sets
from lossbook.operators.skew import ROWS_PER_SALT, hot_keys, lookup_join, salted_join
from lossbook.session import materialize_and_measure


def find_similar_family_names(control: DataFrame) -> DataFrame:
    """Find pairs of families whose names have a trigram similarity of at least 0.8.

    Similarity scores are exact. Pairs with identical trigram sets are always found; about 1 in 2,000
    pairs at the threshold is missed. Trigram sets are deduplicated before the similarity search, so
    duplicate names add no comparisons.
    """
    family_trigrams = _extract_family_trigrams(control)
    trigram_sets = family_trigrams.groupBy("tokens").agg(
        F.min("grpuid").alias("id"), F.count("*").alias("copies")
    )
    families, metrics = materialize_and_measure(
        lookup_join(family_trigrams, trigram_sets, ["tokens"]), copies=F.max("copies")
    )
    representatives = families.filter("grpuid = id")
    similar_pairs = similar_sets(representatives.select("id", "tokens")).union(
        representatives.filter("copies > 1").selectExpr("id", "id AS other_id", "1D")
    )

    hot_ids = (
        hot_keys(families, "id") if (metrics["copies"] or 0) > ROWS_PER_SALT else None
    )
    left_expanded = salted_join(
        families.selectExpr("id", "grpuid AS a"), similar_pairs, ["id"], hot_ids
    ).selectExpr("a", "similarity", "id = other_id AS is_same", "other_id AS id")
    hot_match_ids = None if hot_ids is None else hot_keys(left_expanded, "id")
    pairs = salted_join(
        left_expanded,
        families.selectExpr("id", "grpuid AS b"),
        ["id"],
        hot_match_ids,
        hot_ids,
    )
    return pairs.filter("a < b OR NOT is_same").selectExpr(
        "least(a, b) AS grpuid_a", "greatest(a, b) AS grpuid_b", "similarity"
    )


def _extract_family_trigrams(control: DataFrame) -> DataFrame:
    """Return the sorted, distinct trigrams of each family's name, ignoring state codes, case and punctuation."""
    names = (
        filter_not_null(control, "grpuid", "prmgrpname")
        .groupBy("grpuid")
        .agg(F.min("prmgrpname").alias("name"))
    )
    without_state_codes = ascii_upper(F.regexp_replace("name", STATE_CODE, ""))
    normalized = F.regexp_replace(without_state_codes, r"[\p{ASCII}&&[^A-Z0-9]]", "")
    trigrams = F.regexp_extract_all(normalized, F.lit("(?s)(?=(...))."), 1)
    return names.filter(F.length(normalized) >= 3).select(
        "grpuid", F.sort_array(F.array_distinct(trigrams)).alias("tokens")
    )
