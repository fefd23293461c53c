"""Find near-duplicate sets without an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.skew import hot_keys, lookup_join, salted_join
from lossbook.session import materialize, materialize_and_measure, task_count

MIN_SIMILARITY = Fraction(4, 5)

# Two sets share an LSH bucket if all MinHash values in a band match. At the similarity threshold,
# at least one band matches for 1 - (1 - 0.8**7)**32 = 99.95% of pairs; at 0.25, for 0.2%.
_BANDS = 32
_HASHES_PER_BAND = 7
_LARGE_BUCKET_THRESHOLD = 20


def similar_sets(sets: DataFrame) -> DataFrame:
    """Return the pairs ``id < other_id`` whose ``tokens`` have a Jaccard ``similarity`` of at least 0.8.

    ``sets`` is scanned several times and should be materialized. MinHash LSH generates candidate
    pairs, whose similarity is then computed exactly. Sets with many common tokens can form large buckets
    without meeting the threshold, so those use prefix filtering instead, which has no false negatives.
    """
    buckets = _buckets(sets)
    bucket_sizes = buckets.groupBy("bucket").count().filter("count > 1")
    shared_buckets, metrics = materialize_and_measure(
        lookup_join(buckets, bucket_sizes, ["bucket"]).selectExpr(
            "id", "bucket", f"count > {_LARGE_BUCKET_THRESHOLD} AS crowded"
        ),
        crowded=F.count_if("crowded"),
    )
    small_buckets = shared_buckets.filter("NOT crowded")
    candidates = small_buckets.join(
        small_buckets.selectExpr("bucket", "id AS other_id"), "bucket"
    ).select("id", "other_id")
    if metrics["crowded"]:
        candidates = candidates.union(
            _prefix_filter_candidates(
                sets.join(shared_buckets.filter("crowded"), "id", "left_semi")
            )
        )

    intersection_size = "size(array_intersect(tokens, other_tokens))"
    return (
        candidates.filter("id < other_id")
        .distinct()
        .join(sets, "id")
        .join(sets.selectExpr("id AS other_id", "tokens AS other_tokens"), "other_id")
        .selectExpr(
            "id",
            "other_id",
            f"{intersection_size} / (size(tokens) + size(other_tokens) - {intersection_size}) AS similarity",
        )
        .filter(F.col("similarity") >= float(MIN_SIMILARITY))
    )


def _buckets(sets: DataFrame) -> DataFrame:
    minhash_exprs = ", ".join(
        f"min(hash(code, band, {hash_index}))" for hash_index in range(_HASHES_PER_BAND)
    )
    return (
        sets.repartition(task_count(sets.sparkSession), "id")
        .selectExpr("id", "explode(transform(tokens, token -> hash(token))) AS code")
        .selectExpr("*", f"explode(sequence(1, {_BANDS})) AS band")
        .groupBy("id", "band")
        .agg(F.expr(f"xxhash64(band, {minhash_exprs}) AS bucket"))
    )


def _prefix_filter_candidates(sets: DataFrame) -> DataFrame:
    """Generate candidate pairs by prefix filtering.

    Similar sets differ in only a small fraction of their tokens, so with tokens sorted by ascending
    frequency, their prefixes must overlap. See Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008).
    """
    tokens = sets.selectExpr("id", "size(tokens) AS size", "explode(tokens) AS token")
    ranked = materialize(
        lookup_join(tokens, tokens.groupBy("token").count(), ["token"]).selectExpr(
            *tokens.columns,
            "row_number() OVER (PARTITION BY id ORDER BY count, token) - 1 AS rarer_tokens",
        )
    )

    def select_prefix_tokens(prefix_fraction: Fraction, alias: str) -> DataFrame:
        in_prefix = f"rarer_tokens * {prefix_fraction.denominator}L <= size * {prefix_fraction.numerator}L"
        return ranked.filter(in_prefix).selectExpr(
            "token", f"struct(size, id) AS {alias}"
        )

    smaller = select_prefix_tokens(
        (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY), "smaller"
    )
    larger = select_prefix_tokens(1 - MIN_SIMILARITY, "larger")
    return (
        salted_join(
            smaller,
            larger,
            ["token"],
            hot_keys(smaller, "token"),
            hot_keys(larger, "token"),
        )
        .filter("smaller < larger")
        .selectExpr(
            "least(smaller.id, larger.id) AS id",
            "greatest(smaller.id, larger.id) AS other_id",
        )
    )
