"""Cluster groups by their benefit utilization mix within each line of business.

Runs k-means on sparse mix vectors, fitting all lines in the same passes. Centroids are stored in a
table with one row per line, which is broadcast when small enough and otherwise joined with salting.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import totals
from lossbook.operators.families import filter_not_null
from lossbook.operators.skew import hot_keys, salted_join
from lossbook.session import materialize_and_measure

MAX_BROADCAST_SHARES = 200_000

# Squared distance from a mix to a centroid, omitting the mix's squared norm, which is constant across centroids.
_DISTANCE_SQL = """
    centre.offset - 2 * aggregate(mix, 0D, (sum, use) -> sum + use.share * coalesce(centre.shares[use.benefit], 0))
"""
_NEAREST_SEGMENT_SQL = f"array_min(transform(centres, centre -> struct({_DISTANCE_SQL}, centre.segment))).segment"


def benefit_mix_segments(
    utilization: DataFrame,
    segments: int = 4,
    min_uses: int = 20,
    min_gain: float = 0.02,
) -> DataFrame:
    """Assign each group with at least ``min_uses`` uses of a line to one of that line's segments.

    ``distance`` is the squared distance from the group's mix to its segment's centroid. Fitting stops
    when the relative decrease in total distance falls below ``min_gain``. No assignment can repeat
    before then, so no iteration limit is needed.
    """
    mixes, mix_metrics = materialize_and_measure(
        _build_benefit_mixes(utilization, min_uses), squares=F.sum("squares")
    )
    share_count = F.expr(
        "coalesce(sum(aggregate(centres, 0L, (sum, centre) -> sum + size(centre.shares))), 0)"
    )
    centroids, fit_metrics = materialize_and_measure(
        _initialize_centroids(mixes, segments), shares=share_count
    )
    previous_distance = math.inf
    while True:
        assigned = _join_centroids(mixes, centroids, fit_metrics["shares"]).selectExpr(
            *mixes.columns, f"{_NEAREST_SEGMENT_SQL} AS segment"
        )
        centroids, fit_metrics = materialize_and_measure(
            _compute_centroids(assigned),
            explained=F.sum("explained"),
            shares=share_count,
        )
        distance = (mix_metrics["squares"] or 0) - (fit_metrics["explained"] or 0)
        if distance >= (1 - min_gain) * previous_distance or distance <= 0:
            break
        previous_distance = distance

    assigned_centroid = "filter(centres, centre -> centre.segment = segment)[0]"
    return (
        _join_centroids(assigned, centroids, fit_metrics["shares"])
        .selectExpr("*", f"{assigned_centroid} AS centre")
        .selectExpr(
            "grpnum",
            "lob",
            "utilization",
            "segment",
            f"greatest(squares + {_DISTANCE_SQL}, 0) AS distance",
        )
    )


def _build_benefit_mixes(utilization: DataFrame, min_uses: int) -> DataFrame:
    """Build a sparse ``mix`` of benefit shares per group and line, sorted so equal mixes give identical results."""
    keys = ["grpnum", "lob", "benefitdescription"]
    per_benefit = (
        filter_not_null(utilization, *keys)
        .groupBy(*keys)
        .agg(*totals("utilization"))
        .filter("utilization > 0")
    )
    per_line = per_benefit.groupBy("grpnum", "lob").agg(
        *totals("utilization"),
        F.expr(
            "sort_array(collect_list(struct(benefitdescription AS benefit, utilization AS count))) AS uses"
        ),
    )
    return per_line.filter(F.col("utilization") >= min_uses).selectExpr(
        "grpnum",
        "lob",
        "utilization",
        "transform(uses, use -> struct(use.benefit, use.count / utilization AS share)) AS mix",
        "aggregate(mix, 0D, (sum, use) -> sum + use.share * use.share) AS squares",
    )


def _initialize_centroids(mixes: DataFrame, segments: int) -> DataFrame:
    """Seed the centroids from the benefits with the highest share variance.

    Each group is initially assigned to the seed benefit where its share most exceeds the mean.
    """
    ranked = _benefit_share_stats(mixes, ["lob"]).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lob ORDER BY bround(variance, 9) DESC, benefit) - 1 AS segment",
    )
    centroid = "struct(segment, map(benefit, 1D) AS shares, 2 * mean AS offset)"
    return (
        ranked.filter(F.col("segment") < segments)
        .groupBy("lob")
        .agg(F.expr(f"collect_list({centroid}) AS centres"))
    )


def _join_centroids(
    mixes: DataFrame, centroids: DataFrame, share_count: int
) -> DataFrame:
    if share_count <= MAX_BROADCAST_SHARES:
        return mixes.join(F.broadcast(centroids), "lob")
    return salted_join(mixes, centroids, ["lob"], hot_keys(mixes, "lob"))


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    """Compute each line's segment centroids and their explained sum of squares."""
    centroids = (
        _benefit_share_stats(assigned, ["lob", "segment"])
        .groupBy("lob", "segment")
        .agg(
            F.expr("map_from_entries(collect_list(struct(benefit, mean))) AS shares"),
            F.expr("sum(mean * mean) AS offset"),
            F.expr("max(groups) AS groups"),
        )
    )
    return centroids.groupBy("lob").agg(
        F.expr("collect_list(struct(segment, shares, offset)) AS centres"),
        F.expr("sum(groups * offset) AS explained"),
    )


def _benefit_share_stats(mixes: DataFrame, by: list[str]) -> DataFrame:
    """Compute the mean and variance of each benefit's share per ``by`` key, with the group count in ``groups``."""
    sums = (
        mixes.selectExpr(*by, "posexplode(mix) AS (position, use)")
        .groupBy(*by, "use.benefit")
        .agg(
            F.expr("sum(use.share) AS shares"),
            F.expr("sum(use.share * use.share) AS squares"),
            F.expr("count_if(position = 0) AS first_uses"),
        )
    )
    # Each group's mix has exactly one element at position 0, so counting those gives the number of groups.
    group_count = f"sum(first_uses) OVER (PARTITION BY {', '.join(by)})"
    return (
        sums.repartition("lob")
        .selectExpr("*", f"{group_count} AS groups")
        .selectExpr(
            *by,
            "benefit",
            "groups",
            "shares / groups AS mean",
            "squares / groups - mean * mean AS variance",
        )
    )
