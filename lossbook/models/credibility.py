"""Bühlmann-Straub credibility weighting of group loss ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.analytics.book import group_years
from lossbook.functions.amounts import ratio, totals
from lossbook.operators.skew import lookup_join
from lossbook.session import materialize


def credibility_loss_ratios(experience: DataFrame) -> DataFrame:
    """Blend each group's loss ratio with that of its line of business, using only years with positive premium.

    A group's credibility increases with its premium, and with the line's ratio of between-group
    variance to within-group (year-to-year) variance.
    """
    return blend_by_credibility(group_years(experience), "grpnum")


def blend_by_credibility(years: DataFrame, group_col: str) -> DataFrame:
    """Compute credibility-weighted loss ratios per ``group_col`` and line from yearly premium and claims."""
    group_stats = materialize(
        years.filter("earnedprem > 0")
        .groupBy(group_col, "lob")
        .agg(
            *totals("earnedprem"),
            F.sum("incclaims").alias("incclaims"),
            ratio("sum(incclaims)", "sum(earnedprem)").alias("own_ratio"),
            F.expr("count(*) AS years"),
            F.expr("sum(pow(incclaims, 2) / double(earnedprem)) AS yearly_squares"),
        )
    )
    return lookup_join(
        group_stats, _estimate_line_parameters(group_stats), ["lob"]
    ).selectExpr(
        group_col,
        "lob",
        "earnedprem",
        "own_ratio",
        "line_ratio",
        "coalesce(double(earnedprem) / (double(earnedprem) + half_trust_premium), 0) AS credibility",
        "line_ratio + credibility * (own_ratio - line_ratio) AS blended_ratio",
    )


def _estimate_line_parameters(group_stats: DataFrame) -> DataFrame:
    """Estimate each line's loss ratio and the premium for 50% credibility (null if credibility is always zero)."""
    line_stats = group_stats.groupBy("lob").agg(
        ratio("sum(incclaims)", "sum(earnedprem)").alias("line_ratio"),
        F.expr("count(*) AS groups"),
        F.expr("sum(years - 1) AS repeat_years"),
        F.expr("double(sum(earnedprem)) AS premium"),
        F.expr("sum(pow(earnedprem, 2)) AS premium_squares"),
        F.expr(
            "sum(greatest(yearly_squares - own_ratio * incclaims, 0)) AS within_squares"
        ),
        F.expr("sum(own_ratio * incclaims) AS group_squares"),
        F.expr("min(own_ratio) < max(own_ratio) AS groups_differ"),
    )
    between_sum_squares = "group_squares - premium * pow(line_ratio, 2)"
    return line_stats.selectExpr(
        "lob",
        "line_ratio",
        "try_divide(within_squares, repeat_years) AS within",
        f"try_divide({between_sum_squares} - (groups - 1) * within, premium - premium_squares / premium) AS among",
        "if(groups_differ AND among > 0, within / among, NULL) AS half_trust_premium",
    )
