"""Experience-rated renewal rate changes for each account family."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.analytics.development import compute_completion_factors
from lossbook.functions.amounts import MONEY_COLUMNS, money_total, totals
from lossbook.functions.dates import to_clock_column
from lossbook.models.credibility import blend_by_credibility
from lossbook.operators.families import (
    family_members,
    weight_by_listings,
    filter_not_null,
)
from lossbook.operators.skew import lookup_join
from lossbook.session import materialize
from lossbook.sources.tables import Tables

CLAIM_POOLING_POINT = 10_000
TARGET_LOSS_RATIO = 0.75


def renewal_rate_actions(
    tables: Tables,
    valuation: datetime,
    period: tuple[date, date],
    pooling_point: int = CLAIM_POOLING_POINT,
    target_loss_ratio: float = TARGET_LOSS_RATIO,
) -> DataFrame:
    """Compute the ``rate_change`` needed for each family and line to reach the target loss ratio.

    Uses records loaded before ``valuation`` and incurred within ``period``:

    1. Develop claims to ultimate with the chain-ladder method.
    2. Replace each large claim's excess over ``pooling_point`` with the line's average pooling charge.
    3. Blend the family's loss ratio with the line's, weighted by the family's credibility.
    """
    postings, large_claims = (
        filter_not_null(tables[name], "lob", "incurreddate").filter(
            F.col("loadts") < to_clock_column(valuation)
        )
        for name in ("experience", "large_claims")
    )
    excess = (
        filter_not_null(large_claims, "claim_id")
        .groupBy("claim_id", "grpnum", "lob", "incurreddate")
        .agg(F.greatest(F.sum("amount") - pooling_point, F.lit(0)).alias("excess"))
    )
    quarterly_totals = (
        postings.unionByName(excess, allowMissingColumns=True)
        .filter(F.col("incurreddate").between(*period))
        .groupBy(
            "grpnum",
            "lob",
            F.trunc("incurreddate", "quarter").alias("incurred_quarter"),
        )
        .agg(*totals(*MONEY_COLUMNS), money_total("excess").alias("excess"))
    )
    completed = materialize(
        lookup_join(
            quarterly_totals,
            compute_completion_factors(postings),
            ["lob", "incurred_quarter"],
            "left",
        ).selectExpr(
            "grpnum",
            "lob",
            "year(incurred_quarter) AS expyr",
            "earnedprem",
            "(incclaims - excess) * coalesce(development_factor, 1) AS retained",
            "excess * coalesce(development_factor, 1) AS pooled",
        )
    )
    pool_rates = completed.groupBy("lob").agg(
        F.expr("if(sum(earnedprem) > 0, sum(pooled) / sum(earnedprem), 0) AS rate")
    )
    yearly_totals = (
        weight_by_listings(
            completed,
            family_members(tables["group_control"]),
            ["earnedprem", "retained"],
        )
        .groupBy("grpuid", "lob", "expyr")
        .agg(*totals("earnedprem"), F.sum("retained").alias("retained"))
    )
    adjusted = lookup_join(yearly_totals, pool_rates, ["lob"]).selectExpr(
        "*", "retained + earnedprem * rate AS incclaims"
    )
    blended = blend_by_credibility(adjusted, "grpuid")
    return blended.withColumn(
        "rate_change", F.col("blended_ratio") / target_loss_ratio - 1
    )
