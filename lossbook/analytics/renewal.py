"""Supplementary underwriting metrics for group renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.analytics.book import group_years
from lossbook.functions.amounts import (
    MONEY_COLUMNS,
    loss_ratio,
    money_total,
    ratio,
    totals,
)
from lossbook.operators.families import weight_by_listings, filter_not_null
from lossbook.operators.skew import lookup_join
from lossbook.session import materialize

POOLING_POINT = 25_000


def pooled_loss_ratios(
    experience: DataFrame,
    members: DataFrame,
    years: tuple[int, int],
    pooling_point: int = POOLING_POINT,
) -> DataFrame:
    """Compute loss ratios per family and line, pooling large claims so that outliers do not drive rates.

    A family's ``pooled_claims`` is the sum of each posting's excess over ``pooling_point``. It is
    replaced by a ``pooling_charge``: family premium * line pooled claims / line premium. The line
    totals count each posting once, even if its group is missing from the control table.
    """
    group_totals = materialize(
        filter_not_null(experience, "lob")
        .filter(F.col("expyr").between(*years))
        .groupBy("grpnum", "lob")
        .agg(
            *totals(*MONEY_COLUMNS),
            money_total(f"greatest(incclaims - {pooling_point:d}, 0)").alias("pooled"),
        )
    )
    pooling_rates = group_totals.groupBy("lob").agg(
        F.expr(
            "if(sum(earnedprem) > 0, double(sum(pooled)) / double(sum(earnedprem)), 0) AS rate"
        )
    )
    family_totals = (
        weight_by_listings(group_totals, members, [*MONEY_COLUMNS, "pooled"])
        .groupBy("grpuid", "lob")
        .agg(*totals(*MONEY_COLUMNS), money_total("pooled").alias("pooled_claims"))
    )
    return lookup_join(family_totals, pooling_rates, ["lob"]).select(
        "grpuid",
        "lob",
        *MONEY_COLUMNS,
        loss_ratio(),
        "pooled_claims",
        F.expr("earnedprem * rate AS pooling_charge"),
        (ratio("incclaims - pooled_claims", "earnedprem") + F.col("rate")).alias(
            "pooled_ratio"
        ),
    )


def group_persistency(experience: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Count in-force, new and lapsed groups per line and year within ``years``.

    A group is in force in any year with positive premium. ``premium_persistency`` is the share of
    prior-year premium from retained groups. The first year is the baseline and has no new or
    lapsed groups. See ``stray_years`` for data outside the period.
    """
    first_year, last_year = years
    in_force = group_years(experience.filter(F.col("expyr").between(*years))).filter(
        "earnedprem > 0"
    )
    year_window = "OVER (PARTITION BY grpnum, lob ORDER BY expyr)"
    # Emit each in-force row twice: once for its own year and once as the next year's prior-year row.
    stacked_years = in_force.selectExpr(
        "*", f"lead(expyr) {year_window} <=> expyr + 1 AS stays"
    ).selectExpr(
        "lob",
        "earnedprem",
        "stays",
        "stack(2, expyr, false, expyr + 1, true) AS (year, is_prior)",
    )
    return (
        stacked_years.filter(F.col("year") <= last_year)
        .groupBy("lob", F.col("year").alias("expyr"))
        .agg(
            F.expr("count_if(NOT is_prior) AS groups_in_force"),
            F.expr(
                f"count_if(NOT is_prior AND year > {first_year:d}) - count_if(is_prior AND stays) AS new_groups"
            ),
            F.expr("count_if(is_prior AND NOT stays) AS lapsed_groups"),
            money_total("if(is_prior AND NOT stays, earnedprem, 0)").alias(
                "lapsed_premium"
            ),
            ratio(
                "sum(if(is_prior AND stays, earnedprem, 0))",
                "sum(if(is_prior, earnedprem, 0))",
            ).alias("premium_persistency"),
        )
    )
