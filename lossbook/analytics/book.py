"""Experience and utilization metrics for all families, independent of report requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, loss_ratio, ratio, totals
from lossbook.operators.experience import EXPERIENCE_CELL, family_experience_totals
from lossbook.operators.families import (
    FAMILY_KEY,
    total_by_family,
    total_by_member,
    filter_not_null,
)
from lossbook.operators.utilization import (
    bucket_small_counts,
    family_utilization_totals,
)

QUARTERS_PER_YEAR = 4


def book_experience(
    experience: DataFrame, members: DataFrame, years: tuple[int, int]
) -> DataFrame:
    """Aggregate experience by family, line and year, matching each family's own report for ``years``."""
    family_totals = family_experience_totals(
        experience.filter(F.col("expyr").between(*years)), members
    )
    return family_totals.select(
        "grpuid", *EXPERIENCE_CELL, *MONEY_COLUMNS, loss_ratio(), "group_count"
    )


def book_utilization(utilization: DataFrame, members: DataFrame) -> DataFrame:
    """Return each family's publishable benefit counts and the number of small totals in each bucketed row."""
    return bucket_small_counts(
        family_utilization_totals(utilization, members), FAMILY_KEY
    )


def book_rollup(experience: DataFrame) -> DataFrame:
    """Aggregate the book by line and year, by line, by year and overall, with exact distinct group counts."""
    group_totals = (
        filter_not_null(experience, "lob", "expyr")
        .groupBy("grpnum", "lob", "expyr")
        .agg(*totals(*MONEY_COLUMNS))
    )
    # An all-null row guarantees a grand total row for empty input without affecting the aggregates.
    null_row = experience.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS grpnum"
    )
    grain_sql = (
        "element_at(array('lob_year', 'lob', 'year', 'total'), int(grouping_id()) + 1)"
    )
    return (
        group_totals.unionByName(null_row, allowMissingColumns=True)
        .cube("lob", "expyr")
        .agg(
            F.expr(grain_sql).alias("grain"),
            *totals(*MONEY_COLUMNS),
            F.count_distinct("grpnum").alias("group_count"),
            F.count("earnedprem").alias("cells"),
        )
        .filter("cells > 0 OR grain = 'total'")
        .select("grain", "lob", "expyr", *MONEY_COLUMNS, loss_ratio(), "group_count")
    )


def loss_ratio_trend(experience: DataFrame, members: DataFrame) -> DataFrame:
    """Compute annual, prior-year and rolling three-year loss ratios per family and line.

    The window frames are ranges over calendar years, so missing years do not widen them.
    """

    def windowed_loss_ratio(frame_start: str, frame_end: str) -> Column:
        window = f"OVER (PARTITION BY grpuid, lob ORDER BY bigint(expyr) RANGE BETWEEN {frame_start} AND {frame_end})"
        return ratio(f"sum(incclaims) {window}", f"sum(earnedprem) {window}")

    return total_by_family(experience, members, ["lob", "expyr"], MONEY_COLUMNS).select(
        "grpuid",
        "lob",
        "expyr",
        *MONEY_COLUMNS,
        loss_ratio(),
        windowed_loss_ratio("1 PRECEDING", "1 PRECEDING").alias("prior_ratio"),
        windowed_loss_ratio("2 PRECEDING", "CURRENT ROW").alias("three_year_ratio"),
    )


def worst_families(
    experience: DataFrame,
    members: DataFrame,
    years: tuple[int, int],
    top_n: int = 20,
    min_premium: int = 10_000,
) -> DataFrame:
    """Return the ``top_n`` families by loss ratio per line, each with its least profitable member group.

    Spark limits each partition to its ``top_n`` rows before ranking, so a large line is not
    sorted in a single task.
    """
    period_experience = experience.filter(F.col("expyr").between(*years))
    member_totals = total_by_member(period_experience, members, ["lob"], MONEY_COLUMNS)
    worst_member = F.expr(
        "min(struct(earnedprem - incclaims, grpnum)).grpnum AS worst_grpnum"
    )
    families = (
        member_totals.groupBy("lob", "grpuid")
        .agg(*totals(*MONEY_COLUMNS), worst_member)
        .filter(F.col("earnedprem") >= min_premium)
        .select("*", loss_ratio())
    )
    rank = F.row_number().over(
        Window.partitionBy("lob").orderBy(F.desc("loss_ratio"), "grpuid")
    )
    ranked = families.select(
        "lob", rank.alias("pos"), "grpuid", *MONEY_COLUMNS, "loss_ratio", "worst_grpnum"
    )
    return ranked.filter(F.col("pos") <= top_n)


def cost_per_use(
    experience: DataFrame, utilization: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute utilization per 1,000 member-years and average cost per use for each family and line."""
    facts = experience.unionByName(utilization, allowMissingColumns=True)
    measures = ["incclaims", "inforcecerts", "utilization"]
    return total_by_family(facts, members, ["lob"], measures).selectExpr(
        "grpuid",
        "lob",
        "incclaims",
        "utilization",
        f"inforcecerts / {QUARTERS_PER_YEAR} AS member_years",
        "if(member_years > 0, 1000D * utilization / member_years, NULL) AS uses_per_thousand",
        "if(utilization > 0, double(incclaims) / utilization, NULL) AS cost_per_use",
    )


def group_years(experience: DataFrame) -> DataFrame:
    """Sum premium and claims by group, line and year, including groups missing from the control table."""
    group_cols = ["grpnum", "lob", "expyr"]
    return (
        filter_not_null(experience, *group_cols)
        .groupBy(*group_cols)
        .agg(*totals(*MONEY_COLUMNS))
    )
