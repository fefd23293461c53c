"""Data quality checks for fact rows that are individually valid but still distort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.functions.text import ascii_upper
from lossbook.operators.families import filter_not_null
from lossbook.schemas import MONEY_TOTAL


def line_spellings(experience: DataFrame, utilization: DataFrame) -> DataFrame:
    """Find line-of-business codes and descriptions that differ from the line's most frequent variant.

    Reports match on exact strings, so a code with different casing gets its own section, and a second
    description duplicates a year and splits benefit counts. This audit groups codes ignoring case and
    surrounding spaces, and returns row counts and premium for each variant.
    """
    facts = experience.selectExpr(
        "lob", "lobdesc", "earnedprem", "loadts", "true AS is_posting"
    ).union(utilization.selectExpr("lob", "lobdesc", "NULL", "loadts", "false"))
    variants = (
        filter_not_null(facts, "lob", "lobdesc")
        .groupBy("lob", "lobdesc")
        .agg(
            F.expr("count_if(is_posting) AS experience_rows"),
            F.expr("count_if(NOT is_posting) AS utilization_rows"),
            *totals("earnedprem"),
            F.expr("max(loadts) AS last_loadts"),
        )
    )
    frequency_window = "OVER (PARTITION BY line ORDER BY experience_rows + utilization_rows DESC, lob, lobdesc)"
    return (
        variants.withColumn("line", ascii_upper(F.trim("lob")))
        .selectExpr(
            *variants.columns,
            *(
                f"first({name}) {frequency_window} AS usual_{name}"
                for name in ("lob", "lobdesc")
            ),
        )
        .filter("lob != usual_lob OR lobdesc != usual_lobdesc")
    )


def stray_years(experience: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Aggregate postings whose year is null or outside ``years`` by line and year. Yearly analyses exclude them."""
    out_of_range = experience.filter(
        F.isnull("expyr") | ~F.col("expyr").between(*years)
    )
    return out_of_range.groupBy("lob", "expyr").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("grpnum").alias("group_count"),
        *totals(*MONEY_COLUMNS),
    )


def premium_gaps(experience: DataFrame) -> DataFrame:
    """Find consecutive quarters with no positive premium between two billed quarters, per group and line.

    ``unbilled_claims`` is the claims total during the gap, which reports count against the premium of
    other quarters. ``premium_before`` is the premium of the last billed quarter before the gap.
    """
    quarterly_totals = (
        filter_not_null(experience, "grpnum", "lob", "incurreddate")
        .groupBy("grpnum", "lob", F.trunc("incurreddate", "quarter").alias("quarter"))
        .agg(*totals(*MONEY_COLUMNS))
    )
    window = "OVER (PARTITION BY grpnum, lob ORDER BY quarter)"
    billed = quarterly_totals.selectExpr(
        "*", f"sum(incclaims) {window} AS claims_so_far"
    ).filter("earnedprem > 0")
    gap_claims_expr = f"lead(claims_so_far - incclaims) {window} - claims_so_far"
    return billed.selectExpr(
        *("grpnum", "lob", "add_months(quarter, 3) AS first_quarter"),
        f"int(months_between(lead(quarter) {window}, quarter) / 3) - 1 AS quarter_count",
        "earnedprem AS premium_before",
        f"CAST({gap_claims_expr} AS {MONEY_TOTAL.simpleString()}) AS unbilled_claims",
    ).filter("quarter_count > 0")
