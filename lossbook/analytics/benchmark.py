"""Benchmark requests against the whole book of business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.operators.skew import lookup_join

MIN_EXPECTED_CLAIMS = 0.01


def request_benchmark(summary: DataFrame, experience: DataFrame) -> DataFrame:
    """Compare actual to expected claims per request and line of business.

    Expected claims are the request's premium times the book's loss ratio for each year.
    ``summary`` is the output of ``experience_summary``.
    """
    book_ratios = (
        experience.groupBy("lob", "expyr")
        .agg(*totals(*MONEY_COLUMNS))
        .selectExpr(
            "lob",
            "expyr",
            "if(earnedprem > 0, double(incclaims) / double(earnedprem), 0) AS book_ratio",
        )
    )
    ratio_sql = f"if(expected_claims >= {MIN_EXPECTED_CLAIMS}, double(incclaims) / expected_claims, NULL)"
    return (
        lookup_join(summary, book_ratios, ["lob", "expyr"])
        .groupBy("set_id", "lob")
        .agg(
            *totals(*MONEY_COLUMNS),
            F.expr("sum(double(earnedprem) * book_ratio) AS expected_claims"),
        )
        .selectExpr("*", f"{ratio_sql} AS actual_to_expected")
    )
