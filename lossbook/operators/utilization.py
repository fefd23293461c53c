"""Benefit utilization by line of business, with small counts grouped into an "other" bucket.

Utilization records have no service date, so they are not filtered by a request's reporting period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.amounts import totals
from lossbook.operators.families import (
    FAMILY_KEY,
    mark_requested,
    hot_family_keys,
    resolve_families,
    total_by_family,
    weight_by_listings,
)
from lossbook.operators.requests import REQUEST_KEY, route_sections
from lossbook.operators.skew import HotKeys, hot_keys, salted_join
from lossbook.rules import MIN_UTILIZATION, OTHER_BENEFIT

UTILIZATION_CELL = ("lob", "lobdesc", "benefitdescription")


def family_utilization_totals(utilization: DataFrame, members: DataFrame) -> DataFrame:
    """Pre-aggregate utilization by family, line of business, description and benefit for use by all reports."""
    return total_by_family(utilization, members, UTILIZATION_CELL, ["utilization"])


def total_utilization(
    coverage: DataFrame,
    family_totals: DataFrame,
    popular: HotKeys,
    key: Sequence[str],
    by: Sequence[str] = UTILIZATION_CELL,
    measures: Sequence[str] = ("utilization",),
) -> DataFrame:
    """Sum family totals per ``key`` and ``by``; ``coverage`` has one row per key and ``grpuid``."""
    joined = salted_join(
        coverage.select(*key, "grpuid"), family_totals, FAMILY_KEY, popular
    )
    return joined.groupBy(*key, *by).agg(*totals(*measures))


def utilization_summary(
    validated_requests: DataFrame,
    members: DataFrame,
    utilization: DataFrame,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Sum each request's utilization by line of business and benefit across all family members, before bucketing."""
    requests = route_sections(validated_requests, "utilization")
    return total_utilization(
        resolve_families(requests, members, key),
        family_utilization_totals(utilization, members),
        hot_family_keys(requests, members),
        key,
    )


def family_utilization(
    validated_requests: DataFrame,
    members: DataFrame,
    utilization: DataFrame,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Break down each request's utilization by the member groups of its families."""
    requests = route_sections(validated_requests, "utilization")
    group_totals = utilization.groupBy("grpnum").agg(
        F.count("*").alias("row_count"),
        *totals("utilization"),
        F.count_distinct("benefitdescription").alias("benefit_count"),
    )
    member_utilization = salted_join(
        resolve_families(requests, members, key).select(*key, "grpuid"),
        weight_by_listings(group_totals, members, ["row_count", "utilization"]),
        FAMILY_KEY,
        hot_family_keys(requests, members),
        hot_keys(members, "grpuid"),
    )
    return mark_requested(member_utilization, requests, key).select(
        *key,
        "grpuid",
        "grpnum",
        "requested",
        "row_count",
        "utilization",
        "benefit_count",
    )


def bucket_small_counts(
    summary: DataFrame,
    key: Sequence[str],
    min_utilization: int = MIN_UTILIZATION,
    other_text: str = OTHER_BENEFIT,
) -> DataFrame:
    """Group benefits with totals below ``min_utilization`` into one ``other_text`` row per line of business.

    ``summary`` must contain each report's final totals: bucketed results are not additive, because a
    benefit may be below the threshold in every family but above it overall.
    ``folded_benefits`` is the number of small totals merged into each row.
    """
    is_small = F.col("utilization") < min_utilization
    benefit = F.when(is_small, other_text).otherwise(F.col("benefitdescription"))
    return summary.groupBy(*key, "lob", "lobdesc", benefit.alias("benefit")).agg(
        *totals("utilization"), F.count_if(is_small).alias("folded_benefits")
    )


def order_utilization(
    bucketed_totals: DataFrame, key: Sequence[str], other_text: str = OTHER_BENEFIT
) -> DataFrame:
    """Add ``pos``, the row number within each report in display order."""
    window = Window.partitionBy(*key).orderBy("lob", *_section_sort_keys(other_text))
    return bucketed_totals.withColumn("pos", F.row_number().over(window))


def utilization_sections(
    bucketed_totals: DataFrame, key: Sequence[str], other_text: str = OTHER_BENEFIT
) -> DataFrame:
    """Build one section per report and line of business, with its name, records in display order, and total."""
    row = F.struct(
        *_section_sort_keys(other_text),
        F.struct("benefit", "utilization").alias("record"),
    )
    sections = bucketed_totals.groupBy(*key, "lob").agg(
        F.sort_array(F.collect_list(row)).alias("rows"), *totals("utilization")
    )
    return sections.selectExpr(
        *key, "lob", "rows[0].lobdesc AS name", "rows.record AS records", "utilization"
    )


def _section_sort_keys(other_text: str) -> list[Column | str]:
    """Return sort keys: description, then named benefits by descending utilization, with the "other" row last."""
    return [
        "lobdesc",
        F.col("benefit") == other_text,
        F.negative("utilization"),
        "benefit",
    ]
