"""Reconciliation and small-count disclosure checks across a set's combined and family reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import money_total
from lossbook.operators.experience import (
    EXPERIENCE_CELL,
    PERIOD,
    filter_experience_years,
)
from lossbook.operators.families import (
    FAMILY_KEY,
    mark_shared,
    hot_family_keys,
    resolve_families,
    filter_not_null,
)
from lossbook.operators.requests import route_sections
from lossbook.operators.skew import hot_keys, lookup_join, salted_join
from lossbook.operators.utilization import (
    UTILIZATION_CELL,
    bucket_small_counts,
    order_utilization,
)
from lossbook.plans.batch_plan import COMBINED_REPORT, BatchPlan
from lossbook.plans.book import Book
from lossbook.plans.reports import utilization_by_family, withheld_benefits
from lossbook.rules import MIN_UTILIZATION, OTHER_BENEFIT


def reconcile_report_totals(
    validated_requests: DataFrame, book: Book, experience: DataFrame
) -> DataFrame:
    """Split each combined report's premium into on-roster and off-roster amounts, and compute the overcount.

    Only group numbers shared by multiple families can match a request more than once, so only those are
    tracked individually. All other members are pre-aggregated by family before the join with requests.
    """
    requests = route_sections(validated_requests, "experience")
    members = book.members
    families_with_primary = (
        book.primaries.select("grpuid").distinct().withColumn("has_head", F.lit(True))
    )
    request_families = lookup_join(
        resolve_families(requests, members, ["set_id", *PERIOD]),
        families_with_primary,
        FAMILY_KEY,
        "left",
    ).selectExpr(
        "set_id",
        "grpuid",
        *PERIOD,
        "via_current_system AND has_head IS NOT NULL AS listed",
    )

    flagged_members = mark_shared(members).selectExpr(
        "*", "if(is_shared, grpnum, NULL) AS shared_number"
    )
    premium = (
        filter_not_null(experience, "grpnum", *EXPERIENCE_CELL)
        .groupBy("grpnum", "expyr")
        .agg(money_total("earnedprem").alias("premium"))
        .join(flagged_members, "grpnum")
        .groupBy("grpuid", "shared_number", "expyr")
        .agg(
            money_total("premium * listings").alias("reported"),
            money_total("premium").alias("once"),
        )
    )
    hot_families = hot_family_keys(requests, members)
    request_premium = salted_join(
        request_families, premium, FAMILY_KEY, hot_families, hot_keys(members, "grpuid")
    )
    subtotals = (
        filter_experience_years(request_premium)
        .groupBy("set_id", "shared_number", "expyr")
        .agg(
            money_total("reported").alias("reported"),
            money_total("if(listed, reported, 0)").alias("on_roster"),
            F.expr("if(shared_number IS NULL, sum(once), max(once)) AS once"),
        )
    )
    return subtotals.groupBy("set_id").agg(
        money_total("reported").alias("reported"),
        money_total("on_roster").alias("on_roster"),
        money_total("reported - on_roster").alias("off_roster"),
        money_total("once").alias("counted_once"),
        money_total("reported - once").alias("overcount"),
    )


def small_count_disclosure(
    plan: BatchPlan,
    book: Book,
    min_utilization: int = MIN_UTILIZATION,
    other_text: str = OTHER_BENEFIT,
) -> DataFrame:
    """Find small counts that are suppressed in one family report but can be recovered by differencing.

    This is possible when the combined report shows the benefit, every other family report either shows it
    or does not have it, and the family counts sum to the combined count.
    """
    families = (
        route_sections(plan.coverage, "utilization")
        .filter("run_separate")
        .groupBy(*plan.key, "grpuid")
        .agg(F.expr(f"nullif(max(report_id), {COMBINED_REPORT}) AS report_id"))
    )
    named_benefits = book.utilization.filter(F.col("benefitdescription") != other_text)
    is_suppressed_sql = f"report_id IS NOT NULL AND utilization < {min_utilization:d}"
    benefit_totals = (
        salted_join(families, named_benefits, FAMILY_KEY, plan.popular)
        .groupBy(*plan.key, *UTILIZATION_CELL)
        .agg(
            F.expr(f"max(report_id) FILTER (WHERE {is_suppressed_sql}) AS report_id"),
            F.expr(
                f"sum(utilization) FILTER (WHERE {is_suppressed_sql}) AS hidden_count"
            ),
            F.expr("sum(utilization) AS combined_count"),
            F.expr(f"count_if({is_suppressed_sql}) AS hiding_reports"),
            F.expr(
                "sum(utilization) FILTER (WHERE report_id IS NOT NULL) AS family_total"
            ),
        )
    )
    return benefit_totals.filter(
        f"combined_count >= {min_utilization:d} AND hiding_reports = 1"
        " AND hidden_count > 0 AND family_total = combined_count"
    ).drop("hiding_reports", "family_total")


def protect_small_counts(
    plan: BatchPlan,
    book: Book,
    min_utilization: int = MIN_UTILIZATION,
    other_text: str = OTHER_BENEFIT,
) -> DataFrame:
    """Return the benefit counts reported when ``ReportSettings.protect_small_counts`` is on, in display order.

    Requests with no disclosure risk need no changes and are omitted.
    """
    suppressed_benefits = withheld_benefits(plan, book, min_utilization, other_text)
    affected_plan = replace(
        plan,
        coverage=plan.coverage.join(suppressed_benefits, list(plan.key), "left_semi"),
    )
    utilization = utilization_by_family(
        affected_plan, book, renamed=suppressed_benefits
    )
    bucketed = bucket_small_counts(
        utilization, plan.report_key, min_utilization, other_text
    ).drop("folded_benefits")
    return order_utilization(bucketed, plan.report_key, other_text)
