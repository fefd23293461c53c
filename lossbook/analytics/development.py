"""Claims development and restatements caused by late-arriving postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import (
    MONEY_COLUMNS,
    count_total,
    money_total,
    ratio,
    totals,
)
from lossbook.operators.as_of import aggregate_as_of
from lossbook.operators.experience import EXPERIENCE_CELL, member_experience
from lossbook.operators.families import mark_shared, total_by_member, filter_not_null
from lossbook.operators.requests import route_sections
from lossbook.schemas import MONEY_TOTAL
from lossbook.session import materialize

_QUARTER_PARTITION = "PARTITION BY lob, incurred_quarter"


def claims_development(experience: DataFrame) -> DataFrame:
    """Build the claims triangle: cumulative claims by line, incurred quarter and lag in quarters.

    Each incurred quarter has a row for every lag up to the latest load, including lags with no postings.
    """
    total_claims_sql = f"sum(new_claims) OVER ({_QUARTER_PARTITION})"
    return _build_triangle(experience).select(
        "lob",
        "incurred_quarter",
        "lag_quarters",
        "new_claims",
        "cumulative_claims",
        ratio("cumulative_claims", total_claims_sql).alias("share_of_latest"),
    )


def completed_loss_ratios(experience: DataFrame) -> DataFrame:
    """Estimate the ultimate loss ratio per line and incurred quarter using the chain-ladder method.

    Reports understate recent quarters because claims arrive late. Each age-to-age factor is estimated
    from all of the line's quarters that have reached that lag, and defaults to 1 if their claims total
    is not positive. ``development_factor`` is the cumulative factor for the remaining lags.

    The latest load may fall mid-quarter, so every earlier lag is cut off the same number of days before
    quarter end. The current quarter's premium is also incomplete and is projected the same way.
    """
    days_left_template = "datediff(add_months(trunc({0}, 'quarter'), 3), {0})"
    days_left_at_cutoff = experience.selectExpr(
        days_left_template.format("date(max(loadts))")
    ).scalar()
    is_after_cutoff = (
        F.expr(days_left_template.format("date(loadts)")) < days_left_at_cutoff
    )
    triangle = _build_triangle(experience, delay=is_after_cutoff.cast("int"))
    latest = _with_cumulative_factor(
        _with_cumulative_factor(triangle, "claims"), "premium"
    ).filter("lag_quarters = last_lag")
    return latest.select(
        "lob",
        "incurred_quarter",
        F.expr("cumulative_premium AS earnedprem"),
        F.expr("cumulative_claims AS incclaims"),
        ratio("cumulative_claims", "cumulative_premium").alias("loss_ratio"),
        F.expr("claims_growth AS development_factor"),
        F.expr("cumulative_claims * (claims_growth - 1) AS outstanding_claims"),
        ratio(
            "cumulative_claims * claims_growth", "cumulative_premium * premium_growth"
        ).alias("completed_ratio"),
    )


def compute_completion_factors(experience: DataFrame) -> DataFrame:
    """Compute ``development_factor`` per line and incurred quarter, assuming postings are cut off at quarter end."""
    latest = _with_cumulative_factor(_build_triangle(experience), "claims").filter(
        "lag_quarters = last_lag"
    )
    return latest.selectExpr(
        "lob", "incurred_quarter", "claims_growth AS development_factor"
    )


def restated_requests(
    validated_requests: DataFrame, members: DataFrame, experience: DataFrame
) -> DataFrame:
    """Compare each request's current totals with its totals as of submission.

    The as-of totals are the current totals minus postings loaded after submission. To avoid duplicating
    postings, each is assigned to one ``account``: its family, or its group if several families share it.
    """
    requests = route_sections(validated_requests, "experience")
    postings = filter_not_null(experience, *EXPERIENCE_CELL)
    accounts = mark_shared(members).selectExpr(
        "grpnum",
        "grpuid",
        "first_grpuid",
        "if(is_shared, 'group ' || grpnum, 'family ' || grpuid) AS account",
        "if(is_shared, 1, listings) AS listings",
        "if(is_shared, listings, 1) AS weight",
    )
    yearly_totals = (
        total_by_member(postings, accounts, ["expyr"], MONEY_COLUMNS)
        .groupBy("grpuid", "account", "weight", "expyr")
        .agg(
            money_total("earnedprem").alias("premium"),
            money_total("incclaims").alias("claims"),
        )
    )
    current_totals = materialize(
        member_experience(
            requests, members, yearly_totals, ["set_id", "submitted_ts"]
        ).selectExpr(
            "set_id",
            "account",
            "weight",
            "expyr",
            "premium",
            "claims",
            "submitted_ts + INTERVAL 1 MICROSECOND AS at",
        )
    )
    group_accounts = accounts.filter("grpuid = first_grpuid").select(
        "grpnum", "account", "listings"
    )
    with_late_totals = aggregate_as_of(
        current_totals,
        _arrivals(postings, group_accounts, current_totals),
        ["account", "expyr"],
        dict.fromkeys([*MONEY_COLUMNS, "row_count"], "sum"),
        forward=True,
    )
    request_totals = with_late_totals.groupBy("set_id").agg(
        money_total("weight * (premium - coalesce(earnedprem, 0))").alias(
            "premium_then"
        ),
        money_total("weight * (claims - coalesce(incclaims, 0))").alias("claims_then"),
        money_total("weight * premium").alias("premium_now"),
        money_total("weight * claims").alias("claims_now"),
        count_total("weight * row_count").alias("later_rows"),
    )
    return request_totals.select(
        "set_id",
        "premium_then",
        "claims_then",
        ratio("claims_then", "premium_then").alias("ratio_then"),
        "premium_now",
        "claims_now",
        ratio("claims_now", "premium_now").alias("ratio_now"),
        "later_rows",
    )


def _arrivals(
    postings: DataFrame, group_accounts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return load events, timestamped in ``at``, for the requested accounts and years since their first request.

    Postings are aggregated into one event per day unless their account has a request on that day.
    Same-day postings are joined on group and day, which spreads even the largest group across many tasks.
    """
    measures = [*MONEY_COLUMNS, "row_count"]
    requests = requests.selectExpr("account", "expyr", "date(at) AS day")
    recent_postings = postings.withColumn("day", F.expr("date(loadts)")).filter(
        F.col("day") >= requests.agg(F.min("day")).scalar()
    )
    request_days = requests.select("account", "day").distinct()
    intraday_events = recent_postings.join(
        request_days.join(group_accounts, "account"), ["grpnum", "day"]
    ).selectExpr(
        "account",
        "expyr",
        "loadts AS at",
        *(f"{name} * listings AS {name}" for name in MONEY_COLUMNS),
        "listings",
    )
    first_request_days = requests.groupBy("account", "expyr").agg(
        F.min("day").alias("first_day")
    )
    daily_events = (
        total_by_member(
            recent_postings, group_accounts, ["expyr", "day"], MONEY_COLUMNS
        )
        .join(first_request_days, ["account", "expyr"])
        .filter("day > first_day")
        .join(request_days, ["account", "day"], "left_anti")
    )
    return daily_events.selectExpr(
        "account", "expyr", "CAST(day AS TIMESTAMP_NTZ) AS at", *measures
    ).union(intraday_events)


def _with_cumulative_factor(triangle: DataFrame, measure: str) -> DataFrame:
    """Add ``<measure>_growth``: the product of the line's volume-weighted age-to-age factors after each row's lag."""
    same_lag = "OVER (PARTITION BY lob, lag_quarters)"
    later_lags = "OVER (PARTITION BY lob ORDER BY lag_quarters DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_lag_totals = triangle.selectExpr(
        "*",
        f"double(sum(cumulative_{measure}) {same_lag}) AS after",
        f"double(sum(cumulative_{measure} - new_{measure}) {same_lag}) AS before",
        f"incurred_quarter = min(incurred_quarter) {same_lag} AS speaks_for_lag",
    )
    log_factor_sql = (
        "if(speaks_for_lag AND before > 0 AND after > 0, ln(after / before), 0)"
    )
    return with_lag_totals.selectExpr(
        *triangle.columns,
        f"exp(coalesce(sum({log_factor_sql}) {later_lags}, 0)) AS {measure}_growth",
    )


def _build_triangle(experience: DataFrame, delay: Column | int = 0) -> DataFrame:
    """Compute incremental and cumulative amounts per line, incurred quarter and lag, up to ``last_lag``.

    ``delay`` is added to each posting's lag.
    """
    lag = (
        F.expr(f"{_quarter_index_sql('loadts')} - {_quarter_index_sql('incurreddate')}")
        + delay
    )
    postings = filter_not_null(experience, "lob", "incurreddate").select(
        "lob",
        F.trunc("incurreddate", "quarter").alias("incurred_quarter"),
        F.greatest(lag, F.lit(0)).alias("lag"),
        *MONEY_COLUMNS,
    )
    latest_load_quarter = experience.selectExpr(
        _quarter_index_sql("max(loadts)")
    ).scalar()
    last_lag = F.greatest(
        latest_load_quarter - F.expr(_quarter_index_sql("incurred_quarter")), F.lit(0)
    )
    # Fill gaps: each lag with postings spans the empty lags after it, and the first span starts at lag 0.
    lag_window = f"OVER ({_QUARTER_PARTITION} ORDER BY lag)"
    lag_spans = (
        postings.groupBy("lob", "incurred_quarter", "lag")
        .agg(*totals(*MONEY_COLUMNS))
        .withColumn("last_lag", last_lag)
        .selectExpr(
            "*",
            f"if(row_number() {lag_window} = 1, 0, lag) AS span_start",
            f"coalesce(lead(lag) {lag_window} - 1, last_lag) AS span_end",
            f"sum(incclaims) {lag_window} AS claims_so_far",
            f"sum(earnedprem) {lag_window} AS premium_so_far",
        )
    )
    money_type = MONEY_TOTAL.simpleString()
    return lag_spans.selectExpr(
        "*", "explode(sequence(span_start, span_end)) AS lag_quarters"
    ).selectExpr(
        "lob",
        "incurred_quarter",
        "lag_quarters",
        "last_lag",
        "if(lag_quarters = lag, incclaims, 0) AS new_claims",
        f"CAST(if(lag_quarters >= lag, claims_so_far, 0) AS {money_type}) AS cumulative_claims",
        "if(lag_quarters = lag, earnedprem, 0) AS new_premium",
        f"CAST(if(lag_quarters >= lag, premium_so_far, 0) AS {money_type}) AS cumulative_premium",
    )


def _quarter_index_sql(date_sql: str) -> str:
    return f"(4 * year({date_sql}) + quarter({date_sql}))"
