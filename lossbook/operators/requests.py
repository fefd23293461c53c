"""Validate requests and apply their defaults.

Validation errors are recorded in a column rather than raised, so an invalid request cannot fail the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.dates import (
    Clock,
    default_fromdate,
    default_thrudate,
    parse_date,
    to_clock_column,
)
from lossbook.functions.text import abbreviate_numbers, ascii_upper

REQUEST_KEY = ("set_id",)
REQUEST_FIELDS = (
    "grpnums",
    "fromdate",
    "thrudate",
    "title",
    "run_separate",
    "report_type",
)

# Maps each rejection reason to its run log message.
REJECTIONS = {
    "missing_grpnums": "The request has no list of group numbers.",
    "bad_report_type": "The report type must be B (both), E (experience) or U (utilization).",
    "bad_date": "A date must be a real day, written as yyyy-M-d.",
}

_NUMBER_COUNT = "size(array_compact(grpnums))"
_REJECTED_KEY_LENGTH = 30


def validate_requests(requests: DataFrame, clock: Clock) -> DataFrame:
    """Validate every request and resolve the settings of the valid ones.

    Adds ``reject_reason`` (null when valid), ``run_ts`` (from ``clock``) and ``request_key`` (the
    request's label in the run log). ``report_type``, ``run_separate``, ``fromdate`` and
    ``thrudate`` are replaced by their resolved values, and ``wants_experience``,
    ``wants_utilization``, ``number_count``, ``first_year`` and ``last_year`` are added; all of these
    are null for a rejected request.
    """
    now = to_clock_column(clock)
    report_type = ascii_upper(F.coalesce("report_type", F.lit("B")))
    period = _period(now)
    reject_reason = (
        F.when(F.isnull("grpnums"), "missing_grpnums")
        .when(~report_type.isin("B", "E", "U"), "bad_report_type")
        .when(~_has_readable_dates() | (F.year(period["fromdate"]) < 1), "bad_date")
    )
    settings = {
        "report_type": report_type,
        "run_separate": F.expr("coalesce(run_separate, false)"),
        "wants_experience": report_type != "U",
        "wants_utilization": report_type != "E",
        "number_count": F.expr(_NUMBER_COUNT),
        **period,
        "first_year": F.year(period["fromdate"]),
        "last_year": F.year(period["thrudate"]),
    }
    is_valid = F.isnull("reject_reason")
    request_key = F.when(is_valid, abbreviate_numbers("grpnums")).otherwise(
        _request_excerpt()
    )
    return requests.withColumn("reject_reason", reject_reason).withColumns(
        {
            "run_ts": now,
            "request_key": request_key,
            **{name: F.when(is_valid, value) for name, value in settings.items()},
        }
    )


def route_sections(validated_requests: DataFrame, section: str) -> DataFrame:
    """Filter to valid requests that include ``section``, either ``experience`` or ``utilization``."""
    return validated_requests.filter(f"wants_{section}")


def report_windows(
    requests: DataFrame, clock: Clock, key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Return the period of each request with parseable dates, and whether its start date was overridden."""
    return requests.filter(_has_readable_dates()).select(
        *key,
        *(value.alias(name) for name, value in _period(to_clock_column(clock)).items()),
        F.expr("fromdate IS NOT NULL AND thrudate IS NULL AS from_overridden"),
    )


def abbreviate_keys(
    requests: DataFrame,
    first_n: int = 3,
    last_n: int = 1,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Abbreviate each list of group numbers to its ``first_n`` and ``last_n`` elements."""
    return requests.filter("grpnums IS NOT NULL").select(
        *key,
        F.expr(_NUMBER_COUNT).alias("number_count"),
        abbreviate_numbers("grpnums", first_n, last_n).alias("report_key"),
    )


def requested_numbers(
    requests: DataFrame, keep: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Explode each request into one row per distinct non-null ``grpnum``."""
    return requests.selectExpr(
        *keep, "explode(array_distinct(grpnums)) AS grpnum"
    ).filter("grpnum IS NOT NULL")


def _has_readable_dates() -> Column:
    start_valid, end_valid = (
        F.isnull(name) | parse_date(name).isNotNull()
        for name in ("fromdate", "thrudate")
    )
    return start_valid & end_valid


def _period(now: Column) -> dict[str, Column]:
    """Resolve the reporting period. A start date is ignored unless an end date is also provided."""
    thrudate = F.coalesce(parse_date("thrudate"), default_thrudate(now))
    explicit_fromdate = F.when(F.isnotnull("thrudate"), parse_date("fromdate"))
    return {
        "fromdate": F.coalesce(explicit_fromdate, default_fromdate(thrudate)),
        "thrudate": thrudate,
    }


def _request_excerpt() -> Column:
    request_json = F.to_json(F.struct(*REQUEST_FIELDS), {"ignoreNullFields": "false"})
    return F.concat(F.substring(request_json, 1, _REJECTED_KEY_LENGTH), F.lit("..."))
