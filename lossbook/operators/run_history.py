"""Utilization run history and warnings for requests that repeat a recent run.

A logged run matches a request only if its entire ``grplist`` equals one of the requested group numbers.
The log is aggregated to one row per ``grplist`` before the join, so a hot key costs one lookup
per request regardless of its run count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.dates import days, format_nanosecond_timestamp, to_clock_column
from lossbook.operators.families import filter_not_null
from lossbook.operators.requests import REQUEST_KEY, requested_numbers, route_sections
from lossbook.operators.skew import lookup_join
from lossbook.rules import LOOKBACK_DAYS


def run_sort_key() -> Column:
    """Build a struct sort key whose minimum is the run to cite in a warning.

    The latest run sorts first. Ties are broken by ``username`` (nulls last), then ``grplist``, both ascending.
    """
    return F.expr("""
        struct(TIMESTAMP_NTZ '1970-01-01 00:00:00' - runts AS age, username IS NULL AS anonymous,
               username, grplist, runts)
        """)


def filter_recent_runs(
    log: DataFrame, clock: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter the log to runs at most ``lookback_days`` before ``clock``, with no upper bound."""
    return log.filter(F.col("runts") >= to_clock_column(clock) - days(lookback_days))


def last_runs(log: DataFrame) -> DataFrame:
    """Return the latest run for each ``grplist``, keeping the log's column names."""
    latest_runs = (
        filter_not_null(log, "grplist", "runts")
        .groupBy("grplist")
        .agg(F.min(run_sort_key()).alias("run"))
    )
    return latest_runs.select("grplist", "run.runts", "run.username")


def recent_runs(
    requests: DataFrame,
    log: DataFrame,
    clock: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Summarize recent runs per requested group number: run count, user count, and first and last timestamps."""
    run_stats = (
        filter_recent_runs(log, clock, lookback_days)
        .groupBy(F.col("grplist").alias("grpnum"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_distinct("username").alias("user_count"),
            F.min("runts").alias("first_runts"),
            F.max("runts").alias("last_runts"),
        )
    )
    return lookup_join(requested_numbers(requests, key), run_stats, ["grpnum"]).select(
        *key, *run_stats.columns
    )


def last_run_warning(
    validated_requests: DataFrame,
    latest_runs: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Return the latest run and ``warning`` message for each utilization request with a recent run.

    ``latest_runs`` is the output of ``last_runs``. The lookback window is relative to each request's ``run_ts``.
    """
    group_numbers = requested_numbers(
        route_sections(validated_requests, "utilization"), [*key, "run_ts"]
    )
    latest_per_request = (
        lookup_join(
            group_numbers.withColumnRenamed("grpnum", "grplist"),
            latest_runs,
            ["grplist"],
        )
        .filter(F.col("runts") >= F.col("run_ts") - days(lookback_days))
        .groupBy(*key)
        .agg(F.min(run_sort_key()).alias("run"))
    )
    warning = F.format_string(
        "Report run on %s by %s",
        format_nanosecond_timestamp(F.col("run.runts")),
        F.coalesce("run.username", F.lit("None")),
    )
    return latest_per_request.select(
        *key, "run.runts", "run.username", warning.alias("warning")
    )
