"""Audits for utilization runs repeated within the lookback window, with or without a warning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.as_of import aggregate_as_of
from lossbook.operators.families import FAMILY_KEY, resolve_families, filter_not_null
from lossbook.operators.requests import route_sections
from lossbook.operators.run_history import (
    last_run_warning,
    last_runs,
    filter_recent_runs,
)
from lossbook.operators.skew import lookup_join
from lossbook.rules import LOOKBACK_DAYS


def repeat_run_audit(log: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Find runs that repeat the same group list within the lookback window, with the number of prior runs.

    Rows are deduplicated by group list and timestamp. Each count is the difference between the
    cumulative counts at the window's end and start, so frequently run lists cost no more than others.
    """
    runs = (
        filter_not_null(log, "grplist", "runts")
        .groupBy("grplist", "runts")
        .agg(F.min("username").alias("username"))
    )
    lookback_interval = f"INTERVAL {lookback_days:d} DAYS"
    window_bounds = runs.selectExpr(
        "*", "explode(array(true, false)) AS is_end"
    ).selectExpr(
        "*",
        f"if(is_end, runts, runts - {lookback_interval}) - INTERVAL 1 MICROSECOND AS at",
    )
    events = runs.selectExpr(
        "grplist", "runts AS at", "1L AS runs", "struct(runts, username) AS latest"
    )
    lookback_counts = (
        aggregate_as_of(
            window_bounds, events, ["grplist"], {"runs": "sum", "latest": "max"}
        )
        .groupBy("grplist", "runts", "username")
        .agg(
            F.expr("max(latest) AS previous"),
            F.expr("sum(if(is_end, runs, -runs)) AS runs_in_lookback"),
        )
    )
    return lookback_counts.filter("runs_in_lookback > 0").selectExpr(
        *runs.columns,
        "previous.runts AS previous_runts",
        "previous.username AS previous_username",
        "runs_in_lookback",
    )


def missed_run_warnings(
    validated: DataFrame,
    members: DataFrame,
    log: DataFrame,
    clock: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """For requests with no warning, find families recently run under another member's number or in a group list."""
    recent_runs = filter_recent_runs(
        filter_not_null(log, "grplist"), clock, lookback_days
    )
    list_stats = recent_runs.groupBy("grplist").agg(
        F.expr("count(*) AS runs"), F.expr("max(runts) AS runts")
    )
    # Identify each list by its hash to avoid copying a long list onto every exploded row.
    exploded = list_stats.selectExpr("sha2(grplist, 256) AS list_id", "*").selectExpr(
        "list_id",
        "runs",
        "runts",
        "explode(transform(split(grplist, ','), piece -> trim(piece))) AS grpnum",
    )
    run_stats = (
        exploded.join(members, "grpnum")
        .select("list_id", "grpuid", "runs", "runts")
        .distinct()
        .groupBy("grpuid")
        .agg(F.expr("sum(runs) AS run_count"), F.expr("max(runts) AS last_runts"))
    )
    warnings = last_run_warning(validated, last_runs(recent_runs), lookback_days)
    unwarned = route_sections(validated, "utilization").join(
        warnings, "set_id", "left_anti"
    )
    return lookup_join(
        resolve_families(unwarned, members), run_stats, FAMILY_KEY
    ).select("set_id", *run_stats.columns)
