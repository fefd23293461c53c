"""Build the run log, with one entry per report and one per failed request."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from lossbook.operators.requests import REJECTIONS
from lossbook.plans.batch_plan import CANNOT_RUN, BatchPlan, report_names
from lossbook.plans.reports import CONTROL_TOTALS
from lossbook.schemas import INT, LONG, TEXT, TIME, schema

LOG_ENTRY = schema(
    id=TEXT,
    set_id=LONG,
    report_id=INT,
    report_key=TEXT,
    report_key_type=TEXT,
    title=TEXT,
    report_link=TEXT,
    run_ts=TIME,
    status=TEXT,
    reason=TEXT,
    error=TEXT,
    warnings=MapType(TEXT, TEXT),
    control_totals=CONTROL_TOTALS,
)

_ERROR_MESSAGES = {
    **REJECTIONS,
    CANNOT_RUN: "A head record of a requested family has no name.",
    "": "",
}
_ZERO_TOTALS_SQL = f"CAST(struct(0, 0, 0) AS {CONTROL_TOTALS.simpleString()})"


def run_log(
    plan: BatchPlan, warnings: DataFrame, documents: DataFrame | None = None
) -> DataFrame:
    """Return the plan's ``LOG_ENTRY`` rows, with any additional key columns first.

    ``warnings`` comes from ``last_run_warning``. Control totals are taken from the stored
    ``documents`` so the log reflects what was actually written; without documents they default to 0.
    """
    entries = report_names(plan.entries).join(
        warnings.select(*plan.key, "warning"), list(plan.key), "left"
    )
    control_totals_sql = _ZERO_TOTALS_SQL
    if documents is not None:
        stored_totals = documents.select(*plan.report_key, "control_totals")
        entries = entries.join(stored_totals, plan.report_key, "left")
        control_totals_sql = f"coalesce(control_totals, {_ZERO_TOTALS_SQL})"
    error_map = F.create_map(*map(F.lit, chain.from_iterable(_ERROR_MESSAGES.items())))
    return entries.withColumn(
        "error", F.coalesce("source_error", error_map[F.col("reason")])
    ).selectExpr(
        *(name for name in plan.key if name not in LOG_ENTRY.names),
        "concat(set_id + 1BD, '-', report_id + 1) AS id",
        "set_id",
        "report_id",
        "coalesce(string(grpuid), request_key) AS report_key",
        "if(grpuid IS NULL, 'Group Numbers', 'Group UID') AS report_key_type",
        "title",
        "if(status = 'Success', report_link, '') AS report_link",
        "run_ts",
        "status",
        "reason",
        "error",
        "if(status = 'Success' AND warning IS NOT NULL, map('lastRun', warning), map()) AS warnings",
        f"{control_totals_sql} AS control_totals",
    )


def flatten_log(log: DataFrame) -> DataFrame:
    """Flatten log entries, extracting the repeat-run warning and control totals into top-level columns."""
    return log.selectExpr(
        "* EXCEPT (error, warnings, control_totals)",
        "coalesce(warnings['lastRun'], '') AS warning",
        "control_totals.*",
    )


def run_log_view(log: DataFrame) -> DataFrame:
    """Return the user-facing view of the run log, in which each title links to its report."""
    return log.selectExpr(
        "id",
        "concat(if(report_key_type = 'Group UID', 'GUID: ', ''), report_key) AS shown_key",
        "title",
        "report_link",
        "run_ts",
        "array_join(map_values(warnings), ' ') AS warnings",
        "status",
        "reason",
    )
