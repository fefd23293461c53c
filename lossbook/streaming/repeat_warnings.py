"""Streaming jobs that maintain repeat-run warnings from the utilization log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.amounts import totals
from lossbook.functions.dates import days
from lossbook.operators.as_of import aggregate_as_of
from lossbook.operators.families import filter_not_null
from lossbook.operators.requests import requested_numbers
from lossbook.operators.run_history import run_sort_key
from lossbook.operators.skew import lookup_join
from lossbook.rules import LOOKBACK_DAYS
from lossbook.schemas import LONG, TEXT, TIME, UTILIZATION_LOG, schema
from lossbook.sources.tables import Tables
from lossbook.streaming.job import StreamJob

_LAST_RUNS_SCHEMA = schema(grplist=TEXT, runts=TIME, username=TEXT, run_count=LONG)
_WARNINGS_SCHEMA = schema(set_id=LONG, grplist=TEXT, runts=TIME, username=TEXT)

# ``set_id`` is populated for request events and null for run events.
_EVENT_SCHEMA = schema(set_id=LONG, grplist=TEXT, at=TIME, username=TEXT)


class LastRuns(StreamJob):
    """Tracks the latest run and distinct run count per group list in the ``utilization_log`` stream.

    Distinct runs are partitioned by date, so a micro-batch is deduplicated against only the dates it contains.
    """

    inputs = ("utilization_log",)

    def __init__(self, spark: SparkSession, root: str, tables: Tables):
        super().__init__(spark, root, tables)
        self._seen = self._dated_rows("seen", UTILIZATION_LOG, "runts")
        self._lists = self._table("lists", _LAST_RUNS_SCHEMA, ["grplist"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        def find_new_runs() -> DataFrame:
            counts_df = self._seen.count_copies(
                filter_not_null(batch_df, "grplist", "runts"), UTILIZATION_LOG.names
            )
            return counts_df.filter("is_new").select(*UTILIZATION_LOG.names)

        new_runs_df = self._seen.add_once(label, find_new_runs)
        aggregates = [
            *_latest_run_aggregates("runts", "username"),
            *totals("run_count"),
        ]
        self._lists.merge(
            new_runs_df.selectExpr("*", "1L AS run_count"), label, aggregates
        )

    def read(self) -> DataFrame:
        warn_until = (F.col("runts") + days(LOOKBACK_DAYS)).alias("warn_until")
        return self._lists.read().select(
            "grplist",
            F.col("runts").alias("last_runts"),
            "username",
            warn_until,
            "run_count",
        )


class RequestWarnings(StreamJob):
    """Finds the latest run in each request's lookback window, from the request and log streams.

    A stream-stream join would pair every request for a hot group number with every run of it.
    Instead, both streams are stored by date, and the as-of lookup is recomputed for the group
    numbers in each micro-batch, so a late-arriving run still corrects a stored warning.
    """

    inputs = ("report_requests", "utilization_log")

    def __init__(self, spark: SparkSession, root: str, tables: Tables):
        super().__init__(spark, root, tables)
        self._arrivals = self._dated_rows("arrivals", _EVENT_SCHEMA, "at")
        self._warnings = self._table("warnings", _WARNINGS_SCHEMA, ["set_id"])

    def prepare(self, requests_df: DataFrame, log_df: DataFrame) -> DataFrame:
        utilization_requests_df = requests_df.filter(
            "coalesce(report_type, 'B') IN ('B', 'b', 'U', 'u')"
        )
        groups_df = requested_numbers(
            utilization_requests_df, ["set_id", "submitted_ts"]
        )
        runs_df = filter_not_null(log_df, "grplist", "runts").selectExpr(
            "NULL", "grplist", "runts", "username"
        )
        return (
            groups_df.selectExpr("set_id", "grpnum", "submitted_ts", "NULL")
            .union(runs_df)
            .toDF(*_EVENT_SCHEMA.names)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_df = self._arrivals.add_once(label, lambda: batch_df)
        lookback = days(LOOKBACK_DAYS)
        # Scan in both directions: new requests match earlier runs, and new runs match later requests.
        offsets = range(-LOOKBACK_DAYS, LOOKBACK_DAYS + 1)
        events_df = self._arrivals.on_days(
            {
                day + offset
                for day in self._arrivals.days_of(new_df)
                for offset in offsets
            }
        )
        affected_df = lookup_join(
            events_df, new_df.select("grplist").distinct(), ["grplist"]
        )
        runs_df = (
            affected_df.filter("set_id IS NULL")
            .selectExpr("*", "at AS runts")
            .withColumn("run", run_sort_key())
        )
        requests_df = affected_df.filter("set_id IS NOT NULL").drop("username")
        matches_df = aggregate_as_of(requests_df, runs_df, ["grplist"], {"run": "min"})
        recent_df = matches_df.filter(F.col("run.runts") >= F.col("at") - lookback)
        self._warnings.merge(
            recent_df.select("set_id", "run.*"),
            label,
            _latest_run_aggregates("grplist", "runts", "username"),
        )

    def read(self) -> DataFrame:
        return self._warnings.read()


def _latest_run_aggregates(*fields: str) -> list[Column]:
    return [F.min(run_sort_key())[name].alias(name) for name in fields]
