"""Determine which reports a batch of requests produces and which families each report covers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.dates import format_batch_timestamp
from lossbook.functions.text import slugify
from lossbook.operators.families import FAMILY_KEY, hot_family_keys, resolve_families
from lossbook.operators.requests import REQUEST_KEY
from lossbook.operators.skew import HotKeys, lookup_join, materialize_hot_keys
from lossbook.plans.book import FACT_TABLES, Book
from lossbook.session import materialize, materialize_and_measure, run_concurrently

COMBINED_REPORT = -1
LINK_PREFIX = "/reports/"

# Reports covering more families than this are too large to aggregate in a single task.
WIDE_REPORT_FAMILIES = 5_000

# Failure reason in the run log when a primary record has no name or a table cannot be read.
CANNOT_RUN = "Could not run REPORTSET"

_SETTINGS = (
    "report_type",
    "run_separate",
    "wants_experience",
    "wants_utilization",
    "fromdate",
    "thrudate",
    "first_year",
    "last_year",
    "run_ts",
)
_COVERAGE_SETTINGS = (
    "run_separate",
    "wants_experience",
    "wants_utilization",
    "first_year",
    "last_year",
)


@dataclass(frozen=True)
class BatchPlan:
    """A batch plan derived only from the requests and the control table, without any fact data.

    Attributes:
        key: The columns that identify a request.
        statuses: One row per request: ``status``, ``reason``, ``title`` and ``report_count``.
        entries: Run log entries, one per report and one per failed request.
            ``report_id`` is -1 for a request's combined report and a zero-based index for per-family reports.
        coverage: One row per report and family included in its totals. ``on_roster`` indicates
            whether the report also lists the family, ``is_alone`` whether it is the report's only family,
            and ``is_wide`` whether the report exceeds ``WIDE_REPORT_FAMILIES``.
        popular: Hot keys for the families covered by a large number of reports.
        may_be_wide: False if it is known that no report is wide.
        name_key: The columns that identify a stored report, set by ``named``.
    """

    key: tuple[str, ...]
    statuses: DataFrame
    entries: DataFrame
    coverage: DataFrame
    popular: HotKeys
    may_be_wide: bool = True
    name_key: tuple[str, ...] = ()

    @property
    def report_key(self) -> list[str]:
        """The columns that identify a report."""
        return [*self.key, "report_id"]

    @property
    def home(self) -> list[str]:
        """The partitioning columns used to build reports. They also uniquely identify a report."""
        return list(self.name_key) or self.report_key

    @property
    def reports(self) -> DataFrame:
        """One row per report, with its ``grpuid`` (null if combined), title and request settings."""
        return self.entries.filter("status = 'Success'")

    def restricted_to(self, reports: DataFrame) -> BatchPlan:
        """Return a copy of the plan filtered to the report keys in ``reports``."""
        return replace(
            self,
            entries=self.entries.join(reports, self.report_key, "left_semi"),
            coverage=self.coverage.join(reports, self.report_key, "left_semi"),
        )

    def named(self) -> BatchPlan:
        """Return a materialized plan without failed entries, adding ``report_name`` as a partitioning column."""
        key = self.report_key
        reports = materialize(report_names(self.reports).drop("slug", "report_link"))
        report_families = self.coverage.select(
            *key, "grpuid", "on_roster", "is_alone", "is_wide", *_COVERAGE_SETTINGS
        )
        coverage = materialize(
            report_families.join(reports.select(*key, "report_name"), key)
        )
        scope_columns = (name for name in self.key if name not in REQUEST_KEY)
        return replace(
            self,
            entries=reports,
            coverage=coverage,
            name_key=(*scope_columns, "report_name"),
        )


def plan_batch(
    validated_requests: DataFrame, book: Book, key: Sequence[str] = REQUEST_KEY
) -> BatchPlan:
    """Build a lazily evaluated plan from the output of ``validate_requests``."""
    return _build_plan(
        _request_families(validated_requests, book, key),
        key,
        hot_family_keys(validated_requests, book.members),
    )


def prepare_batch(
    validated_requests: DataFrame,
    book: Book,
    key: Sequence[str] = REQUEST_KEY,
    sections: Sequence[str] = FACT_TABLES,
) -> BatchPlan:
    """Build a materialized plan for report generation, which reads the plan and ``book`` repeatedly.

    The book's totals for ``sections`` are precomputed concurrently.
    """

    def materialize_plan() -> BatchPlan:
        wide_count = F.count_if(F.col("family_count") > WIDE_REPORT_FAMILIES)
        rows, metrics = materialize_and_measure(
            _request_families(validated_requests, book, key), wide=wide_count
        )
        return replace(
            _build_plan(rows, key, materialize_hot_keys(rows, "grpuid")),
            may_be_wide=bool(metrics["wide"]),
        )

    steps = (
        materialize_plan,
        lambda: book.precompute(*sections),
        lambda: book.many_headed,
    )
    return run_concurrently(validated_requests.sparkSession, *steps)[0]


def report_names(reports: DataFrame) -> DataFrame:
    """Add ``slug``, ``report_name`` and ``report_link``. The IDs disambiguate duplicate titles."""
    name = F.concat_ws(
        "-",
        format_batch_timestamp(F.col("run_ts")),
        "set_id",
        "slug",
        F.expr("report_id + 1"),
    )
    return reports.withColumn("slug", slugify(F.col("title"))).withColumns(
        {"report_name": name, "report_link": F.concat(F.lit(LINK_PREFIX), name)}
    )


def _build_plan(
    rows: DataFrame, key: Sequence[str], hot_families: HotKeys
) -> BatchPlan:
    status = "if(reason = '', 'Success', 'Failure') AS status"
    report_count = "CASE WHEN reason != '' THEN 0 WHEN run_separate THEN 1 + roster_size ELSE 1 END"
    statuses = rows.filter("place = 0").selectExpr(
        *key,
        status,
        "reason",
        "combined_title AS title",
        f"{report_count} AS report_count",
        *_SETTINGS,
    )

    is_combined = f"report_id = {COMBINED_REPORT}"
    entries = _explode_by_report(rows, counts_for_combined="place = 0").selectExpr(
        *key,
        "report_id",
        f"if({is_combined}, NULL, grpuid) AS grpuid",
        f"if({is_combined}, combined_title, family_name) AS title",
        status,
        "reason",
        "source_error",
        "request_key",
        *_SETTINGS,
    )
    covered_families = rows.filter("reason = '' AND grpuid IS NOT NULL")
    is_single_family = f"NOT {is_combined} OR family_count = 1 AS is_alone"
    is_wide = f"{is_combined} AND family_count > {WIDE_REPORT_FAMILIES} AS is_wide"
    coverage = _explode_by_report(
        covered_families, counts_for_combined="true"
    ).selectExpr(
        *key, "report_id", "grpuid", "on_roster", is_single_family, is_wide, *_SETTINGS
    )
    return BatchPlan(tuple(key), statuses, entries, coverage, hot_families)


def _request_families(
    validated_requests: DataFrame, book: Book, key: Sequence[str]
) -> DataFrame:
    """Return one row per request and family, or a single row for a request with no matching family.

    ``place`` is the zero-based row number within a request, roster families first. It is used as the
    per-family report ID, and row 0 also represents the request as a whole.
    """
    resolved_families = resolve_families(
        validated_requests.filter("reject_reason IS NULL"), book.members, key
    )
    families = lookup_join(
        resolved_families, _family_heads(book.primaries), FAMILY_KEY, "left"
    ).selectExpr(
        *key,
        "grpuid",
        "family_name",
        "via_current_system AND unnamed IS NOT NULL AS on_roster",
        "via_current_system AND unnamed AS unnamed",
    )
    rank_window = Window.partitionBy(*key).orderBy(F.desc("on_roster"), "grpuid")
    request_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    missing_name_reason = F.when(F.bool_or("unnamed").over(request_window), CANNOT_RUN)
    ranked = validated_requests.join(families, list(key), "left").withColumns(
        {
            "place": F.row_number().over(rank_window) - 1,
            "family_count": F.count("grpuid").over(request_window),
            "roster_size": F.count_if("on_roster").over(request_window),
            "reason": F.coalesce("reject_reason", missing_name_reason, F.lit("")),
        }
    )
    return ranked.withColumn(
        "source_error", F.when(F.col("reason") == "", book.source_error())
    ).select(
        *key,
        "grpuid",
        "family_name",
        "on_roster",
        "place",
        "family_count",
        "roster_size",
        "source_error",
        F.when(F.isnull("source_error"), F.col("reason"))
        .otherwise(CANNOT_RUN)
        .alias("reason"),
        "request_key",
        *_SETTINGS,
        F.when(F.expr("place = 0"), _combined_title()).alias("combined_title"),
    )


def _family_heads(primaries: DataFrame) -> DataFrame:
    """Return each family's name from its first primary record, and whether any primary record has a null name."""
    return primaries.groupBy("grpuid").agg(
        F.expr("min(struct(grpsystem, grpnum, clean_name)).clean_name AS family_name"),
        F.expr("bool_or(prmgrpname IS NULL) AS unnamed"),
    )


def _combined_title() -> Column:
    """Build the combined report's title. For a single-family roster, the family name overrides the requested title."""
    return F.expr("""
        CASE WHEN reject_reason IS NOT NULL THEN 'Unknown Groups'
             WHEN reason = '' AND roster_size = 1 THEN family_name
             WHEN title IS NOT NULL THEN title
             WHEN number_count > 1 THEN 'Multiple Groups'
             ELSE 'Single Group'
        END
        """)


def _explode_by_report(rows: DataFrame, counts_for_combined: str) -> DataFrame:
    """Emit each row for the combined report if ``counts_for_combined`` is true, and for its family report if any."""
    combined_report_id = f"if({counts_for_combined}, {COMBINED_REPORT}, NULL)"
    family_report_id = "if(reason = '' AND run_separate AND on_roster, place, NULL)"
    return rows.selectExpr(
        "*", f"explode(array({combined_report_id}, {family_report_id})) AS report_id"
    ).filter("report_id IS NOT NULL")
