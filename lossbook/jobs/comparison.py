"""Compare two runs of the same requests and attribute the differences in their reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS
from lossbook.operators.experience import EXPERIENCE_CELL, PERIOD, total_experience
from lossbook.operators.families import FAMILY_KEY, resolve_families
from lossbook.operators.requests import route_sections, validate_requests
from lossbook.operators.skew import lookup_join, materialize_hot_keys
from lossbook.operators.utilization import UTILIZATION_CELL, total_utilization
from lossbook.plans.batch_plan import plan_batch
from lossbook.plans.book import Book
from lossbook.plans.reports import CONTROL_TOTALS
from lossbook.session import materialize
from lossbook.sources.tables import Tables
from lossbook.stores.archives import BatchArchive

_COMPARED_COLUMNS = ("report_id", "status", "title", *CONTROL_TOTALS.names)
_CHANGE_TYPE_SQL = f"""
    CASE WHEN old IS NULL THEN 'added'
         WHEN new IS NULL THEN 'removed'
         WHEN old.status != new.status THEN 'status'
         WHEN old.title != new.title THEN 'title'
         WHEN {" OR ".join(f"old.{name} != new.{name}" for name in CONTROL_TOTALS.names)} THEN 'totals'
         ELSE 'same'
    END
"""


@dataclass(frozen=True)
class StoredRun:
    """A batch's output, together with the requests and source table snapshot that produced it."""

    archive: BatchArchive
    requests: DataFrame
    tables: Tables

    @cached_property
    def book(self) -> Book:
        """The book built from this run's source tables."""
        return Book(self.tables)

    @cached_property
    def checked(self) -> DataFrame:
        """The validated requests, with periods resolved as of this run's timestamp."""
        return validate_requests(self.requests, self.archive.clock)


def compare_batches(old: StoredRun, new: StoredRun) -> DataFrame:
    """Compare the stored log entries of two runs by request and family, without modifying either run.

    ``change`` identifies the first difference, and ``changed_families`` lists the families whose rows
    in the report's roster differ. Where both reports exist, the delta in each control total is
    attributed by applying three changes in order: the new facts (``_by_postings``), the new
    dates (``_by_period``) and the new group membership (``_by_members``).
    """
    entries = _read_log_entries(old, "old").unionByName(
        _read_log_entries(new, "new"), allowMissingColumns=True
    )
    pairs = entries.groupBy("set_id", "grpuid").agg(
        *(F.max(side).alias(side) for side in ("old", "new"))
    )
    pairs = pairs.withColumn("report_id", F.col("old.report_id"))
    for intermediate_totals in _compute_intermediate_totals(old, new):
        pairs = pairs.join(intermediate_totals, ["set_id", "report_id"], "left")

    changed = materialize(_find_changed_families(old, new))
    per_request = changed.groupBy("set_id").agg(
        F.expr("sort_array(collect_list(grpuid)) AS families")
    )
    per_family = changed.selectExpr(
        "set_id AS changed_set", "grpuid AS changed_family", "array(grpuid) AS families"
    )
    per_report = per_family.union(per_request.selectExpr("set_id", "NULL", "families"))
    pairs = pairs.join(
        per_report, F.expr("set_id = changed_set AND grpuid <=> changed_family"), "left"
    )

    delta_exprs = []
    for field in CONTROL_TOTALS:
        name, both_succeeded = (
            field.name,
            "old.status = 'Success' AND new.status = 'Success'",
        )
        new_period_column = f"redated_{name}" if name in MONEY_COLUMNS else name
        step_totals = [
            f"old.{name}",
            f"coalesce({name}, 0)",
            f"coalesce({new_period_column}, 0)",
            f"new.{name}",
        ]
        delta_exprs += [
            f"CAST(if({both_succeeded}, {after} - {before}, NULL) AS {field.dataType.simpleString()}) AS {name}_by_{cause}"
            for cause, before, after in zip(
                ("postings", "period", "members"), step_totals, step_totals[1:]
            )
        ]
    return pairs.selectExpr(
        *("set_id", "grpuid", f"{_CHANGE_TYPE_SQL} AS change"),
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in _COMPARED_COLUMNS
            for side in ("old", "new")
        ),
        "coalesce(families, array()) AS changed_families",
        *delta_exprs,
    )


def _read_log_entries(run: StoredRun, side: str) -> DataFrame:
    return (
        run.archive.log()
        .select("*", "control_totals.*")
        .selectExpr(
            "set_id",
            "if(report_key_type = 'Group UID', bigint(report_key), NULL) AS grpuid",
            f"struct({', '.join(_COMPARED_COLUMNS)}) AS {side}",
        )
    )


def _compute_intermediate_totals(old: StoredRun, new: StoredRun) -> list[DataFrame]:
    """Recompute the old reports' totals from the new facts, for the old and the new (``redated_``) periods."""
    plan = plan_batch(old.checked, old.book)
    key = plan.report_key
    coverage = materialize(plan.coverage)
    hot_keys = materialize_hot_keys(coverage, "grpuid")
    new_period_coverage = coverage.drop(*PERIOD).join(
        new.checked.select("set_id", *PERIOD), "set_id"
    )
    book = Book(
        new.tables.replaced(group_control=old.tables["group_control"])
    ).covering(coverage.unionByName(new_period_coverage))
    yearly_experience = materialize(
        book.rolled_up("experience", EXPERIENCE_CELL, ["expyr"], MONEY_COLUMNS)
    )
    utilization = book.rolled_up("utilization", UTILIZATION_CELL, [], ["utilization"])

    old_period_totals, new_period_totals = (
        total_experience(
            route_sections(coverage_df, "experience"),
            yearly_experience,
            hot_keys,
            key,
            by=(),
        )
        for coverage_df in (coverage, new_period_coverage)
    )
    return [
        old_period_totals,
        new_period_totals.withColumnsRenamed(
            {name: f"redated_{name}" for name in MONEY_COLUMNS}
        ),
        total_utilization(
            route_sections(coverage, "utilization"), utilization, hot_keys, key, by=()
        ),
    ]


def _find_changed_families(old: StoredRun, new: StoredRun) -> DataFrame:
    """Return each request's families that appear in only one roster or whose primary records differ."""
    primary_dfs, family_dfs = [], []
    for sign, run in ((-1, old), (1, new)):
        primary_dfs.append(
            run.book.primaries.drop("prmgrpname").withColumn("sign", F.lit(sign))
        )
        resolved = resolve_families(run.requests, run.book.members).filter(
            "via_current_system"
        )
        family_dfs.append(
            resolved.select("set_id", "grpuid", F.lit(sign).alias("sign"))
        )
    primary_diffs = (
        DataFrame.union(*primary_dfs)
        .groupBy("grpuid", "grpsystem", "grpnum", "clean_name")
        .agg(
            F.sum("sign").alias("surplus"),
            F.min("sign").alias("first"),
            F.max("sign").alias("last"),
        )
        .groupBy("grpuid")
        .agg(
            F.expr("bool_or(surplus != 0) AS differ"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    return (
        lookup_join(DataFrame.union(*family_dfs), primary_diffs, FAMILY_KEY)
        .filter("sign IN (first, last)")
        .groupBy("set_id", "grpuid")
        .agg(F.expr("bool_or(differ) OR sum(sign) != 0 AS is_changed"))
        .filter("is_changed")
        .drop("is_changed")
    )
