"""Named audit queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.audits import control, figures, movements, names, postings, requests, runs
from lossbook.data_folder import DataFolder
from lossbook.rules import AS_OF, AS_OF_YEARS, BOOK_YEARS


def audit_group_control(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every family with the data quality issues in its control records."""
    return control.audit_group_control(DataFolder(spark, sf_dir)["group_control"])


def linked_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster families that share group numbers and therefore have overlapping reports."""
    return control.cluster_linked_families(DataFolder(spark, sf_dir)["group_control"])


def ultimate_primary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each group's ultimate primary after all takeovers, or report the error in its chain."""
    return control.resolve_ultimate_primary(DataFolder(spark, sf_dir)["group_control"])


def family_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the groups that joined or left each family since the prior snapshot, with the amounts affected."""
    data = DataFolder(spark, sf_dir)
    prior_control = data["prior_group_control"]
    current_control = data["group_control"]
    return movements.family_movements(
        prior_control, current_control, data["experience"], AS_OF_YEARS
    )


def similar_family_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of families with near-duplicate names."""
    return names.find_similar_family_names(DataFolder(spark, sf_dir)["group_control"])


def unmatched_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unmatched group numbers in requests, which reports ignore, and suggest corrections."""
    data = DataFolder(spark, sf_dir)
    return requests.unmatched_numbers(data["report_requests"], data["group_control"])


def equivalent_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests that are specified differently but must produce the same combined figures."""
    data = DataFolder(spark, sf_dir)
    return requests.equivalent_requests(data.checked, data.book.members)


def reconcile_report_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each combined report's premium against its family reports and explain the difference."""
    data = DataFolder(spark, sf_dir)
    return figures.reconcile_report_totals(data.checked, data.book, data["experience"])


def small_count_disclosure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find suppressed small counts that can be inferred from a full report set."""
    data = DataFolder(spark, sf_dir)
    return figures.small_count_disclosure(data.plan(), data.book)


def protect_small_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return disclosure-safe benefit counts for all reports of requests where a small count could be inferred."""
    data = DataFolder(spark, sf_dir)
    return figures.protect_small_counts(data.prepare(["utilization"]), data.requested)


def line_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find line-of-business spelling variants that split report sections, each with the most frequent spelling."""
    data = DataFolder(spark, sf_dir)
    return postings.line_spellings(data["experience"], data["utilization"])


def stray_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize postings whose year is null or outside the book's year range."""
    return postings.stray_years(DataFolder(spark, sf_dir)["experience"], BOOK_YEARS)


def premium_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unbilled quarters in the middle of a group's coverage period, which inflate its loss ratio."""
    return postings.premium_gaps(DataFolder(spark, sf_dir)["experience"])


def repeat_run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find past utilization runs that repeated an earlier run within the lookback window."""
    return runs.repeat_run_audit(DataFolder(spark, sf_dir)["utilization_log"])


def missed_run_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests that get no repeat warning even though one of their families was run recently."""
    data = DataFolder(spark, sf_dir)
    return runs.missed_run_warnings(
        data.checked, data.book.members, data["utilization_log"], AS_OF
    )
