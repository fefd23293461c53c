"""Named queries for requests, families and their metrics, run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.data_folder import DataFolder
from lossbook.operators import experience, families, requests, run_history, utilization
from lossbook.rules import AS_OF


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's rejection reason, or its settings with defaults applied if it is valid."""
    return DataFolder(spark, sf_dir).checked.select(
        "set_id",
        "reject_reason",
        "report_type",
        "run_separate",
        "wants_experience",
        "wants_utilization",
        "number_count",
        "fromdate",
        "thrudate",
    )


def report_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's reporting period as of its submission date."""
    return requests.report_windows(
        DataFolder(spark, sf_dir)["report_requests"], F.col("submitted_ts")
    )


def abbreviate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's group numbers, abbreviated as in the run log."""
    return requests.abbreviate_keys(DataFolder(spark, sf_dir)["report_requests"])


def primary_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each family's primary record, with its name cleaned for display."""
    return families.primary_records(DataFolder(spark, sf_dir)["group_control"])


def resolve_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each request's group numbers to their families."""
    data = DataFolder(spark, sf_dir)
    return families.resolve_families(data["report_requests"], data.book.members)


def group_roster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the primary records of the families that each request matches through a current system."""
    data = DataFolder(spark, sf_dir)
    return families.group_roster(
        data["report_requests"], data.book.members, data.book.primaries
    )


def recent_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requested group numbers with utilization runs in the lookback window, and their run counts."""
    data = DataFolder(spark, sf_dir)
    return run_history.recent_runs(
        data["report_requests"], data["utilization_log"], AS_OF
    )


def last_run_warning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a warning for each utilization request that repeats a recent run."""
    data = DataFolder(spark, sf_dir)
    recent_log = run_history.filter_recent_runs(data["utilization_log"], AS_OF)
    return run_history.last_run_warning(data.checked, run_history.last_runs(recent_log))


def family_experience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's premium and claims by member group."""
    data = DataFolder(spark, sf_dir)
    return experience.family_experience(
        data.checked, data.book.members, data.requested.tables["experience"]
    )


def experience_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's premium, claims and loss ratio by line of business and year, across all family members."""
    data = DataFolder(spark, sf_dir)
    return experience.experience_summary(
        data.checked, data.book.members, data.requested.tables["experience"]
    )


def family_utilization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's utilization by member group."""
    data = DataFolder(spark, sf_dir)
    return utilization.family_utilization(
        data.checked, data.book.members, data.requested.tables["utilization"]
    )


def utilization_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's utilization by line of business and benefit, across all family members."""
    data = DataFolder(spark, sf_dir)
    return utilization.utilization_summary(
        data.checked, data.book.members, data.requested.tables["utilization"]
    )
