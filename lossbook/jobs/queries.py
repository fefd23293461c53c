"""Named queries that run a job on a directory of tables and return its stored output.

Jobs write to ``output``, which defaults to a scratch directory that lasts only as long as the application.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.data_folder import DataFolder
from lossbook.functions.dates import to_clock_column
from lossbook.jobs import (
    batch,
    comparison,
    experience_totals,
    legacy,
    quarantine,
    reissue,
    run_recording,
    single_reports,
    uploads,
)
from lossbook.plans import run_log
from lossbook.plans.batch_plan import COMBINED_REPORT, prepare_batch, report_names
from lossbook.plans.book import FACT_TABLES, Book
from lossbook.plans.documents import build_documents
from lossbook.plans.rendering import count_tags
from lossbook.plans.reports import CONTROL_TOTALS
from lossbook.rules import AS_OF, PRIOR_AS_OF
from lossbook.session import map_concurrently, scratch_folder
from lossbook.sources.tables import Tables
from lossbook.stores.documents import DocumentStore

START_OF_YEAR = datetime(2025, 1, 1)
ONE_WEEK_AGO = datetime(2025, 8, 8)
# The tables, besides the control table, that each kind of restricted user may read.
TABLE_ACCESS = {"E": ["experience"], "U": ["utilization", "utilization_log"]}


def run_batch(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all requests as one batch; return the written log with each report's control totals."""
    data = DataFolder(spark, sf_dir)
    output = output or scratch_folder(spark, "batch")
    archive = batch.run_batch(data["report_requests"], data.tables, AS_OF, output)
    return run_log.flatten_log(archive.log())


def run_restricted_batch(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all requests once with experience-only access and once with utilization-only access."""
    data, output = DataFolder(spark, sf_dir), output or scratch_folder(spark, "batches")

    def run_with_access(access: str) -> DataFrame:
        tables = Tables.of(
            **{name: data[name] for name in ("group_control", *TABLE_ACCESS[access])}
        )
        archive = batch.run_batch(
            data["report_requests"], tables, AS_OF, f"{output}/{access}"
        )
        return run_log.flatten_log(archive.log()).select(
            F.lit(access).alias("access"),
            "set_id",
            "report_id",
            "title",
            "report_link",
            "status",
            "reason",
            *CONTROL_TOTALS.names,
        )

    return DataFrame.union(*map_concurrently(spark, run_with_access, TABLE_ACCESS))


def compare_batches(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch on the prior and current snapshots; return a breakdown of each report's changes."""
    data, output = DataFolder(spark, sf_dir), output or scratch_folder(spark, "batches")
    prior_tables = data.tables.filtered(
        F.col("loadts") <= to_clock_column(PRIOR_AS_OF), *FACT_TABLES
    )
    snapshots = {
        PRIOR_AS_OF: prior_tables.replaced(group_control=data["prior_group_control"]),
        AS_OF: data.tables,
    }

    def run_as_of(as_of: datetime) -> comparison.StoredRun:
        requests = data["report_requests"]
        tables = snapshots[as_of]
        return comparison.StoredRun(
            batch.run_batch(requests, tables, as_of, output), requests, tables
        )

    return comparison.compare_batches(*map_concurrently(spark, run_as_of, snapshots))


def resume_batch(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run half the batch, resume it, then retry it; return stored output counts per request."""
    data = DataFolder(spark, sf_dir)
    output = output or scratch_folder(spark, "batch")
    for max_parts in (1, None, None):
        archive = batch.resume_batch(
            data["report_requests"],
            data.tables,
            AS_OF,
            output,
            parts=2,
            max_parts=max_parts,
        )
    return archive.inventory()


def run_log_view(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the user-facing view of the batch's stored JSON log."""
    data = DataFolder(spark, sf_dir)
    output = output or scratch_folder(spark, "batch")
    archive = batch.preview_batch(data["report_requests"], data.tables, AS_OF, output)
    return run_log.run_log_view(archive.log())


def run_uploaded_batches(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run each uploaded file as a separate batch; return the written logs."""
    data = DataFolder(spark, sf_dir)
    output = output or scratch_folder(spark, "uploads")
    archive = uploads.run_uploaded_batches(data["batch_uploads"], data.tables, output)
    return run_log.flatten_log(archive.logs())


def run_single_reports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store reports from the submitted figure files; return their line items."""
    inputs = DataFolder(spark, sf_dir)["report_inputs"]
    reports = single_reports.run_single_reports(
        inputs, output or scratch_folder(spark, "single-reports")
    )
    return single_reports.flatten_report_lines(reports)


def run_legacy_reports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store documents from the legacy configs; return their formatted figures."""
    data = DataFolder(spark, sf_dir)
    output = output or scratch_folder(spark, "legacy")
    run = legacy.run_legacy_reports(
        data["legacy_configs"], data.tables, AS_OF, output, consolidated_only=True
    )
    return run.figures


def legacy_member_documents(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the legacy configs; return the stored document for each separately reported member group."""
    data = DataFolder(spark, sf_dir)
    output = output or scratch_folder(spark, "legacy")
    documents = legacy.run_legacy_reports(
        data["legacy_configs"], data.tables, AS_OF, output
    ).member_documents
    counts = count_tags("table").alias("table_count"), (
        count_tags("tr") - count_tags("thead")
    ).alias("line_count")
    return documents.select(
        "config_id",
        "set_id",
        "grpnum",
        "title",
        "html",
        *counts,
        "earnedprem",
        "incclaims",
    )


def legacy_group_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the legacy figures for each separately reported member group."""
    data = DataFolder(spark, sf_dir)
    return legacy.legacy_group_reports(data["legacy_configs"], data.tables, AS_OF)


def store_and_fetch_reports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Store every document, then fetch each request's combined report by name."""
    data = DataFolder(spark, sf_dir)
    plan = data.prepare()
    store = DocumentStore(spark, output or scratch_folder(spark, "documents"))
    store.store(build_documents(plan, data.requested))
    combined_reports = report_names(
        plan.statuses.withColumn("report_id", F.lit(COMBINED_REPORT))
    )
    return store.fetch(combined_reports.select("set_id", "report_name")).withColumn(
        "table_count", count_tags("table")
    )


def refresh_stale_reports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Store the documents as of a week ago, then refresh those affected by this week's postings."""
    data = DataFolder(spark, sf_dir)
    is_new = F.col("loadts") >= to_clock_column(ONE_WEEK_AGO)
    prior_book, incremental_book = (
        Book(data.tables.filtered(predicate, *FACT_TABLES))
        for predicate in (~is_new, is_new)
    )
    prior_book = prior_book.narrowed_to(data.checked)
    plan = prepare_batch(data.checked, prior_book)
    store = DocumentStore(spark, output or scratch_folder(spark, "documents"))
    store.store(build_documents(plan, prior_book))
    return reissue.refresh_stale_reports(
        store, plan, prior_book.plus(incremental_book), incremental_book
    )


def refresh_experience_totals(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build the yearly totals table from prior years and this year's loads, retrying the last load."""
    table = experience_totals.open_experience_totals(
        spark, output or scratch_folder(spark, "totals")
    )
    loads = list(
        experience_totals.split_quarterly_loads(
            DataFolder(spark, sf_dir)["experience"], START_OF_YEAR
        )
    )
    for name, postings in [*loads, loads[-1]]:
        experience_totals.merge_load(table, name, postings)
    return table.read()


def record_utilization_runs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Record the batch's utilization runs, retry the recording, and return the run history."""
    data = DataFolder(spark, sf_dir)
    history = run_recording.RunHistory(
        spark, output or scratch_folder(spark, "history")
    )
    history.start_from(data["utilization_log"])
    for _ in range(2):
        run_recording.record_utilization_runs(
            history, data["report_requests"], data.book, AS_OF
        )
    return history.read()


def quarantine_facts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Split the fact tables into valid and quarantined rows; return row counts and totals per status."""
    tables = DataFolder(spark, sf_dir).tables
    return quarantine.quarantine_facts(
        tables, output or scratch_folder(spark, "quarantine")
    )
