"""Run uploaded files as separate batches that share a single plan."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import count_total, money_total
from lossbook.jobs.batch import store_reports
from lossbook.operators.requests import validate_requests
from lossbook.plans.batch_plan import COMBINED_REPORT
from lossbook.plans.book import Book
from lossbook.plans.documents import DEFAULT_SETTINGS, ReportSettings
from lossbook.plans.run_log import flatten_log
from lossbook.session import temporary_tables
from lossbook.sources.tables import Tables
from lossbook.sources.uploads import (
    UPLOAD_REQUEST_KEY,
    read_batch_requests,
    validate_uploads,
)
from lossbook.stores.archives import RECEIPTS, UploadArchive, write_upload_logs
from lossbook.stores.commits import write_datasets


def run_uploaded_batches(
    uploads: DataFrame,
    tables: Tables,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> UploadArchive:
    """Process each raw upload into stored documents and a run log, as of its upload timestamp."""
    archive = UploadArchive(uploads.sparkSession, output)
    add_uploads(archive, uploads, Book(tables), f"uploads-{uuid.uuid4().hex}", settings)
    return archive


def add_uploads(
    archive: UploadArchive,
    uploads: DataFrame,
    book: Book,
    commit_label: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> None:
    """Process uploads that are not yet in the archive, and store all their output in one commit."""
    if archive.folder.find(commit_label):
        return
    if archive.folder.live():
        uploads = uploads.join(archive.receipts(), "upload_id", "left_anti")
    receipts = validate_uploads(uploads).withColumn(
        "payload", F.expr("if(refusal IS NULL, NULL, payload)")
    )
    with temporary_tables(uploads.sparkSession), archive.folder.commit(
        commit_label
    ) as path:
        datasets = write_datasets(
            path, {RECEIPTS: receipts, "requests": read_batch_requests(uploads)}
        )
        validated = validate_requests(datasets["requests"], F.col("uploaded_ts"))
        write_reports = partial(archive.documents.write_reports, commit_path=path)
        log = store_reports(
            validated,
            book.as_far_as_readable(validated),
            write_reports,
            settings,
            UPLOAD_REQUEST_KEY,
        )
        write_upload_logs(log, datasets[RECEIPTS], path)


def summarize_uploads(archive: UploadArchive) -> DataFrame:
    """Return each stored upload's rejection reason, log entry counts by outcome and combined report totals."""
    rows = flatten_log(archive.logs()).unionByName(
        archive.receipts().select("upload_id", "refusal"), allowMissingColumns=True
    )

    def build_combined_sql(measure: str) -> str:
        return f"if(report_id = {COMBINED_REPORT}, {measure}, NULL)"

    return rows.groupBy("upload_id").agg(
        F.expr("max(refusal) AS refusal"),
        F.expr("count_if(status = 'Success') AS success_count"),
        F.expr("count_if(status = 'Failure') AS failure_count"),
        F.expr("count_if(warning != '') AS warning_count"),
        money_total(build_combined_sql("earnedprem")).alias("earnedprem"),
        money_total(build_combined_sql("incclaims")).alias("incclaims"),
        count_total(build_combined_sql("utilization")).alias("utilization"),
    )
