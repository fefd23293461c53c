"""Batch jobs that process report requests and write the documents and run log."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from lossbook.operators.requests import REQUEST_FIELDS, REQUEST_KEY, validate_requests
from lossbook.operators.run_history import last_run_warning
from lossbook.plans.batch_plan import plan_batch, prepare_batch
from lossbook.plans.book import Book
from lossbook.plans.documents import DEFAULT_SETTINGS, ReportSettings, build_documents
from lossbook.plans.run_log import run_log
from lossbook.session import run_concurrently, temporary_tables
from lossbook.sources.tables import Tables
from lossbook.stores.archives import BatchArchive, write_run_log

# A batch's first commit is labeled with its fingerprint and the number of parts to be committed after it.
_FIRST_LABEL_TEMPLATE = "{fingerprint}-{parts}"


def run_batch(
    requests: DataFrame,
    tables: Tables,
    clock: datetime,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> BatchArchive:
    """Validate the requests, store a document for every report and write the run log.

    The documents and log are committed atomically. Rerunning with the same ``clock``, to the
    second, overwrites both; batches with other timestamps are unaffected.

    Only the tables, families and years that the requests need are read. If one of those tables
    is unreadable, the requests that depend on it fail and the rest still produce reports.
    """
    spark = requests.sparkSession
    validated = validate_requests(requests, clock)
    archive = BatchArchive(spark, output, clock)
    book, fingerprint = run_concurrently(
        spark,
        lambda: Book(tables).as_far_as_readable(validated),
        lambda: _compute_fingerprint(requests, settings),
    )
    label = _FIRST_LABEL_TEMPLATE.format(fingerprint=fingerprint, parts=0)
    with temporary_tables(spark), archive.folder.commit(label, snapshot=True) as path:
        write_documents = partial(
            archive.documents.write_reports, commit_path=path, replace_all=True
        )
        write_run_log(store_reports(validated, book, write_documents, settings), path)
    return archive


def resume_batch(
    requests: DataFrame,
    tables: Tables,
    clock: datetime,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    *,
    parts: int = 8,
    max_parts: int | None = None,
) -> BatchArchive:
    """Hash-partition a batch into ``parts`` and commit them one at a time, skipping those already committed.

    Resuming with the same ``clock`` but different requests or settings raises ``ValueError``.
    An unreadable table is also an error, since the batch can be retried once it is readable.

    The first run checkpoints the family totals and the number of parts with the output. A resumed
    run therefore scans no fact tables, and its reports are consistent with earlier ones even if new
    postings have arrived. ``max_parts`` limits the parts processed in this run, for example to fit
    a maintenance window.
    """
    spark = requests.sparkSession
    validated = validate_requests(requests, clock)
    archive = BatchArchive(spark, output, clock)
    book = Book(tables)
    folder = archive.folder
    fingerprint = _compute_fingerprint(requests, settings)
    if not folder.live():
        requested_book = book.as_far_as_readable(validated)
        if requested_book.unreadable:
            raise PermissionError(
                f"These tables cannot be read: {', '.join(requested_book.unreadable)}."
            )
        label = _FIRST_LABEL_TEMPLATE.format(fingerprint=fingerprint, parts=parts)
        with temporary_tables(spark), folder.commit(label, snapshot=True) as path:
            requested_book.save(path)
    checkpoint, *part_commits = folder.live()
    saved_fingerprint, _, saved_part_count = checkpoint.label.rpartition("-")
    if saved_fingerprint != fingerprint:
        raise ValueError(
            f"The batch in {folder.root} was started with other requests or settings."
        )

    parts, committed_labels = int(saved_part_count), {
        commit.label for commit in part_commits
    }
    pending_parts = [
        part for part in range(parts) if f"part-{part}" not in committed_labels
    ]
    for part in pending_parts[:max_parts]:
        part_requests = validated.filter(f"pmod(xxhash64(set_id), {parts}) = {part}")
        with temporary_tables(spark), folder.commit(f"part-{part}") as path:
            write_documents = partial(archive.documents.write_reports, commit_path=path)
            write_run_log(
                store_reports(
                    part_requests,
                    book.saved_in(checkpoint.path),
                    write_documents,
                    settings,
                ),
                path,
            )
    return archive


def preview_batch(
    requests: DataFrame,
    tables: Tables,
    clock: datetime,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> BatchArchive:
    """Write a dry-run log under ``<output>/previews`` without reading any fact tables.

    The log shows failures, titles and repeat warnings without the cost of generating reports. No
    documents are written, and the control totals are 0.
    """
    archive = BatchArchive(requests.sparkSession, f"{output}/previews", clock)
    book = Book(tables)
    validated = validate_requests(requests, clock)
    warnings = last_run_warning(validated, book.last_runs, settings.lookback_days)
    with archive.folder.commit("preview", snapshot=True) as path:
        write_run_log(run_log(plan_batch(validated, book), warnings), path)
    return archive


def store_reports(
    validated: DataFrame,
    book: Book,
    write_documents: Callable[[DataFrame], DataFrame],
    settings: ReportSettings,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Build documents for the validated requests, store them with ``write_documents`` and return the run log."""
    plan = prepare_batch(validated, book, key)
    documents = write_documents(build_documents(plan, book, settings))
    warnings = last_run_warning(validated, book.last_runs, settings.lookback_days, key)
    return run_log(plan, warnings, documents)


def _compute_fingerprint(requests: DataFrame, settings: ReportSettings) -> str:
    """Hash the settings and requests, independent of row order."""
    json_expr = f"to_json(struct({', '.join(REQUEST_KEY + REQUEST_FIELDS)}))"
    row_count, hash_sum = requests.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({json_expr}) AS DECIMAL(20)))"
    ).first()
    return hashlib.sha256(repr((row_count, hash_sum, settings)).encode()).hexdigest()[
        :32
    ]
