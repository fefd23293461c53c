"""Incrementally refresh stored reports that new postings have made stale."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossbook.operators.experience import total_experience
from lossbook.operators.requests import route_sections
from lossbook.operators.utilization import total_utilization
from lossbook.plans.batch_plan import BatchPlan
from lossbook.plans.book import FACT_TABLES, Book
from lossbook.plans.documents import DEFAULT_SETTINGS, ReportSettings, build_documents
from lossbook.session import temporary_tables
from lossbook.stores.documents import DocumentStore


def refresh_stale_reports(
    store: DocumentStore,
    plan: BatchPlan,
    book: Book,
    incremental_book: Book,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild and replace only the documents affected by new rows; return the ``count_new_rows`` result.

    ``book`` covers all fact rows, and ``incremental_book`` those loaded since the documents were stored.
    Only the families in stale reports are re-aggregated. If the book used for the stored documents is
    still available, pass ``prior_book.plus(incremental_book)`` as ``book`` to avoid rereading old fact rows.
    """
    incremental_book.precompute(*FACT_TABLES)
    with temporary_tables(plan.entries.sparkSession) as retain:
        counts = retain(count_new_rows(plan, incremental_book))
        stale_plan = plan.restricted_to(counts.filter("reissued"))
        store.store(
            build_documents(stale_plan, book.covering(stale_plan.coverage), settings)
        )
    return counts


def count_new_rows(plan: BatchPlan, incremental_book: Book) -> DataFrame:
    """Count the new fact rows that contribute to each report, and flag affected reports as ``reissued``."""
    key = plan.report_key
    counts = plan.reports.select(*key)
    for section, aggregate in (
        ("experience", total_experience),
        ("utilization", total_utilization),
    ):
        coverage = route_sections(plan.coverage, section)
        section_counts = aggregate(
            coverage,
            getattr(incremental_book, section),
            plan.popular,
            key,
            by=(),
            measures=["row_count"],
        )
        counts = counts.join(section_counts, key, "left").selectExpr(
            *counts.columns, f"coalesce(row_count, 0) AS new_{section}_rows"
        )
    return counts.selectExpr(
        "*", "new_experience_rows + new_utilization_rows > 0 AS reissued"
    )
