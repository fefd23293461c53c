"""Build named documents from a batch plan, ready for storage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lossbook.plans.batch_plan import BatchPlan
from lossbook.plans.book import Book
from lossbook.plans.rendering import STANDARD_LAYOUT, Layout, render_reports
from lossbook.plans.reports import assemble_reports
from lossbook.rules import LOOKBACK_DAYS, MIN_UTILIZATION, OTHER_BENEFIT


@dataclass(frozen=True)
class ReportSettings:
    """Site-level report configuration.

    ``protect_small_counts`` suppresses a benefit in all reports of a request if any of them must suppress it.
    """

    layout: Layout = STANDARD_LAYOUT
    min_utilization: int = MIN_UTILIZATION
    other_text: str = OTHER_BENEFIT
    lookback_days: int = LOOKBACK_DAYS
    protect_small_counts: bool = False


DEFAULT_SETTINGS = ReportSettings()


def build_documents(
    plan: BatchPlan, book: Book, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per report with its key, ``report_name``, ``html`` and ``control_totals``.

    Rows are partitioned by name to match ``DocumentStore``, so writing them requires no shuffle
    unless the store has a different bucket count.
    """
    suppression_args = (
        settings.min_utilization,
        settings.other_text,
        settings.protect_small_counts,
    )
    documents = render_reports(
        assemble_reports(plan.named(), book, *suppression_args), settings.layout
    )
    return documents.select(*plan.report_key, "report_name", "html", "control_totals")
