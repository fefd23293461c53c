"""Named queries over the report batch in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossbook.data_folder import DataFolder
from lossbook.functions.amounts import loss_ratio
from lossbook.operators import experience, utilization
from lossbook.plans import batch_plan, rendering, reports

REPORT_KEY = ("set_id", "report_id")
MATRIX_YEARS = range(2017, 2026)

_SECTION = (*REPORT_KEY, "lob", "section_pos", "name")


def report_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all reports with their titles: one combined report per request and, if requested, one per family."""
    index = DataFolder(spark, sf_dir).plan().reports
    return index.select(
        *REPORT_KEY, "grpuid", "title", "report_type", "fromdate", "thrudate"
    )


def report_statuses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status, failure reason and report count for each request."""
    statuses = DataFolder(spark, sf_dir).plan().statuses
    return statuses.select("set_id", "status", "reason", "title", "report_count")


def report_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's unique name and the link used to fetch it."""
    named_reports = batch_plan.report_names(DataFolder(spark, sf_dir).plan().reports)
    return named_reports.select(*REPORT_KEY, "slug", "report_name", "report_link")


def group_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered roster of group records for each report."""
    data = DataFolder(spark, sf_dir)
    return reports.group_lists(data.prepare(sections=()), data.requested).selectExpr(
        *REPORT_KEY,
        "roster",
        "bigint(size(array_distinct(roster.grpuid))) AS family_count",
    )


def experience_by_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's premium, claims and loss ratio by line of business and year, in display order."""

    def order_for_display(summary: DataFrame, key: Sequence[str]) -> DataFrame:
        return experience.order_experience(summary.select("*", loss_ratio()), key)

    return _query_experience(spark, sf_dir, order_for_display)


def experience_sections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's experience as one named section per line of business, with formatted figures."""

    def build_sections(summary: DataFrame, key: Sequence[str]) -> DataFrame:
        return reports.number_sections(
            experience.experience_sections(
                reports.repartition_by_report(summary, key), key
            ),
            key,
        )

    return _query_experience(spark, sf_dir, build_sections).select(
        *_SECTION, "years", *experience.FIGURE_LABELS
    )


def experience_matrix(
    spark: SparkSession, sf_dir: str, years: Sequence[int] = MATRIX_YEARS
) -> DataFrame:
    """Pivot each report's experience for spreadsheets, with measures as rows and years as columns."""
    return _query_experience(
        spark, sf_dir, partial(experience.experience_matrix, years=years)
    )


def utilization_by_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's utilization by line of business and benefit, before small counts are bucketed."""
    return _query_utilization(spark, sf_dir, reports.unshaped)


def bucket_small_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's utilization with small counts bucketed, in display order."""

    def order_for_display(summary: DataFrame, key: Sequence[str]) -> DataFrame:
        return utilization.order_utilization(_bucket_by_report(summary, key), key)

    return _query_utilization(spark, sf_dir, order_for_display)


def utilization_sections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's bucketed utilization as one named section per line of business."""

    def build_sections(summary: DataFrame, key: Sequence[str]) -> DataFrame:
        return reports.number_sections(
            utilization.utilization_sections(_bucket_by_report(summary, key), key), key
        )

    return _query_utilization(spark, sf_dir, build_sections).select(
        *_SECTION, "records"
    )


def assemble_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one nested record per report with its header, roster and sections."""
    data = DataFolder(spark, sf_dir)
    assembled = reports.assemble_reports(data.prepare(), data.requested)
    return assembled.select(*REPORT_KEY, *reports.REPORT_FIELDS)


def render_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each report as an HTML document and count its tables and body cells."""
    return rendering.render_reports(assemble_reports(spark, sf_dir)).select(
        *REPORT_KEY,
        "html",
        rendering.count_tags("table").alias("table_count"),
        rendering.count_tags("td").alias("cell_count"),
    )


def render_custom_layout(
    spark: SparkSession, sf_dir: str, layout: rendering.Layout | None = None
) -> DataFrame:
    """Render each report with the given layout, defaulting to the renewal letter."""
    layout = layout or rendering.Layout.bundled("renewal_letter")
    documents = rendering.render_reports(assemble_reports(spark, sf_dir), layout)
    return documents.select(*REPORT_KEY, "title", "html")


def _query_experience(
    spark: SparkSession, sf_dir: str, transform: reports.Shape
) -> DataFrame:
    data = DataFolder(spark, sf_dir)
    return reports.experience_by_family(
        data.prepare(["experience"]), data.requested, transform
    )


def _query_utilization(
    spark: SparkSession, sf_dir: str, transform: reports.Shape
) -> DataFrame:
    data = DataFolder(spark, sf_dir)
    return reports.utilization_by_family(
        data.prepare(["utilization"]), data.requested, transform
    )


def _bucket_by_report(summary: DataFrame, key: Sequence[str]) -> DataFrame:
    return utilization.bucket_small_counts(
        reports.repartition_by_report(summary, key), key
    ).drop("folded_benefits")
