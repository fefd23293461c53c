"""Legacy reports: experience only, consolidated or split by member group."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, loss_ratio, totals
from lossbook.operators.experience import (
    EXPERIENCE_CELL,
    experience_summary,
    member_experience,
    format_figures,
)
from lossbook.operators.families import group_roster, total_by_member
from lossbook.operators.requests import validate_requests
from lossbook.plans.book import Book
from lossbook.plans.rendering import (
    STANDARD_LAYOUT,
    Layout,
    render_member_reports,
    render_reports,
)
from lossbook.plans.reports import (
    repartition_by_report,
    nest_experience,
    with_roster,
    with_sections,
)
from lossbook.schemas import LONG, MONEY_TOTAL, TEXT, schema
from lossbook.session import empty_table, materialize, temporary_tables
from lossbook.sources.legacy_configs import (
    LEGACY_REQUEST_KEY,
    read_legacy_requests,
    validate_legacy_configs,
)
from lossbook.sources.tables import Tables
from lossbook.stores.commits import CommitFolder, write_dataset, write_datasets

_KEY_COLUMNS = list(LEGACY_REQUEST_KEY)
_HEADER_COLUMNS = ("title", "fromdate", "thrudate")
_MEMBER_DOCUMENT_SCHEMA = schema(
    config_id=LONG,
    set_id=LONG,
    grpnum=TEXT,
    title=TEXT,
    html=TEXT,
    earnedprem=MONEY_TOTAL,
    incclaims=MONEY_TOTAL,
)
_NULL_UTILIZATION_SQL = """
    CAST(NULL AS ARRAY<STRUCT<lob STRING, name STRING,
                              records ARRAY<STRUCT<benefit STRING, utilization BIGINT>>>>)
"""

# An explicit title always takes precedence. A single group's name is used only if it is a primary group.
_TITLE_SQL = """
    CASE WHEN title IS NOT NULL THEN title
         WHEN number_count != 1 THEN 'Multiple Groups'
         ELSE coalesce(get(filter(roster, head -> array_contains(grpnums, head.grpnum)), 0).prmgrpname,
                       'Unknown Group')
    END
"""


class LegacyRun(NamedTuple):
    """A run's stored output: one document per accepted request, and the figures shown in them.

    ``member_documents`` holds the documents for individual member groups, with each document's totals.
    """

    documents: DataFrame
    figures: DataFrame
    member_documents: DataFrame


def run_legacy_reports(
    configs: DataFrame,
    tables: Tables,
    as_of: datetime,
    output: str,
    layout: Layout = STANDARD_LAYOUT,
    *,
    consolidated_only: bool = False,
) -> LegacyRun:
    """Store one consolidated document per accepted request.

    Each run adds one commit to ``output`` with the datasets ``documents``, ``figures``,
    ``refused_files`` and ``requests``, where rejected requests have a ``reject_reason``.
    A request with ``runSeparate`` also gets a document for every member group with figures, in
    ``member_documents`` and ``member_figures``, unless ``consolidated_only`` is set.
    """
    rejected_configs = validate_legacy_configs(configs).filter("refusal IS NOT NULL")
    spark = configs.sparkSession
    member_documents = empty_table(spark, _MEMBER_DOCUMENT_SCHEMA)
    with temporary_tables(spark), CommitFolder(spark, output).commit(
        as_of.isoformat()
    ) as path:
        datasets = write_datasets(
            path,
            {
                "refused_files": rejected_configs,
                "requests": _read_validated_requests(configs, as_of),
            },
        )
        validated = datasets["requests"]
        book = Book(tables).narrowed_to(validated)
        summary = experience_summary(
            validated, book.members, book.tables["experience"], _KEY_COLUMNS
        )
        figures = write_dataset(summary, path, "figures")
        rendered = render_reports(
            build_consolidated_reports(validated, book, figures), layout
        )
        documents = write_dataset(
            rendered.select(*_KEY_COLUMNS, *_HEADER_COLUMNS, "html"),
            path,
            "documents",
            compression="zstd",
        )
        if not consolidated_only and not validated.filter("run_separate").isEmpty():
            member_figures = write_dataset(
                _compute_member_figures(validated, tables), path, "member_figures"
            )
            rendered = render_member_reports(
                _build_member_reports(
                    validated.filter("run_separate"), book, member_figures
                ),
                layout,
            )
            member_documents = write_dataset(
                rendered.to(_MEMBER_DOCUMENT_SCHEMA),
                path,
                "member_documents",
                compression="zstd",
            )
    formatted_figures = figures.join(documents, _KEY_COLUMNS).select(
        *_KEY_COLUMNS, *EXPERIENCE_CELL, *_HEADER_COLUMNS, *format_figures()
    )
    return LegacyRun(documents, formatted_figures, member_documents)


def build_consolidated_reports(
    validated: DataFrame, book: Book, summary: DataFrame
) -> DataFrame:
    """Build one nested, titled report per accepted request from the requests' ``experience_summary``."""
    accepted = validated.filter("reject_reason IS NULL")
    roster = group_roster(accepted, book.members, book.primaries, _KEY_COLUMNS)
    reports = with_roster(accepted, roster, _KEY_COLUMNS, order_by="pos")
    reports = with_sections(
        reports, nest_experience(summary, _KEY_COLUMNS), _KEY_COLUMNS, "experience"
    )
    return reports.withColumns(
        {"title": F.expr(_TITLE_SQL), "utilization": F.expr(_NULL_UTILIZATION_SQL)}
    )


def legacy_group_reports(
    configs: DataFrame, tables: Tables, as_of: datetime
) -> DataFrame:
    """Aggregate figures by member group, line description and incurred date for ``runSeparate`` requests."""
    return _compute_member_figures(
        materialize(_read_validated_requests(configs, as_of)), tables
    )


def _compute_member_figures(validated: DataFrame, tables: Tables) -> DataFrame:
    requests = validated.filter("run_separate")
    book = Book(tables).narrowed_to(requests)
    dimensions = ["lobdesc", "incurreddate"]
    measures = [*MONEY_COLUMNS, "inforcecerts"]
    member_totals = total_by_member(
        book.tables["experience"], book.members, [*dimensions, "expyr"], measures
    )
    return (
        member_experience(requests, book.members, member_totals, _KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS, "grpnum", *dimensions)
        .agg(*totals(*measures))
        .select("*", loss_ratio())
    )


def _build_member_reports(
    requests: DataFrame, book: Book, figures: DataFrame
) -> DataFrame:
    """Build one nested report per request and member group. Only primary groups in the roster have a name."""
    key = [*_KEY_COLUMNS, "grpnum"]
    row = F.struct("incurreddate", *format_figures(), "inforcecerts")
    reports = (
        repartition_by_report(figures, key)
        .groupBy(*key, "lobdesc")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"), *totals(*MONEY_COLUMNS))
        .groupBy(*key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(lobdesc AS name, rows))) AS sections"
            ),
            *totals(*MONEY_COLUMNS),
        )
    )
    roster = group_roster(requests, book.members, book.primaries, _KEY_COLUMNS)
    titles = roster.groupBy(*key).agg(F.min_by("prmgrpname", "pos").alias("title"))
    with_headers = reports.join(titles, key, "left").join(
        requests.select(*_KEY_COLUMNS, "fromdate", "thrudate"), _KEY_COLUMNS
    )
    return with_headers.fillna("Unknown Group", "title")


def _read_validated_requests(configs: DataFrame, as_of: datetime) -> DataFrame:
    return validate_requests(
        read_legacy_requests(configs).withColumn("report_type", F.lit("E")), as_of
    )
