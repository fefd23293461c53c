"""Build reports from submitted figure files without reading the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.operators.experience import EXPERIENCE_CELL
from lossbook.operators.families import filter_not_null
from lossbook.operators.utilization import UTILIZATION_CELL
from lossbook.plans.documents import DEFAULT_SETTINGS, ReportSettings
from lossbook.plans.rendering import render_reports
from lossbook.plans.reports import (
    REPORT_FIELDS,
    nest_experience,
    nest_utilization,
    with_roster,
    with_sections,
)
from lossbook.sources.figure_files import read_report_inputs, validate_report_inputs
from lossbook.stores.commits import CommitFolder, write_dataset, write_datasets

_KEY_COLUMNS = ["input_id"]


def run_single_reports(
    inputs: DataFrame, output: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store and return one nested report, with its ``html``, for every valid file.

    Each run adds one commit to ``output`` containing the ``reports``, the parsed ``rows`` and
    the ``files``. Invalid files have a rejection reason in ``refusal`` and retain their ``payload``.
    """
    files = validate_report_inputs(inputs).withColumn(
        "payload", F.expr("if(refusal IS NULL, NULL, payload)")
    )
    with CommitFolder(inputs.sparkSession, output).commit("single-reports") as path:
        datasets = write_datasets(
            path, {"files": files, "rows": read_report_inputs(inputs)}
        )
        reports = _assemble_reports(
            datasets["files"].filter("refusal IS NULL"), datasets["rows"], settings
        )
        rendered = render_reports(reports, settings.layout)
        return write_dataset(
            rendered.select(*_KEY_COLUMNS, *REPORT_FIELDS, "html"), path, "reports"
        )


def flatten_report_lines(reports: DataFrame) -> DataFrame:
    """Flatten nested reports to one row per line item, numbered from 1 within each section type."""
    experience_sql = """
        transform(experience, section -> transform(section.years, (year, i) -> struct(
            section.lob, section.name AS section_name, string(year) AS caption,
            section.earned_premium[i] AS earned_premium, section.incurred_claims[i] AS incurred_claims,
            section.loss_ratio[i] AS loss_ratio)))
    """
    utilization_sql = """
        transform(utilization, section -> transform(section.records, record -> struct(
            section.lob, section.name AS section_name, record.benefit AS caption, record.utilization)))
    """

    def explode_lines(section_type: str, lines_sql: str) -> DataFrame:
        exploded = reports.selectExpr(
            *_KEY_COLUMNS, "title", f"posexplode(flatten({lines_sql})) AS (i, line)"
        )
        return exploded.selectExpr(
            *_KEY_COLUMNS,
            f"'{section_type}' AS section",
            "i + 1 AS pos",
            "title",
            "line.*",
        )

    return explode_lines("experience", experience_sql).unionByName(
        explode_lines("utilization", utilization_sql), allowMissingColumns=True
    )


def _assemble_reports(
    files: DataFrame, rows: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Nest experience rows as submitted; aggregate utilization first so low-count benefits can be grouped."""
    roster = rows.filter("section = 'roster'").withColumnsRenamed(
        {"prmsystem": "grpsystem", "prmgrpnum": "grpnum"}
    )
    experience = filter_not_null(rows, *EXPERIENCE_CELL).fillna(0, MONEY_COLUMNS)
    utilization = (
        filter_not_null(rows, *UTILIZATION_CELL)
        .groupBy(*_KEY_COLUMNS, *UTILIZATION_CELL)
        .agg(*totals("utilization"))
    )
    reports = with_roster(files, roster, _KEY_COLUMNS, order_by="pos")
    reports = with_sections(
        reports,
        nest_experience(experience, _KEY_COLUMNS, tie_break=["pos"]),
        _KEY_COLUMNS,
        "experience",
    )
    utilization_sections = nest_utilization(
        utilization, _KEY_COLUMNS, settings.min_utilization, settings.other_text
    )
    return with_sections(reports, utilization_sections, _KEY_COLUMNS, "utilization")
