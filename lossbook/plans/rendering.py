"""Render nested reports as HTML documents.

A layout is a set of templates with ``$placeholders``. It compiles to a single column expression, so
pages are rendered on the executors without Python UDFs. All text from the data is HTML-escaped before
substitution, so no layout can turn it into markup.
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable
from dataclasses import dataclass
from importlib import resources
from string import Template

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import escape_html
from lossbook.operators.experience import FIGURE_LABELS


@dataclass(frozen=True)
class Layout:
    """The templates that make up a page. See ``layouts/standard.toml`` for each template's placeholders."""

    page: str
    link: str
    experience_section: str
    year_cell: str
    figure_cell: str
    year_row: str
    roster_row: str
    utilization_section: str
    benefit_row: str
    member_page: str
    member_section: str
    member_row: str

    @classmethod
    def from_toml(cls, text: str) -> Layout:
        """Return the standard layout, overridden by the templates defined in ``text``."""
        return cls(
            **(tomllib.loads(_read_bundled_layout("standard")) | tomllib.loads(text))
        )

    @classmethod
    def bundled(cls, name: str) -> Layout:
        """Load a layout that ships with the library: ``standard`` or ``renewal_letter``."""
        return cls.from_toml(_read_bundled_layout(name))


def _read_bundled_layout(name: str) -> str:
    return (
        resources.files(__package__)
        .joinpath("layouts", f"{name}.toml")
        .read_text("utf-8")
    )


STANDARD_LAYOUT = Layout.bundled("standard")


def render_reports(reports: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Add an ``html`` column containing the complete document for each nested report."""
    page = _fill(
        layout.page,
        **_escape_columns("title", "fromdate", "thrudate"),
        experience_links=_render_links(layout, "experience"),
        utilization_links=_render_links(layout, "utilization"),
        experience=_render_experience(layout),
        roster=_render_roster(layout),
        utilization=_render_utilization(layout),
    )
    return reports.withColumn("html", page)


def render_member_reports(
    reports: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Add an ``html`` column to per-member-group reports, whose ``sections`` have one row per incurred date."""

    def render_row(figures: Column) -> Column:
        cells = {
            name: figures[name].cast("string")
            for name in ("incurreddate", *FIGURE_LABELS, "inforcecerts")
        }
        return _fill(layout.member_row, **cells)

    def render_section(section: Column) -> Column:
        return _fill(
            layout.member_section,
            name=escape_html(section["name"]),
            rows=_render_each(section["rows"], render_row),
        )

    heading = _escape_columns("title", "grpnum", "fromdate", "thrudate")
    return reports.withColumn(
        "html",
        _fill(
            layout.member_page,
            **heading,
            sections=_render_each("sections", render_section),
        ),
    )


def count_tags(tag: str) -> Column:
    """Count opening tags for ``tag`` in the ``html`` column. Data values are escaped, so they never match."""
    opening_tag = f"<{tag}"
    removed_bytes_sql = (
        f"octet_length(html) - octet_length(replace(html, '{opening_tag}'))"
    )
    return F.expr(f"int(({removed_bytes_sql}) DIV {len(opening_tag)})")


def _escape_columns(*columns: str) -> dict[str, Column]:
    return {name: escape_html(F.col(name).cast("string")) for name in columns}


def _render_links(layout: Layout, section_type: str) -> Column:
    def render_link(section: Column, index: Column) -> Column:
        return _fill(layout.link, **_heading_placeholders(section_type, section, index))

    return _render_each(section_type, render_link)


def _render_experience(layout: Layout) -> Column:
    def render_cells(values: Column, template: str) -> Column:
        prefix, placeholder, suffix = template.partition("$value<")
        if not placeholder or "$" in prefix + suffix:
            return _render_each(values, lambda value: _fill(template, value=value))
        # Fast path: most cells are figures between static tags, so array_join is faster than per-cell substitution.
        joined = F.concat(
            F.lit(prefix),
            F.array_join(values, f"<{suffix}{prefix}"),
            F.lit(f"<{suffix}"),
        )
        return F.when(F.isnull(F.array_min(values)), "").otherwise(joined)

    def render_section(section: Column, index: Column) -> Column:
        years = section["years"].cast("array<string>")

        def render_year_row(year: Column, position: Column) -> Column:
            figures = {name: section[name][position] for name in FIGURE_LABELS}
            return _fill(layout.year_row, year=year, **figures)

        return _fill(
            layout.experience_section,
            **_heading_placeholders("experience", section, index),
            **{
                name: render_cells(section[name], layout.figure_cell)
                for name in FIGURE_LABELS
            },
            years=render_cells(years, layout.year_cell),
            year_rows=_render_each(years, render_year_row),
        )

    return _render_each("experience", render_section)


def _render_roster(layout: Layout) -> Column:
    def render_row(record: Column) -> Column:
        escaped_fields = {
            name: escape_html(record[name])
            for name in ("grpsystem", "grpnum", "prmgrpname")
        }
        return _fill(
            layout.roster_row,
            **escaped_fields,
            grpuid=F.concat_ws("", record["grpuid"]),
        )

    return _render_each("roster", render_row)


def _render_utilization(layout: Layout) -> Column:
    def render_row(record: Column) -> Column:
        count = record["utilization"].cast("string")
        return _fill(
            layout.benefit_row,
            benefit=escape_html(record["benefit"]),
            utilization=count,
        )

    def render_section(section: Column, index: Column) -> Column:
        heading = _heading_placeholders("utilization", section, index)
        return _fill(
            layout.utilization_section,
            **heading,
            records=_render_each(section["records"], render_row),
        )

    return _render_each("utilization", render_section)


def _heading_placeholders(
    section_type: str, section: Column, index: Column
) -> dict[str, Column]:
    anchor = F.concat(F.lit(f"{section_type}-"), (index + 1).cast("string"))
    return {"anchor": anchor, "name": escape_html(section["name"])}


def _render_each(items: Column | str, render: Callable[..., Column]) -> Column:
    """Render and concatenate the elements of an array. A null array yields an empty string."""
    return F.coalesce(F.array_join(F.transform(items, render), ""), F.lit(""))


def _fill(template: str, **values: Column) -> Column:
    """Substitute string columns for the template's placeholders. All values must be non-null."""
    parts = []
    offset = 0
    for match in Template.pattern.finditer(template):
        name = match["named"] or match["braced"]
        if name not in values and not match["escaped"]:
            raise ValueError(
                f"'{match[0]}' is no placeholder of this fragment; it has {sorted(values)}."
            )
        parts += [
            F.lit(template[offset : match.start()]),
            values[name] if name else F.lit("$"),
        ]
        offset = match.end()
    return F.concat(*parts, F.lit(template[offset:]))
