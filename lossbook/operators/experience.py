"""Premium, claims and loss ratio by line of business and year."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.amounts import (
    MONEY_COLUMNS,
    format_currency,
    format_percent,
    loss_ratio,
    ratio,
    totals,
)
from lossbook.operators.families import (
    FAMILY_KEY,
    mark_requested,
    hot_family_keys,
    resolve_families,
    total_by_family,
    total_by_member,
)
from lossbook.operators.requests import REQUEST_KEY, route_sections
from lossbook.operators.skew import HotKeys, hot_keys, salted_join

EXPERIENCE_CELL = ("lob", "lobdesc", "expyr")
PERIOD = ("first_year", "last_year")

# Formatted yearly measures and their row labels, in display order.
FIGURE_LABELS = {
    "earned_premium": "Earned Premium",
    "incurred_claims": "Incurred Claims",
    "loss_ratio": "Loss Ratio",
}


def family_experience_totals(experience: DataFrame, members: DataFrame) -> DataFrame:
    """Sum premium and claims per family, line, description and year, as the base aggregate for all reports."""
    return total_by_family(experience, members, EXPERIENCE_CELL, MONEY_COLUMNS)


def filter_experience_years(df: DataFrame) -> DataFrame:
    """Keep rows whose experience year is within their period. Only years are compared, not full dates."""
    return df.filter("expyr BETWEEN first_year AND last_year")


def is_in_period(cell: Column) -> Column:
    """Return the ``filter_experience_years`` predicate for an array element, using the row's ``PERIOD`` columns."""
    return cell["expyr"].between(*map(F.col, PERIOD))


def total_experience(
    coverage: DataFrame,
    family_totals: DataFrame,
    popular: HotKeys,
    key: Sequence[str],
    by: Sequence[str] = EXPERIENCE_CELL,
    measures: Sequence[str] = MONEY_COLUMNS,
) -> DataFrame:
    """Sum family totals per ``key`` and ``by`` over the families and period that each key covers.

    ``coverage`` has one row per key and ``grpuid``, with the key's ``PERIOD``.
    """
    family_periods = coverage.select(*key, "grpuid", *PERIOD)
    period_rows = filter_experience_years(
        salted_join(family_periods, family_totals, FAMILY_KEY, popular)
    )
    return period_rows.groupBy(*key, *by).agg(*totals(*measures))


def experience_summary(
    validated_requests: DataFrame,
    members: DataFrame,
    experience: DataFrame,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Compute premium, claims and loss ratio by line and year across all members of each request's families."""
    requests = route_sections(validated_requests, "experience")
    summary = total_experience(
        resolve_families(requests, members, [*key, *PERIOD]),
        family_experience_totals(experience, members),
        hot_family_keys(requests, members),
        key,
    )
    return summary.select("*", loss_ratio())


def member_experience(
    requests: DataFrame,
    members: DataFrame,
    member_totals: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Join each request to the yearly totals of every member of its families, within its period."""
    request_families = resolve_families(requests, members, [*key, *PERIOD]).select(
        *key, "grpuid", *PERIOD
    )
    request_hot_keys = hot_family_keys(requests, members)
    member_hot_keys = hot_keys(members, "grpuid")
    return filter_experience_years(
        salted_join(
            request_families,
            member_totals,
            FAMILY_KEY,
            request_hot_keys,
            member_hot_keys,
        )
    )


def family_experience(
    validated_requests: DataFrame,
    members: DataFrame,
    experience: DataFrame,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Break down each request's premium and claims by family and member group."""
    requests = route_sections(validated_requests, "experience")
    yearly_totals = total_by_member(experience, members, ["expyr"], MONEY_COLUMNS)
    breakdown = (
        member_experience(requests, members, yearly_totals, key)
        .groupBy(*key, "grpuid", "grpnum")
        .agg(*totals("row_count", *MONEY_COLUMNS))
    )
    return mark_requested(breakdown, requests, key).select(
        *key, "grpuid", "grpnum", "requested", "row_count", *MONEY_COLUMNS
    )


def order_experience(summary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``pos``, the row number within each report, ordered by line, year and description."""
    window = Window.partitionBy(*key).orderBy("lob", "expyr", "lobdesc")
    return summary.withColumn("pos", F.row_number().over(window))


def format_figures() -> list[Column]:
    """Format premium, claims and loss ratio as string columns named after the ``FIGURE_LABELS`` keys."""
    return [
        format_currency("earnedprem").alias("earned_premium"),
        format_currency("incclaims").alias("incurred_claims"),
        format_percent(loss_ratio()).alias("loss_ratio"),
    ]


def experience_sections(
    summary: DataFrame, key: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Build one section per report and line, with its name, parallel arrays of years and measures, and totals.

    A line with multiple descriptions forms one section, named after the first, and may repeat a year.
    ``tie_break`` orders rows that share both year and description.
    """
    row = F.struct("expyr", "lobdesc", *tie_break, *format_figures())
    sections = (
        summary.withColumn("row", row)
        .groupBy(*key, "lob")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"), *totals(*MONEY_COLUMNS))
    )
    return sections.selectExpr(
        *key,
        "lob",
        "rows[0].lobdesc AS name",
        "rows.expyr AS years",
        *(f"rows.{figure} AS {figure}" for figure in FIGURE_LABELS),
        *MONEY_COLUMNS,
    )


def experience_matrix(
    summary: DataFrame, key: Sequence[str], years: Iterable[int]
) -> DataFrame:
    """Pivot each report and line to one row per measure and one ``y<year>`` column per given year.

    A year without data is null rather than ``$0.00``.
    """
    years = list(years)
    line_keys = [*key, "lob", "lobdesc"]
    # Pivot before formatting: numeric columns can be aggregated without a sort.
    pivoted = summary.groupBy(*line_keys).agg(
        *(
            F.expr(
                f"max({amount}) FILTER (WHERE expyr = {year:d}) AS {amount}_{year:d}"
            )
            for year in years
            for amount in MONEY_COLUMNS
        )
    )
    measures = F.posexplode(F.lit(list(FIGURE_LABELS.values()))).alias(
        "measure_index", "measure"
    )
    index = F.col("measure_index")

    def format_cell(year: int) -> Column:
        premium = f"earnedprem_{year}"
        claims = f"incclaims_{year}"
        return (
            F.when(F.isnull(premium), None)
            .when(index == 0, format_currency(premium))
            .when(index == 1, format_currency(claims))
            .otherwise(format_percent(ratio(claims, premium)))
        )

    return pivoted.select("*", measures).select(
        *line_keys,
        "measure",
        (index + 1).alias("measure_pos"),
        *(format_cell(year).alias(f"y{year}") for year in years),
    )
