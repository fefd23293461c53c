"""Build flat and nested report data for a batch plan.

Most reports cover a single family, and popular families are requested repeatedly. Their flat output
is computed once per family and period and then joined to each report; only multi-family reports are
aggregated and transformed individually. Both paths read the book's family totals, so those are materialized first.

Formatted sections are much larger than the underlying totals. For nested reports, the family totals are
therefore shuffled to one task per report, then aggregated, bucketed and formatted with no further shuffle.

Each nested report is a single row. Section size is bounded by the number of lines of business, years and
benefits rather than by the fact row count, and roster size by the families that the request resolves to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS
from lossbook.operators.experience import (
    EXPERIENCE_CELL,
    FIGURE_LABELS,
    PERIOD,
    experience_sections,
    filter_experience_years,
    is_in_period,
    total_experience,
)
from lossbook.operators.families import FAMILY_KEY, join_primaries
from lossbook.operators.packed_totals import PackedTotals
from lossbook.operators.requests import route_sections
from lossbook.operators.skew import salted_join
from lossbook.operators.utilization import (
    UTILIZATION_CELL,
    bucket_small_counts,
    total_utilization,
    utilization_sections,
)
from lossbook.plans.batch_plan import BatchPlan
from lossbook.plans.book import FACT_TABLES, Book
from lossbook.rules import MIN_UTILIZATION, OTHER_BENEFIT
from lossbook.schemas import LONG, MONEY_TOTAL, schema
from lossbook.session import materialize, task_count

CONTROL_TOTALS = schema(earnedprem=MONEY_TOTAL, incclaims=MONEY_TOTAL, utilization=LONG)
REPORT_FIELDS = ("title", "fromdate", "thrudate", "roster", "experience", "utilization")

# A transform over aggregated totals that processes each value of the given key independently.
Shape = Callable[[DataFrame, Sequence[str]], DataFrame]


def unshaped(summary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the totals unchanged (the identity ``Shape``)."""
    return summary


def experience_by_family(
    plan: BatchPlan, book: Book, transform: Shape = unshaped
) -> DataFrame:
    """Return premium and claims by line of business, description and year for combined and per-family reports."""
    book.precompute("experience")
    single_family, multi_family = _split_coverage(plan, "experience")
    report_totals = total_experience(
        multi_family, book.experience, plan.popular, plan.report_key
    )
    join_key = [*FAMILY_KEY, *PERIOD]
    family_totals = filter_experience_years(
        book.experience.join(single_family.select(join_key).distinct(), "grpuid")
    )
    family_totals = family_totals.select(*join_key, *EXPERIENCE_CELL, *MONEY_COLUMNS)
    return transform(report_totals, plan.report_key).unionByName(
        _join_to_reports(
            single_family, transform(family_totals, join_key), join_key, plan
        )
    )


def utilization_by_family(
    plan: BatchPlan,
    book: Book,
    transform: Shape = unshaped,
    renamed: DataFrame | None = None,
) -> DataFrame:
    """Return unbucketed utilization by line of business, description and benefit for combined and per-family reports.

    Benefits in ``renamed`` (the output of ``withheld_benefits``) use ``printed_as`` as their description.
    """
    book.precompute("utilization")
    if renamed is not None:
        # A report with a renamed benefit cannot share transformed totals with other reports on the same family.
        affected_requests = (
            renamed.select(*plan.key).distinct().withColumn("is_affected", F.lit(True))
        )
        coverage = plan.coverage.join(affected_requests, list(plan.key), "left")
        plan = replace(
            plan,
            coverage=coverage.withColumn(
                "is_alone", F.expr("is_alone AND is_affected IS NULL")
            ),
        )
    single_family, multi_family = _split_coverage(plan, "utilization")
    report_totals = total_utilization(
        multi_family, book.utilization, plan.popular, plan.report_key
    )
    if renamed is not None:
        display_name = F.coalesce("printed_as", "benefitdescription")
        joined = report_totals.join(renamed, [*plan.key, *UTILIZATION_CELL], "left")
        report_totals = joined.withColumn("benefitdescription", display_name).select(
            *report_totals.columns
        )
    family_totals = book.utilization.join(
        single_family.select("grpuid").distinct(), "grpuid"
    )
    family_totals = family_totals.select("grpuid", *UTILIZATION_CELL, "utilization")
    return transform(report_totals, plan.report_key).unionByName(
        _join_to_reports(
            single_family, transform(family_totals, FAMILY_KEY), FAMILY_KEY, plan
        )
    )


def withheld_benefits(
    plan: BatchPlan,
    book: Book,
    min_utilization: int = MIN_UTILIZATION,
    other_text: str = OTHER_BENEFIT,
) -> DataFrame:
    """Return benefits that one report of a request would show while another must suppress them.

    Differencing a request's reports can reveal small counts: those suppressed in a family report,
    and the combined counts of families with no report of their own. ``printed_as`` maps such benefits
    to ``other_text`` in all of the request's reports, regardless of count, so they cannot be inferred.
    """
    book.precompute("utilization")
    families = (
        route_sections(plan.coverage, "utilization")
        .filter("run_separate")
        .groupBy(*plan.key, "grpuid")
        .agg(F.max("report_id").alias("part"))
    )
    subtotals = total_utilization(
        families, book.utilization, plan.popular, [*plan.key, "part"]
    )
    benefits = subtotals.groupBy(*plan.key, *UTILIZATION_CELL).agg(
        F.expr(
            f"bool_or(utilization BETWEEN 1 AND {min_utilization - 1:d}) AS is_hidden"
        ),
        F.expr(
            f"greatest(sum(utilization), max(utilization)) >= {min_utilization:d} AS is_named"
        ),
    )
    suppressed = benefits.filter("is_hidden AND is_named").filter(
        F.col("benefitdescription") != other_text
    )
    return materialize(
        suppressed.select(
            *plan.key, *UTILIZATION_CELL, F.lit(other_text).alias("printed_as")
        )
    )


def group_lists(plan: BatchPlan, book: Book) -> DataFrame:
    """Return each report with its ``roster``: the sorted primary records of its listed families."""
    key = plan.home
    roster_families = plan.coverage.filter("on_roster").select(*key, "grpuid")
    records = join_primaries(
        roster_families, book.primaries, plan.popular, book.many_headed
    )
    return with_roster(plan.reports, records, key, order_by="grpuid")


def assemble_reports(
    plan: BatchPlan,
    book: Book,
    min_utilization: int = MIN_UTILIZATION,
    other_text: str = OTHER_BENEFIT,
    protect_small_counts: bool = False,
) -> DataFrame:
    """Build one nested record per report, with ``REPORT_FIELDS`` and ``control_totals``.

    If ``protect_small_counts`` is set, the ``withheld_benefits`` are also bucketed into ``other_text``.
    """
    book.precompute(*FACT_TABLES)
    key = plan.home
    bucket_and_nest = partial(
        nest_utilization, min_utilization=min_utilization, other_text=other_text
    )
    reports = group_lists(plan, book)
    reports = with_sections(
        reports,
        nest_experience(_partitioned_experience(plan, book), key),
        key,
        "experience",
    )
    if protect_small_counts:
        suppressed = withheld_benefits(plan, book, min_utilization, other_text)
        nested_utilization = utilization_by_family(
            plan, book, bucket_and_nest, suppressed
        )
        reports = with_sections(
            reports, nested_utilization, plan.report_key, "utilization"
        )
    else:
        reports = with_sections(
            reports,
            bucket_and_nest(_partitioned_utilization(plan, book), key),
            key,
            "utilization",
        )
    total_cols = [f"total_{name}" for name in CONTROL_TOTALS.names]
    totals = F.struct(*(F.expr(f"coalesce({name}, 0)") for name in total_cols)).cast(
        CONTROL_TOTALS
    )
    return reports.withColumn("control_totals", totals).drop(*total_cols)


def nest_experience(
    summary: DataFrame, key: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty report, with an ``experience`` array of sections and their totals."""
    sections = experience_sections(repartition_by_report(summary, key), key, tie_break)
    return _nest_sections(
        sections, key, "experience", ["years", *FIGURE_LABELS], MONEY_COLUMNS
    )


def nest_utilization(
    summary: DataFrame,
    key: Sequence[str],
    min_utilization: int = MIN_UTILIZATION,
    other_text: str = OTHER_BENEFIT,
) -> DataFrame:
    """Return one row per non-empty report, with a ``utilization`` array of bucketed sections and their total."""
    bucketed = bucket_small_counts(
        repartition_by_report(summary, key), key, min_utilization, other_text
    )
    return _nest_sections(
        utilization_sections(bucketed, key, other_text),
        key,
        "utilization",
        ["records"],
        ["utilization"],
    )


def with_roster(
    reports: DataFrame, records: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Add a ``roster`` array of each report's ``records``, which is empty if there are none."""
    record_sql = "struct(grpsystem, grpnum, prmgrpname, grpuid) AS record"
    sorted_roster = F.expr(
        f"sort_array(collect_list(struct({order_by}, {record_sql}))).record AS roster"
    )
    rosters = repartition_by_report(records, key).groupBy(*key).agg(sorted_roster)
    joined = repartition_by_report(reports, key).join(
        rosters.hint("merge"), list(key), "left"
    )
    return joined.withColumn("roster", F.expr("coalesce(roster, array())"))


def with_sections(
    reports: DataFrame,
    nested_sections: DataFrame,
    key: Sequence[str],
    section_type: str,
) -> DataFrame:
    """Add the array column for ``section_type``: null if not requested, empty if there is no data."""
    joined = reports.join(nested_sections.hint("merge"), list(key), "left")
    return joined.withColumn(
        section_type,
        F.expr(f"if(wants_{section_type}, coalesce({section_type}, array()), NULL)"),
    )


def number_sections(sections: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``section_pos``, which numbers each report's sections by line of business."""
    return sections.withColumn(
        "section_pos", F.row_number().over(Window.partitionBy(*key).orderBy("lob"))
    )


def repartition_by_report(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by report key once so that bucketing, nesting and joining need no further shuffle."""
    return df.repartition(task_count(df.sparkSession), *key)


def _split_coverage(plan: BatchPlan, section_type: str) -> tuple[DataFrame, DataFrame]:
    """Split the coverage for ``section_type`` into single-family and multi-family reports."""
    coverage = route_sections(plan.coverage, section_type)
    return coverage.filter("is_alone"), coverage.filter("NOT is_alone")


def _join_to_reports(
    single_family: DataFrame,
    family_totals: DataFrame,
    join_key: Sequence[str],
    plan: BatchPlan,
) -> DataFrame:
    return salted_join(
        single_family.select(*plan.report_key, *join_key),
        family_totals,
        join_key,
        plan.popular,
    ).drop(*join_key)


def _partitioned_experience(plan: BatchPlan, book: Book) -> DataFrame:
    """Return ``experience_by_family`` rows partitioned by ``plan.home``, pre-aggregating wide reports in parallel."""
    coverage = route_sections(plan.coverage, "experience")
    key = plan.home
    wide_totals = (
        total_experience(coverage.filter("is_wide"), book.experience, plan.popular, key)
        if plan.may_be_wide
        else None
    )
    narrow_coverage = coverage.filter("NOT is_wide").select(*key, "grpuid", *PERIOD)
    packed_totals = PackedTotals(book.experience, EXPERIENCE_CELL, MONEY_COLUMNS)
    return packed_totals.per_report(
        narrow_coverage, plan.popular, key, wanted=is_in_period, summed=wide_totals
    )


def _partitioned_utilization(plan: BatchPlan, book: Book) -> DataFrame:
    """Return ``utilization_by_family`` rows partitioned by ``plan.home``, pre-aggregating wide reports in parallel."""
    coverage = route_sections(plan.coverage, "utilization")
    key = plan.home
    family_totals = book.utilization
    wide_totals = (
        total_utilization(coverage.filter("is_wide"), family_totals, plan.popular, key)
        if plan.may_be_wide
        else None
    )
    narrow_coverage = coverage.filter("NOT is_wide").select(*key, "grpuid")
    return PackedTotals(family_totals, UTILIZATION_CELL, ["utilization"]).per_report(
        narrow_coverage, plan.popular, key, summed=wide_totals
    )


def _nest_sections(
    sections: DataFrame,
    key: Sequence[str],
    section_type: str,
    fields: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    return sections.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("lob", "name", *fields))).alias(
            section_type
        ),
        *(F.expr(f"sum({name}) AS total_{name}") for name in measures),
    )
