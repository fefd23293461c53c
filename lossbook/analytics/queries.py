"""Named book-level queries that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.analytics import benchmark, book, development, renewal, sketches
from lossbook.data_folder import DataFolder
from lossbook.operators.experience import experience_summary
from lossbook.rules import AS_OF_YEARS, BOOK_YEARS
from lossbook.session import scratch_folder


def book_experience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each family's premium, claims and loss ratio for the default period."""
    data = DataFolder(spark, sf_dir)
    return book.book_experience(data["experience"], data.book.members, AS_OF_YEARS)


def book_utilization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each family's publishable benefit counts and the number of small totals that were bucketed."""
    data = DataFolder(spark, sf_dir)
    return book.book_utilization(data["utilization"], data.book.members)


def book_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the book's premium, claims and loss ratio by line, by year, by both and overall."""
    return book.book_rollup(DataFolder(spark, sf_dir)["experience"])


def loss_ratio_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return annual, prior-year and rolling three-year loss ratios per family and line."""
    data = DataFolder(spark, sf_dir)
    return book.loss_ratio_trend(data["experience"], data.book.members)


def worst_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 families with the highest loss ratio per line for the default period."""
    data = DataFolder(spark, sf_dir)
    return book.worst_families(data["experience"], data.book.members, AS_OF_YEARS)


def cost_per_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return utilization per 1,000 member-years and average cost per use for each family and line."""
    data = DataFolder(spark, sf_dir)
    return book.cost_per_use(data["experience"], data["utilization"], data.book.members)


def request_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each request's actual claims with the claims expected at the book's loss ratios."""
    data = DataFolder(spark, sf_dir)
    summary = experience_summary(
        data.checked, data.book.members, data.requested.tables["experience"]
    )
    return benchmark.request_benchmark(summary, data["experience"])


def claims_development(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the claims development triangle by line and incurred quarter."""
    return development.claims_development(DataFolder(spark, sf_dir)["experience"])


def completed_loss_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each quarter's ultimate loss ratio, allowing for late-arriving claims."""
    return development.completed_loss_ratios(DataFolder(spark, sf_dir)["experience"])


def pooled_loss_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each family's loss ratio for the default period, with large claims pooled across the line."""
    data = DataFolder(spark, sf_dir)
    return renewal.pooled_loss_ratios(
        data["experience"], data.book.members, AS_OF_YEARS
    )


def group_persistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count in-force, new and lapsed groups per line and year."""
    return renewal.group_persistency(
        DataFolder(spark, sf_dir)["experience"], BOOK_YEARS
    )


def restated_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each request's current totals with its totals as of submission."""
    data = DataFolder(spark, sf_dir)
    return development.restated_requests(
        data.checked, data.book.members, data.requested.tables["experience"]
    )


def approx_distinct_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct groups using each benefit from stored yearly sketches."""
    sketch_table = sketches.open_benefit_sketches(
        spark, scratch_folder(spark, "sketches")
    )
    sketch_table.upsert(
        sketches.build_benefit_sketches(DataFolder(spark, sf_dir)["utilization"]),
        "all-years",
    )
    return sketches.approx_distinct_groups(sketch_table.read())


def approx_loss_ratio_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of group loss ratios per line and year."""
    return sketches.approx_loss_ratio_percentiles(
        DataFolder(spark, sf_dir)["experience"]
    )


def approx_frequent_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequently requested group numbers with approximate counts."""
    return sketches.approx_frequent_numbers(
        DataFolder(spark, sf_dir)["report_requests"]
    )
