"""Named queries that fit a model to a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.data_folder import DataFolder
from lossbook.models import (
    anomalies,
    credibility,
    rate_actions,
    relativities,
    renewals,
    segments,
)
from lossbook.rules import LAST_FULL_YEAR, RATING_PERIOD, VALUATION


def group_relativities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each group's claims relativity, controlling for line and year effects."""
    return relativities.group_relativities(DataFolder(spark, sf_dir)["experience"])


def credibility_loss_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blend each group's loss ratio with that of its line, weighted by credibility."""
    return credibility.credibility_loss_ratios(DataFolder(spark, sf_dir)["experience"])


def renewal_rate_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each family's rate change per line from its completed, pooled and credibility-weighted loss ratio."""
    return rate_actions.renewal_rate_actions(
        DataFolder(spark, sf_dir).tables, VALUATION, RATING_PERIOD
    )


def forecast_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual claims per group and line for the last full year."""
    return renewals.forecast_claims(
        DataFolder(spark, sf_dir)["experience"], LAST_FULL_YEAR
    )


def high_loss_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted risk that claims exceed premium in the last full year, with the actual outcome."""
    data = DataFolder(spark, sf_dir)
    return renewals.high_loss_risk(
        data["experience"], data.book.members, LAST_FULL_YEAR
    )


def benefit_mix_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster each line's groups into up to four segments by benefit utilization."""
    return segments.benefit_mix_segments(DataFolder(spark, sf_dir)["utilization"])


def unusual_experience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag groups whose last full year deviates from both their history and their peers."""
    data = DataFolder(spark, sf_dir)
    return anomalies.unusual_experience(
        data["experience"], data["utilization"], data.book.members, LAST_FULL_YEAR
    )
