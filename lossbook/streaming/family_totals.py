"""Streaming aggregations of experience and publishable benefit counts per family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, loss_ratio, totals
from lossbook.operators.experience import EXPERIENCE_CELL
from lossbook.operators.families import (
    FAMILY_KEY,
    family_members,
    total_by_member,
    weight_by_listings,
    filter_not_null,
)
from lossbook.operators.utilization import UTILIZATION_CELL, bucket_small_counts
from lossbook.schemas import INT, LONG, MONEY_TOTAL, TEXT, TIME, schema
from lossbook.sources.tables import Tables
from lossbook.streaming.job import StreamJob

_FAMILY_LINE = {"grpuid": LONG, "lob": TEXT, "lobdesc": TEXT}
_EXPERIENCE_SCHEMA = schema(
    **_FAMILY_LINE,
    expyr=INT,
    earnedprem=MONEY_TOTAL,
    incclaims=MONEY_TOTAL,
    last_loadts=TIME,
)
_UTILIZATION_SCHEMA = schema(**_FAMILY_LINE, benefitdescription=TEXT, utilization=LONG)
_PUBLISHED_SCHEMA = schema(**_FAMILY_LINE, benefit=TEXT, utilization=LONG)


class FamilyExperience(StreamJob):
    """Aggregates the ``experience`` stream into premium, claims and loss ratio per family, line and year."""

    inputs = ("experience",)

    def __init__(self, spark: SparkSession, root: str, tables: Tables):
        super().__init__(spark, root, tables)
        self._members = family_members(tables["group_control"])
        self._totals = self._table(
            "totals", _EXPERIENCE_SCHEMA, [*_FAMILY_LINE, "expyr"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        aggregates = [
            *totals(*MONEY_COLUMNS),
            F.expr("max(last_loadts) AS last_loadts"),
        ]
        postings_df = filter_not_null(
            batch_df, "grpnum", *EXPERIENCE_CELL
        ).withColumnRenamed("loadts", "last_loadts")
        group_totals_df = postings_df.groupBy("grpnum", *EXPERIENCE_CELL).agg(
            *aggregates
        )
        self._totals.merge(
            weight_by_listings(group_totals_df, self._members, MONEY_COLUMNS),
            label,
            aggregates,
        )

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "grpuid", *EXPERIENCE_CELL, *MONEY_COLUMNS, loss_ratio(), "last_loadts"
        )


class UtilizationBuckets(StreamJob):
    """Aggregates the ``utilization`` stream into benefit counts per family, bucketing small counts.

    The unbucketed totals stay in ``<root>/private``. In ``<root>/published``, all rows for a family
    and line of business are replaced together, so an update leaves no stale rows.
    """

    inputs = ("utilization",)

    def __init__(self, spark: SparkSession, root: str, tables: Tables):
        super().__init__(spark, root, tables)
        self._members = family_members(tables["group_control"])
        self._totals = self._table("private", _UTILIZATION_SCHEMA, list(_FAMILY_LINE))
        self._published = self._table(
            "published", _PUBLISHED_SCHEMA, list(_FAMILY_LINE)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        changes_df = total_by_member(
            batch_df, self._members, UTILIZATION_CELL, ["utilization"]
        )
        self._totals.merge(
            changes_df, label, totals("utilization"), by=["benefitdescription"]
        )
        updated_totals_df = self._totals.written_by(
            self._totals.folder.find(label).path
        )
        self._published.upsert(
            bucket_small_counts(updated_totals_df, FAMILY_KEY), label
        )

    def read(self) -> DataFrame:
        return self._published.read()
