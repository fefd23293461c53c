"""Shared data access for the named queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lossbook.operators.requests import validate_requests
from lossbook.plans.batch_plan import BatchPlan, plan_batch, prepare_batch
from lossbook.plans.book import FACT_TABLES, Book
from lossbook.rules import AS_OF
from lossbook.sources.tables import Tables


class DataFolder:
    """A directory of Parquet tables whose ``report_requests`` are treated as a single batch run at ``AS_OF``."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = Tables.in_folder(spark, path)
        self.book = Book(self.tables)

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.tables[table_name]

    @cached_property
    def checked(self) -> DataFrame:
        """The validated requests."""
        return validate_requests(self["report_requests"], AS_OF)

    def plan(self) -> BatchPlan:
        """Build the batch plan."""
        return plan_batch(self.checked, self.book)

    @cached_property
    def requested(self) -> Book:
        """The book filtered to the fact rows that the requests need."""
        return self.book.narrowed_to(self.checked)

    def prepare(self, sections: Sequence[str] = FACT_TABLES) -> BatchPlan:
        """Compute the batch plan together with the ``requested`` book's totals for ``sections``."""
        return prepare_batch(self.checked, self.requested, sections=sections)
