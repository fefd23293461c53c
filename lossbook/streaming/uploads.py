"""Streaming job that processes batch files as they are uploaded."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lossbook.jobs.uploads import add_uploads, summarize_uploads
from lossbook.plans.book import Book
from lossbook.plans.documents import DEFAULT_SETTINGS, ReportSettings
from lossbook.session import scratch_folder
from lossbook.sources.tables import Tables
from lossbook.stores.archives import UploadArchive
from lossbook.streaming.job import StreamJob


class UploadedBatches(StreamJob):
    """Writes documents, logs and receipts for the ``batch_uploads`` stream to an ``UploadArchive``.

    The source tables are aggregated once, on the first micro-batch, so later uploads never wait for
    a fact table scan. Recreate the job to pick up newer postings.
    """

    inputs = ("batch_uploads",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Tables,
        settings: ReportSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, root, tables)
        self.archive = UploadArchive(spark, root)
        self._settings = settings
        self._book_folder = scratch_folder(spark, "book")

    @cached_property
    def _saved_book(self) -> str:
        """Path to the aggregates, which are saved on first access and reused across micro-batches."""
        path = f"{self._book_folder}/{uuid.uuid4().hex}"
        Book(self.tables).save(path)
        return path

    def apply(self, batch_df: DataFrame, label: str) -> None:
        add_uploads(
            self.archive,
            batch_df,
            Book(self.tables).saved_in(self._saved_book),
            label,
            self._settings,
        )

    def read(self) -> DataFrame:
        return summarize_uploads(self.archive)
