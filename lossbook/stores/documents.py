"""Storage for report documents, keyed by name.

Documents are stored as Parquet rows. One file per document would create millions of small files,
and report names may exceed the file name length limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lossbook.plans.reports import CONTROL_TOTALS
from lossbook.schemas import INT, LONG, TEXT, schema
from lossbook.stores.keyed_table import KeyedTable

DOCUMENTS = "documents"
DOCUMENT = schema(
    set_id=LONG,
    report_id=INT,
    report_name=TEXT,
    html=TEXT,
    control_totals=CONTROL_TOTALS,
)


class DocumentStore:
    """Stores the latest version of each document, keyed by the ``scope`` columns and ``report_name``."""

    def __init__(
        self, spark: SparkSession, root: str, scope: Sequence[StructField] = ()
    ):
        self._key = [*(field.name for field in scope), "report_name"]
        self.table = KeyedTable(
            spark, root, StructType([*scope, *DOCUMENT]), self._key, DOCUMENTS
        )

    def store(self, documents_df: DataFrame) -> None:
        """Atomically upsert documents by key."""
        with self.table.folder.commit("documents") as path:
            self.write_reports(documents_df, path)

    def write_reports(
        self, documents_df: DataFrame, commit_path: str, *, replace_all: bool = False
    ) -> DataFrame:
        """Write documents to a pending commit in the store's directory and read them back."""
        self.table.write_into(commit_path, documents_df, replace_all=replace_all)
        return self.table.written_by(commit_path)

    def read(self) -> DataFrame:
        """Read all documents in the store."""
        return self.table.read()

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up documents by key and add ``found`` and ``html``, reading only the buckets for those keys."""
        documents_df = self.table.lookup(keys_df).select(*self._key, "html")
        joined_df = keys_df.join(documents_df.hint("merge"), self._key, "left")
        return joined_df.selectExpr(
            *keys_df.columns, "html IS NOT NULL AS found", "html"
        )
