"""Daily load metrics for the posting feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.schemas import DATE, EXPERIENCE, LONG, MONEY_TOTAL, schema
from lossbook.sources.tables import Tables
from lossbook.streaming.job import StreamJob

LATE_AFTER_DAYS = 183

_SEEN_ROWS_SCHEMA = StructType(
    [*EXPERIENCE, *schema(copies=LONG, is_new=BooleanType())]
)
_DAILY_STATS_SCHEMA = schema(
    load_date=DATE,
    row_count=LONG,
    repeated_rows=LONG,
    late_rows=LONG,
    earnedprem=MONEY_TOTAL,
    incclaims=MONEY_TOTAL,
)


class LoadMonitor(StreamJob):
    """Tracks volume, duplicate rows and late claims per load date in the ``experience`` stream.

    Detecting duplicates requires every distinct posting seen so far, which is too much for a state
    store, so postings are stored as Parquet partitioned by load date. A duplicate has the same load
    date as its original, so each micro-batch reads only the partitions for the dates it contains.
    """

    inputs = ("experience",)

    def __init__(self, spark: SparkSession, root: str, tables: Tables):
        super().__init__(spark, root, tables)
        self.seen = self._dated_rows("seen", _SEEN_ROWS_SCHEMA, "loadts")
        self._days = self._table("days", _DAILY_STATS_SCHEMA, ["load_date"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        counts_df = self.seen.add_once(
            label, lambda: self.seen.count_copies(batch_df, EXPERIENCE.names)
        )
        changes_df = counts_df.selectExpr(
            "date(loadts) AS load_date",
            "copies AS row_count",
            "copies - int(is_new) AS repeated_rows",
            f"if(datediff(load_date, incurreddate) > {LATE_AFTER_DAYS}, copies, 0) AS late_rows",
            *(f"{name} * copies AS {name}" for name in MONEY_COLUMNS),
        )
        self._days.merge(changes_df, label, totals(*_DAILY_STATS_SCHEMA.names[1:]))

    def read(self) -> DataFrame:
        return self._days.read()
