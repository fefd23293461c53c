"""Append-only storage, partitioned and queried by date."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.filesystem import Folder
from lossbook.schemas import INT
from lossbook.session import empty_table
from lossbook.stores.commits import CommitFolder

# Each partition covers a fixed range of days. Its rows are sorted by day so readers can skip Parquet pages.
_DAYS_PER_PARTITION = 64
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
_ROWS_DATASET = "rows"


class DatePartitionedTable:
    """A table partitioned by the date of ``timestamp_column``, which must not be null. Dates are Unix epoch days."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, timestamp_column: str
    ):
        self.folder = CommitFolder(spark, root)
        self._schema = schema
        # Spark supports Parquet predicate pushdown on numeric columns, but not on TIMESTAMP_NTZ.
        self._day = F.expr(f"unix_date(date({timestamp_column}))")

    def add_once(self, label: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Append ``build_df()`` unless ``label`` is already committed, and return the rows stored under that label."""
        if not self.folder.find(label):
            with self.folder.commit(label) as path:
                dated_df = build_df().withColumns(
                    {
                        "_day": self._day,
                        "span": F.floor(self._day / _DAYS_PER_PARTITION),
                    }
                )
                writer = (
                    dated_df.hint("rebalance", "span")
                    .sortWithinPartitions("span", "_day")
                    .write.options(**_PARQUET_PAGE_OPTIONS)
                )
                writer.partitionBy("span").parquet(f"{path}/{_ROWS_DATASET}")
        return self.folder.read(
            _ROWS_DATASET,
            self._schema,
            [self.folder.find(label)],
            recursiveFileLookup="true",
        )

    def days_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct epoch days in ``df``; the result size is bounded by the date range."""
        return {row[0] for row in df.select(self._day).distinct().collect()}

    def on_days(self, days: Collection[int]) -> DataFrame:
        """Read the rows for the given epoch days, pruning partitions that cover none of them."""
        spark = self.folder.spark
        partition_values = ",".join({str(day // _DAYS_PER_PARTITION) for day in days})
        live_paths = {commit.path for commit in self.folder.live()}
        partition_dirs = (
            Folder(spark, self.folder.root).names(
                f"*/{_ROWS_DATASET}/span={{{partition_values}}}"
            )
            if days
            else []
        )
        paths = [
            path
            for name in partition_dirs
            if (path := f"{self.folder.root}/{name}").rsplit("/", 2)[0] in live_paths
        ]
        if not paths:
            return empty_table(spark, self._schema)
        stored_df = spark.read.schema(
            StructType([*self._schema]).add("_day", INT)
        ).parquet(*paths)
        return stored_df.filter(f"_day IN ({', '.join(map(str, sorted(days)))})").drop(
            "_day"
        )

    def count_copies(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the distinct ``columns`` of ``df`` with their count (``copies``) and ``is_new`` (not yet stored)."""
        combined_df = df.select(*columns, F.lit(True).alias("is_new"))
        if self.folder.live():
            hashes_df = df.select(F.xxhash64(*columns).alias("_hash")).distinct()
            candidates_df = self.on_days(self.days_of(df)).join(
                hashes_df, F.xxhash64(*columns) == F.col("_hash"), "left_semi"
            )
            combined_df = combined_df.union(
                candidates_df.select(*columns, F.lit(False))
            )
        occurrence_count = F.count_if("is_new").alias("copies")
        is_new = F.bool_and("is_new").alias("is_new")
        return (
            combined_df.groupBy(*columns)
            .agg(occurrence_count, is_new)
            .filter("copies > 0")
        )
