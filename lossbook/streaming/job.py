"""Base class and helpers for streaming jobs.

Claims can arrive years late and must still be counted, so no job uses a watermark. Aggregates that
never expire belong in a queryable table rather than a state store: each job aggregates a
micro-batch, then merges it into its table in a commit labelled with the batch ID. After a restart,
Spark replays the last micro-batch with the same ID, and the table skips it if it is already
committed. This gives exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lossbook import schemas
from lossbook.session import task_count, temporary_tables
from lossbook.sources.tables import Tables
from lossbook.stores.dated_rows import DatePartitionedTable
from lossbook.stores.keyed_table import KeyedTable


def read_table_stream(
    spark: SparkSession, input_path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``input_path`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "recursiveFileLookup", "true"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_path)


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under ``root``.

    ``inputs`` names the tables it reads as streams; ``tables`` holds the static tables.
    """

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str, tables: Tables):
        self.spark = spark
        self.root = root
        self.tables = tables

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if given; otherwise process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(*streams).writeStream.foreachBatch(self._deliver)
        return (
            writer.option("checkpointLocation", f"{self.root}/_progress")
            .trigger(**trigger)
            .start()
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into the single stream whose micro-batches are passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply a micro-batch to the output. Must be idempotent for a given ``label``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark restores the stream's original partition count. No job has state that needs it, so use the current one.
        batch_df.sparkSession.conf.set(
            "spark.sql.shuffle.partitions", task_count(self.spark)
        )
        with temporary_tables(self.spark):
            self.apply(batch_df, f"delivery-{batch_id}")

    def _table(self, name: str, schema: StructType, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key)

    def _dated_rows(
        self, name: str, schema: StructType, timestamp_column: str
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", schema, timestamp_column
        )
