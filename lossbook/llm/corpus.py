"""Helpers for reading document tables and applying Arrow batch functions to the ``text`` column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.llm.words import CHUNK_BYTES, chunks

# Word regex for JVM-side expressions: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_path``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks that never split a text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in chunks(texts)])

    return F.arrow_udf(process_batch, return_type)(valid_utf8_text())


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map ``func`` over chunks of rows, each containing about ``chunk_bytes`` of ``text``."""
    return df.mapInArrow(
        lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks, each containing about ``chunk_bytes`` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunks(batch["text"], chunk_bytes)
    )


def deduplicate_by_doc_id(documents: DataFrame, *order_by: Column) -> DataFrame:
    """Keep the first row per ``doc_id``, ordered by ``order_by`` with ties broken by ``text``."""
    rank_col = "_" + max(documents.columns, key=len)
    window = Window.partitionBy("doc_id").orderBy(*order_by, F.asc_nulls_last("text"))
    return (
        documents.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(f"`{rank_col}`") == 1)
        .drop(rank_col)
    )
