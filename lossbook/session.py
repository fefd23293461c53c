"""Spark session configuration, scratch directories and materialization to truncate lineage."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from lossbook.filesystem import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Totals are small in bytes but expensive per row, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The plan description is regenerated after every stage, and the verbose format is slow to build.
    "spark.sql.ui.explainMode": "simple",
    # One batch compiles more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Scratch directory of the innermost ``temporary_tables`` block.
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    The recommended settings only affect performance; results are the same in any other session.
    """
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("lossbook")
        .config(map=merged_settings)
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a step that is expensive relative to its input size.

    Uses the shuffle partition count. If that is not set explicitly, returns at least one task per core.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_configured = spark.conf.get("spark.sql.shuffle.partitions", None) is not None
    return (
        num_partitions
        if is_configured
        else max(num_partitions, spark.sparkContext.defaultParallelism)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows evenly ahead of work that costs far more than the shuffle."""
    return df.repartition(task_count(df.sparkSession))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors.

    It is cleaned up when the enclosing ``temporary_tables`` block exits, or otherwise when the application ends.
    """
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the ``with`` block when it exits.

    Yields a version of ``materialize`` for results that must outlive the block.
    """
    outer_context = copy_context()
    with Folder(spark, _scratch_root(spark)).child_for_block("block") as folder:
        token = _block_folder.set(folder)
        try:
            yield lambda frame: outer_context.copy().run(materialize, frame)
        finally:
            _block_folder.reset(token)


def _scratch_root(spark: SparkSession) -> str:
    return _block_folder.get() or _application_folder(spark, _shared_folder(spark))


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


@functools.cache
def _application_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).make_temporary_child("lossbook")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    The table survives executor loss, and downstream plans see its actual size when
    choosing between a broadcast and a shuffle join.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_and_measure(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metrics = [measure.alias(name) for name, measure in measures.items()]
    return materialize(frame.observe(observation, *metrics)), observation.get


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a few independent Spark actions concurrently so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently for each item in a small collection."""
    return run_concurrently(spark, *(functools.partial(action, item) for item in items))
