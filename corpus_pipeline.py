"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other input tables.
All stages except the last only filter rows and leave the columns unchanged. Empty input produces empty output.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lossbook.llm.corpus import read_table
from lossbook.llm.decontamination import drop_contaminated
from lossbook.llm.languages import filter_by_language, train_language_id
from lossbook.llm.mixing import mix_documents
from lossbook.llm.near_duplicates import drop_near_duplicates
from lossbook.llm.recipes import STANDARD_RECIPE
from lossbook.llm.toxicity import drop_toxic, train_toxicity
from lossbook.session import materialize, session_settings, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark's defaults assume small rows. These settings limit buffer sizes for full-text rows without affecting results.
TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Vectored reads use many threads, each of which retains a native buffer the size of a column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def _get_unset_conf(spark: SparkSession) -> dict[str, str]:
    return {
        name: value
        for name, value in TEXT_SPARK_CONF.items()
        if spark.conf.get(name, None) is None
    }


def _with_text_conf(stage: Stage) -> Stage:
    """Decorate a stage to apply any ``TEXT_SPARK_CONF`` settings the caller has not set.

    Stage results are evaluated lazily, so the settings stay in effect after the stage returns.
    ``run`` restores the original configuration on exit.
    """

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for name, value in _get_unset_conf(spark).items():
            spark.conf.set(name, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_text_conf
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop documents scoring >= 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


@_with_text_conf
def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents with no letters or no dominant language."""
    return filter_by_language(docs, train_language_id(docs))


@_with_text_conf
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster (lowest ``doc_id``). Null IDs are dropped."""
    return drop_near_duplicates(docs)


@_with_text_conf
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_text_conf
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture: one row per document occurrence, with its domain, epoch and shuffle position."""
    return mix_documents(docs, STANDARD_RECIPE)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, last_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with session_settings(spark, _get_unset_conf(spark)), temporary_tables(
        spark
    ) as persist_result:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir))
