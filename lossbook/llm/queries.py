"""Named queries over a directory with the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.backoff import score_leave_one_out
from lossbook.llm.corpus import read_table
from lossbook.llm.decontamination import flag_contaminated
from lossbook.llm.languages import identify_languages, train_language_id
from lossbook.llm.licenses import scan_licenses
from lossbook.llm.mixing import plan_mixture
from lossbook.llm.near_duplicates import find_jaccard_components
from lossbook.llm.quality_classifier import classify_quality
from lossbook.llm.quality_rules import apply_quality_rules
from lossbook.llm.recipes import STANDARD_RECIPE
from lossbook.llm.toxicity import score_toxicity, train_toxicity
from lossbook.llm.warc import PUSHDOWN_CONF_KEY, archive_pages, list_archived_pages
from lossbook.rules import AS_OF
from lossbook.session import scratch_folder, session_settings, temporary_tables


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with two co-trained classifiers, holding out 20% of the labels."""
    is_held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return _with_held_out_flag(
        classify_quality(read_table(spark, data_dir, "documents"), labels), is_held_out
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either intact or as reordered fragments."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a recurrent network, holding out 20% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _with_held_out_flag(score_toxicity(documents, model), is_held_out)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edge count in the near-duplicate graph."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents and epochs that make up the standard mixture."""
    return plan_mixture(read_table(spark, data_dir, "documents"), STANDARD_RECIPE)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_leave_one_out(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and list the pages read back from them."""
    with temporary_tables(spark) as keep, session_settings(
        spark, {PUSHDOWN_CONF_KEY: "true"}
    ):
        path = scratch_folder(spark, "archives")
        archive_pages(read_table(spark, data_dir, "pages"), path, AS_OF)
        return keep(list_archived_pages(spark, path))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a byte-level network, holding out 25% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    return _with_held_out_flag(
        identify_languages(
            documents, train_language_id(documents.filter(~is_held_out))
        ),
        is_held_out,
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known licences and notices that match all or part of each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _with_held_out_flag(scores: DataFrame, is_held_out: Column) -> DataFrame:
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
