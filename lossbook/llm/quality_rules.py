"""Quality filters that adapt to each language and source, implemented with DataFrame operations only.

Two fixed rules reject texts that are too short or too repetitive. The remaining texts are grouped by language and
source, and a text is rejected if its statistics make it a multivariate outlier within its group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.corpus import WORD_PATTERN
from lossbook.llm.covariance import (
    CovarianceSettings,
    chi_square_quantile,
    add_robust_distances,
)
from lossbook.session import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules, and the outlier test's false positive rate on normally distributed features."""

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarm_rate: float = 1e-4
    covariance: CovarianceSettings = CovarianceSettings()


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Compute per-row statistics over the full text. Null text is treated as empty.

    Returns ``doc_id``, ``lang`` and ``source``, plus:

    * ``n_words``: tokens separated by ASCII whitespace, and ``word_chars``, their total length in code points;
    * ``n_symbols``: the characters ``# * $ % & | < >``, and ``n_capitals``, the uppercase letters;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    texts = documents.selectExpr(
        "doc_id", "string(lang)", "string(source)", "coalesce(string(text), '') AS text"
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    # Sort the trigram windows so that duplicates are adjacent.
    starts = F.sequence(F.lit(0), F.size("words"))
    num_trigrams = F.greatest(F.size("words") - 2, F.lit(0))
    trigrams = F.arrays_zip(
        *(F.slice("words", start, num_trigrams) for start in (1, 2, 3))
    )
    windows = F.sort_array(
        F.arrays_zip(
            trigrams.alias("triple"), F.slice(starts, 1, num_trigrams).alias("start")
        )
    )
    return tokenized.withColumn("windows", windows).select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_ngram_words(F.col("windows"))
        .cast("bigint")
        .alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
    )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns plus ``base_failed``, ``kept`` and ``distance`` for every row.

    ``base_failed`` marks texts rejected by a fixed rule, including all null or empty ones. These rows are excluded
    from the estimates and have a null distance. Other rows get a robust Mahalanobis distance within their language
    and source, where null is a valid group key. Duplicate rows are preserved, and identical texts in the same
    group get identical results.
    """
    is_short = F.col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats = materialize(compute_text_statistics(documents)).withColumn(
        "base_failed", is_short | is_repetitive
    )
    features = [
        F.when(~F.col("base_failed"), feature) for feature in _feature_columns()
    ]
    is_inlier = F.col("distance") <= chi_square_quantile(
        1 - rules.false_alarm_rate, len(features)
    )
    return add_robust_distances(
        stats, F.array("lang", "source"), features, rules.covariance
    ).select(
        *stats.columns,
        F.coalesce(is_inlier, F.lit(False)).alias("kept"),
        F.sqrt("distance").alias("distance"),
    )


def _feature_columns() -> list[Column]:
    """Return the outlier detection features, each scaled by its smallest meaningful difference.

    Square roots stabilize the variance of small ratios.
    """
    return [
        F.log(F.try_divide("word_chars", "n_words")) / 0.05,
        F.sqrt(F.try_divide("n_symbols", "n_words")) / 0.05,
        F.sqrt(F.try_divide("n_capitals", "word_chars")) / 0.05,
        F.sqrt(F.try_divide("n_dup_lines", "n_words")) / 0.05,
        F.sqrt(F.try_divide("n_repeat_words", "n_words")) / 0.1,
    ]


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the word positions covered by repeated trigrams. ``windows`` must be sorted."""
    positions = F.sequence(F.lit(0), F.size(windows))
    repeats = F.filter(
        positions,
        lambda i: F.get(windows, i)["triple"] == F.get(windows, i + 1)["triple"],
    )
    covered = F.transform(
        repeats,
        lambda i: F.array(
            *(windows[i + j]["start"] + offset for j in (0, 1) for offset in range(3))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered)))
