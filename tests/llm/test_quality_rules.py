"""Test text statistics against a pure-Python reference and robust distances against a NumPy reference."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossbook.llm import queries
from lossbook.llm.corpus import read_table
from lossbook.llm.covariance import (
    CovarianceSettings,
    chi_square_cdf,
    chi_square_quantile,
    add_robust_distances,
)
from lossbook.llm.quality_rules import apply_quality_rules, compute_text_statistics
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    generate_text,
    whitespace_tokens,
    with_clashing_columns,
)
from tests.support import values

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text, *_):
    words = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return dict(
        zip(
            COUNT_COLUMNS,
            (
                doc_id,
                len(words),
                len("".join(words)),
                symbol_count,
                len(lines) - len(set(lines)),
                len(repeated_positions),
            ),
        )
    )


def reference_distances(points, support_fraction):
    """Return squared Mahalanobis distances from a reweighted MCD fit, using exact C-steps from many random starts."""

    def estimate(subset, fraction=1.0):
        consistency_factor = (
            fraction / chi_square_cdf(chi_square_quantile(fraction, 3), 5)
            if fraction < 1
            else 1
        )
        covariance = np.cov(points[subset].T, bias=True) * consistency_factor + np.eye(
            3
        )
        deviations = points - points[subset].mean(axis=0)
        return np.linalg.det(covariance), np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )

    def run_concentration_steps(seed):
        subset = np.random.default_rng(seed).choice(len(points), 4, replace=False)
        for _ in range(30):
            subset = np.argsort(estimate(subset)[1])[
                : int(np.ceil(len(points) * support_fraction))
            ]
        return subset

    best_subset = min(
        map(run_concentration_steps, range(20)), key=lambda subset: estimate(subset)[0]
    )
    return estimate(
        estimate(best_subset, support_fraction)[1] <= chi_square_quantile(0.975, 3),
        0.975,
    )[1]


def test_text_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(["a", "a", "A", "#", "𝐀", " ", " ", "\n", "\r", "\xa0"], k=size)
        )
        for size in range(150)
    ]
    rows = [
        *map(
            document,
            range(999),
            [*texts, "a a a a", "a b c a b c", "a b\nc\n\nc\n \n \na b"],
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = compute_text_statistics(with_clashing_columns(create_corpus(spark, rows)))
    assert values(actual, *COUNT_COLUMNS) == values(
        [reference_counts(*row) for row in rows]
    )


def test_chi_square_quantiles_match_tabulated_values():
    actual = [
        chi_square_quantile(probability, dimensions)
        for probability, dimensions in ((0.95, 1), (0.975, 3), (0.999, 5))
    ]
    assert actual == pytest.approx([3.8415, 9.3484, 20.5150], abs=1e-3)


def test_robust_distances_match_mcd_reference(spark):
    rng, groups = np.random.default_rng(3), {}
    for name, centre in (("a", 0), (None, 500)):
        points = (
            rng.normal(size=(600, 3)) @ [[30, 28, 0], [0, 6, 3], [0, 0, 12]] + centre
        )
        # Cluster 20% of the points as outliers that only violate the correlation; a non-robust fit would mask them.
        points[:120] = rng.normal([centre + 45, centre - 45, centre], 8, (120, 3))
        groups[name] = points
    rows = [
        (name, i, *point)
        for name, points in groups.items()
        for i, point in enumerate(points.tolist())
    ]
    df = spark.createDataFrame(
        [*rows, ("a", -1, None, 0.0, 0.0)],
        "name string, at int, x double, y double, z double",
    )
    features = [F.col(name) for name in "xyz"]
    settings = CovarianceSettings(half_trust_rows=0)
    actual = values(
        add_robust_distances(df.coalesce(2), F.array("name"), features, settings),
        "name",
        "at",
        "distance",
    )

    assert ("a", -1, None) in actual
    for name, points in groups.items():
        distances = np.array(
            [distance for group, i, distance in actual if group == name and i >= 0]
        )
        np.testing.assert_allclose(
            distances**0.5,
            reference_distances(points, settings.support) ** 0.5,
            rtol=0.05,
            atol=0.05,
        )
        assert distances[:120].min() > 2 * distances[120:].max()


def test_outliers_are_detected_per_language_and_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 100).replace(" ", "| ")

    rows = [document(n, generate_text(n, 60 + n)) for n in range(200)]
    rows += [
        document(n, generate_table_text(n), source="tables") for n in range(200, 290)
    ]
    outlier_rows = [
        document(500, generate_table_text(0)),
        document(501, generate_text(0, 99).upper()),
        document(502, generate_text(0, 99), source="tables"),
    ]
    boundary_rows = [
        document(600, generate_text(1, 49)),
        document(601, generate_text(1, 50)),
        document(602, f"{generate_text(2, 30)} " * 2),
    ]
    documents = with_clashing_columns(
        create_corpus(spark, rows + outlier_rows + boundary_rows + EDGE_CASE_ROWS)
    )
    verdicts = values(apply_quality_rules(documents), "doc_id", "base_failed", "kept")

    assert len(verdicts) == len(rows + outlier_rows + boundary_rows + EDGE_CASE_ROWS)
    short_doc_ids = [
        support.NULL_TEXT,
        support.EMPTY,
        support.BLANK,
        support.NO_LETTERS,
        support.ODD_SPACES,
    ]
    assert [doc_id for doc_id, failed, _ in verdicts if failed] == [
        600,
        602,
        *short_doc_ids,
    ]
    assert [doc_id for doc_id, _, is_kept in verdicts if not is_kept] == [
        500,
        501,
        502,
        600,
        602,
        *short_doc_ids,
    ]


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_empty_corpus_and_identical_documents(spark, copies):
    assert (
        values(
            apply_quality_rules(
                create_corpus(spark, [document(1, generate_text(1, 70))] * copies)
            ),
            "kept",
        )
        == [True] * copies
    )


def test_quality_rule_verdicts_query_keeps_good_documents_and_rejects_poor_ones(
    spark, sample_folder
):
    verdicts = queries.quality_rule_verdicts(spark, sample_folder)
    expected = [
        reference_counts(*row)
        for row in values(read_table(spark, sample_folder, "documents"))
    ]
    assert values(verdicts, *COUNT_COLUMNS) == values(expected)
    labelled = verdicts.where("NOT base_failed").join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    retention_rates = labelled.toPandas().groupby("quality").kept.mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.15
