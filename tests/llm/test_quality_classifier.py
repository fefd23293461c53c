"""Test co-training: pseudo-label exchange between views and held-out accuracy."""

import numpy as np
import pytest

from lossbook.llm import queries
from lossbook.llm.corpus import read_table
from lossbook.llm.logistic import SparseRows, fit_logistic
from lossbook.llm.quality_classifier import (
    CoTrainingSettings,
    classify_quality,
    co_train,
    score_views,
)
from lossbook.llm.quality_views import build_document_views
from lossbook.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_logistic_fit_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3, 400))
    weights = rng.uniform(0.5, 2, 400)
    targets = rng.random(400) < 1 / (1 + np.exp(1 - 2 * features[0]))
    coefficients = fit_logistic(SparseRows.of(*features), targets, weights, ridge=0.1)
    design_matrix = np.vstack([features, np.ones(400)])
    gradient = (
        design_matrix
        @ (weights * (1 / (1 + np.exp(-coefficients @ design_matrix)) - targets))
        + 0.1 * coefficients
    )
    assert np.abs(gradient).max() < 0.002 * weights.sum()
    assert coefficients == pytest.approx([2, 0, 0, -1], abs=0.4)


def test_each_view_learns_from_pseudo_labels_of_other_view(spark):
    # The topics differ only in their letters, so the metadata view cannot distinguish them.
    good = "abcdefgh"
    poor = "ijklmnop"
    new_good = "qrstqrts"
    new_poor = "uvwxuvxw"
    topic_source_pairs = [
        (good, "library"),
        (poor, "farm"),
        (new_good, "library"),
        (new_poor, "farm"),
        (good, "journal"),
        (poor, "mill"),
    ]

    def make_document(doc_id, topic, source):
        return document(
            doc_id, " ".join((topic * 2)[i : i + 3] for i in range(8)), source=source
        )

    rows = [
        make_document(doc_id, *topic_source_pairs[doc_id % 6]) for doc_id in range(360)
    ]
    labels = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 6) for doc_id in range(360) if doc_id % 6 < 2],
        LABEL_SCHEMA,
    )
    train_views = materialize(
        build_document_views(create_corpus(spark, rows), ["source"])
    )
    held_out_views = build_document_views(
        create_corpus(
            spark,
            [make_document(1, new_good, "journal"), make_document(2, new_poor, "mill")],
        ),
        ["source"],
    )

    baseline_model = co_train(train_views, labels, CoTrainingSettings(rounds=0))
    assert values(
        score_views(held_out_views, baseline_model), "score"
    ) == pytest.approx([0.5, 0.5], abs=0.1)
    co_trained_model = co_train(train_views, labels, CoTrainingSettings(rounds=2))
    (_, *good_doc_scores), (_, *poor_doc_scores) = values(
        score_views(held_out_views, co_trained_model),
        "doc_id",
        "score",
        "content_score",
        "metadata_score",
    )
    assert min(good_doc_scores) > 0.8 and max(poor_doc_scores) < 0.2
    pseudo_labels = {
        (row["doc_id"] % 6, row["teacher"], row["label"])
        for row in co_trained_model.pseudo_labels.to_pylist()
    }
    assert pseudo_labels == {
        (2, "metadata", True),
        (3, "metadata", False),
        (4, "content", True),
        (5, "content", False),
    }


def test_edge_case_rows_are_scored(spark):
    rows = [
        document(n, generate_text(n, 50) if n % 3 else "BUY NOW!! " * n)
        for n in range(60)
    ] + EDGE_CASE_ROWS
    labels = [(n, int(n % 3 > 0)) for n in range(40)] * 2 + [
        (41, None),
        (None, 0),
        (9001, 0),
        (123_456, 1),
    ]
    tables = map(
        with_clashing_columns,
        (create_corpus(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)),
    )
    predictions = values(
        classify_quality(*tables, CoTrainingSettings(rounds=1)),
        "doc_id",
        "predicted",
        "score",
    )
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [row[:2] for row in predictions if row[0] in range(40, 60)] == [
        (n, int(n % 3 > 0)) for n in range(40, 60)
    ]


@pytest.mark.parametrize("rows", [[], [document(1, "some text")]])
def test_scores_are_neutral_without_labels(spark, rows):
    scores = classify_quality(
        create_corpus(spark, rows),
        spark.createDataFrame([], LABEL_SCHEMA),
        CoTrainingSettings(metadata_columns=()),
    )
    assert values(scores, "score") == [0.5] * len(rows)


def test_quality_scores_query_is_accurate_and_calibrated_on_held_out_labels(
    spark, sample_folder
):
    scores = queries.quality_scores(spark, sample_folder).where("held_out")
    labelled = scores.join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    ).toPandas()
    for column in ("score", "content_score", "metadata_score"):
        assert ((labelled[column] - labelled.quality) ** 2).mean() < 0.02
