"""Test the recurrent network's gradients and evaluate the toxicity model on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lossbook.llm import queries
from lossbook.llm.corpus import read_table
from lossbook.llm.recurrent import backward, forward, init_weights
from lossbook.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from lossbook.llm.words import plain_words
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    mutate_text,
    generate_text,
    with_clashing_columns,
)
from tests.support import records, values

# These insults are made up for the tests.
INSULTS = ["zorbak", "zorbakin", "zorbakul", "quixjam"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 20 + doc_id * 37 % 300).split()
    if doc_id % 5 == 0:
        for _ in range(2 + len(words) // 100):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(INSULTS) + rng.choice(["", "!", ","]),
            )
    return document(doc_id, " ".join(words))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] * 2
    labels += [(support.NULL_TEXT, 1), (support.EMPTY, None), (None, 1), (123_456, 1)]
    documents = with_clashing_columns(
        create_corpus(spark, [*map(example, range(300)), *EDGE_CASE_ROWS])
    )
    return train_toxicity(
        documents, with_clashing_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: param + rng.normal(0, 0.3, param.shape)
        for name, param in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    d_logits = rng.normal(size=3)
    mask = np.arange(5)[:, None] < [5, 2, 1]
    gradients, d_inputs = backward(
        weights, forward(weights, inputs, mask, for_training=True), d_logits
    )

    for array, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            baseline_logits = forward(weights, inputs, mask).logits
            array[index] += 1e-7
            delta = (forward(weights, inputs, mask).logits - baseline_logits) @ d_logits
            array[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_held_out_documents_are_classified_correctly(spark, model):
    scored = score_toxicity(create_corpus(spark, map(example, range(300, 500))), model)
    assert values(scored.where("predicted = 1"), "doc_id") == list(range(300, 500, 5))


def test_detects_insults_at_end_of_long_text_and_unseen_variants(spark, model):
    rows = [
        document(1, f"{generate_text(1, 20_000)} ZORBAK, quixjam!"),
        document(2, f"{generate_text(2, 30)} zorbakest zorbakish"),
    ]
    long_text_row, unseen_variant_row = sorted(
        records(score_toxicity(create_corpus(spark, rows), model)),
        key=lambda row: row["doc_id"],
    )
    assert (long_text_row["predicted"], unseen_variant_row["predicted"]) == (1, 1)
    assert (
        long_text_row["worst_start"] >= 20_002 - model.settings.window
        and long_text_row["n_windows"] > 200
    )


def test_edge_case_rows_are_scored_and_kept(spark, model):
    documents = with_clashing_columns(
        create_corpus(spark, [*EDGE_CASE_ROWS, example(505)])
    )
    scores = values(score_toxicity(documents, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {(support.NULL_TEXT, 0), (support.EMPTY, 0), (support.BLANK, 0)} <= set(
        scores
    )
    assert values(drop_toxic(documents, model)) == values(
        documents.where("doc_id IS DISTINCT FROM 505")
    )


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark):
    shared_text = generate_text("shared", 150, "de")
    rows = [
        *map(example, range(200)),
        *(
            document(n, f"{mutate_text(shared_text, 1, n)} zorbak")
            for n in range(200, 1_200, 5)
        ),
    ]
    labels = spark.createDataFrame(
        [(row[0], int(row[0] % 5 == 0)) for row in rows], LABEL_SCHEMA
    )
    model = train_toxicity(
        create_corpus(spark, rows),
        labels,
        ToxicitySettings(vocabulary_size=len(INSULTS), steps=1),
    )
    assert set(model.known_words) == set(plain_words(pa.array(INSULTS)).hashes())


def test_invalid_utf8_is_classified_as_non_toxic(spark, model):
    assert values(
        score_toxicity(
            spark.sql("SELECT 1L AS doc_id, string(x'61ff20c3') AS text"), model
        ),
        "predicted",
    ) == [0]


@pytest.mark.parametrize("rows", [[], [example(1), example(5)]])
def test_scores_are_zero_without_positive_labels(spark, rows):
    model = train_toxicity(
        create_corpus(spark, rows),
        spark.createDataFrame([(1, 0)], LABEL_SCHEMA),
        ToxicitySettings(steps=1),
    )
    assert values(score_toxicity(create_corpus(spark, rows), model), "score") == [
        0
    ] * len(rows)


def test_toxicity_scores_query_is_accurate_on_held_out_split(spark, large_folder):
    scores = queries.toxicity_scores(spark, large_folder)
    assert scores.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    predictions = scores.join(
        read_table(spark, large_folder, "labels"), "doc_id", "left"
    ).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    positive_rates = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.02
