"""Test the byte-level language classifier's gradients and its predictions on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lossbook.llm import queries
from lossbook.llm.corpus import read_table
from lossbook.llm.languages import (
    LanguageSettings,
    fit,
    identify_languages,
    filter_by_language,
    train_language_id,
)
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_corpus,
    document,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

IDS_WITHOUT_LETTERS = [
    support.NULL_TEXT,
    support.EMPTY,
    support.BLANK,
    support.NO_LETTERS,
]


def example(doc_id):
    lang = list(SYLLABLES)[doc_id % 3]
    return document(doc_id, generate_text(doc_id, 2 + doc_id * 13 % 90, lang), lang)


@pytest.fixture(scope="module")
def model(spark):
    documents_df = with_clashing_columns(
        create_corpus(spark, [*map(example, range(150)), *EDGE_CASE_ROWS])
    )
    return train_language_id(documents_df, LanguageSettings(steps=150))


def test_gradients_equal_finite_differences():
    settings = LanguageSettings(
        window=8, filters_per_width=2, embedding_size=2, steps=2
    )
    model = fit(
        pa.array(["abc", "xyz"]), np.array(["a", "x"], object), np.ones(2), settings
    )
    model.weights.update(
        {name: array.astype(float) for name, array in model.weights.items()}
    )
    patches = model.patches(
        np.frombuffer(b"abcxyzcba", np.uint8), np.array([0, 3, 4]), np.array([8, 3, 5])
    )
    loss, gradients = model.gradients(patches, np.array([0, 1, 1]))

    for name, array in model.weights.items():
        for index in zip(*np.nonzero(array)):
            array[index] += 1e-7
            loss_delta = model.gradients(patches, np.array([0, 1, 1]))[0] - loss
            array[index] -= 1e-7
            assert loss_delta / 1e-7 == pytest.approx(gradients[name][index], abs=1e-5)


def test_predicts_language_of_held_out_documents(spark, model):
    rows = [example(doc_id) for doc_id in range(150, 300)]
    predictions_df = identify_languages(
        create_corpus(spark, rows).drop("lang", "source"), model
    )
    assert values(predictions_df, "doc_id", "lang_pred") == [
        (row[0], row[2]) for row in rows
    ]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mostly_german = document(
        1, f"{generate_text(1, 2_000)} {generate_text(2, 9_000, 'de')}"
    )
    trilingual = document(
        2,
        " ".join(
            generate_text(3, 500, lang).encode()[:2_000].decode(errors="ignore")
            for lang in SYLLABLES
        ),
    )
    documents_df = create_corpus(spark, [mostly_german, trilingual])
    (_, lang, score), (_, _, trilingual_score) = values(
        identify_languages(documents_df, model)
    )
    assert lang == "de" and 0.75 < score < 0.9 and trilingual_score < 0.4
    assert values(filter_by_language(documents_df, model), "doc_id") == [1]
    assert values(filter_by_language(documents_df, model, wanted=["en"])) == []


def test_handles_edge_case_rows(spark, model):
    documents_df = with_clashing_columns(create_corpus(spark, EDGE_CASE_ROWS))
    predictions = values(identify_languages(documents_df, model))
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in IDS_WITHOUT_LETTERS
    ]
    filtered_rows = values(filter_by_language(documents_df, model, min_score=0))
    assert filtered_rows == [
        row for row in values(documents_df) if row[0] not in IDS_WITHOUT_LETTERS
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([example(0)], ("en", 1))]
)
def test_trains_on_empty_or_single_language_corpus(spark, rows, expected):
    model = train_language_id(create_corpus(spark, rows))
    assert values(identify_languages(create_corpus(spark, [example(1)]), model)) == [
        (1, *expected)
    ]
    assert values(filter_by_language(create_corpus(spark, []), model)) == []


def test_language_predictions_query_is_accurate_on_held_out_split(spark, sample_folder):
    predictions_df = queries.language_predictions(spark, sample_folder)
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    results = predictions_df.join(
        read_table(spark, sample_folder, "documents").select("doc_id", "lang"), "doc_id"
    ).toPandas()
    assert results.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in results.doc_id
    ]
    assert (results.lang == results.lang_pred)[results.held_out].mean() > 0.98
