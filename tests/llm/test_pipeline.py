"""Test that each pipeline stage removes exactly the rows it is meant to filter out."""

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    mutate_text,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

BENCHMARK_TEXT = generate_text("item", 30)
TOXIC = list(range(0, 200, 8))
COPIES = [300, 301]
LEAKED = [400]


def example(doc_id):
    lang = "de" if doc_id % 3 == 0 else "en"
    # The insult is made up for this test.
    insult = " zorbak zorbak " * (doc_id in TOXIC)
    return document(
        doc_id,
        f"{generate_text(doc_id, 40, lang)} {insult}{generate_text(-doc_id - 0.5, 40, lang)}",
        lang,
        f"src{doc_id % 20}",
    )


def write_corpus(spark, folder, rows):
    with_clashing_columns(create_corpus(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(150)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input rows of each pipeline stage."""
    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, folder):
            assert docs.inputFiles()
            stage_inputs.append(values(docs))
            return stage(spark, docs, folder)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_removes_only_expected_rows(spark, tmp_path, inputs):
    injected_rows = [
        document(300, example(1)[1]),
        document(301, mutate_text(example(2)[1], 1, 1)),
        document(
            400,
            f"{generate_text('before', 50)} {BENCHMARK_TEXT} {generate_text('after', 50)}",
        ),
    ]
    edge_case_rows = [row for row in EDGE_CASE_ROWS if row[0] != support.ODD_SPACES]
    mixture = corpus_pipeline.run(
        spark,
        write_corpus(
            spark,
            tmp_path,
            [*map(example, range(200)), *injected_rows, *edge_case_rows],
        ),
    )

    removed_ids = [
        [row[0] for row in before if row not in after]
        for before, after in zip(inputs, inputs[1:])
    ]
    ids_without_letters = [
        support.NULL_TEXT,
        support.EMPTY,
        support.BLANK,
        support.NO_LETTERS,
    ]
    assert removed_ids == [TOXIC, ids_without_letters, [None, *COPIES], LEAKED]
    assert len(set(inputs[-1])) == len(inputs[-1]) and set(inputs[-1]) <= set(inputs[0])
    output_rows = values(mixture, "doc_id", "text", "epoch")
    assert len(set(output_rows)) == len(output_rows) > 100 and {
        row[:2] for row in output_rows
    } <= {row[:2] for row in inputs[-1]}


def test_empty_corpus_returns_no_rows_and_restores_session_config(spark, tmp_path):
    assert values(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
    assert {spark.conf.get(key, None) for key in corpus_pipeline.TEXT_SPARK_CONF} == {
        None
    }
