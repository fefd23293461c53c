"""Test Stupid Backoff scoring against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from lossbook.llm import queries
from lossbook.llm.backoff import score_leave_one_out, score_with_model, train_backoff
from lossbook.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    normalized_tokens,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def ngrams(text, order):
    words = normalized_tokens(text)
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def reference_scores(rows, training_rows, order, leave_out):
    counts, results = Counter(), []
    for row in training_rows:
        counts.update(ngrams(row[1], order))
    for doc_id, text, *_ in rows:
        held_out, words = (
            ngrams(text, order) if leave_out else Counter()
        ), normalized_tokens(text)
        word_scores = [
            reference_backoff_score(
                tuple(words[max(i + 1 - order, 0) : i + 1]), counts, held_out
            )
            for i in range(len(words))
        ]
        log_score = float(sum(math.log10(score) for score, _ in word_scores))
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "log10_score": log_score,
                "perplexity": 10 ** (-log_score / len(words)) if words else None,
                "n_by_order": [
                    sum(matched_order == n for _, matched_order in word_scores)
                    for n in range(order + 1)
                ],
            }
        )
    return results


def reference_backoff_score(ngram, counts, held_out):
    if not ngram:
        return 1 / (counts[()] - held_out[()] + 1), 0
    if counts[ngram] > held_out[ngram]:
        return (counts[ngram] - held_out[ngram]) / (
            counts[ngram[:-1]] - held_out[ngram[:-1]]
        ), len(ngram)
    score, matched_order = reference_backoff_score(ngram[1:], counts, held_out)
    return 0.4 * score, matched_order


def chatter(seed):
    rng = random.Random(seed)
    return document(
        seed,
        " ".join(
            rng.choices(
                ["The", "the", "of,", "cat", "dog.", "été", f"n{seed}"], k=seed % 25
            )
        ),
    )


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = [*map(chatter, range(60)), *EDGE_CASE_ROWS]
    scores_df = score_leave_one_out(
        with_clashing_columns(create_corpus(spark, rows)), order, block_bytes=3_000
    )
    assert_same_rows(scores_df, reference_scores(rows, rows, order, leave_out=True))


def test_trained_model_scores_another_corpus(spark):
    training_rows = [*map(chatter, range(40))]
    rows = [
        *map(chatter, range(35, 50)),
        document(99, generate_text(1, 20)),
        document(98, None),
    ]
    scores_df = score_with_model(
        create_corpus(spark, rows), train_backoff(create_corpus(spark, training_rows))
    )
    assert_same_rows(
        scores_df, reference_scores(rows, training_rows, 3, leave_out=False)
    )


@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_same_rows(
        score_leave_one_out(create_corpus(spark, rows), 2),
        reference_scores(rows, rows, 2, leave_out=True),
    )


def test_backoff_scores_query_matches_reference(spark, tiny_folder):
    rows = values(read_table(spark, tiny_folder, "documents"))
    assert_same_rows(
        queries.backoff_scores(spark, tiny_folder),
        reference_scores(rows, rows, 3, leave_out=True),
    )
