"""Language model scoring with Stupid Backoff (Brants et al., "Large Language Models in Machine Translation", 2007).

A word's score is the relative frequency of the longest observed n-gram ending in it, multiplied by a penalty
for each backoff step. The model consists of one hash-partitioned count table per order. It is never
broadcast: the documents' exploded n-grams are joined to it, and their log scores are summed per document.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lossbook.llm.arrays import to_list_array, lengths_to_segment_ids, concat_ranges
from lossbook.llm.ngram_tables import (
    Block,
    BlockTable,
    CountTable,
    count_ngrams,
    map_with_counts,
    store_blocks,
)
from lossbook.llm.words import CHUNK_BYTES, ngram_hashes, plain_words
from lossbook.session import temporary_tables

ORDER = 3
BACKOFF_PENALTY = 0.4


class BackoffModel(NamedTuple):
    """A corpus's n-gram count tables, in increasing order from unigrams, and its total word count."""

    tables: list[CountTable]
    word_count: int


def train_backoff(corpus: DataFrame, order: int = ORDER) -> BackoffModel:
    """Count all n-grams of up to ``order`` words over the full text of each document."""
    return _build_model(store_blocks(corpus, plain_words), order, min_count=1)


def score_with_model(
    documents: DataFrame, model: BackoffModel, penalty: float = BACKOFF_PENALTY
) -> DataFrame:
    """Score every word of each document with the given model.

    Words are lowercased runs of letters and digits. The first words of a document use the available context
    without a penalty. An out-of-vocabulary word backs off once more, to 1 / (corpus word count + 1).

    Each input row, including duplicates, yields ``doc_id``, ``n_words``, the summed ``log10_score``, the per-word
    ``perplexity`` and ``n_by_order``: the number of words that were unknown, matched as unigrams, as bigrams, etc.
    A text that is null or has no words gets a ``log10_score`` of 0 and a null ``perplexity``.
    """
    with temporary_tables(documents.sparkSession) as retain:
        return retain(
            _score(
                store_blocks(documents, plain_words), model, penalty, is_counted=False
            )
        )


def score_leave_one_out(
    documents: DataFrame,
    order: int = ORDER,
    penalty: float = BACKOFF_PENALTY,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score each row as in ``score_with_model``, using a model trained on all other rows.

    A model trained on a document contains all of its n-grams, so the document's own counts are subtracted.
    Duplicates still count toward each other. N-grams that occur only once cannot affect a score and are pruned.
    """
    with temporary_tables(documents.sparkSession) as retain:
        blocks = store_blocks(documents, plain_words, block_bytes)
        return retain(
            _score(
                blocks,
                _build_model(blocks, order, min_count=2),
                penalty,
                is_counted=True,
            )
        )


def _build_model(blocks: BlockTable, order: int, min_count: int) -> BackoffModel:
    if order < 1:
        raise ValueError("The order of a model must be 1 or more.")
    tables = [
        count_ngrams(blocks, functools.partial(_hash_block_ngrams, n), min_count)
        for n in range(1, order + 1)
    ]
    return BackoffModel(tables, blocks.word_count)


def _hash_block_ngrams(n: int, block: Block) -> np.ndarray:
    return ngram_hashes(block.words, block.lengths, n)[0]


def _score(
    blocks: BlockTable, model: BackoffModel, penalty: float, is_counted: bool
) -> DataFrame:
    score_block = functools.partial(
        _sum_document_scores, model.word_count, penalty, is_counted
    )
    schema = (
        "doc_id bigint, n_words bigint, log10_score double, n_by_order array<bigint>"
    )
    return map_with_counts(blocks, model.tables, score_block, schema).selectExpr(
        "doc_id",
        "n_words",
        "log10_score",
        "pow(10, -try_divide(log10_score, n_words)) AS perplexity",
        "n_by_order",
    )


def _sum_document_scores(
    word_count: int,
    penalty: float,
    is_counted: bool,
    block: Block,
    *orders: tuple[np.ndarray, np.ndarray],
) -> pa.Table:
    """Sum log scores per document. Starting from unigrams, each higher-order match overrides a word's score."""
    doc_indices = lengths_to_segment_ids(block.lengths)
    positions = concat_ranges(0, block.lengths)
    context_counts = word_count - is_counted * block.lengths[doc_indices]
    scores = 1 / (context_counts + 1)
    matched_order = np.zeros(len(positions), np.int64)
    for n, (hashes, corpus_counts) in enumerate(orders, start=1):
        has_context = positions >= n - 1
        counts = np.zeros(len(positions), np.int64)
        counts[has_context] = (
            _leave_one_out_counts(hashes, corpus_counts, doc_indices[has_context])
            if is_counted
            else corpus_counts
        )
        scores[has_context] *= penalty
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        matched_order[counts > 0] = n
        # Only a hash collision can give an n-gram a nonzero count when its context count is zero.
        context_counts = np.roll(counts, 1).clip(min=1)

    num_docs = len(block.lengths)
    num_bins = len(orders) + 1
    counts_by_order = np.bincount(
        doc_indices * num_bins + matched_order, minlength=num_docs * num_bins
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": block.lengths,
            "log10_score": np.bincount(doc_indices, np.log10(scores), num_docs).astype(
                float
            ),
            "n_by_order": to_list_array(counts_by_order, np.full(num_docs, num_bins)),
        }
    )


def _leave_one_out_counts(
    hashes: np.ndarray, corpus_counts: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return each n-gram's corpus count, excluding occurrences in its own document."""
    known_indices = np.flatnonzero(corpus_counts)
    doc_ngram_keys = hashes[known_indices] + doc_indices[known_indices].astype(
        np.uint64
    )
    _, inverse, in_doc_counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    adjusted_counts = corpus_counts.copy()
    adjusted_counts[known_indices] -= in_doc_counts[inverse]
    return adjusted_counts
