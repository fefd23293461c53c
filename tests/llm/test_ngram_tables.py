"""Test counting n-grams and joining the counts back to documents, with tasks limited to a few hundred words."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from lossbook.llm import ngram_tables
from lossbook.llm.arrays import to_list_array, unpack
from lossbook.llm.ngram_tables import count_ngrams, map_with_counts, store_blocks
from lossbook.llm.words import spaced_words
from tests.llm.support import create_corpus, document, whitespace_tokens

WORDS_PER_PARTITION = 200


def generate_skewed_text(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["the", f"w{rng.randrange(40)}", f"w{rng.randrange(4_000)}"])
        for _ in range(50)
    )


ROWS = [
    *(document(seed, generate_skewed_text(seed)) for seed in range(100)),
    document(100, None),
    document(101, ""),
]


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(ngram_tables, "WORDS_PER_PARTITION", WORDS_PER_PARTITION)


@pytest.fixture(scope="module")
def blocks(spark):
    return store_blocks(create_corpus(spark, ROWS), spaced_words, block_bytes=1_000)


def lookup_word_counts(blocks, table):
    def group_counts_by_document(block, counts):
        return pa.table(
            {"doc_id": block.doc_ids, "counts": to_list_array(counts[1], block.lengths)}
        )

    return dict(
        map_with_counts(
            blocks,
            [table],
            group_counts_by_document,
            "doc_id bigint, counts array<bigint>",
        ).collect()
    )


def reference_word_counts(counted_rows, min_count):
    totals = Counter(word for row in counted_rows for word in whitespace_tokens(row[1]))
    return {
        row[0]: [
            totals[word] * (totals[word] >= min_count)
            for word in whitespace_tokens(row[1])
        ]
        for row in ROWS
    }


@pytest.mark.parametrize(
    "fan_out", [25, 5, 3], ids=["one hop", "two hops", "three hops"]
)
def test_counts_are_independent_of_shuffle_stage_count(blocks, monkeypatch, fan_out):
    monkeypatch.setattr(ngram_tables, "MAX_FAN_OUT", fan_out)
    table = count_ngrams(blocks, lambda block: block.words, min_count=2)
    assert table.partitions == 25
    assert lookup_word_counts(blocks, table) == reference_word_counts(ROWS, min_count=2)


def test_shuffle_stages_limit_fan_out_and_words_per_cell(blocks, monkeypatch):
    monkeypatch.setattr(ngram_tables, "MAX_FAN_OUT", 5)
    stages = ngram_tables._plan_shuffle_stages(
        blocks, lambda block: block.words, partitions=25
    )
    assert len(stages) == 2
    for stage in stages:
        rows_per_block = Counter()
        words_per_cell = Counter()
        for row in stage.exploded.collect():
            rows_per_block[row.block] += 1
            words_per_cell[row.cell] += len(unpack(bytes(row.counts)))
        assert max(rows_per_block.values()) <= 5
        assert max(words_per_cell.values()) <= 2 * WORDS_PER_PARTITION


@pytest.mark.parametrize("counted_rows", [ROWS[:3], []], ids=["small", "empty"])
def test_small_count_table_is_repartitioned_to_match_larger_corpus(
    spark, blocks, counted_rows
):
    table = count_ngrams(
        store_blocks(create_corpus(spark, counted_rows), spaced_words),
        lambda block: block.words,
    )
    assert table.partitions < 25
    assert (
        ngram_tables._join_counts(blocks, table).select("part").distinct().count() == 25
    )
    assert lookup_word_counts(blocks, table) == reference_word_counts(
        counted_rows, min_count=1
    )
