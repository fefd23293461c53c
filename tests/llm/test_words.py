"""Test tokenization, sliding windows and integer packing against reference implementations and invariants."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossbook.llm.arrays import lengths_to_offsets, pack_integers, concat_ranges, unpack
from lossbook.llm.training import SampleLimits, collect_training_sample
from lossbook.llm.words import chunks, sliding_windows, plain_words, spaced_words
from tests.llm.support import normalized_tokens, whitespace_tokens

TEXTS = st.lists(st.none() | st.text("aAbÉé1 \t\n\x0b\x1c\xa0.,-'_\x00日"), min_size=1)
hypothesis_settings = settings(deadline=None, database=None)


def to_word_lists(words):
    flat_tokens = np.array(words.vocabulary.to_pylist(), object)[words.codes]
    return [
        list(tokens)
        for tokens in np.split(flat_tokens, lengths_to_offsets(words.lengths)[1:-1])
    ]


@hypothesis_settings
@given(TEXTS)
def test_tokenizers_match_regex_reference(texts):
    sliced = pa.array(["cut off", *texts], pa.string())[1:]
    assert to_word_lists(spaced_words(sliced)) == [
        [word.replace("A", "a") for word in whitespace_tokens(text)] for text in texts
    ]
    assert to_word_lists(plain_words(sliced)) == [
        normalized_tokens(text) for text in texts
    ]


@hypothesis_settings
@given(TEXTS, st.integers(1, 2_000))
def test_chunks_contain_every_row_exactly_once(texts, chunk_size):
    assert [
        text
        for row_slice in chunks(pa.array(texts, pa.string()), chunk_size)
        for text in texts[row_slice]
    ] == texts


@hypothesis_settings
@given(st.lists(st.integers(0, 40), min_size=1), st.integers(1, 8), st.integers(0, 4))
def test_windows_cover_every_element_within_sequence_bounds(lengths, stride, overlap):
    windows = sliding_windows(np.array(lengths), stride + overlap, stride)
    offsets = lengths_to_offsets(lengths)
    assert set(concat_ranges(windows.starts, windows.sizes)) == set(range(sum(lengths)))
    assert (windows.starts >= np.repeat(offsets[:-1], windows.counts)).all()
    assert (
        windows.starts + windows.sizes <= np.repeat(offsets[1:], windows.counts)
    ).all()


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_packing_round_trips(numbers):
    assert (
        unpack(pack_integers(np.array(numbers, np.uint64)), np.uint64).tolist()
        == numbers
    )


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    documents = spark.range(5_000).selectExpr(
        "id AS doc_id", "repeat('x', if(id % 100 = 1, 900, 10)) AS text"
    )
    labels = documents.selectExpr(
        "doc_id",
        "CASE doc_id % 100 WHEN 0 THEN 'rare' WHEN 1 THEN 'long' ELSE 'usual' END AS label",
    )
    sample, repartitioned_sample = (
        collect_training_sample(
            documents.repartition(num_partitions),
            labels,
            F.length("text"),
            SampleLimits(200, 30_000),
        )
        for num_partitions in (1, 5)
    )
    assert sample == repartitioned_sample
    class_stats = sample.to_pandas().groupby("label").weight.agg(["count", "sum"])
    assert class_stats["sum"].round().to_dict() == {
        "long": 50,
        "rare": 50,
        "usual": 4_900,
    }
    assert (
        class_stats["count"]["rare"] == 50
        and class_stats["count"]["long"] == 11
        and 180 <= class_stats["count"]["usual"] <= 200
    )
