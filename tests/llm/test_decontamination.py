"""Test greedy string tiling and the seed join against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossbook.llm import queries
from lossbook.llm.corpus import read_table
from lossbook.llm.decontamination import (
    TilingSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from lossbook.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    normalized_tokens,
    generate_text,
    with_clashing_columns,
)
from tests.support import records, values

BENCHMARK_TOKENS = [f"q{i}" for i in range(30)]
BENCHMARK_ITEMS = [(1, " ".join(BENCHMARK_TOKENS))] * 2 + [
    (2, "la " * 12),
    (3, "too short"),
    (4, None),
    (None, generate_text("item", 20, "de")),
]


def reference_greedy_tiling(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_pos, text_pos in itertools.product(
            range(len(pattern)), range(len(text))
        ):
            if pattern[pattern_pos] == text[text_pos]:
                matches = itertools.takewhile(
                    lambda pair: pair[0] == pair[1],
                    zip(pattern[pattern_pos:], text[text_pos:]),
                )
                best = max(
                    best,
                    (pattern_pos, text_pos, len(list(matches))),
                    key=lambda tile: tile[2],
                )
        pattern_pos, text_pos, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = ["<used>"] * length, ["<taken>"] * length


def benchmark(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)
    )


def embed_in_filler(*spans):
    return " ".join(
        f"{generate_text(i, 9)} {' '.join(span)}" for i, span in enumerate(spans)
    )


ROWS = [
    document(1, embed_in_filler(BENCHMARK_TOKENS).upper().replace(" ", ",\n")),
    document(
        2,
        embed_in_filler(
            BENCHMARK_TOKENS[20:], BENCHMARK_TOKENS[:7], BENCHMARK_TOKENS[7:20]
        ),
    ),
    *[document(3, embed_in_filler(BENCHMARK_TOKENS[25:], BENCHMARK_TOKENS[:10]))] * 2,
    document(
        4,
        embed_in_filler(
            BENCHMARK_TOKENS[:14], BENCHMARK_TOKENS[:14], BENCHMARK_TOKENS[20:24]
        ),
    ),
    document(5, embed_in_filler(random.Random(1).sample(BENCHMARK_TOKENS, 30))),
    document(6, "la " * 5),
    document(7, "la " * 300),
    document(
        8,
        f"{generate_text('long', 30_000)} {BENCHMARK_ITEMS[-1][1]} {embed_in_filler(BENCHMARK_TOKENS[:20])}",
    ),
    *EDGE_CASE_ROWS,
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(pattern, text, min_match):
    tiles = find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == reference_greedy_tiling(pattern, text, min_match)


def test_hash_collision_produces_no_tile():
    # A Thue-Morse sequence and its complement collide under any polynomial hash modulo 2 ** 64.
    pattern = np.array([i.bit_count() % 2 for i in range(2_048)], np.uint64)
    assert find_greedy_tiles(pattern, 1 - pattern, 2_048) == []


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_shuffle_and_broadcast_joins_match_reference(spark, max_broadcast_bytes):
    expected = {}
    for (doc_id, text, *_), (item_id, item) in itertools.product(ROWS, BENCHMARK_ITEMS):
        tiles = reference_greedy_tiling(
            normalized_tokens(item), normalized_tokens(text), 5
        )
        if (
            tiles
            and (
                coverage := sum(tile[2] for tile in tiles)
                / len(normalized_tokens(item))
            )
            >= 0.5
        ):
            expected[doc_id, item_id] = (coverage, sorted(tiles))

    documents_df = with_clashing_columns(create_corpus(spark, ROWS))
    leaks = records(
        find_leaks(
            documents_df,
            benchmark(spark, BENCHMARK_ITEMS),
            TilingSettings(max_broadcast_bytes=max_broadcast_bytes),
        )
    )
    assert len(leaks) == len(expected) == 6
    for leak in leaks:
        tiles = [tuple(tile.values()) for tile in leak["tiles"]]
        assert (leak["coverage"], tiles) == expected[leak["doc_id"], leak["item_id"]]


def test_flags_and_drops_contaminated_documents(spark):
    documents_df = with_clashing_columns(create_corpus(spark, ROWS))
    items_df = benchmark(spark, BENCHMARK_ITEMS)
    flagged = values(flag_contaminated(documents_df, items_df))
    assert len(flagged) == len(ROWS) and (4, False, 0, None, 0, 0) in flagged
    assert [row for row in flagged if row[1]] == [
        (1, True, 1, 1, 1, 1),
        (2, True, 1, 1, 1, 3),
        *[(3, True, 1, 1, 0.5, 2)] * 2,
        (7, True, 1, 2, 1, 1),
        (8, True, 2, None, 1, 1),
    ]
    assert values(drop_contaminated(documents_df, items_df)) == [
        row for row in values(documents_df) if row[0] not in (1, 2, 3, 7, 8)
    ]


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS), (ROWS, [])])
def test_empty_input_has_no_leaks(spark, rows, items):
    assert values(find_leaks(create_corpus(spark, rows), benchmark(spark, items))) == []


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, sample_folder
):
    items = [
        " ".join(normalized_tokens(text))
        for text in values(read_table(spark, sample_folder, "benchmark"), "text")
    ]
    texts = {
        row[0]: " ".join(normalized_tokens(row[1]))
        for row in values(read_table(spark, sample_folder, "documents"))
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        values(
            queries.benchmark_contamination(spark, sample_folder),
            "doc_id",
            "contaminated",
        )
        == expected
    )
