"""Test DivideSkip and the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import string
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lossbook.llm import near_duplicates, queries
from lossbook.llm.corpus import read_table
from lossbook.llm.divide_skip import InvertedLists
from lossbook.llm.near_duplicates import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    find_jaccard_components,
)
from lossbook.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    mutate_text,
    generate_text,
    whitespace_tokens,
    with_clashing_columns,
)
from tests.support import values

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(rows, shingle_size=5, threshold="0.75"):
    shingles = {}
    for doc_id, text, *_ in rows:
        words = whitespace_tokens((text or "").translate(ASCII_LOWERCASE_TABLE))
        if doc_id is not None:
            shingles[doc_id] = {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
    roots, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(overlap, len(shingles[a] | shingles[b])) >= Fraction(
            threshold
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], link_counts[doc_id])
        for doc_id in shingles
    )


def make_adversarial_rows():
    base_text = generate_text("base", 120)
    numbered_words = [f"w{i}" for i in range(200)]
    mutation_chain = itertools.accumulate(
        range(8),
        lambda text, step: mutate_text(text, 2, step),
        initial=generate_text("chain", 100),
    )
    texts = [
        *(mutate_text(base_text, i % 5, i) for i in range(70)),
        *mutation_chain,
        # These pairs share 75 and 74 of 100 shingles, so the first is exactly at the threshold.
        *(" ".join(numbered_words[:length]) for length in (104, 79)),
        *(" ".join(numbered_words[::-1][:length]) for length in (104, 78)),
        # Template variants linked only transitively through the template, then variants with no links.
        *(
            f"{generate_text('form', 44)} {generate_text(seed, 10, 'de')}"
            for seed in range(3)
        ),
        generate_text("form", 44),
        *(
            f"{generate_text('other form', 44)} {generate_text(seed, 10, 'el')}"
            for seed in range(3)
        ),
        *(
            "One two",
            "ONE \n two",
            "two one",
            "É",
            "é",
            "la " * 9,
            "la " * 90,
            "la " * 4,
            "",
            None,
        ),
    ]
    doc_ids = random.Random(1).sample(range(-500, 500), len(texts))
    return [
        *map(document, doc_ids, texts),
        *EDGE_CASE_ROWS,
        document(2**62, mutate_text(generate_text("long", 30_000), 300, 1)),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1),
    st.sets(st.integers(0, 13)),
    st.data(),
)
def test_divide_skip_finds_sets_meeting_overlap_threshold(token_sets, query, data):
    min_overlap = data.draw(st.integers(1, 8))
    start = data.draw(st.integers(0, len(token_sets)))
    set_ids = range(start, data.draw(st.integers(start, len(token_sets))))
    index = InvertedLists(
        np.array([token for tokens in token_sets for token in tokens]),
        np.array([len(tokens) for tokens in token_sets]),
    )
    matches = zip(*index.search(np.array(sorted(query), int), min_overlap, set_ids))
    assert list(matches) == [
        (i, len(token_sets[i] & query))
        for i in set_ids
        if len(token_sets[i] & query) >= min_overlap
    ]


def test_components_and_link_counts_match_brute_force_on_adversarial_rows(spark):
    components = find_jaccard_components(
        with_clashing_columns(create_corpus(spark, make_adversarial_rows()))
    )
    assert values(components) == brute_force_clusters(make_adversarial_rows())


def test_small_shards_and_blocks_preserve_all_links(spark):
    join_settings = SimilarityJoinSettings(
        shingle_words=3, threshold=0.8, shard_documents=7, block_bytes=9_000
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert values(
            find_jaccard_components(
                create_corpus(spark, make_adversarial_rows()), join_settings
            )
        ) == brute_force_clusters(make_adversarial_rows(), 3, "0.8")


def test_skipping_link_counts_gives_same_components_with_fewer_probes(
    spark, monkeypatch
):
    def search_spy(indexed, probes, settings):
        probe_counts.append(probes.count())
        return original_search(indexed, probes, settings)

    probe_counts = []
    original_search = near_duplicates._search
    monkeypatch.setattr(near_duplicates, "_search", search_spy)
    rows = make_adversarial_rows() + [
        document(1_000 + i, mutate_text(generate_text("crowd", 100), 1, i))
        for i in range(300)
    ]
    components = find_jaccard_components(
        create_corpus(spark, rows),
        SimilarityJoinSettings(shard_documents=4),
        count_links=False,
    )
    assert values(components) == [row[:3] for row in brute_force_clusters(rows)]
    find_jaccard_components(
        create_corpus(spark, rows), SimilarityJoinSettings(shard_documents=4)
    )
    assert sum(probe_counts[:-1]) < probe_counts[-1] / 2


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        document(5, generate_text(1, 90)),
        document(3, mutate_text(generate_text(1, 90), 1, 1)),
        *EDGE_CASE_ROWS,
    ]
    documents = with_clashing_columns(create_corpus(spark, rows))
    assert values(drop_near_duplicates(documents)) == values(
        documents.filter("doc_id != 5").distinct()
    )


def test_empty_corpus_has_no_components(spark):
    assert values(find_jaccard_components(create_corpus(spark, []))) == []


def test_near_duplicate_components_query_matches_brute_force(spark, sample_folder):
    rows = values(read_table(spark, sample_folder, "documents"))
    assert values(
        queries.near_duplicate_components(spark, sample_folder)
    ) == brute_force_clusters(rows)
