"""Test token budgets against hand-computed values, and document sampling against a sequential reference."""

import itertools
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lossbook.llm.mixing import (
    MixtureRecipe,
    compute_leaf_budgets,
    mix_documents,
    plan_mixture,
)
from lossbook.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    document,
    whitespace_tokens,
    with_clashing_columns,
)
from tests.support import values

DOMAINS = {"blog": "web", "forum": "web", "novel": "books"}
RECIPE = MixtureRecipe(
    domains=DOMAINS,
    domain_weights={"web": 3, "books": 1},
    source_weights={"spam": 0},
    max_epochs=1,
)
LEAF_SIZES = {
    ("en", "blog"): 1_000,
    ("en", "forum"): 10,
    ("de", "blog"): 200,
    ("en", "novel"): 5_000,
    ("en", "spam"): 99,
}


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        # The forum's shortfall is reallocated only to the English blog.
        ({"total_tokens": 400}, [140, 10, 150, 100]),
        # German also has a shortfall, which is reallocated to English within the web domain.
        ({"total_tokens": 1_200}, [690, 10, 200, 300]),
        # Books exceed their weighted share only after the web domain is exhausted.
        ({"total_tokens": 2_000}, [1_000, 10, 200, 790]),
        ({"total_tokens": 2_000, "max_epochs": 3}, [870, 30, 600, 500]),
        ({"corpus_share": 9}, [1_000, 10, 200, 5_000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, changes, expected):
    rows = [
        document(doc_id, "w " * size, *leaf)
        for doc_id, (leaf, size) in enumerate(LEAF_SIZES.items())
    ]
    budgets = values(
        compute_leaf_budgets(create_corpus(spark, rows), replace(RECIPE, **changes)),
        "lang",
        "source",
        "budget",
    )
    assert budgets == sorted(
        (*leaf, budget) for leaf, budget in zip(LEAF_SIZES, expected)
    )


def test_each_leaf_fills_budget_in_seeded_epoch_order(spark):
    sources = ["blog"] * 5 + ["forum", "novel", None]
    rows = [
        document(n, "w " * (n % 17), [None, "en", "en"][n % 3], sources[n % 8])
        for n in range(900)
    ] + EDGE_CASE_ROWS
    documents_df = with_clashing_columns(create_corpus(spark, rows))
    recipe = replace(RECIPE, total_tokens=9_001, max_epochs=3, seed=7)
    budgets = {
        tuple(row[:2]): row[2]
        for row in values(
            compute_leaf_budgets(documents_df, recipe), "lang", "source", "budget"
        )
    }
    assert sum(budgets.values()) == 9_001

    candidates_df = (
        documents_df.filter("doc_id IS NOT NULL")
        .distinct()
        .withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    )
    candidates_df = candidates_df.select(
        "lang",
        "source",
        "epoch",
        F.xxhash64(F.lit(7), "epoch", "doc_id").alias("key"),
        "doc_id",
        "text",
    )
    expected = []
    for leaf, leaf_rows in itertools.groupby(
        values(candidates_df), lambda row: row[:2]
    ):
        remaining_budget = budgets.get(leaf, 0)
        for *_, epoch, key, doc_id, text in leaf_rows:
            if remaining_budget > 0 and whitespace_tokens(text):
                expected.append((doc_id, epoch, key, len(whitespace_tokens(text))))
                remaining_budget -= len(whitespace_tokens(text))

    assert {epoch for _, epoch, *_ in expected} == {0, 1, 2}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_df = plan_mixture(documents_df.repartition(3), recipe)
    assert values(plan_df, "doc_id", "epoch", "shuffle_key", "n_tokens") == sorted(
        expected
    )


def test_mixing_preserves_input_columns(spark):
    documents_df = with_clashing_columns(
        create_corpus(spark, [document(1, "a b c")] * 2 + [document(2, None)])
    )
    mixed_df = mix_documents(
        documents_df,
        MixtureRecipe(total_tokens=6, max_epochs=5),
        tokens=F.col("n_chars"),
    )
    assert sorted(mixed_df.columns) == sorted([*documents_df.columns, "shuffle_key"])
    assert values(mixed_df, "doc_id", "text", "uses", "domain", "epoch") == [
        (1, "a b c", "extra", "other", n) for n in (0, 1)
    ]


@pytest.mark.parametrize("counted_by", [None, "n_chars"])
def test_duplicate_ids_resolve_to_budgeted_row(spark, counted_by):
    rows = [
        document(1, ""),
        document(1, None),
        document(1, "a", source="spam"),
        document(1, "x y z", source="novel"),
    ]
    mixed_df = mix_documents(
        create_corpus(spark, rows), RECIPE, counted_by and F.col(counted_by)
    )
    assert values(mixed_df, "text", "source", "domain") == [("x y z", "novel", "books")]


def test_handles_empty_input(spark):
    assert values(mix_documents(create_corpus(spark, []), RECIPE)) == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureRecipe(language_weights={"en": -1})
