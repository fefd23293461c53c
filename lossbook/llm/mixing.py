"""Sample a corpus to target mixture weights with hierarchical token budgets, using only native DataFrame operations.

Documents are grouped into a tree by domain, language and source. The token budget is allocated top-down in
proportion to the weights, capped at what each node's documents can supply within the epoch limit. Excess budget is
redistributed to a node's siblings, and to its parent's siblings only when they are all at capacity. Each leaf then
fills its budget from successive epochs, each a seeded shuffle of its documents.

No single task has to process all documents in a leaf. A node's children do share a task, but as one row each.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.llm.corpus import WORD_PATTERN, deduplicate_by_doc_id
from lossbook.operators.skew import lookup_join
from lossbook.session import materialize, temporary_tables

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureRecipe:
    """Token budget and sampling weights for a data mixture.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. ``domains`` maps
    sources to domains, defaulting to ``other_domain``. Weights are relative among siblings; unlisted names and
    nulls default to ``other_weight``. A weight of 0 excludes the entire subtree.
    Each document is sampled at most ``max_epochs`` times.
    """

    total_tokens: int | None = None
    corpus_share: float = 1.0
    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "other"
    other_weight: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = itertools.chain.from_iterable(
            level_weights.values() for level_weights in self._weights.values()
        )
        if (
            min(
                self.total_tokens or 0,
                self.corpus_share,
                self.other_weight,
                self.max_epochs - 1,
                *weights,
            )
            < 0
        ):
            raise ValueError(
                "Budgets and weights cannot be negative, and a recipe needs an epoch."
            )

    def weight(self, level: str) -> Column:
        """Return the weight of each row's node at ``level``, which must be one of ``LEVELS``."""
        weights = {name: float(weight) for name, weight in self._weights[level].items()}
        return _lookup_or_default(level, weights, float(self.other_weight))

    @property
    def _weights(self) -> dict[str, Mapping[str, float]]:
        return dict(
            zip(
                LEVELS,
                (self.domain_weights, self.language_weights, self.source_weights),
            )
        )


def plan_mixture(
    documents: DataFrame, recipe: MixtureRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample, with ``doc_id``, the three ``LEVELS``, ``n_tokens`` and a zero-based ``epoch``.

    ``tokens`` is the per-row token count and defaults to the word count. The document that exhausts a leaf's
    budget is included without truncation. ``shuffle_key`` orders rows within an epoch, with ties broken by ID.

    A null language or source forms its own node. Rows with a null ID or no tokens are excluded, and rows are
    deduplicated by ID, keeping the longest. The result is independent of partitioning.
    """
    with temporary_tables(documents.sparkSession) as persist_result:
        token_counts = materialize(_with_token_counts(documents, recipe, tokens))
        leaves = _allocate_budgets(token_counts, recipe).selectExpr(
            "leaf",
            "budget div n_tokens AS full_epochs",
            "budget % n_tokens AS rest",
            "ceil(sqrt(n_documents)) AS slices",
        )
        candidates = token_counts.join(materialize(leaves), "leaf").withColumn(
            "key", _shuffle_key(recipe, "full_epochs")
        )
        candidates = materialize(
            candidates.withColumn(
                "slice", F.floor(F.col("key") / 2.0**64 * F.col("slices"))
            )
        )
        full_epochs = candidates.filter("full_epochs > 0").withColumn(
            "epoch", F.expr("explode(sequence(0, full_epochs - 1))")
        )
        partial_epoch = _select_partial_epoch(candidates).withColumn(
            "epoch", F.col("full_epochs")
        )
        samples = full_epochs.unionByName(partial_epoch).selectExpr(
            "doc_id", *LEVELS, "n_tokens", "int(epoch) AS epoch"
        )
        return persist_result(
            samples.withColumn("shuffle_key", _shuffle_key(recipe, "epoch"))
        )


def mix_documents(
    documents: DataFrame, recipe: MixtureRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return the document for each ``plan_mixture`` sample, adding ``domain``, ``epoch`` and ``shuffle_key``.

    Existing columns with those names are overwritten. Each text is shuffled once, however often it is sampled.
    """
    sample = F.struct("domain", "epoch", "shuffle_key")
    samples = (
        plan_mixture(documents, recipe, tokens)
        .groupBy("doc_id")
        .agg(F.collect_list(sample).alias("uses"))
    )
    deduplicated = deduplicate_by_doc_id(
        documents, _dedup_priority(tokens).desc()
    ).drop("domain", "epoch", "shuffle_key")
    return deduplicated.join(
        samples, deduplicated["doc_id"] == samples["doc_id"]
    ).select(deduplicated["*"], F.inline(samples["uses"]))


def compute_leaf_budgets(
    documents: DataFrame, recipe: MixtureRecipe, tokens: Column | None = None
) -> DataFrame:
    """Preview a recipe by returning ``n_documents``, ``n_tokens`` and ``budget`` for each included leaf."""
    return _allocate_budgets(
        _with_token_counts(documents, recipe, tokens), recipe
    ).select(*LEVELS, "n_documents", "n_tokens", "budget")


def _with_token_counts(
    documents: DataFrame, recipe: MixtureRecipe, tokens: Column | None
) -> DataFrame:
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    domain = _lookup_or_default("source", recipe.domains, recipe.other_domain).alias(
        "domain"
    )
    level_columns = (F.col(level).cast("string").alias(level) for level in LEVELS[1:])
    metadata = F.struct(
        _dedup_priority(tokens).alias("precedence"),
        token_count.cast("bigint").alias("n_tokens"),
        domain,
        *level_columns,
    )
    by_doc_id = (
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", metadata.alias("facts"))
        .groupBy("doc_id")
    )
    token_counts = (
        by_doc_id.agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
        .filter("n_tokens > 0")
    )
    return token_counts.drop("precedence").withColumn("leaf", _node_path(len(LEVELS)))


def _dedup_priority(tokens: Column | None) -> Column:
    """Rank rows that share an ID; the highest is kept. Avoids counting words because it is evaluated twice."""
    size = (
        F.struct(F.octet_length("text"), F.xxhash64("text"))
        if tokens is None
        else tokens
    )
    return F.struct(
        size.alias("size"), F.xxhash64(F.to_json(F.struct(*LEVELS[1:]))).alias("leaf")
    )


def _allocate_budgets(token_counts: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Allocate the budget top-down, one level at a time. A node's capacity is the sum of its leaves' capacities."""
    aggregates = F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    is_included = F.least(*map(recipe.weight, LEVELS)) > 0
    capacity = F.when(is_included, F.col("n_tokens") * recipe.max_epochs).otherwise(0)
    leaves = materialize(
        token_counts.groupBy("leaf", *LEVELS)
        .agg(*aggregates)
        .withColumn("capacity", capacity)
    )

    default_budget = F.round(F.sum("n_tokens") * float(recipe.corpus_share))
    total_budget = (
        default_budget if recipe.total_tokens is None else F.lit(recipe.total_tokens)
    )
    budgets = leaves.groupBy(_node_path(0).alias("parent")).agg(
        total_budget.cast("bigint").alias("budget")
    )
    for depth, level in enumerate(LEVELS):
        nodes = leaves.filter("capacity > 0").groupBy(
            _node_path(depth).alias("parent"),
            _node_path(depth + 1).alias("node"),
            recipe.weight(level).alias("weight"),
        )
        budgets = _allocate_sibling_budgets(
            nodes.agg(F.sum("capacity").alias("capacity")).join(budgets, "parent")
        )
    return leaves.join(budgets.withColumnRenamed("parent", "leaf"), "leaf")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling: each node gets min(capacity, level * weight).

    Nodes saturate in order of capacity / weight. Assuming that only the preceding nodes are saturated gives one
    candidate level per node, and the maximum is the level that exhausts the budget. Rounding the cumulative sum
    gives integer budgets while preserving the total.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    remaining_weight = F.greatest(
        F.sum("weight").over(full_window) - sum_preceding("weight"), F.col("weight")
    )
    shares = nodes.withColumn(
        "level", (F.col("budget") - sum_preceding("capacity")) / remaining_weight
    ).withColumn(
        "share",
        F.least(F.col("capacity"), F.max("level").over(full_window) * F.col("weight")),
    )
    rounded_share = F.round(sum_preceding("share") + F.col("share")) - F.round(
        sum_preceding("share")
    )
    return shares.select(
        F.col("node").alias("parent"),
        F.least(rounded_share.cast("bigint"), "capacity").alias("budget"),
    )


def _select_partial_epoch(candidates: DataFrame) -> DataFrame:
    """Select documents in shuffled order until each leaf's remaining token budget (``rest``) is reached.

    A leaf with n documents is split into sqrt(n) slices by shuffle key range. Per-slice totals identify where the
    budget runs out, and only that boundary slice is sorted, so no task has to process an entire leaf.
    """
    slices = candidates.groupBy("leaf", "slice", "rest").agg(
        F.sum("n_tokens").alias("size")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("leaf").orderBy("slice")
    ) - F.col("size")
    slices = slices.select(
        "leaf", "slice", "size", (F.col("rest") - preceding_tokens).alias("room")
    ).filter("room > 0")
    eligible = lookup_join(candidates, materialize(slices), ["slice", "leaf"])
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("leaf", "slice").orderBy("key", "doc_id")
    )
    boundary_rows = (
        eligible.filter("size > room")
        .withColumn("running", running_total)
        .filter("running - n_tokens < room")
    )
    return (
        eligible.filter("size <= room")
        .select(candidates.columns)
        .union(boundary_rows.select(candidates.columns))
    )


def _node_path(depth: int) -> Column:
    """Return the path from the root to each row's node at ``depth``. Using an array makes it a null-safe join key."""
    return F.slice(F.array(*LEVELS), 1, depth)


def _shuffle_key(recipe: MixtureRecipe, epoch_column: str) -> Column:
    return F.xxhash64(F.lit(recipe.seed), F.col(epoch_column).cast("int"), "doc_id")


def _lookup_or_default(
    column: str, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(mapping.items()))
    )
    return F.coalesce(
        F.try_element_at(lookup_map, F.col(column).cast("string")), F.lit(default)
    )
