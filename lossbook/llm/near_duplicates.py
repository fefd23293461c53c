"""Find near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Compute each shingle's document frequency, and prune documents with too many unique shingles to reach the
   similarity threshold.
2. Group documents with the same shingle count and the same shared shingles under one *signature* (the ``twins``
   column). They overlap equally with every other document, so one representative is enough. This covers exact
   duplicates as well as pages that differ only in a serial number.
3. Apply *prefix filtering*: similar sets must share one of their rarest shingles. Documents are assigned to
   *candidate groups* (the ``team`` column) by their prefix posting lists, and also probe any other group that
   appears in those lists. Groups are split into *shards* of bounded size.
4. For each shard pair, index one shard and probe it with the other using DivideSkip. Tasks return link counts and a
   spanning forest rather than the matching pairs. A large near-duplicate cluster is spread over many shards and tasks.

Counting links requires comparing all shard pairs within a group. When only components are needed, each shard is first
compared with a single shard, and documents connected by that pass need not be compared again.
"""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from lossbook.llm.corpus import deduplicate_by_doc_id
from lossbook.llm.divide_skip import InvertedLists
from lossbook.llm.ngram_tables import Block, count_ngrams, map_with_counts, store_blocks
from lossbook.llm.words import CHUNK_BYTES, spaced_words, trailing_ngram_hashes
from lossbook.operators.graphs import connected_components
from lossbook.operators.skew import lookup_join
from lossbook.session import materialize, task_count, temporary_tables


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity join parameters. Block and shard sizes limit the work per task and do not affect the result."""

    shingle_words: int = 5
    threshold: float = 0.75
    shard_documents: int = 256
    shard_shingles: int = 500_000
    block_bytes: int = CHUNK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid floating-point error at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_jaccard_components(
    documents: DataFrame,
    settings: SimilarityJoinSettings = SimilarityJoinSettings(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the threshold, and return the connected components.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text shorter than one shingle is treated as a
    single shingle. Text that is null or has no words produces no shingles and never matches.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in the component) for each document.
    With ``count_links``, also returns ``n_links``, the number of other documents it is similar to. Duplicate rows
    with the same ID and text count once. Rows with a null ID are dropped.
    """
    with temporary_tables(documents.sparkSession) as persist_result:
        profiles = _build_profiles(
            documents.filter(F.col("doc_id").isNotNull()), settings
        )
        members = profiles.select("doc_id", "n_shingles", "twins").distinct()
        representatives = _select_representatives(profiles)
        links = _find_all_links(representatives, settings, count_links)
        signature_components = (
            representatives.select("twins", "node", "members", "twins_link")
            .join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(_find_component_roots(links), "node", "left")
            .withColumn(
                "links", F.expr("nvl(links, 0) + if(twins_link, members - 1, 0)")
            )
            .filter("links > 0")
            .selectExpr("twins", "coalesce(root, node) AS root", "links")
        )
        components = members.join(
            materialize(signature_components), "twins", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "nvl(links, 0) AS n_links",
        )
        return persist_result(components if count_links else components.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep one row per component from ``find_jaccard_components``: the document with the smallest ID."""
    roots = find_jaccard_components(documents, settings, count_links=False).filter(
        "doc_id = component_id"
    )
    return deduplicate_by_doc_id(
        documents.join(roots, documents["doc_id"] == roots["doc_id"], "left_semi")
    )


def _build_profiles(
    documents: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Compute each document's shingle count and signature, plus ``shared`` shingles and ``prefix`` for candidates."""
    schema = "doc_id bigint, n_shingles bigint, twins binary, twins_link boolean, shared binary, prefix array<bigint>"
    with temporary_tables(documents.sparkSession) as persist_result:
        blocks = store_blocks(documents, spaced_words, settings.block_bytes)
        doc_frequencies = count_ngrams(
            blocks, lambda block: _build_shingle_sets(block, settings)[0], min_count=2
        )
        return persist_result(
            map_with_counts(
                blocks,
                [doc_frequencies],
                functools.partial(_profile_block, settings),
                schema,
            )
        )


def _build_shingle_sets(
    block: Block, settings: SimilarityJoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingles in one flat array, and the shingle count per document."""
    first_end_positions = np.minimum(block.lengths, settings.shingle_words) - 1
    is_shingle = concat_ranges(0, block.lengths) >= np.repeat(
        first_end_positions, block.lengths
    )
    shingles = trailing_ngram_hashes(
        block.words, block.lengths, settings.shingle_words
    )[is_shingle]
    doc_indices = lengths_to_segment_ids(block.lengths)[is_shingle]
    for start, end in itertools.pairwise(
        [*find_run_starts(doc_indices), len(doc_indices)]
    ):
        shingles[start:end].sort()
    distinct_indices = find_run_starts(doc_indices, shingles)
    return shingles[distinct_indices], np.bincount(
        doc_indices[distinct_indices], minlength=len(block.lengths)
    )


def _profile_block(
    settings: SimilarityJoinSettings,
    block: Block,
    counted: tuple[np.ndarray, np.ndarray],
) -> pa.Table:
    (shingles, doc_frequencies), sizes = (
        counted,
        _build_shingle_sets(block, settings)[1],
    )
    numerator, denominator = settings.ratio
    is_shared = doc_frequencies > 0
    shingles = shingles[is_shared]
    doc_frequencies = doc_frequencies[is_shared]
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    shared_sizes = np.diff(offsets)
    # A match can miss at most (size - minimum overlap) shingles, and always misses those unique to this document.
    min_overlaps = np.maximum(-(-sizes * numerator // denominator), 1)
    prefix_sizes = np.maximum(shared_sizes - min_overlaps + 1, 0)

    # Documents that cannot match use their own ID as a unique signature.
    signatures = [
        doc_id.to_bytes(8, "little", signed=True)
        for doc_id in block.doc_ids.to_pylist()
    ]
    shared = [None] * len(sizes)
    prefixes = [shingles[:0]]
    for row in np.flatnonzero(prefix_sizes):
        doc_slice = slice(offsets[row], offsets[row + 1])
        shared[row] = shingles[doc_slice].astype("<u8").tobytes()
        signatures[row] = xxhash.xxh3_128_digest(shared[row], seed=int(sizes[row]))
        prefixes.append(
            shingles[doc_slice][
                np.argsort(doc_frequencies[doc_slice], kind="stable")[
                    : prefix_sizes[row]
                ]
            ]
        )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "twins": signatures,
            "twins_link": shared_sizes * (numerator + denominator)
            >= 2 * sizes * numerator,
            "shared": pa.array(shared, pa.binary()),
            "prefix": to_list_array(
                np.concatenate(prefixes).view(np.int64), prefix_sizes
            ),
        }
    )


def _select_representatives(profiles: DataFrame) -> DataFrame:
    """Return one row per candidate signature, with the smallest ID as ``node`` and the group size as ``members``."""
    candidates = profiles.filter("shared IS NOT NULL")
    common_columns = [
        F.first(name).alias(name)
        for name in ("n_shingles", "twins_link", "shared", "prefix")
    ]
    members = candidates.groupBy("twins").agg(
        F.min("doc_id").alias("node"), F.count_distinct("doc_id").alias("members")
    )
    return materialize(
        candidates.groupBy("twins").agg(*common_columns).join(members, "twins")
    )


def _find_all_links(
    standing: DataFrame, settings: SimilarityJoinSettings, count_links: bool
) -> DataFrame:
    """Run ``_search`` on the representatives in ``standing``.

    Compares all candidate pairs if ``count_links`` is set, otherwise only enough to produce the same components.
    """
    entries = standing.selectExpr("node", "n_shingles", "explode(prefix) AS shingle")
    posting_heads = (
        entries.groupBy("shingle")
        .agg(F.min("node").alias("head"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    entries = materialize(
        lookup_join(entries, posting_heads.drop("nodes"), ["shingle"])
    )
    groups = entries.groupBy("node").agg(
        F.min("head").alias("team"), F.max("n_shingles").alias("n_shingles")
    )
    sharded_nodes = _assign_shards(
        groups.withColumn("is_connected", F.lit(False)), settings
    )
    if count_links:
        return _search(standing, _plan_shard_probes(entries, sharded_nodes), settings)

    first_shard_pairs_expr = "explode(if(shard = xxhash64(team, 0L), sequence(1L, splits - 1), array(0L))) AS split"
    probes = (
        sharded_nodes.filter("splits > 1")
        .selectExpr("*", first_shard_pairs_expr)
        .withColumn("other", F.xxhash64("team", "split"))
    )
    initial_links = _search(standing, probes, settings)
    sharded_nodes = _assign_shards(
        _regroup_by_component(
            sharded_nodes, _find_component_roots(initial_links), settings
        ),
        settings,
    )
    return initial_links.union(
        _search(standing, _plan_shard_probes(entries, sharded_nodes), settings)
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b"))


def _shard_count(settings: SimilarityJoinSettings) -> Column:
    """Return an aggregate expression for the number of shards a group of nodes needs."""
    loads = (
        F.count("*") / settings.shard_documents,
        F.sum("n_shingles") / settings.shard_shingles,
    )
    return F.ceil(F.greatest(*loads)).alias("splits")


def _assign_shards(groups: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Hash-partition each candidate group into ``splits`` shards, adding a ``shard`` ID to each node."""
    with_shard_counts = lookup_join(
        groups, groups.groupBy("team").agg(_shard_count(settings)), ["team"]
    )
    return materialize(
        with_shard_counts.withColumn(
            "shard", F.expr("xxhash64(team, pmod(xxhash64(node), splits))")
        )
    )


def _regroup_by_component(
    sharded_nodes: DataFrame, roots: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Move each component larger than one shard into its own candidate group. Other nodes keep their group."""
    with_roots = (
        sharded_nodes.drop("splits")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    large_components = (
        with_roots.groupBy("root").agg(_shard_count(settings)).filter("splits > 1")
    )
    return lookup_join(with_roots, large_components, ["root"], "left").selectExpr(
        "node",
        "n_shingles",
        "splits IS NOT NULL AS is_connected",
        "if(splits IS NULL, 'near ' || team, 'connected to ' || root) AS team",
    )


def _plan_shard_probes(entries: DataFrame, sharded_nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` and its ``shard`` with every shard (``other``) of the groups in its prefix posting lists."""
    entries = materialize(entries.select("node", "shingle").join(sharded_nodes, "node"))
    target_groups = entries.selectExpr("shingle", "team AS host", "splits").distinct()
    return (
        lookup_join(entries.drop("splits"), target_groups, ["shingle"])
        .filter("team != host OR NOT is_connected")
        .select("node", "shard", "host", "splits")
        .distinct()
        .selectExpr("*", "explode(sequence(0L, splits - 1)) AS split")
        .withColumn("other", F.xxhash64("host", "split"))
    )


def _search(
    standing: DataFrame, visits: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Run the shard probes in ``visits`` against the representatives in ``standing``.

    For each shard pair, returns the matched nodes with their ``links`` count and smallest connected node (``root``).
    """
    probe_rows = standing.join(
        visits.select("node", "shard", "other"), "node"
    ).selectExpr(
        "least(shard, other) AS indexed",
        "greatest(shard, other) AS asking",
        *("shard", "node", "n_shingles", "members", "shared"),
    )
    # Use an explicit partition count so that AQE does not coalesce partitions based on their small input size.
    shard_pairs = probe_rows.repartition(
        task_count(standing.sparkSession), "indexed", "asking"
    ).groupBy("indexed", "asking")
    schema = "node bigint, root bigint, links bigint"
    return materialize(
        shard_pairs.applyInArrow(
            lambda shard_pair: _find_shard_links(shard_pair, settings), schema
        )
    )


def _find_shard_links(
    shard_pair: pa.Table, settings: SimilarityJoinSettings
) -> pa.Table:
    numerator, denominator = settings.ratio
    shard_pair = shard_pair.sort_by(
        [(name, "ascending") for name in ("shard", "n_shingles", "node")]
    )
    shards, nodes, sizes, member_counts = (
        shard_pair[name].to_numpy()
        for name in ("shard", "node", "n_shingles", "members")
    )
    shingle_sets = [
        np.frombuffer(shared, "<u8") for shared in shard_pair["shared"].to_pylist()
    ]
    n_indexed = int((shards == shards[0]).sum())
    index = InvertedLists(
        np.concatenate(shingle_sets[:n_indexed]),
        np.array([len(shared) for shared in shingle_sets[:n_indexed]]),
    )

    # Length filter: only sets of similar size can match. Within a single shard, each set probes only earlier sets.
    starts = np.searchsorted(sizes[:n_indexed] * denominator, sizes * numerator)
    stops = np.minimum(
        np.searchsorted(sizes[:n_indexed] * numerator, sizes * denominator, "right"),
        np.arange(len(shingle_sets)),
    )
    roots = nodes.copy()
    links = np.zeros(len(shingle_sets), np.int64)
    for probe in range(
        0 if shard_pair["indexed"][0] == shard_pair["asking"][0] else n_indexed,
        len(shingle_sets),
    ):
        if candidate_range := range(starts[probe], stops[probe]):
            min_overlaps = -(
                -(sizes + sizes[probe]) * numerator // (numerator + denominator)
            )
            candidates, overlaps = index.search(
                shingle_sets[probe],
                int(min_overlaps[candidate_range.start]),
                candidate_range,
            )
            matches = candidates[overlaps >= min_overlaps[candidates]]
            links[matches] += member_counts[probe]
            links[probe] += member_counts[matches].sum()
            roots_to_merge = np.unique(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge[0]
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)
