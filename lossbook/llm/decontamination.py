"""Detect benchmark items in training documents using greedy string tiling, which also matches reordered passages.

Every tile starts with a *seed*: a word n-gram of the minimum tile length. Documents are joined to benchmark items
on their seeds. A pair's shared seeds give an upper bound on the item's coverage, so only candidate pairs that could
reach the threshold are tiled, with no false negatives.

A benchmark within the size limit is broadcast, so the corpus is scanned once and never shuffled. Larger benchmarks
use a shuffle join on the seeds. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lossbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_sorted_indices,
    concat_ranges,
    find_run_starts,
)
from lossbook.llm.corpus import iter_chunks, map_chunks, valid_utf8_text
from lossbook.llm.tiling import find_greedy_tiles
from lossbook.llm.words import ngram_hashes, plain_words
from lossbook.session import materialize, temporary_tables

_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int32()))
)
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": _TILES_TYPE,
    }
)
_FILTER_BITS = 22

# The ID and word hashes of a document or benchmark item.
_Text = tuple[int | None, np.ndarray]
_Counts = TypeVar("_Counts", np.ndarray, Column)


@dataclass(frozen=True)
class TilingSettings:
    """Settings for leak detection.

    ``min_match`` is the minimum tile length in words. An item counts as leaked when tiles cover at least
    ``min_coverage`` of its words.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    max_broadcast_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 < self.min_coverage <= 1 or self.min_match < 1:
            raise ValueError(
                "The coverage must be above 0 and at most 1, and a tile needs a word."
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose coverage of the item's ``text`` reaches the threshold.

    Words are lowercased alphanumeric runs, so matching ignores case, punctuation and line breaks. ``coverage`` is
    the fraction of the item's words covered by ``tiles``, whose positions are zero-based word offsets. Texts that
    are null or shorter than the minimum tile length never match. Duplicate rows in either table count once.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), valid_utf8_text()
    )
    with temporary_tables(documents.sparkSession) as persist_result:
        items = materialize(
            benchmark.select(
                F.col("item_id").cast("bigint").alias("item_id"), valid_utf8_text()
            ).distinct()
        )
        benchmark_bytes = items.selectExpr(
            "nvl(sum(nvl(octet_length(text), 0) + 16), 0)"
        ).first()[0]
        join_strategy = (
            _find_leaks_by_broadcast
            if benchmark_bytes <= settings.max_broadcast_bytes
            else _find_leaks_by_shuffle
        )
        return persist_result(join_strategy(texts, items, settings).distinct())


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Flag whether each row's ``doc_id`` is ``contaminated`` according to ``find_leaks``, and count its leaked items.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties broken by lowest
    ``item_id``. Clean documents get a null ``item_id`` and zero for each metric.
    """
    leak = F.struct("item_id", "coverage", F.size("tiles").alias("n_tiles"))
    leak_summary = (
        find_leaks(documents, benchmark, settings)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(leak, F.struct(-F.col("coverage"), leak)).alias("leak"),
        )
    )
    flagged = documents.select("doc_id").join(leak_summary, "doc_id", "left")
    return flagged.selectExpr(
        "doc_id", "leak IS NOT NULL AS contaminated", "n_items", "leak.*"
    ).fillna(0, ["n_items", "coverage", "n_tiles"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a leak. Rows with a null ID are treated as a single document."""
    leaks = find_leaks(documents, benchmark, settings)
    return documents.join(
        leaks, documents["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti"
    )


class _SeededBatch:
    """Word hashes and seeds for a batch of texts. ``owners`` holds the row index of each seed's text."""

    def __init__(self, ids: pa.Array, texts: pa.Array, min_match: int):
        words = plain_words(texts)
        self.lengths = words.lengths
        self._offsets = lengths_to_offsets(words.lengths)
        self._ids = ids.to_pylist()
        self._words = words.hashes()
        self.seeds, seed_counts = ngram_hashes(self._words, words.lengths, min_match)
        self.owners = lengths_to_segment_ids(seed_counts)

    def __getitem__(self, index: int) -> _Text:
        return (
            self._ids[index],
            self._words[self._offsets[index] : self._offsets[index + 1]],
        )


class _SeedIndex:
    """Inverted index from seeds to benchmark items, used as the build side of the broadcast join."""

    def __init__(self, items: pa.Table, settings: TilingSettings):
        self._settings = settings
        self._items = _SeededBatch(
            items["item_id"], items["text"].combine_chunks(), settings.min_match
        )
        self._holders = self._items.owners[np.argsort(self._items.seeds)]
        self._seeds, self._counts = np.unique(self._items.seeds, return_counts=True)
        self._starts = lengths_to_offsets(self._counts)
        # Almost no corpus seeds match an item, so prefilter on the hash prefix to reject them cheaply.
        self._is_possible = np.zeros(1 << _FILTER_BITS, bool)
        self._is_possible[self._seeds >> (64 - _FILTER_BITS)] = True

    def promising_pairs(self, documents: _SeededBatch) -> Iterator[tuple[_Text, _Text]]:
        prefiltered = np.flatnonzero(
            self._is_possible[documents.seeds >> (64 - _FILTER_BITS)]
        )
        seed_indices = find_sorted_indices(self._seeds, documents.seeds[prefiltered])
        doc_indices = documents.owners[prefiltered][seed_indices >= 0]
        seed_indices = seed_indices[seed_indices >= 0]
        starts = find_run_starts(doc_indices)
        for doc_index, shared_seeds in zip(
            doc_indices[starts], map(np.unique, np.split(seed_indices, starts[1:]))
        ):
            postings = self._holders[
                concat_ranges(self._starts[shared_seeds], self._counts[shared_seeds])
            ]
            item_indices, hits = np.unique(postings, return_counts=True)
            for item_index in item_indices[
                _may_reach_coverage(
                    hits, self._items.lengths[item_indices], self._settings
                )
            ]:
                yield documents[doc_index], self._items[item_index]


def _may_reach_coverage(
    hits: _Counts, item_word_counts: _Counts, settings: TilingSettings
) -> _Counts:
    """Check whether the upper bound on coverage reaches the threshold.

    Each item position whose seed occurs in the document contributes at most ``min_match`` tiled words.
    """
    return hits * settings.min_match / item_word_counts >= settings.min_coverage


def _find_leaks_by_broadcast(
    texts: DataFrame, items: DataFrame, settings: TilingSettings
) -> DataFrame:
    # Serialize with cloudpickle: broadcasts pickle classes by reference, and executors may not have this package.
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(_SeedIndex(items.toArrow(), settings))
    )

    def find_partition_leaks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = cloudpickle.loads(broadcast_index.value)
        for chunk in iter_chunks(batches):
            yield _tile_pairs(
                index.promising_pairs(
                    _SeededBatch(chunk["doc_id"], chunk["text"], settings.min_match)
                ),
                settings,
            )

    return texts.mapInArrow(find_partition_leaks, from_arrow_schema(_LEAK_SCHEMA))


def _find_leaks_by_shuffle(
    texts: DataFrame, items: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Find leaks using a shuffle join on seeds.

    IDs may be null or duplicated, so rows are keyed by a hash of ID and text. Adaptive query execution handles
    skew from hot seeds.
    """

    def extract_seeds(chunk: pa.RecordBatch) -> pa.RecordBatch:
        seeded = _SeededBatch(chunk["key"], chunk["text"], settings.min_match)
        order = np.lexsort((seeded.seeds, seeded.owners))
        starts = find_run_starts(seeded.owners, seeded.seeds[order])
        row_indices = seeded.owners[starts]
        seeds = seeded.seeds[order[starts]].view(np.int64)
        keys = chunk["key"].take(row_indices)
        counts = np.diff(starts, append=len(order))
        return pa.record_batch(
            {
                "key": keys,
                "words": seeded.lengths[row_indices],
                "seed": seeds,
                "times": counts,
            }
        )

    def verify_candidates(pairs: pa.RecordBatch) -> pa.RecordBatch:
        doc_batch = _SeededBatch(pairs["doc_id"], pairs["text"], settings.min_match)
        item_batch = _SeededBatch(pairs["item_id"], pairs["item"], settings.min_match)
        return _tile_pairs(
            ((doc_batch[i], item_batch[i]) for i in range(len(pairs))), settings
        )

    texts, items = (
        df.withColumn("key", F.xxhash64(*df.columns)) for df in (texts, items)
    )
    text_seeds, item_seeds = (
        map_chunks(
            df, extract_seeds, "key bigint, words bigint, seed bigint, times bigint"
        )
        for df in (texts, items)
    )
    candidates = (
        text_seeds.select("key", "seed")
        .join(item_seeds.withColumnRenamed("key", "item_key").hint("merge"), "seed")
        .groupBy("key", "item_key", "words")
        .agg(F.sum("times").alias("hits"))
        .where(_may_reach_coverage(F.col("hits"), F.col("words"), settings))
        .join(
            items.selectExpr("key AS item_key", "item_id", "text AS item"), "item_key"
        )
    )
    pairs = texts.join(candidates, "key").select("doc_id", "text", "item_id", "item")
    return map_chunks(pairs, verify_candidates, from_arrow_schema(_LEAK_SCHEMA))


def _tile_pairs(
    pairs: Iterable[tuple[_Text, _Text]], settings: TilingSettings
) -> pa.RecordBatch:
    leaks = []
    for (doc_id, doc_hashes), (item_id, item_hashes) in pairs:
        tiles = find_greedy_tiles(item_hashes, doc_hashes, settings.min_match)
        coverage = sum(tile.length for tile in tiles) / len(item_hashes)
        if coverage >= settings.min_coverage:
            leaks.append(
                {
                    "doc_id": doc_id,
                    "item_id": item_id,
                    "coverage": coverage,
                    "tiles": sorted(tiles),
                }
            )
    return pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)
