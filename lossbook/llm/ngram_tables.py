"""Count the n-grams in a corpus and join the counts back to the documents.

A corpus has roughly one n-gram of each order per word, so shuffling one row per n-gram would move ten times the
size of the text. Instead, three tables pack many entries into each row:

* *Blocks*: a few megabytes of documents each, tokenized into hashed words once and materialized.
* *Exploded n-grams*: a block's distinct n-grams within one hash partition, with their counts.
* *Count tables*: the n-grams in one hash partition, with their total counts.

Counts are pre-aggregated per block before the shuffle, so even the most frequent n-gram contributes one entry per
block, which avoids skew. The partition count scales with corpus size to bound memory per task.
N-grams are identified by 64-bit hashes.

Block and partition counts both grow with the corpus, so an all-to-all shuffle would eventually degrade to one n-gram
per row. Fan-out is therefore capped at about ``MAX_FAN_OUT`` rows per input row. Larger corpora use a multi-stage
shuffle: each *cell* (an aggregation bucket) sums a wide hash range over a subset of the inputs, then splits it into
narrower ranges for the next stage. Total counts propagate back through the same stages.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    pack_integers,
    find_sorted_indices,
    find_run_starts,
    unpack,
)
from lossbook.llm.corpus import map_chunks, valid_utf8_text
from lossbook.llm.words import CHUNK_BYTES, EncodedWords
from lossbook.session import (
    materialize,
    materialize_and_measure,
    session_settings,
    task_count,
    temporary_tables,
)

WORDS_PER_PARTITION = 1_000_000
# One shuffle stage handles about 50 GB of text; two handle about 400 TB.
MAX_FAN_OUT = 8_192
_TOTALS_SCHEMA = "cell bigint, hashes binary, counts binary"
_STEP_SPARK_CONF = {
    # Each step is materialized before the next starts, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process one block at a time, so larger batches would only waste memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
}


class Block(NamedTuple):
    """A batch of documents: their IDs, word counts and concatenated word hashes."""

    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray


# Returns a block's n-gram hashes, one per occurrence to be counted.
NgramExtractor = Callable[[Block], np.ndarray]
# Returns the sorted, distinct hashes and their counts for one materialized row.
_EntryExtractor = Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]]


class BlockTable(NamedTuple):
    """A materialized table of blocks."""

    table: DataFrame
    word_count: int


class CountTable(NamedTuple):
    """A materialized count table, with the n-gram extractor and partition count used to build it."""

    table: DataFrame
    ngrams_of: NgramExtractor
    partitions: int


class _ShuffleStage(NamedTuple):
    """A shuffle stage's materialized input rows, keyed by ``block``, and their exploded n-grams, keyed by ``cell``."""

    senders: DataFrame
    exploded: DataFrame


def store_blocks(
    documents: DataFrame,
    tokenize: Callable[[pa.Array], EncodedWords],
    block_bytes: int = CHUNK_BYTES,
) -> BlockTable:
    """Tokenize documents into blocks and materialize them, so block contents and IDs are stable across task retries."""

    def to_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize(batch["text"])
        return pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": pa.ListArray.from_arrays([0, len(batch)], words.lengths),
                "vocabulary": [words.vocabulary_hashes().astype("<u8").tobytes()],
                "codes": [pack_integers(words.codes)],
            }
        )

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), valid_utf8_text()
    )
    schema = (
        "doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, codes binary"
    )
    blocks = map_chunks(texts, to_block, schema, block_bytes).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with session_settings(documents.sparkSession, _STEP_SPARK_CONF):
        table, metrics = materialize_and_measure(
            blocks, words=F.expr("sum(aggregate(lengths, 0L, (sum, n) -> sum + n))")
        )
    return BlockTable(table, metrics["words"] or 0)


def count_ngrams(
    blocks: BlockTable, extract_ngrams: NgramExtractor, min_count: int = 1
) -> CountTable:
    """Count n-grams across all blocks, keeping those that occur at least ``min_count`` times."""
    spark = blocks.table.sparkSession
    partitions = max(task_count(spark), _required_partitions(blocks))
    with session_settings(spark, _STEP_SPARK_CONF), temporary_tables(
        spark
    ) as persist_result:
        table = persist_result(
            _sum_counts(
                _plan_shuffle_stages(blocks, extract_ngrams, partitions)[-1].exploded,
                min_count,
            )
        )
    return CountTable(table, extract_ngrams, partitions)


def map_with_counts(
    blocks: BlockTable,
    tables: Sequence[CountTable],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func(block, *ngram_counts)`` to every block and return the resulting rows.

    ``ngram_counts`` has one (hashes, counts) pair per table for the block's n-grams. Missing n-grams have count 0.
    """
    extractors = [table.ngrams_of for table in tables]

    def apply_with_counts(stored: pa.Table, joined: pa.Table) -> pa.Table:
        block = _read_block(stored, 0)
        joined = joined.sort_by("part")
        ngram_counts = []
        for table_index, extract_ngrams in enumerate(extractors):
            # Partitions are hash ranges, so the concatenated counts line up with the sorted n-gram hashes.
            packed = (
                joined["counts"]
                .filter(pc.equal(joined["table"], table_index))
                .to_pylist()
            )
            counts = np.concatenate([np.zeros(0, np.int64), *map(unpack, packed)])
            hashes = extract_ngrams(block)
            ngram_counts.append(
                (hashes, counts[np.unique(hashes, return_inverse=True)[1]])
            )
        return func(block, *ngram_counts)

    joins = (
        _join_counts(blocks, table).withColumn("table", F.lit(table_index))
        for table_index, table in enumerate(tables)
    )
    by_block = functools.reduce(DataFrame.union, joins).groupBy("block")
    return (
        blocks.table.groupBy("block")
        .cogroup(by_block)
        .applyInArrow(apply_with_counts, schema)
    )


def _required_partitions(blocks: BlockTable) -> int:
    return max(1, -(-blocks.word_count // WORDS_PER_PARTITION))


def _plan_shuffle_stages(
    blocks: BlockTable, extract_ngrams: NgramExtractor, partitions: int
) -> list[_ShuffleStage]:
    """Build the shuffle stages from blocks to hash partitions. The final stage has one cell per partition."""

    def count_block(stored: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(extract_ngrams(_read_block(stored, row)), return_counts=True)

    stage_count = next(
        count for count in itertools.count(1) if MAX_FAN_OUT**count >= partitions
    )
    inputs = blocks.table
    extract_entries = count_block
    stages = []
    for stage_number in range(1, stage_count + 1):
        if stages:
            inputs = _cells_as_blocks(materialize(_sum_counts(stages[-1].exploded)))
            extract_entries = _read_totals
        part_count = math.ceil(partitions ** (stage_number / stage_count))
        stages.append(
            _ShuffleStage(
                inputs,
                _partition_by_hash_range(
                    inputs,
                    extract_entries,
                    part_count,
                    -(-_required_partitions(blocks) // part_count),
                ),
            )
        )
    return stages


def _cells_as_blocks(totals: DataFrame) -> DataFrame:
    return totals.withColumnRenamed("cell", "block")


def _partition_by_hash_range(
    inputs: DataFrame,
    extract_entries: _EntryExtractor,
    part_count: int,
    cells_per_part: int = 1,
) -> DataFrame:
    """Split each input row's entries by hash range, and assign each ``part`` to one ``cell`` for that range."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                hashes, counts = extract_entries(batch, row)
                part_ids = ((hashes >> 32) * part_count >> 32).astype(np.int64)
                starts = find_run_starts(part_ids)
                part_slices = list(
                    itertools.starmap(
                        slice, itertools.pairwise([*starts, len(part_ids)])
                    )
                )
                if part_slices:
                    yield pa.record_batch(
                        {
                            "block": [block_id] * len(part_slices),
                            "part": part_ids[starts],
                            "hashes": [
                                _pack_sorted(hashes[part_slice])
                                for part_slice in part_slices
                            ],
                            "counts": [
                                pack_integers(counts[part_slice])
                                for part_slice in part_slices
                            ],
                        }
                    )

    exploded = inputs.mapInArrow(
        explode, "block bigint, part bigint, hashes binary, counts binary"
    )
    return exploded.withColumn(
        "cell",
        F.expr(f"part * {cells_per_part} + pmod(xxhash64(block), {cells_per_part})"),
    )


def _sum_counts(exploded: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum n-gram counts into one row per cell, dropping n-grams whose total in that cell is below ``min_count``."""

    def aggregate_cell(cell_rows: pa.Table) -> pa.Table:
        hashes = np.concatenate(
            [_unpack_sorted(packed) for packed in cell_rows["hashes"].to_pylist()]
        )
        counts = np.concatenate(
            [unpack(packed) for packed in cell_rows["counts"].to_pylist()]
        )
        order = np.argsort(hashes)
        starts = find_run_starts(hashes[order])
        counts = np.add.reduceat(counts[order], starts)
        is_frequent = counts >= min_count
        packed = {
            "hashes": [_pack_sorted(hashes[order[starts[is_frequent]]])],
            "counts": [pack_integers(counts[is_frequent])],
        }
        return pa.table({"cell": cell_rows["cell"][:1], **packed})

    return exploded.groupBy("cell").applyInArrow(aggregate_cell, _TOTALS_SCHEMA)


def _join_counts(blocks: BlockTable, count_table: CountTable) -> DataFrame:
    """Left join the exploded n-grams to the count table, partition by partition.

    A count table built from a smaller corpus is first split into more partitions to bound memory per task.
    """
    spark = blocks.table.sparkSession
    totals = count_table.table
    partitions = max(count_table.partitions, _required_partitions(blocks))
    with session_settings(spark, _STEP_SPARK_CONF), temporary_tables(
        spark
    ) as persist_result:
        if partitions > count_table.partitions:
            totals = materialize(
                _sum_counts(
                    _partition_by_hash_range(
                        _cells_as_blocks(totals), _read_totals, partitions
                    )
                )
            )
        first_stage, *later_stages = _plan_shuffle_stages(
            blocks, count_table.ngrams_of, partitions
        )
        for stage in reversed(later_stages):
            totals = materialize(
                _propagate_counts(stage.senders, _lookup_counts(stage.exploded, totals))
            )
        return persist_result(_lookup_counts(first_stage.exploded, totals))


def _lookup_counts(exploded: DataFrame, totals: DataFrame) -> DataFrame:
    """Look up the n-gram ``counts`` for each ``block`` and ``part`` in its cell's totals."""

    def lookup_cell(queries: pa.Table, stored: pa.Table) -> pa.Table:
        known_hashes, counts = (
            _read_totals(stored, 0)
            if stored.num_rows
            else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        )
        # Append a sentinel count of 0 for n-grams that are not found.
        counts = np.append(counts, 0)
        packed_counts = [
            pack_integers(
                counts[find_sorted_indices(known_hashes, _unpack_sorted(packed))]
            )
            for packed in queries["hashes"].to_pylist()
        ]
        return queries.select(["block", "part"]).append_column(
            "counts", pa.array(packed_counts, pa.binary())
        )

    by_cell = exploded.drop("counts").groupBy("cell").cogroup(totals.groupBy("cell"))
    return by_cell.applyInArrow(lookup_cell, "block bigint, part bigint, counts binary")


def _propagate_counts(inputs: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Replace each intermediate cell's partial counts with the totals looked up from the next stage."""

    def replace_counts(stored: pa.Table, results: pa.Table) -> pa.Table:
        counts = np.concatenate(
            [unpack(packed) for packed in results.sort_by("part")["counts"].to_pylist()]
        )
        return pa.table(
            {
                "cell": stored["block"],
                "hashes": stored["hashes"],
                "counts": [pack_integers(counts)],
            }
        )

    return (
        inputs.drop("counts")
        .groupBy("block")
        .cogroup(lookup_results.groupBy("block"))
        .applyInArrow(replace_counts, _TOTALS_SCHEMA)
    )


def _read_totals(
    stored: pa.Table | pa.RecordBatch, row: int
) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_sorted(stored["hashes"][row].as_py()), unpack(
        stored["counts"][row].as_py()
    )


def _read_block(stored: pa.Table | pa.RecordBatch, row: int) -> Block:
    words = np.frombuffer(stored["vocabulary"][row].as_py(), "<u8")[
        unpack(stored["codes"][row].as_py())
    ]
    return Block(
        stored["doc_ids"][row].values, stored["lengths"][row].values.to_numpy(), words
    )


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return pack_integers(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64))
