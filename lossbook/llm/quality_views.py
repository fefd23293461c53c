"""Feature extraction for the quality classifiers: two views of each document, stored as hashed sparse vectors.

*Content* holds lexical features: words, word suffixes and consecutive word repeats.
*Metadata* holds non-lexical features: categorical fields such as source or host, page size and line layout,
character class frequencies and compression ratio.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from lossbook.llm.corpus import map_chunks, valid_utf8_text
from lossbook.llm.logistic import SparseRows
from lossbook.llm.words import EncodedWords, spaced_words

VIEWS = ("content", "metadata")
_NUM_FEATURES = 1 << 16
# The first columns are reserved for dense numeric features; the rest are hash buckets.
_NUM_DENSE_FEATURES = 32
_ENTRY_DTYPE = np.dtype([("column", "<u2"), ("value", "<f2")])
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&|<>",
    "\"'()[]{}/\\=_+@~^`-",
)


def build_document_views(
    documents: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``doc_id`` with ``content`` and ``metadata`` vectors, serialized for ``to_sparse_rows``."""

    def extract_views(batch: pa.RecordBatch) -> pa.RecordBatch:
        field_hashes = (
            batch["fields"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), len(metadata_columns))
        )
        vectors = {
            "content": _extract_content_features(batch["text"]),
            "metadata": _extract_metadata_features(batch["text"], field_hashes),
        }
        return pa.record_batch({"doc_id": batch["doc_id"], **vectors})

    field_hashes = F.array(
        *(
            F.xxhash64(F.lit(name), F.col(name).cast("string"))
            for name in metadata_columns
        )
    )
    inputs = documents.select(
        F.expr("bigint(doc_id)"),
        valid_utf8_text(),
        field_hashes.cast("array<bigint>").alias("fields"),
    )
    return map_chunks(
        inputs, extract_views, "doc_id bigint, content binary, metadata binary"
    )


def to_sparse_rows(vectors: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Deserialize one view's vectors into a sparse matrix."""
    entries = np.frombuffer(b"".join(vectors.to_pylist()), _ENTRY_DTYPE)
    lengths = pc.binary_length(vectors).to_numpy() // _ENTRY_DTYPE.itemsize
    return SparseRows(lengths, entries["column"], entries["value"], _NUM_FEATURES)


def _extract_content_features(texts: pa.Array) -> pa.Array:
    """Encode texts as square roots of relative term frequencies, so the norm does not depend on text length."""
    words = spaced_words(texts)
    suffixes = pc.utf8_slice_codeunits(words.vocabulary, -2).dictionary_encode()
    suffix_columns = _hash_to_feature_index(
        EncodedWords(
            suffixes.dictionary, suffixes.indices.to_numpy(), words.lengths
        ).hashes()
        >> 16
    )
    is_repeat = (words.codes == np.roll(words.codes, 1)) & (
        concat_ranges(0, words.lengths) > 0
    )
    rows = lengths_to_segment_ids(words.lengths) * _NUM_FEATURES
    flat_indices = [
        rows + _hash_to_feature_index(words.vocabulary_hashes())[words.codes],
        rows + suffix_columns[words.codes],
        rows[is_repeat],
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, _NUM_FEATURES)
    return _pack_sparse_vectors(
        np.bincount(rows, minlength=len(texts)),
        columns,
        np.sqrt(counts / words.lengths[rows]),
    )


def _extract_metadata_features(texts: pa.Array, field_hashes: np.ndarray) -> pa.Array:
    pages = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    compressor = zstandard.ZstdCompressor(1)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(page, np.uint8), minlength=256) for page in pages]
    )
    sizes = byte_counts.sum(axis=1) + 1
    line_counts = byte_counts[:, ord("\n")] + 1
    char_class_counts = [
        byte_counts[:, list(chars.encode())] for chars in _CHARACTER_CLASSES
    ] + [byte_counts[:, 128:]]
    compression_ratios = np.minimum(
        [len(compressor.compress(page)) for page in pages] / sizes, 1
    )
    dense_features = np.column_stack(
        [
            *(np.sqrt(counts.sum(axis=1) / sizes) for counts in char_class_counts),
            *(np.log(stat) / 10 for stat in (sizes, line_counts, sizes / line_counts)),
            sizes**-0.25,
            compression_ratios,
            np.log(compression_ratios) / 2,
            np.count_nonzero(byte_counts, axis=1) / 100,
        ]
    )
    columns = np.hstack(
        [
            np.broadcast_to(np.arange(dense_features.shape[1]), dense_features.shape),
            _hash_to_feature_index(field_hashes),
        ]
    )
    values = np.hstack([dense_features, np.full(field_hashes.shape, 0.25)])
    return _pack_sparse_vectors(
        np.full(len(pages), values.shape[1]), columns.ravel(), values.ravel()
    )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes % (_NUM_FEATURES - _NUM_DENSE_FEATURES)).astype(
        np.int64
    ) + _NUM_DENSE_FEATURES


def _pack_sparse_vectors(
    lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.Array:
    entries = np.empty(len(columns), _ENTRY_DTYPE)
    entries["column"], entries["value"] = columns, values
    return pa.array(
        [row.tobytes() for row in np.split(entries, lengths_to_offsets(lengths)[1:-1])],
        pa.binary(),
    )
