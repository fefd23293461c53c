"""Vectorised tokenisation of text batches within a task, without creating a Python object per word."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lossbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

CHUNK_BYTES = 4 << 20
# The base of all polynomial hashes. It is odd, and so has an inverse modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
_BYTES_PER_ROW = 256
# Tokenisation uses several times its input size in memory, so it runs on chunks of this size.
_SPLIT_BYTES = 1 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as a flat array of ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across processes."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return self.vocabulary_hashes()[self.codes]


def spaced_words(texts: pa.Array) -> EncodedWords:
    """Tokenise on ASCII whitespace, lowercasing only ASCII letters. Null texts produce no words."""
    text_chunks = [
        texts[row_slice].fill_null("") for row_slice in chunks(texts, _SPLIT_BYTES)
    ] or [texts]
    return _encode(
        pc.ascii_split_whitespace(pc.ascii_lower(chunk)) for chunk in text_chunks
    )


def plain_words(texts: pa.Array) -> EncodedWords:
    """Tokenise into lowercase runs of Unicode letters and digits. Null texts produce no words."""
    raw_words = spaced_words(texts)
    # The regex split is the bottleneck, so run it only once per distinct word.
    vocab_tokens = _encode(
        [pc.split_pattern_regex(pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pN\pM]+")]
    )
    codes_per_word = to_list_array(vocab_tokens.codes, vocab_tokens.lengths).take(
        raw_words.codes
    )
    lengths = np.diff(
        codes_per_word.offsets.to_numpy()[lengths_to_offsets(raw_words.lengths)]
    ).astype(np.int64)
    return EncodedWords(
        vocab_tokens.vocabulary, codes_per_word.flatten().to_numpy(), lengths
    )


def _encode(token_batches: Iterable[pa.ListArray]) -> EncodedWords:
    """Dictionary-encode tokenised texts, dropping empty tokens."""
    words, lengths = [], []
    for tokens in token_batches:
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words.append(tokens.flatten().filter(is_word))
        lengths.append(
            np.diff(
                lengths_to_offsets(is_word)[
                    lengths_to_offsets(tokens.value_lengths().to_numpy())
                ]
            )
        )
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(lengths)
    )


def ngram_hashes(
    symbols: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all complete n-grams within each sequence, and the n-gram count per sequence."""
    partial_counts = np.minimum(lengths, n - 1)
    is_complete = np.ones(len(symbols), bool)
    is_complete[concat_ranges(lengths_to_offsets(lengths)[:-1], partial_counts)] = False
    return (
        trailing_ngram_hashes(symbols, lengths, n)[is_complete],
        lengths - partial_counts,
    )


def trailing_ngram_hashes(
    symbols: np.ndarray, lengths: np.ndarray, n: int
) -> np.ndarray:
    """Hash the n-gram ending at each symbol, using fewer than ``n`` symbols at the start of a sequence."""
    sequence_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    hashes = symbols
    for _ in range(n - 1):
        hashes = np.roll(hashes, 1)
        hashes[sequence_starts] = 0
        hashes *= np.uint64(HASH_BASE)
        hashes += symbols
    return hashes


class Windows(NamedTuple):
    """Window counts per sequence, with each window's start offset and size in the flattened array."""

    counts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def sliding_windows(lengths: np.ndarray, width: int, stride: int) -> Windows:
    """Compute sliding windows of at most ``width`` that cover every element. An empty sequence gets one of size 0."""
    counts = 1 + -(-np.maximum(lengths - width, 0) // stride)
    offsets = lengths_to_offsets(lengths)
    starts = np.repeat(offsets[:-1], counts) + stride * concat_ranges(0, counts)
    return Windows(
        counts, starts, np.minimum(np.repeat(offsets[1:], counts) - starts, width)
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return evenly sized row slices of about ``chunk_bytes`` to bound task memory. Texts are never split."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    )
    chunk_count = max(1, round(offsets[-1] / chunk_bytes))
    starts = find_run_starts(offsets[:-1] * chunk_count // max(offsets[-1], 1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(texts)]))
