"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993), for one pair of token sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lossbook.llm.arrays import lengths_to_offsets, find_sorted_indices
from lossbook.llm.words import HASH_BASE

_INVERSE_BASE = pow(HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A matching span in two sequences, with zero-based start positions."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common span of at least ``min_match`` unmarked tokens.

    Tiles never overlap and may appear in any order. Ties are broken by earliest position in the pattern, then in
    the text. The match length is found by binary search, and identical windows are never enumerated pairwise,
    which avoids quadratic time even on highly repetitive input.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles = []
    lengths = range(min(len(pattern), len(text)), min_match - 1, -1)

    def has_match(length: int) -> bool:
        return bool(
            (
                find_sorted_indices(
                    np.sort(pattern_seq.windows(length)[1]), text_seq.windows(length)[1]
                )
                >= 0
            ).any()
        )

    while lengths and has_match(lengths[-1]):
        longest_index = bisect_left(lengths, True, key=has_match)
        tiles += _mark_matches(pattern_seq, text_seq, lengths[longest_index])
        lengths = lengths[longest_index + 1 :]
    return tiles


class _TokenSequence:
    """A sequence of 64-bit tokens with a mask of marked positions and prefix sums for O(1) window hashing."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._unshift = np.cumprod(np.full(len(tokens), _INVERSE_BASE, np.uint64))
        self._running = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), HASH_BASE, np.uint64)),
            out=self._running[1:],
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows with no marked tokens."""
        marked_counts = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._running[starts + length] - self._running[starts])
            * self._unshift[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window has no marked tokens.

        Checking the endpoints is enough because no existing tile is shorter than ``length``.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[Tile]:
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.windows(
        length
    ), text.windows(length)
    is_match = find_sorted_indices(np.sort(pattern_hashes), text_hashes) >= 0
    starts_by_hash = defaultdict(deque)
    for text_start, window_hash in zip(
        text_starts[is_match].tolist(), text_hashes[is_match].tolist()
    ):
        starts_by_hash[window_hash].append(text_start)

    for pattern_start, window_hash in zip(
        pattern_starts.tolist(), pattern_hashes.tolist()
    ):
        if window_hash not in starts_by_hash or not pattern.is_free(
            pattern_start, length
        ):
            continue
        while starts_by_hash[window_hash] and not text.is_free(
            starts_by_hash[window_hash][0], length
        ):
            starts_by_hash[window_hash].popleft()
        for text_start in starts_by_hash[window_hash]:
            pattern_span = slice(pattern_start, pattern_start + length)
            text_span = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                pattern.tokens[pattern_span], text.tokens[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                yield Tile(pattern_start, text_start, length)
                break
