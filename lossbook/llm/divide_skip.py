"""DivideSkip T-occurrence search: find the sets that contain at least T of a query's tokens.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008). The
query's L longest posting lists are excluded from the merge. A match must then appear in at least T - L of the short
lists, which are merged with a heap, skipping IDs that cannot reach that count. Only the resulting candidates are
looked up in the long lists.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from lossbook.llm.arrays import (
    lengths_to_segment_ids,
    find_sorted_indices,
    concat_ranges,
)

# Cost of a binary search probe relative to a heap operation, as estimated in the paper.
_PROBE_COST = 0.0085


class InvertedLists:
    """Inverted index mapping each token to the IDs of the sets that contain it.

    Posting lists are run-length encoded because near-duplicate sets produce very dense lists. All lists share one
    sorted array of run boundaries, in which the values of list ``k`` are offset by ``k * span``.
    """

    def __init__(self, tokens: np.ndarray, set_sizes: np.ndarray):
        self._span = len(set_sizes) + 1
        self._tokens, list_ids = np.unique(tokens, return_inverse=True)
        self._lengths = np.bincount(list_ids)
        postings = np.sort(list_ids * self._span + lengths_to_segment_ids(set_sizes))
        starts = postings[np.diff(postings, prepend=-2) != 1]
        ends = postings[np.diff(postings, append=-2) != 1] + 1
        self._bounds = np.column_stack([starts, ends]).ravel()
        self._starts, self._ends = (starts % self._span).tolist(), (
            ends % self._span
        ).tolist()
        self._first_runs = np.searchsorted(
            starts, np.arange(len(self._tokens) + 1) * self._span
        )

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and overlap counts of sets in ``id_range`` with at least ``min_overlap`` query tokens.

        The tokens in ``query`` must be distinct.
        """
        list_ids = find_sorted_indices(self._tokens, query)
        list_ids = list_ids[list_ids >= 0]
        if len(list_ids) < min_overlap:
            return list_ids[:0], list_ids[:0]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        num_long = min(
            min_overlap - 1,
            int(
                min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
            ),
        )

        intervals = list(
            self._merge_skip(list_ids[num_long:], min_overlap - num_long, id_range)
        )
        starts, ends, counts = np.array(intervals, np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, ends - starts)
        # A posting list contains an ID if an odd number of run boundaries are at or before it.
        long_list_ids = np.sort(list_ids[:num_long])
        probes = np.searchsorted(
            self._bounds, long_list_ids[:, None] * self._span + candidates, "right"
        )
        overlaps = np.repeat(counts, ends - starts) + (probes & 1).sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, id_range: range
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, count) intervals of IDs that appear in ``count`` lists, where ``count >= min_overlap``."""
        starts, ends, position = self._starts, self._ends, id_range.start
        runs = self._first_runs[list_ids].tolist()
        limits = self._first_runs[list_ids + 1].tolist()
        # Each list is in one of two heaps: active (run has started, keyed by its end) or pending (keyed by run start).
        active = sorted((position, run, limit) for run, limit in zip(runs, limits))
        pending = []
        while True:
            while active and active[0][0] <= position:
                _, run, limit = heappop(active)
                run = bisect_right(ends, position, run, limit)
                if run < limit:
                    heappush(pending, (starts[run], run, limit))
            # No ID can match until enough lists are active, so skip ahead to that position.
            while pending and (len(active) < min_overlap or pending[0][0] <= position):
                start, run, limit = heappop(pending)
                position = max(position, start)
                heappush(active, (ends[run], run, limit))
            if len(active) < min_overlap or position >= id_range.stop:
                return
            end = min(
                active[0][0], pending[0][0] if pending else id_range.stop, id_range.stop
            )
            if end > position:
                yield position, end, len(active)
                position = end
