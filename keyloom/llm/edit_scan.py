"""Find strings within edit distance 1 of each other in sorted lists, using dynamic programming.

In a sorted list, strings with a common prefix form a contiguous range, and the longest common prefixes (LCPs) of
adjacent strings give its split points. A row of the edit distance matrix depends only on that prefix, so it is
computed once per range. A range is pruned once every cell in its row exceeds 1.

Each query is compared with strings of the same length or one code point longer, so the band is two cells wide. All
queries in a batch advance together, one code point at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyloom.llm.arrays import lengths_to_offsets, concat_ranges

# Pads both ends of each string; not a valid code point.
BOUNDARY_SENTINEL = -1
DISTANCE_CUTOFF = 2


class SortedStrings:
    """Concatenated sorted lists of distinct strings. List i spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, strings: pa.Array, bounds: np.ndarray) -> None:
        self.bounds = bounds
        self.lengths: np.ndarray = pc.utf8_length(strings).to_numpy()
        starts = lengths_to_offsets(self.lengths + 2) + 1
        self._starts = starts[:-1]
        self._points = np.full(starts[-1], BOUNDARY_SENTINEL, np.int32)
        encoded = "".join(strings.to_pylist()).encode("utf-32-le")
        self._points[concat_ranges(self._starts, self.lengths)] = np.frombuffer(
            encoded, np.int32
        )
        # Sort by LCP, then index, so the split points of any range at any depth form a contiguous slice.
        self._cuts = np.sort(
            self._common_prefixes() * len(strings) + np.arange(len(strings))
        )
        self.rows_computed = 0

    def within_one_edit(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Match the strings at indices ``queries`` to those in the same list one substitution or insertion away.

        Yields the query indices, the match indices, and whether each match only appends to its query.
        """
        list_indices = np.searchsorted(self.bounds, queries, side="right")
        starts, ends = self.bounds[list_indices - 1], self.bounds[list_indices]
        # Edit distance from a range's prefix to the query prefix of equal length (diag) or one shorter (off_diag).
        diag, off_diag = np.zeros(len(queries), np.int8), np.full(
            len(queries), DISTANCE_CUTOFF, np.int8
        )
        depth = 0
        while len(queries):
            parents, starts, ends = self._split(starts, ends, depth)
            queries, diag, off_diag = queries[parents], diag[parents], off_diag[parents]
            query_offsets = self._starts[queries] + depth
            code_points = self._points[self._starts[starts] + depth]
            is_exact_prefix = diag == 0
            off_diag = np.minimum(
                off_diag + (code_points != self._points[query_offsets - 1]),
                np.minimum(diag + 1, DISTANCE_CUTOFF),
            )
            diag = np.minimum(
                diag + (code_points != self._points[query_offsets]), DISTANCE_CUTOFF
            )
            self.rows_computed += len(queries)
            depth += 1

            is_self_match = (starts == queries) & (ends - starts == 1)
            active = np.flatnonzero(
                (np.minimum(diag, off_diag) < DISTANCE_CUTOFF)
                & (code_points != BOUNDARY_SENTINEL)
                & ~is_self_match
            )
            queries, starts, ends, diag, off_diag = (
                array[active] for array in (queries, starts, ends, diag, off_diag)
            )
            is_longer = self.lengths[queries] < depth
            is_match = (self.lengths[starts] == depth) & (
                np.where(is_longer, off_diag, diag) == 1
            )
            if is_match.any():
                yield queries[is_match], starts[is_match], (
                    is_longer & is_exact_prefix[active]
                )[is_match]

    def _split(
        self, starts: np.ndarray, ends: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split ranges sharing a prefix of length ``depth`` on the next code point; return parents, starts and ends."""
        base = depth * len(self.lengths)
        split_points = (
            self._cuts[
                slice(*np.searchsorted(self._cuts, [base, base + len(self.lengths)]))
            ]
            - base
        )
        first_splits = np.searchsorted(split_points, starts, side="right")
        child_counts = np.searchsorted(split_points, ends) - first_splits + 1
        parents = np.repeat(np.arange(len(starts)), child_counts)
        indices = concat_ranges(first_splits, child_counts)
        split_points = np.concatenate([[0], split_points, [len(self.lengths)]])
        return (
            parents,
            np.maximum(split_points[indices], starts[parents]),
            np.minimum(split_points[indices + 1], ends[parents]),
        )

    def _common_prefixes(self) -> np.ndarray:
        """Return the LCP length of each string and its predecessor in the same list."""
        lcp = np.zeros(len(self.lengths), np.int64)
        indices = np.delete(np.arange(len(lcp)), self.bounds[:-1])
        depth = 0
        while len(indices):
            code_points = self._points[self._starts[indices] + depth]
            indices = indices[
                (code_points == self._points[self._starts[indices - 1] + depth])
                & (code_points != BOUNDARY_SENTINEL)
            ]
            depth += 1
            lcp[indices] = depth
        return lcp
