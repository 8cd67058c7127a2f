"""A bidirectional FM-index over word ids (Lam et al., 2009), with batched interval extension.

The index is built from the Burrows-Wheeler transforms (BWTs) of a sequence and its reverse. An
n-gram maps to an interval of rows in each, whose length is the n-gram's count. The symbols in its
forward interval are the words to its left, and those in its reverse interval are the words to its
right. Id 0 separates text segments, and no n-gram crosses it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendscope.llm.arrays import lengths_to_row_indices, concat_ranges, run_offsets

LEFT, RIGHT = 0, 1


class NgramIntervals(NamedTuple):
    """BWT intervals of distinct, equal-length n-grams, each extending a parent n-gram by one word."""

    # Interval start rows in the left and right transforms.
    starts: np.ndarray
    counts: np.ndarray
    parents: np.ndarray
    words: np.ndarray

    def take(self, selector: np.ndarray) -> NgramIntervals:
        """Return the n-grams selected by an index array or boolean mask."""
        return NgramIntervals(*(values[..., selector] for values in self))


class BidirectionalIndex:
    """Lookup arrays over both BWTs that map a row to the row of the extended n-gram."""

    def __init__(self, transforms: np.ndarray) -> None:
        # Inverse LF mapping: for each row, the row that has its first word as the BWT symbol.
        self._sources = [_stable_argsort(transform) for transform in transforms]
        self._first_words = transforms[LEFT][self._sources[LEFT]].astype(np.int32)

    @staticmethod
    def transforms(ids: np.ndarray, max_words: int) -> np.ndarray:
        """Compute both BWTs of zero-terminated ids, valid for n-grams of up to ``max_words`` words."""
        return np.array(
            [_compute_bwt(sequence, max_words - 1) for sequence in (ids, ids[::-1])]
        )

    def root(self) -> NgramIntervals:
        """Return the empty n-gram, whose interval spans all rows."""
        zero = np.zeros(1, np.int64)
        return NgramIntervals(
            np.array([zero, zero]), zero + len(self._first_words), zero, zero
        )

    def extend(self, ngrams: NgramIntervals, side: int) -> NgramIntervals:
        """Return all one-word extensions on ``side``, sorted by parent and then by the added word."""
        parent_by_row = np.full(len(self._first_words), -1, np.int32)
        parent_by_row[concat_ranges(ngrams.starts[side], ngrams.counts)] = (
            lengths_to_row_indices(ngrams.counts)
        )
        parents = parent_by_row[self._sources[side]]
        offsets = run_offsets(parents, self._first_words)
        runs = np.flatnonzero(
            (parents[offsets[:-1]] >= 0) & (self._first_words[offsets[:-1]] > 0)
        )
        runs = runs[_stable_argsort(parents[offsets[runs]])]
        side_starts = offsets[runs]
        counts = offsets[runs + 1] - offsets[runs]
        parents = parents[side_starts]

        # On the opposite side, a parent's interval holds its separators, then its extensions in order.
        ends = np.cumsum(counts)
        parent_offsets = run_offsets(parents)
        distance_to_end = (
            np.repeat(ends[parent_offsets[1:] - 1], np.diff(parent_offsets))
            - ends
            + counts
        )
        opposite_starts = (ngrams.starts[1 - side] + ngrams.counts)[
            parents
        ] - distance_to_end
        starts = np.array(
            [side_starts, opposite_starts]
            if side == LEFT
            else [opposite_starts, side_starts]
        )
        return NgramIntervals(starts, counts, parents, self._first_words[side_starts])


def _compute_bwt(ids: np.ndarray, depth: int) -> np.ndarray:
    """Return the id preceding each rotation, with rotations sorted by their first ``depth`` ids."""
    base = int(ids.max()) + 1
    keys = np.zeros(len(ids), np.int64)
    key_bound = 1
    for shift in range(depth):
        if key_bound * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
            key_bound = len(ids)
        keys = keys * base + np.roll(ids, -shift)
        key_bound = key_bound * base
    return ids[np.argsort(keys) - 1]


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 31-bit values, several times faster than NumPy's built-in one."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF
