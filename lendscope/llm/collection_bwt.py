"""Column-wise construction of the Burrows-Wheeler transform (BWT) of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013), with their extension to the longest common
prefix (LCP) array. The strings are processed as columns, from last to first. Each iteration
prepends one symbol to every string, locates the new suffixes with the last-to-first (LF) mapping,
and merges them into both arrays in a single pass. Suffixes are never compared directly.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from lendscope.llm.arrays import inserted, concat_ranges, shared

_NO_BOUNDS_CHECK = pc.TakeOptions(boundscheck=False)


@dataclass
class CollectionBwt:
    """BWT and LCP state for the sorted suffixes of the columns inserted so far."""

    # String lengths in descending order, so the strings present in a column always come first.
    lengths: np.ndarray
    # The number of pending columns and their symbols, stored as byte value + 1.
    n_waiting: int
    waiting: np.ndarray
    # The symbol before each suffix, or 0 if there is none. The strings' empty suffixes come first.
    bwt: np.ndarray
    # The `lcp` values followed by a 0 sentinel.
    prefixes: np.ndarray
    # Ids of the strings with inserted symbols, and the rows of their longest suffixes (ascending).
    begun: np.ndarray
    rows: np.ndarray
    # LCP values are capped at this length.
    depth: int

    @classmethod
    def start(cls, data: np.ndarray, offsets: np.ndarray, depth: int) -> CollectionBwt:
        """Initialise with the empty suffixes of UTF-8 strings, which must be sorted longest first."""
        lengths = np.diff(offsets)
        columns = np.arange(lengths[0])[::-1]
        heights = _column_heights(lengths, len(columns))
        positions = offsets[concat_ranges(np.zeros_like(heights), heights)] + np.repeat(
            columns, heights
        )
        bwt = np.zeros(len(lengths), np.uint8)
        empty = np.zeros(0, np.int64)
        prefixes = np.zeros(len(lengths) + 1, np.min_scalar_type(depth))
        return cls(
            lengths,
            len(columns),
            data[positions] + 1,
            bwt,
            prefixes,
            empty,
            empty,
            depth,
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> CollectionBwt:
        """Deserialise the state written by ``to_bytes``."""
        arrays = np.load(io.BytesIO(zstandard.decompress(payload)))
        return cls(**{name: x if x.ndim else x.item() for name, x in arrays.items()})

    def to_bytes(self) -> bytes:
        """Serialise the state needed to resume construction."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return zstandard.compress(buffer.getvalue(), 1)

    @property
    def lcp(self) -> np.ndarray:
        """The LCP length of each suffix with the one in the previous row, capped at ``depth``."""
        return self.prefixes[:-1]

    def insert_columns(self, count: int) -> None:
        """Insert up to ``count`` pending columns."""
        mapping = _LastToFirstMapping(self.bwt, len(self.prefixes) + len(self.waiting))
        for height in _column_heights(self.lengths, self.n_waiting)[:count].tolist():
            self._insert(self.waiting[:height], mapping)
            self.n_waiting, self.waiting = self.n_waiting - 1, self.waiting[height:]
        self.bwt = mapping.transform(len(self.lcp))

    def repeated_suffixes(
        self, copy_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of each string's first and last repeat of length ``depth``, or -1.

        Suffixes with a common prefix occupy consecutive rows, and each is weighted by its string's
        entry in ``copy_counts``. All columns must have been inserted.
        """
        n_strings = len(self.lengths)
        inverse_lf = np.argsort(self.bwt, kind="stable")
        rows = np.arange(n_strings)
        rows[self.begun] = self.rows
        # Generalised suffix array: the string id and offset of each suffix of length >= `depth`.
        string_ids, starts = np.full((2, len(inverse_lf)), -1, np.int32)
        suffix_counts = np.maximum(self.lengths - self.depth + 1, 0)
        for column, height in enumerate(
            _column_heights(suffix_counts, suffix_counts[0])[::-1].tolist()
        ):
            rows = rows[:height]
            string_ids[rows], starts[rows] = np.arange(height), column
            rows = inverse_lf[rows]

        candidates = np.flatnonzero(starts >= 0)
        run_ids = np.cumsum(self.lcp[candidates] < self.depth)
        candidates = candidates[
            np.bincount(run_ids, copy_counts[string_ids[candidates]])[run_ids] > 1
        ]
        first = self.lengths.astype(np.int32)
        last = np.full(n_strings, -1, np.int32)
        np.minimum.at(first, string_ids[candidates], starts[candidates])
        np.maximum.at(last, string_ids[candidates], starts[candidates])
        return np.minimum(first, last), last

    def _insert(self, column: np.ndarray, mapping: _LastToFirstMapping) -> None:
        count, n_rows = len(column), len(self.prefixes)
        new_ids = np.arange(len(self.begun), count)
        string_ids = np.concatenate([new_ids, self.begun])
        rows = np.concatenate([new_ids, self.rows])
        order = column[string_ids].argsort(kind="stable")
        self.begun, rows = string_ids[order], rows[order]
        positions, prev_rows, next_rows = mapping.add(column[self.begun], rows)

        # A new suffix's LCP with a neighbour is 1 + their LCP without the shared first symbol.
        # Use descending ranges, as `reduceat` would also reduce the gaps between ascending ones.
        slots = 3 * (count - 1 - order)
        bounds = np.empty(3 * count, np.int64)
        bounds[slots], bounds[1:][slots], bounds[2:][slots] = prev_rows, rows, next_rows
        new_lcp = (
            np.minimum(np.minimum.reduceat(self.prefixes, bounds + 1), self.depth - 1)
            + 1
        )

        positions += len(self.lengths)
        self.rows = positions + np.arange(count)
        self.prefixes = inserted(
            self.prefixes, positions, new_lcp[slots] * (prev_rows < rows)
        )
        self.prefixes[1:][self.rows] = new_lcp[1:][slots] * (rows < next_rows)
        mapping.make_room(positions, n_rows)


def _column_heights(lengths: np.ndarray, n_columns: int) -> np.ndarray:
    """Count the strings in columns ``n_columns - 1`` down to 0. ``lengths`` must be descending."""
    return np.searchsorted(-lengths, -np.arange(n_columns)[::-1])


class _LastToFirstMapping:
    """Sorted (symbol, row) entries of the BWT. An entry's rank locates the extended suffix.

    Inserting rows preserves this order, so entries are sorted once and new ones are merged in.
    """

    def __init__(self, bwt: np.ndarray, capacity: int) -> None:
        dtype = np.dtype(np.uint32 if capacity < 2**24 else np.uint64)
        self._bits = 8 * dtype.itemsize - 8
        rows = np.flatnonzero(bwt > 0)
        self._row_mask = dtype.type(2**self._bits - 1)
        self._entries = np.sort(
            bwt[rows].astype(dtype) << self._bits | rows.astype(dtype)
        )

    def transform(self, n_rows: int) -> np.ndarray:
        """Return the BWT symbols in row order."""
        bwt = np.zeros(n_rows, np.uint8)
        bwt.put(self._entries & self._row_mask, self._entries >> self._bits)
        return bwt

    def add(self, symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Insert sorted symbols. Return their ranks among the old entries and their neighbour rows.

        The neighbours are the previous and next rows with the same symbol, defaulting to its own row.
        """
        old_entries = self._entries
        new_entries = symbols.astype(old_entries.dtype) << self._bits | rows.astype(
            old_entries.dtype
        )
        positions = old_entries.searchsorted(new_entries)
        self._entries = inserted(old_entries, positions, new_entries)

        def find_neighbour_rows(offset: int) -> np.ndarray:
            neighbours = self._entries.take(
                positions + np.arange(offset, len(new_entries) + offset), mode="clip"
            )
            neighbours = np.where(
                neighbours ^ new_entries > self._row_mask, new_entries, neighbours
            )
            return (neighbours & self._row_mask).astype(np.int64)

        return positions, find_neighbour_rows(-1), find_neighbour_rows(1)

    def make_room(self, positions: np.ndarray, n_rows: int) -> None:
        """Shift row indices for an insertion before each of the non-decreasing ``positions``."""
        bounds = np.concatenate([[0], positions, [n_rows]])
        increments = np.arange(len(positions) + 1, dtype=self._entries.dtype)
        shifts = increments.repeat(bounds[1:] - bounds[:-1])
        rows = self._entries & self._row_mask
        # Unlike NumPy, Arrow's `take` accepts narrow integer indices without upcasting them.
        entry_shifts = pc.call_function(
            "array_take", [shared(shifts), shared(rows)], _NO_BOUNDS_CHECK
        )
        self._entries += entry_shifts.to_numpy()
