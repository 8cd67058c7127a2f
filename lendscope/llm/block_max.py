"""Exact nearest-neighbour search using a block-max inverted index (Ding and Suel, 2011).

Most postings belong to a few common terms. The index stores their maximum weights per small block
of vectors and defers scoring them. A search sums the postings of the query's remaining terms and
adds an upper bound for the common ones: the smaller of the block-max score and the product of the
norms. Only vectors whose bound reaches the k-th best score are fully scored, highest bound first,
so the pruning threshold keeps rising.

The index is built in shards of consecutive vectors, each in a task, and merged where it is queried.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from lendscope.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Keep blocks small: even over a few sparse vectors, the block-max bound far exceeds any one score.
BLOCK_SIZE = 4

_QUERY_BATCH_SIZE = 128

# Approximate number of postings summed per batch, so the working arrays fit in a core's cache.
_POSTINGS_BATCH_SIZE = 2**15

# Number of vectors fully scored before the threshold is raised. Doubles after each batch.
_INITIAL_BATCH_SIZE = 256

# Scores are exact, but bounds are single precision. Bounds are padded by this relative margin for
# each rounding step, which exceeds the worst-case rounding error.
_FLOAT32_EPS = float(np.finfo(np.float32).eps)


@dataclass(frozen=True)
class SparseVectors:
    """``count`` vectors with positive weights in COO format, sorted by row index (``owners``)."""

    count: int
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def part(self, start: int, stop: int) -> SparseVectors:
        """Return the vectors in ``[start, stop)``, reindexed from zero."""
        entries = slice(*np.searchsorted(self.owners, [start, stop]))
        row_indices = self.owners[entries] - start
        count = min(stop, self.count) - start
        return SparseVectors(
            count, row_indices, self.terms[entries], self.weights[entries]
        )

    def split(
        self, common_terms: range, n_rows: int
    ) -> tuple[np.ndarray, SparseVectors]:
        """Split into a dense weight matrix for ``common_terms`` and sparse vectors for the rest."""
        is_common = (self.terms >= common_terms.start) & (
            self.terms < common_terms.stop
        )
        matrix = np.zeros((n_rows, len(common_terms)), np.float32)
        columns = self.terms[is_common] - common_terms.start
        matrix[self.owners[is_common], columns] = self.weights[is_common]
        sparse_arrays = (
            values[~is_common] for values in (self.owners, self.terms, self.weights)
        )
        return matrix, SparseVectors(self.count, *sparse_arrays)


def build_shard(vectors: SparseVectors, common_terms: range) -> bytes:
    """Build an index shard from float32 vectors. All shards but the last must fill whole blocks."""
    dense, sparse = vectors.split(
        common_terms, -(-vectors.count // BLOCK_SIZE) * BLOCK_SIZE
    )
    order = np.argsort(sparse.terms, kind="stable")
    terms, lengths = np.unique(sparse.terms, return_counts=True)
    index_dtype = np.min_scalar_type(vectors.count)
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer,
        rows=dense,
        maxima=dense.reshape(-1, BLOCK_SIZE, len(common_terms)).max(axis=1),
        norms=np.linalg.norm(dense.astype(float), axis=1),
        terms=terms.astype(np.int32),
        lengths=lengths.astype(index_dtype),
        owners=sparse.owners[order].astype(index_dtype),
        weights=sparse.weights[order].astype(np.float32),
    )
    return buffer.getvalue()


class BlockMaxIndex:
    """An index over ordered shards, which are decompressed lazily on the first search."""

    def __init__(
        self, shards: list[bytes], count: int, n_terms: int, common_terms: range
    ) -> None:
        self.n_blocks = count // BLOCK_SIZE + 1
        self.common = common_terms
        self._shards, self._n_terms = shards, n_terms

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` inner products and the corresponding vector ids.

        Ties go to the smaller id. If fewer than ``k`` vectors share a query term, pad ids with -1.
        """
        top_scores = np.zeros((queries.count, k))
        top_ids = np.full((queries.count, k), -1)
        for query, (ids, scores) in enumerate(self.completed(queries, k)):
            top = np.flatnonzero(scores >= _kth_highest(scores, k))
            top = top[np.lexsort((ids[top], -scores[top]))[:k]]
            top_scores[query, : len(top)], top_ids[query, : len(top)] = (
                scores[top],
                ids[top],
            )
        return top_scores, top_ids

    def completed(
        self, queries: SparseVectors, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and exact inner products of the unpruned vectors for each query."""
        postings = self._lists
        for start in range(0, queries.count, _QUERY_BATCH_SIZE):
            batch = queries.part(start, start + _QUERY_BATCH_SIZE)
            dense, sparse = batch.split(self.common, batch.count)
            weights = sparse.weights.astype(float)
            offsets = np.searchsorted(sparse.owners, np.arange(batch.count + 1))
            for query, bounds, span in zip(
                dense, dense @ postings.maxima, map(slice, offsets, offsets[1:])
            ):
                sparse_scores = postings.sum_postings(sparse.terms[span], weights[span])
                yield postings.complete(query.astype(float), sparse_scores, bounds, k)

    @cached_property
    def _lists(self) -> _PostingLists:
        shards, self._shards = self._shards, []
        return _PostingLists(shards, self.n_blocks, self._n_terms, len(self.common))


class _PostingLists:
    """Merged index shards. Per-vector arrays have one row per slot and one column per block."""

    def __init__(
        self, payloads: list[bytes], n_blocks: int, n_terms: int, n_common: int
    ) -> None:
        shards = [np.load(io.BytesIO(payload)) for payload in payloads]
        lengths = np.zeros(n_terms, np.int64)
        for shard in shards:
            lengths[shard["terms"]] += shard["lengths"]
        self._offsets = offsets = lengths_to_offsets(lengths)

        self._rows = np.zeros((n_blocks * BLOCK_SIZE, n_common), np.float32)
        self.maxima, norms = np.zeros((n_common, n_blocks), np.float32), np.zeros(
            len(self._rows)
        )
        cells = np.empty(offsets[-1], np.min_scalar_type(len(norms)))
        weights = np.empty(offsets[-1], np.float32)
        write_offsets = offsets[:-1].copy()
        start = 0
        for shard in map(dict, shards):
            stop = start + len(shard["rows"])
            self._rows[start:stop], norms[start:stop] = shard["rows"], shard["norms"]
            self.maxima[:, start // BLOCK_SIZE : stop // BLOCK_SIZE] = shard["maxima"].T
            indices = concat_ranges(write_offsets[shard["terms"]], shard["lengths"])
            blocks, slots = np.divmod(start + shard["owners"].astype(int), BLOCK_SIZE)
            cells[indices], weights[indices] = (
                slots * n_blocks + blocks,
                shard["weights"],
            )
            write_offsets[shard["terms"]] += shard["lengths"]
            start = stop
        margin = 1 + (n_common + 4) * _FLOAT32_EPS
        self.maxima *= margin
        self._norms = np.ascontiguousarray(
            norms.reshape(-1, BLOCK_SIZE).T * margin, np.float32
        )
        self._cells, self._weights = cells, weights

    def sum_postings(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute every vector's inner product over ``terms``, which must exclude common terms."""
        starts = self._offsets[terms]
        stops = self._offsets[terms + 1]
        slices = list(map(slice, starts.tolist(), stops.tolist()))
        lengths = stops - starts
        scores = np.zeros(self._norms.size)
        for start, stop in pairwise(
            run_offsets(lengths.cumsum() // _POSTINGS_BATCH_SIZE).tolist()
        ):
            products = weights[start:stop].repeat(lengths[start:stop])
            products *= _concat_slices(self._weights, slices[start:stop])
            np.add.at(
                scores,
                _concat_slices(self._cells, slices[start:stop]).astype(np.intp),
                products,
            )
        return scores.reshape(self._norms.shape)

    def complete(
        self,
        query: np.ndarray,
        sparse_scores: np.ndarray,
        block_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fully score the top-k candidates by adding the common terms, weighted by ``query``."""
        n_blocks, ids, scores = len(block_bounds), [], []

        def score_batch(cells: np.ndarray) -> float:
            slots, blocks = np.divmod(cells, n_blocks)
            ids.append(blocks * BLOCK_SIZE + slots)
            scores.append(
                sparse_scores.take(cells)
                + self._rows.take(ids[-1], 0).astype(float) @ query
            )
            return _kth_highest(np.concatenate(scores), k)

        bounds = self._norms * np.float32(np.sqrt(query @ query))
        bounds = np.minimum(bounds, block_bounds, out=bounds).astype(float)
        bounds += sparse_scores
        seeds = np.flatnonzero(
            sparse_scores >= _kth_highest(sparse_scores.max(axis=0), 2 * k)
        )
        threshold = score_batch(seeds)
        batch_size = _INITIAL_BATCH_SIZE
        bounds.put(seeds, 0)
        candidates = np.flatnonzero(bounds >= threshold)
        while len(candidates):
            candidate_bounds = bounds.take(candidates)
            in_batch = candidate_bounds >= _kth_highest(candidate_bounds, batch_size)
            threshold = score_batch(candidates[in_batch])
            batch_size = 2 * batch_size
            candidates = candidates[~in_batch & (candidate_bounds >= threshold)]
        return np.concatenate(ids), np.concatenate(scores)


def _concat_slices(values: np.ndarray, slices: list[slice]) -> np.ndarray:
    """Concatenate slices of ``values``. Faster than NumPy's built-ins for many short slices."""
    view = memoryview(values)
    return np.frombuffer(b"".join([view[span] for span in slices]), values.dtype)


def _kth_highest(values: np.ndarray, k: int) -> float:
    """Return the k-th highest value, or the smallest normal float if fewer than k are positive."""
    return max(
        np.partition(values, -k)[-k] if len(values) >= k else 0, np.finfo(float).tiny
    )
