"""Exact top-k inner product search over a vector-approximation file (VA-file; Weber et al., 1998).

The VA-file stores one byte per component: the index of its grid cell. Scanning the cells gives
bounds on every score. Exact vectors are then read in descending order of upper bound, until no
remaining candidate can reach the k-th score. The file is split into blocks, each with its own grid
and exact vectors. A task searches one shard (a partition of the blocks) for one lane (a partition
of the queries). It keeps a running k-th score, which prunes most candidates in later blocks, and
emits at most k rows per query, however many near-duplicates the shard contains.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import update_top_k, iter_matrices_by_length
from lendscope.llm.tasks import Columns, map_batches, map_slices

QUERY_BLOCK_VALUES = 2**20
SHARD_BLOCKS = 32

_NUM_CELLS = 256
_QUERY_BATCH_SIZE = 128
_MAX_READ_BATCH_SIZE = 128

# Shard sizes vary, so run several tasks per core to balance the load.
_TASKS_PER_CORE = 3

# Bounds are computed in doubles and widened by this relative tolerance to cover rounding error.
_ROUNDING_TOLERANCE = 1e-11
_NO_SCORE = -np.iinfo(np.int64).max

_VA_FILE_SCHEMA = (
    "dim int, ids array<bigint>, low array<bigint>, width array<bigint>, "
    "cells binary, exact binary, exact_type string"
)
_MATCHES_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score bigint"
_SEARCH_GROUP_KEY = ("dim", "lane", "shard")

# The running top-k scores and their vector ids, each with one row per query.
TopKResults = tuple[np.ndarray, np.ndarray]


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each ``vec_id`` and its ``embedding`` quantized to a ``vector`` by floor(scale * x).

    Rows are dropped if the id or the embedding is null, or a component is null or not finite.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def build_va_file(vectors: DataFrame) -> DataFrame:
    """Index every ``vec_id`` and integer ``vector`` without a shuffle, one output row per block."""
    return map_slices(
        vectors.select("vec_id", "vector"), _index_blocks, _VA_FILE_SCHEMA
    )


def top_k(
    queries: DataFrame,
    va_file: DataFrame,
    k: int = 10,
    query_block_values: int = QUERY_BLOCK_VALUES,
    blocks_per_shard: int = SHARD_BLOCKS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``vec_id`` and ``vector``. Materialize ``va_file`` first, as it is read twice.
    Neither side is broadcast: each lane of about ``query_block_values`` components is paired with
    each shard of about ``blocks_per_shard`` blocks, or fewer if cores would otherwise be idle.
    Neither setting affects the result.

    Ties go to the smaller ``vec_id``. A query is compared only with vectors of the same dimension,
    excluding those with its own id. Queries are deduplicated, but indexed rows are not. The result
    is empty if either input is empty. The job fails if a score could overflow 64 bits.
    """
    n_blocks = max(1, va_file.count())
    (n_values,) = queries.agg(F.sum(F.size("vector") + 1)).first()
    n_lanes = math.ceil((n_values or 1) / query_block_values)
    min_tasks = _TASKS_PER_CORE * va_file.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(
        max(n_blocks / blocks_per_shard, min(n_blocks, min_tasks / n_lanes))
    )

    query_hash = F.xxhash64("vec_id", "vector")
    query_blocks = (
        queries.select("vec_id", "vector")
        .groupBy(
            F.size("vector").alias("dim"), F.pmod(query_hash, n_lanes).alias("lane")
        )
        .agg(
            F.collect_set(F.struct("vec_id", query_hash.alias("hash"), "vector")).alias(
                "queries"
            )
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    )
    blocks = va_file.withColumn(
        "shard", F.pmod(F.xxhash64("ids"), n_shards)
    ).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))))
    partition_id = (F.col("lane") * n_shards + F.col("shard")).cast("int")
    search_groups = (
        blocks.unionByName(query_blocks, allowMissingColumns=True)
        .repartitionById(n_lanes * n_shards, partition_id)
        .sortWithinPartitions(*_SEARCH_GROUP_KEY, F.col("queries").isNull())
    )
    matches = map_batches(search_groups, partial(_search_shards, k=k), _MATCHES_SCHEMA)
    by_score = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(by_score))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class VaBlock:
    """A block of same-dimension vectors. Cell ``c`` spans ``width`` from ``low + c * width``."""

    ids: np.ndarray
    low: np.ndarray
    width: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "VaBlock":
        """Build a block by quantizing each component on a uniform grid over its range."""
        low = vectors.min(axis=0)
        width = (vectors.max(axis=0) - low) // _NUM_CELLS + 1
        min_dtype = np.min_scalar_type(
            min(vectors.min(initial=-1), ~vectors.max(initial=0))
        )
        cells = ((vectors - low) // width).astype(np.uint8)
        return cls(ids, low, width, cells, vectors.astype(min_dtype))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        best: TopKResults | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k scores and ids, and the number of exact vectors read.

        If given, ``best`` holds the results from earlier blocks and is updated in place.
        """
        best = best or _init_top_k(len(queries), k)
        query_idx, vec_idx, bounds = self._scan(
            query_ids, queries.astype(float), k, best[0][:, -1]
        )
        cursors = np.searchsorted(query_idx, np.arange(len(queries)))
        ends = np.append(cursors[1:], len(query_idx))
        active = np.flatnonzero(cursors < ends)
        batch_size = k
        n_read = 0
        while len(active):
            offsets = cursors[active, None] + np.arange(batch_size)
            in_range = offsets < ends[active, None]
            read_idx = vec_idx[np.where(in_range, offsets, 0)]
            scores = np.einsum("qd,qcd->qc", queries[active], self.exact[read_idx])
            update_top_k(
                best, active, np.where(in_range, scores, _NO_SCORE), self.ids[read_idx]
            )
            cursors[active] += batch_size
            active = active[cursors[active] < ends[active]]
            active = active[bounds[cursors[active]] >= best[0][active, -1]]
            batch_size = min(2 * batch_size, _MAX_READ_BATCH_SIZE)
            n_read = n_read + in_range.sum()
        return *best, n_read

    def _scan(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, kth_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector index and upper bound of each top-k candidate.

        Candidates are vectors that can reach the k-th score, sorted by query and descending bound.
        A query with no k-th score yet uses its k-th lower bound in this block as the threshold.
        """
        magnitude = np.abs(queries) @ (
            np.abs(self.low * 1.0) + self.width * float(_NUM_CELLS)
        )
        if magnitude.max() >= -_NO_SCORE:
            raise OverflowError("inner products of these vectors may not fit 64 bits")
        max_error = (
            np.abs(queries) @ (self.width - 1) / 2 + _ROUNDING_TOLERANCE * magnitude
        )
        estimates = (queries * self.width) @ self.cells.T
        estimates += (queries @ (self.low + (self.width - 1) / 2))[:, None]
        estimates[query_ids[:, None] == self.ids] = -np.inf

        kth = min(k, len(self.ids))
        is_unset = kth_scores == _NO_SCORE
        threshold = kth_scores.astype(float)
        threshold[is_unset] = (
            np.partition(estimates[is_unset], -kth)[:, -kth] - max_error[is_unset]
        )
        min_estimate = np.maximum(threshold - max_error, np.finfo(float).min)
        query_idx, vec_idx = np.nonzero(estimates >= min_estimate[:, None])
        upper_bounds = estimates[query_idx, vec_idx] + max_error[query_idx]
        order = np.lexsort((-upper_bounds, query_idx))
        return query_idx, vec_idx[order], upper_bounds[order]


def _init_top_k(n_queries: int, k: int) -> TopKResults:
    return np.full((n_queries, k), _NO_SCORE), np.zeros((n_queries, k), np.int64)


def _index_blocks(ids: pa.Array, vectors: pa.ListArray) -> Columns:
    rows = []
    for row_idx, matrix in iter_matrices_by_length(vectors):
        block = VaBlock.build(ids.to_numpy()[row_idx], matrix)
        serialized = (
            block.cells.tobytes(),
            block.exact.tobytes(),
            block.exact.dtype.str,
        )
        rows.append((matrix.shape[1], block.ids, block.low, block.width, *serialized))
    return list(zip(*rows))


def _read_block(row: pa.StructScalar) -> VaBlock:
    ids, low, width = (row[name].values.to_numpy() for name in ("ids", "low", "width"))
    cells = np.frombuffer(row["cells"].as_py(), np.uint8).reshape(len(ids), len(low))
    exact = np.frombuffer(row["exact"].as_py(), row["exact_type"].as_py()).reshape(
        cells.shape
    )
    return VaBlock(ids, low, width, cells.astype(float), exact)


def _search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Search each (dim, lane, shard) group that has queries. They must precede its block rows."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, group in groupby(
        rows, lambda row: [row[name].as_py() for name in _SEARCH_GROUP_KEY]
    ):
        if (query_block := next(group)["queries"]).is_valid:
            yield _search_shard(query_block.values, map(_read_block, group), k)


def _search_shard(
    query_block: pa.StructArray, blocks: Iterator[VaBlock], k: int
) -> Columns:
    query_ids, hashes, vectors = query_block.flatten()
    ((_, queries),) = iter_matrices_by_length(vectors)
    scores, ids = _init_top_k(len(queries), k)
    for block in blocks:
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            rows = slice(start, start + _QUERY_BATCH_SIZE)
            block.search(
                query_ids[rows].to_numpy(), queries[rows], k, (scores[rows], ids[rows])
            )
    has_match = scores > _NO_SCORE
    query_idx = np.nonzero(has_match)[0]
    return (
        query_ids.take(query_idx),
        hashes.take(query_idx),
        ids[has_match],
        scores[has_match],
    )
