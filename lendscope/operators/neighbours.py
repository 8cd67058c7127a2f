"""Approximate nearest neighbour search over sparse vectors by cosine similarity.

Sorting by weighted MinHash tends to place similar vectors close together. Each ordering is split by
rank into equal-sized blocks, and vectors are compared only within their block, so duplicate vectors
do not increase its cost. A sample of probe vectors is compared with all others to get the ground
truth, and orderings are added until the probes' matches reach the target accuracy. Orderings,
blocks and probes depend only on the data.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.ranking import top_rows
from lendscope.storage.workspace import materialize, release

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_VECTORS = 1024
_NUM_PROBES = 1000
_NUM_MINHASHES = 6
_ORDERS_PER_PASS = 4

_MATCHES_SCHEMA = "id string, neighbour string, similarity double"


def find_nearest_neighbours(
    vectors: DataFrame, count: int, tolerance: float = 0.02, min_recall: float = 0.97
) -> DataFrame:
    """Return ``count`` neighbours per ``id`` (all if fewer exist) with exact cosine similarities.

    ``vectors`` must have a unique string ``id`` and a non-empty ``vector`` that maps coordinate
    names to positive numbers. The search stops when a ``min_recall`` fraction of the probes'
    matches is within ``tolerance`` of the ground truth at the same rank (``place``). Recall over
    all ids may differ slightly from this estimate.
    """
    normalized = materialize(_normalize_vectors(vectors))
    n_vectors = normalized.count()
    n_blocks = math.ceil(n_vectors / max(_BLOCK_VECTORS, 2 * (count + 1)))
    ground_truth = materialize(_compute_ground_truth(normalized, count))
    is_close = F.coalesce(
        F.col("similarity") >= F.col("true_best") - tolerance, F.lit(False)
    )

    top_k = normalized.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    recall = 0
    n_orderings = 0
    while n_vectors > 1 and recall < min_recall:
        entries = materialize(
            _sort_by_minhash(
                normalized, range(n_orderings, n_orderings + _ORDERS_PER_PASS)
            )
        )
        matches = (
            _with_rank(entries)
            .withColumn("block", F.floor((F.col("rank") + 0.5) * n_blocks / n_vectors))
            .groupBy("block")
            .applyInArrow(lambda block: _search_block(block, count), _MATCHES_SCHEMA)
        )
        previous = top_k
        top_k = materialize(
            _select_top_matches(top_k.select(matches.columns).union(matches), count)
        )
        release(previous, entries)
        probe_matches = ground_truth.join(top_k, ["id", "place"], "left")
        (recall,) = probe_matches.agg(F.avg(is_close.cast("int"))).first()
        n_orderings += _ORDERS_PER_PASS
    return top_k if n_orderings else top_k.withColumn("place", F.lit(1))


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Convert each vector to hashed ``axes`` and L2-normalized ``weights``, largest first."""
    entries = F.transform(
        F.map_entries("vector"),
        lambda pair: F.struct(
            pair["value"].alias("size"), F.xxhash64(pair["key"]).alias("axis")
        ),
    )
    squared_norm = F.aggregate("entries.size", F.lit(0.0), lambda acc, x: acc + x * x)
    with_norm = (
        vectors.dropna(subset="id")
        .select("id", F.sort_array(entries, asc=False).alias("entries"))
        .withColumn("length", F.sqrt(squared_norm))
    )
    weights = F.transform("entries.size", lambda value: value / F.col("length"))
    return with_norm.select(
        "id", F.col("entries.axis").alias("axes"), weights.alias("weights")
    )


def _compute_ground_truth(vectors: DataFrame, count: int) -> DataFrame:
    """Compute each probe's ``true_best`` similarity at each ``place`` in one brute-force scan."""
    probes = vectors.orderBy(F.xxhash64("id")).limit(_NUM_PROBES).toArrow()
    matches = vectors.mapInArrow(
        partial(_search_all, probes=probes, count=count), _MATCHES_SCHEMA
    )
    ranked = top_rows(matches, ["id"], [F.desc("similarity")], count)
    return ranked.select("id", "place", F.col("similarity").alias("true_best"))


def _sort_by_minhash(vectors: DataFrame, seeds: range) -> DataFrame:
    """Sort the vectors once per seed, adding a ``position`` that encodes partition ID and offset.

    A random projection breaks MinHash ties, keeping vectors with similar weights close together.
    """

    def uniform_hash(axis: Column, hash_index: int) -> Column:
        return F.xxhash64("seed", F.lit(hash_index), axis) / 2.0**64 + 0.5

    def min_hash(hash_index: int) -> Column:
        def sampling_key(axis: Column, weight: Column) -> Column:
            return F.struct(
                F.try_divide(weight**2, -F.log(uniform_hash(axis, hash_index))),
                axis.alias("axis"),
            )

        return F.array_max(F.zip_with("axes", "weights", sampling_key))["axis"]

    terms = F.zip_with(
        "axes", "weights", lambda axis, weight: weight * (uniform_hash(axis, -1) - 0.5)
    )
    sort_key = F.struct(
        *map(min_hash, range(_NUM_MINHASHES)),
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term),
        F.xxhash64("seed", "id"),
    )
    return (
        vectors.withColumn("seed", F.explode(F.lit(list(seeds))))
        .withColumn("key", sort_key)
        .orderBy("seed", "key")
        .select(*vectors.columns, F.monotonically_increasing_id().alias("position"))
    )


def _with_rank(entries: DataFrame) -> DataFrame:
    """Convert positions to zero-based global ranks that are independent of partition boundaries."""
    entries = entries.withColumn("part", F.shiftright("position", 33))
    partition_stats = entries.groupBy("part").agg(
        F.count("*").alias("size"), F.min("position").alias("first")
    )
    offset = F.sum("size").over(Window.orderBy("part")) - F.col("size") - F.col("first")
    offsets = broadcast_if_small(
        materialize(partition_stats.select("part", offset.alias("shift")))
    )
    return entries.join(offsets, "part").withColumn(
        "rank", F.col("position") + F.col("shift")
    )


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    # An id has at most ``count`` matches per ordering, so deduplication and ranking can share
    # one shuffle.
    deduplicated = (
        matches.repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_rows(
        deduplicated, ["id"], [F.desc("similarity"), F.asc("neighbour")], count
    )


def _search_block(block: pa.Table, count: int) -> pa.Table:
    block = block.sort_by("id")
    return _find_closest(block, block, count)


def _search_all(
    batches: Iterator[pa.RecordBatch], probes: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(4 * _BLOCK_VECTORS):
            yield from _find_closest(probes, pa.table(chunk), count).to_batches()


def _find_closest(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Return the ``count`` most similar candidates for each query, excluding self-matches."""
    axes = np.unique(
        np.concatenate(
            [_flatten_column(table, "axes") for table in (queries, candidates)]
        )
    )
    cosines = _to_dense_matrix(queries, axes) @ _to_dense_matrix(candidates, axes).T
    ids = pa.chunked_array(
        [*queries["id"].chunks, *candidates["id"].chunks]
    ).combine_chunks()
    id_codes = ids.dictionary_encode().indices.to_numpy()
    cosines[id_codes[: len(queries), None] == id_codes[len(queries) :]] = -np.inf

    count = min(count, len(candidates))
    row_idx = np.repeat(np.arange(len(queries)), count)
    col_idx = np.argpartition(-cosines, count - 1, axis=1)[:, :count].ravel()
    similarity = cosines[row_idx, col_idx].clip(max=1.0)
    matches = {
        "id": queries["id"].take(row_idx),
        "neighbour": candidates["id"].take(col_idx),
    }
    return pa.table({**matches, "similarity": similarity}).filter(similarity > -np.inf)


def _to_dense_matrix(table: pa.Table, axes: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(table), len(axes)))
    row_idx = table["axes"].combine_chunks().value_parent_indices().to_numpy()
    matrix[row_idx, np.searchsorted(axes, _flatten_column(table, "axes"))] = (
        _flatten_column(table, "weights")
    )
    return matrix


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()
