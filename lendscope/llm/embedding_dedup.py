"""Near-duplicate detection by random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Each vector gets one sign-bit signature per hash table, and exact duplicates are merged. Buckets are
built from the signatures alone; vectors are joined in only for buckets that can contain a new edge.
Large buckets are split into tiles and compared across many tasks. Tiles emit edge counts and a
spanning forest, never the matching pairs themselves.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import (
    to_list_array,
    list_lengths,
    iter_matrices_by_length,
    lengths_to_offsets,
)
from lendscope.llm.components import label_components, union_edges
from lendscope.llm.skew import join_skewed_groups
from lendscope.llm.tasks import Columns, map_groups, with_computed_columns
from lendscope.storage.workspace import materialize, release

TILE_VECTORS = 1024

_BUCKET_KEY = ["group", "table", "signature"]

# A sketch of additional sign bits separates most random collisions from near-duplicates. It gets
# this fraction of the false-negative budget, and the hash tables get the rest.
_SKETCH_BITS = 63
_SKETCH_MISS_FRACTION = 0.01


@dataclass(frozen=True)
class Hyperplanes:
    """Seeded random hyperplanes through the origin, grouped into LSH tables."""

    n_tables: int
    n_bits: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_prob: float, seed: int
    ) -> "Hyperplanes":
        """Choose enough bits for mostly singleton buckets and enough tables for the target recall."""
        n_bits = max(12, n_vectors.bit_length() + 2)
        table_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
        return cls(
            math.ceil(math.log(miss_prob, table_miss_prob)) if table_miss_prob else 1,
            n_bits,
            seed,
        )

    def max_distance(self, threshold: float, miss_prob: float) -> int:
        """Return the Hamming distance cutoff for one table's signatures.

        A pair with cosine similarity ``threshold`` exceeds it with probability at most ``miss_prob``.
        """
        n, p = self.n_bits, math.acos(threshold) / math.pi
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return next(k for k in range(n + 1) if sum(pmf[k + 1 :]) <= miss_prob)

    def signatures(self, vectors: pa.ListArray) -> np.ndarray:
        """Return one row per vector, with its sign bits for each table packed into an integer."""
        signatures = np.empty((len(vectors), self.n_tables), np.int64)
        for row_indices, matrix in iter_matrices_by_length(vectors):
            signs = matrix @ _generate_hyperplane_normals(self, matrix.shape[1]) > 0
            signs_by_table = signs.reshape(len(row_indices), self.n_tables, self.n_bits)
            signatures[row_indices] = np.einsum(
                "vtb,b->vt", signs_by_table, 1 << np.arange(self.n_bits)
            )
        return signatures


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_prob: float = 1e-4,
    tile_vectors: int = TILE_VECTORS,
    seed: int = 0,
    use_sketch: bool = True,
) -> DataFrame:
    """Cluster embeddings by linking rows whose cosine similarity is at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label``. Returns, for each row, ``vec_id``, ``n_links``
    (the number of other rows linked directly), ``component_id`` (the smallest id in its connected
    component) and ``kept``. Pairs below the threshold are never linked. A pair exactly at it is
    missed with probability ``miss_prob`` at any input size, and more similar pairs less often.
    With ``use_sketch``, 1% of that budget is spent on pruning two-vector buckets by sketch distance
    before their vectors are joined in. Without it, every pair in a bucket is compared exactly.

    Only vectors with the same length and the same non-null label are compared. A vector that is
    null, empty or zero, or has a null or non-finite component, is never linked. Repeated rows are
    treated as exact duplicates, and a null id is never the minimum. Other columns are ignored, and
    empty input gives empty output.
    """
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    is_valid = F.col("label").isNotNull() & squared_norm.between(
        math.ulp(0), np.finfo(float).max
    )
    digest = F.struct(
        F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")
    )
    hashed_df = vectors.select(
        "vec_id",
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("group"),
        # Match the type read back from a materialized table, so joining to one avoids a reshuffle.
        F.when(is_valid, digest)
        .cast("struct<high: bigint, low: bigint>")
        .alias("digest"),
    )
    valid_df = hashed_df.filter(F.col("digest").isNotNull())
    sketch_miss_prob = miss_prob * _SKETCH_MISS_FRACTION if use_sketch else 0.0
    planes = Hyperplanes.sized_for(
        vectors.count(), threshold, miss_prob - sketch_miss_prob, seed
    )
    sketch = Hyperplanes(1, _SKETCH_BITS, seed + 1)
    signature_fn = partial(_compute_signatures, planes=planes, sketch=sketch)
    nodes = materialize(
        with_computed_columns(
            valid_df,
            "embedding",
            signature_fn,
            "signatures array<bigint>, sketch bigint",
        )
        .groupBy("digest", "group")
        .agg(
            F.min("vec_id").alias("member"),
            F.count("*").alias("copies"),
            *(F.min(name).alias(name) for name in ("signatures", "sketch")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    entries, bucket_sizes = _find_colliding_buckets(nodes)
    max_distance = (
        sketch.max_distance(threshold, sketch_miss_prob) if use_sketch else _SKETCH_BITS
    )
    candidates = _prune_buckets(entries, bucket_sizes, max_distance)
    distinct_vectors = valid_df.groupBy("digest").agg(
        F.first("embedding").alias("embedding")
    )
    edges = materialize(
        map_groups(
            _assign_tiles(
                candidates.join(distinct_vectors, "digest").drop("digest"), tile_vectors
            ),
            [*_BUCKET_KEY, "first_chunk", "second_chunk"],
            partial(_compare_tiles, planes=planes, threshold=threshold),
            "node bigint, neighbour bigint, n_links bigint",
        )
    )
    release(entries, bucket_sizes)
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = label_components(
        nodes.select("node", "member", "digest", "copies"), edges
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    component_id = F.coalesce("least", "vec_id")
    digests = materialize(hashed_df.select("vec_id", "digest"))
    return join_skewed_groups(
        digests, components.join(degrees, "node", "left"), ["digest"], "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.equal_null("vec_id", component_id).alias("kept"),
    )


@lru_cache(maxsize=8)
def _generate_hyperplane_normals(planes: Hyperplanes, dim: int) -> np.ndarray:
    shape = (dim, planes.n_tables * planes.n_bits)
    return np.random.default_rng(planes.seed).standard_normal(shape)


def _compute_signatures(
    vectors: pa.ListArray, planes: Hyperplanes, sketch: Hyperplanes
) -> Columns:
    offsets = np.arange(len(vectors) + 1) * planes.n_tables
    return (
        to_list_array(offsets, planes.signatures(vectors).ravel()),
        sketch.signatures(vectors).ravel(),
    )


def _find_colliding_buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entries of multi-node buckets, and those buckets, both with the bucket ``count``."""
    entries = nodes.select(
        "node", "group", F.posexplode("signatures").alias("table", "signature")
    )
    bucket_sizes = materialize(
        entries.groupBy(_BUCKET_KEY).count().filter(F.col("count") > 1)
    )
    collisions = join_skewed_groups(
        entries, bucket_sizes, _BUCKET_KEY, sizes=bucket_sizes
    )
    node_attributes = nodes.select("node", "digest", "copies", "sketch")
    return materialize(collisions.join(node_attributes, "node")), bucket_sizes


def _prune_buckets(
    entries: DataFrame, bucket_sizes: DataFrame, max_distance: int
) -> DataFrame:
    """Drop two-node buckets with distant sketches, and duplicates of an earlier table's bucket."""
    buckets = entries.groupBy(*_BUCKET_KEY, "count").agg(
        F.min("node").alias("least_node"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.bit_count(F.bit_xor("sketch")).alias("distance"),
    )
    unique_buckets = (
        buckets.filter((F.col("count") > 2) | (F.col("distance") <= max_distance))
        .groupBy("least_node", "members")
        .agg(F.min(F.struct(*_BUCKET_KEY)).alias("bucket"))
    )
    return join_skewed_groups(
        entries.drop("sketch"),
        unique_buckets.select("bucket.*"),
        _BUCKET_KEY,
        "semi",
        bucket_sizes,
    )


def _assign_tiles(entries: DataFrame, tile_vectors: int) -> DataFrame:
    """Split buckets into chunks and replicate each entry to every tile (chunk pair) it belongs to."""
    n_chunks = F.ceil(F.col("count") / tile_vectors)
    return (
        entries.withColumn("chunk", F.pmod(F.xxhash64("node"), n_chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
        .withColumn("first_chunk", F.least("chunk", "other"))
        .withColumn("second_chunk", F.greatest("chunk", "other"))
        .drop("count", "other")
    )


def _compare_tiles(
    tiles: pa.RecordBatch, offsets: np.ndarray, planes: Hyperplanes, threshold: float
) -> Columns:
    """Return each linked node with its union-find root and its number of linked rows, per tile."""
    nodes, copies, tables, chunks, first_chunks, second_chunks = (
        tiles[name].to_numpy()
        for name in ("node", "copies", "table", "chunk", "first_chunk", "second_chunk")
    )
    values = tiles["embedding"].flatten().to_numpy().astype(float, copy=False)
    value_offsets = lengths_to_offsets(list_lengths(tiles["embedding"]))
    signatures = planes.signatures(tiles["embedding"])
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for start, stop in pairwise(offsets):
        matrix = values[value_offsets[start] : value_offsets[stop]].reshape(
            stop - start, -1
        )
        squared_norms = np.einsum("vd,vd->v", matrix, matrix)
        left = np.flatnonzero(chunks[start:stop] == first_chunks[start])
        right = np.flatnonzero(chunks[start:stop] == second_chunks[start])
        norm_products = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        adjacency = matrix[left] @ matrix[right].T / norm_products >= threshold
        if first_chunks[start] == second_chunks[start]:
            adjacency &= left[:, None] < right
        if not adjacency.any():
            continue
        # Count each pair only in the first table where it collides, to avoid double counting.
        for earlier_signatures in signatures[start:stop, : tables[start]].T:
            adjacency &= earlier_signatures[left, None] != earlier_signatures[right]
        n_links[start + left] += adjacency @ copies[start + right]
        n_links[start + right] += copies[start + left] @ adjacency
        rows, columns = np.nonzero(adjacency)
        roots[start:stop] = start + union_edges(
            np.arange(stop - start), left[rows], right[columns]
        )
    return [column[n_links > 0] for column in (nodes, nodes[roots], n_links)]
