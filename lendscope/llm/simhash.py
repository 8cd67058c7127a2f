"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their Hamming distance. A table of distances to many pivots therefore prunes most
pairs, and only the remaining candidates are verified.

Pivot distances cluster too tightly to serve as partition keys, so fingerprints are bucketed by bit
mask instead: two that differ in at most d bits match on at least one of any d + 1 disjoint sets of
bits. Oversized buckets are split recursively in the same way, which bounds the group size in each
task without losing any edges.
"""

from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import lengths_to_row_indices, splitmix64
from lendscope.llm.components import label_components, union_edges
from lendscope.llm.skew import join_skewed_groups
from lendscope.llm.tasks import Columns, map_groups, with_computed_columns
from lendscope.llm.texts import document_key, with_documents
from lendscope.operators.joins import broadcast_if_small
from lendscope.storage.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 2048

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_PIVOTS = splitmix64(np.arange(1, 25))
_BUCKET_KEY = ["mask", "bits"]


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with a 64-bit SimHash ``fingerprint`` of the full text.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes. Text shorter than a shingle is treated as a single
    shingle. Text that is null or has no words gets fingerprint 0.
    """
    binary_df = docs.withColumn(
        "text", F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    )

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ]

    return with_computed_columns(
        binary_df, "text", compute_fingerprints, "fingerprint bigint"
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum non-null id in the connected component. Null and empty texts
    share fingerprint 0 and are matched like any other text. Duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    )
    groups = group_fingerprints(fingerprints, F.col("doc_id"), max_distance)
    labels = groups.select("fingerprint", F.col("least").alias("component_id"))
    return join_skewed_groups(fingerprints, labels, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, chosen by minimum id, with all its columns."""
    keyed_df = docs.select(document_key().alias("key"), "text")
    member = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    groups = group_fingerprints(
        with_fingerprints(keyed_df, shingle_words), member, max_distance
    )
    canonical_keys = groups.filter(F.col("member") == F.col("least")).select(
        "member.key"
    )
    return with_documents(canonical_keys, docs, document_key()).select("doc.*")


def group_fingerprints(
    fingerprints: DataFrame,
    member: Column,
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group fingerprints into connected components.

    Return each distinct ``fingerprint``, its minimum ``member``, and the minimum member of its
    component as ``least``.
    """
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(member).alias("member")
        )
    )
    # A bucket needs more than 2^d fingerprints to guarantee enough varying bits for a split.
    buckets = _assign_buckets(
        nodes, max_distance + 1, max(bucket_size, 2**max_distance)
    )
    find_edges = partial(_link_buckets, max_distance=max_distance)
    edges = map_groups(
        buckets, _BUCKET_KEY, find_edges, "node bigint, neighbour bigint"
    )
    return label_components(nodes, edges).withColumnRenamed("node", "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), "big", signed=True)


def _assign_buckets(nodes: DataFrame, n_masks: int, bucket_size: int) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every near-duplicate pair shares one."""
    masks = (
        nodes.sparkSession.range(1)
        .select(_build_masks(F.lit(-1).cast("bigint"), n_masks))
        .first()[0]
    )
    entries = nodes.select(
        "node", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    completed_dfs = []
    while True:
        entries = entries.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))
        varying_bits = F.bit_or("node").bitwiseXOR(F.bit_and("node"))
        oversized_df = materialize(
            entries.groupBy(_BUCKET_KEY)
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(F.col("size") > bucket_size)
            .select(
                *_BUCKET_KEY, _build_masks(F.col("varying"), n_masks).alias("masks")
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, entries)
        oversized_df = broadcast_if_small(oversized_df)
        completed_dfs.append(entries.join(oversized_df, _BUCKET_KEY, "anti"))
        split_df = entries.join(oversized_df, _BUCKET_KEY).select(
            "node", F.explode("masks").alias("mask")
        )
        entries = materialize(split_df.distinct())


def _build_masks(varying_bits: Column, n_masks: int) -> Column:
    """Build masks that each cover all constant bits and a round-robin share of the varying bits."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(varying_bits, pos) == 1
    )
    one = F.lit(1).cast("bigint")
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_masks - 1)),
        lambda mask_idx: F.aggregate(
            F.filter(positions, lambda _, i: i % n_masks == mask_idx),
            F.bitwise_not(varying_bits),
            lambda mask, pos: mask.bitwiseOR(F.call_function("shiftleft", one, pos)),
        ),
    )


def _link_buckets(
    entries: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Columns:
    """Return a spanning forest of the near-duplicate graph within each bucket.

    Each bucket is sorted by distance to the first pivot. Each vectorized pass compares entries
    ``gap`` positions apart, stopping once the first pivot alone rules out every pair.
    """
    fingerprints = entries["node"].to_numpy().view(np.uint64)
    sort_keys = lengths_to_row_indices(np.diff(offsets)) * 256 + np.bitwise_count(
        fingerprints ^ _PIVOTS[0]
    )
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    sort_keys = sort_keys[order]
    pivot_distances = np.bitwise_count(fingerprints ^ _PIVOTS[:, None]).astype(np.int8)
    roots = np.arange(len(fingerprints))
    for gap in count(1):
        in_range = sort_keys[gap:] - sort_keys[:-gap] <= max_distance
        if not in_range.any():
            break
        lower_bounds = np.abs(pivot_distances[:, gap:] - pivot_distances[:, :-gap]).max(
            axis=0
        )
        candidates = np.flatnonzero(in_range & (lower_bounds <= max_distance))
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + gap]
        )
        matches = candidates[distances <= max_distance]
        roots = union_edges(roots, matches, matches + gap)
    nodes = fingerprints.view(np.int64)
    has_parent = roots != np.arange(len(fingerprints))
    return nodes[has_parent], nodes[roots[has_parent]]
