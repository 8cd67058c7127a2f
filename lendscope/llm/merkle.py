"""Merkle tree manifests for datasets, with inclusion proofs for documents.

Each source has a tree over its document digests, and a top tree combines the per-source roots
(subroots). Only every ``stride``-th level is persisted. To generate a proof, the intermediate
levels are recomputed within each aligned subtree on the leaf's path, keeping only the siblings.
Proofs are extended top-down, one subtree at a time, so a node never joins to more rows than it has
persisted descendants. All processing runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.scans import sum_before
from lendscope.storage import files
from lendscope.storage.workspace import materialize, release

# Forest names: the per-source trees, and the single top tree over their subroots.
_SOURCES, _TOP = "sources", "top"

# `position` is the node's index among the `width` nodes at its level of the tree.
_NODE_SCHEMA = "tree string, width bigint, position bigint, digest string"
_LEAF_METADATA_SCHEMAS = {
    _SOURCES: "source string, doc_id bigint",
    _TOP: "source_tree string",
}

# The left and right sibling digests at each level, ordered from leaf to root.
_PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"


@dataclass(frozen=True)
class Manifest:
    """The persisted levels of a dataset's Merkle trees. ``root`` is ``None`` if it is empty."""

    spark: SparkSession
    folder: str
    arity: int
    stride: int
    root: str | None
    # Highest persisted level of the per-source trees and of the top tree.
    heights: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a completed manifest written by ``build_manifest``."""
        return cls(spark, folder, **files.read_json(spark, f"{folder}/manifest.json"))

    @property
    def leaves(self) -> DataFrame:
        """One row per document: ``source``, ``doc_id``, per-source ``position`` and ``leaf``."""
        nodes = self.level(_SOURCES, 0)
        return nodes.select(
            "source", "doc_id", "position", F.col("digest").alias("leaf")
        )

    def level(self, forest: str, level: int) -> DataFrame:
        """Read the nodes of a persisted level. Shorter trees are represented by their roots."""
        schema = (
            _NODE_SCHEMA
            if level
            else f"{_NODE_SCHEMA}, {_LEAF_METADATA_SCHEMAS[forest]}"
        )
        return self.spark.read.schema(schema).parquet(self.path(forest, level))

    def path(self, forest: str, level: int) -> str:
        """Return the Parquet path of a persisted level."""
        return f"{self.folder}/{forest}/level-{level}"


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>`` (null: ``-``)."""
    string_cols = (
        (F.col(f) if isinstance(f, str) else f).cast("string") for f in fields
    )
    prefixed = (
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256)


def build_manifest(
    leaves: DataFrame, folder: str, arity: int = 3, stride: int = 4
) -> Manifest:
    """Build a manifest from ``source``, ``doc_id`` and ``leaf`` and write it to a new folder.

    Leaves are sorted by ID within each source. Each group of ``arity`` consecutive nodes (the last
    may be smaller) is replaced by the SHA-256 of its concatenated hex digests until one node
    remains. The subroots, ordered bytewise by source, are combined into the root in the same way.
    Every ``stride``-th level is persisted; ``stride`` does not affect the digests.

    Null sources are grouped into one source that sorts first. Null IDs also sort first, ties are
    broken by leaf digest, and duplicate rows produce duplicate leaves. A null leaf is treated as an
    empty string. Other columns are ignored. ``manifest.json`` is written last as the commit marker.
    """
    if arity < 2 or stride < 1:
        raise ValueError("arity must be at least 2, and stride at least 1")
    manifest = Manifest(leaves.sparkSession, folder, arity, stride, None, {})
    source = F.col("source").cast("string")
    documents = leaves.select(
        F.coalesce(F.concat(F.lit("+"), source), F.lit("")).alias("tree"),
        F.coalesce("leaf", F.lit("")).alias("digest"),
        source,
        F.col("doc_id").cast("bigint"),
    )
    heights = {
        _SOURCES: _build_tree_levels(
            manifest, _SOURCES, documents, ["doc_id", "digest"]
        )
    }
    subroots = manifest.level(_SOURCES, heights[_SOURCES]).select(
        F.lit("").alias("tree"), "digest", F.col("tree").alias("source_tree")
    )
    heights[_TOP] = _build_tree_levels(manifest, _TOP, subroots, ["source_tree"])
    (root,) = manifest.level(_TOP, heights[_TOP]).select("digest").first() or [None]
    metadata = {"arity": arity, "stride": stride, "root": root, "heights": heights}
    files.create_json(manifest.spark, f"{folder}/manifest.json", metadata)
    return replace(manifest, **metadata)


def extract_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Generate an inclusion proof for each document whose ``leaf`` appears in ``requests``.

    Returns ``source``, ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and the full request
    row as ``request``. A proof lists the ``left`` and ``right`` siblings at each level, from the
    leaf through the subroot to the root. Requests are deduplicated, and each occurrence of a
    duplicate leaf gets its own proof. Null or unmatched leaves produce no rows.
    """
    keyed_requests = requests.select(
        F.col("leaf").alias("digest"), F.struct("*").alias("request")
    )
    # Materialize first so that Spark can split the join when duplicate leaves cause skew.
    target_leaves = materialize(
        manifest.level(_SOURCES, 0).join(
            materialize(keyed_requests.distinct()), "digest"
        )
    )

    top_level = manifest.level(_TOP, manifest.heights[_TOP])
    root = top_level.select(
        "tree",
        F.col("digest").alias("root"),
        F.array().cast(_PROOF_TYPE).alias("proof"),
    )
    subroots = _extend_proofs(manifest, _TOP, root, manifest.level(_TOP, 0)).select(
        F.col("source_tree").alias("tree"),
        F.col("digest").alias("subroot"),
        "root",
        "proof",
    )
    return _extend_proofs(manifest, _SOURCES, subroots, target_leaves).select(
        "source",
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        "request",
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the root from a leaf and proof. It matches the manifest only if both are valid."""

    def hash_with_siblings(node: Column, siblings: Column) -> Column:
        return _hash_nodes(F.concat(siblings["left"], F.array(node), siblings["right"]))

    return F.aggregate(proof, leaf, hash_with_siblings)


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered by level, then left to right."""
    return _hash_nodes(
        F.flatten(F.transform(proof, lambda s: F.concat(s["left"], s["right"])))
    )


def _build_tree_levels(
    manifest: Manifest, forest: str, leaves: DataFrame, order: Sequence[str]
) -> int:
    """Write a forest's levels until each tree is reduced to its root, and return the top level."""
    max_width = _write_indexed_leaves(leaves, order, manifest.path(forest, 0))
    level = 0
    while manifest.arity**level < max_width:
        subtrees = _group_subtrees(manifest, manifest.level(forest, level))
        level += manifest.stride
        subtrees.withColumn("levels", _rebuild_subtree_levels(manifest)).select(
            "tree",
            (
                _ancestor_position(F.col("width") - 1, manifest, manifest.stride) + 1
            ).alias("width"),
            F.col("parent").alias("position"),
            F.element_at("levels", -1)[0].alias("digest"),
        ).write.parquet(manifest.path(forest, level))
    return level


def _write_indexed_leaves(leaves: DataFrame, order: Sequence[str], path: str) -> int:
    """Write the leaves with their positions and return the maximum tree width.

    Leaves are range-partitioned and sorted within partitions, so only the partition row counts need
    a running sum per tree. A row ID is the final sort key, which spreads duplicate rows across
    partitions to avoid skew.
    """
    sort_keys = ["tree", *order, "row"]
    unsorted = materialize(leaves.withColumn("row", F.monotonically_increasing_id()))
    partitioned = unsorted.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    index_cols = {
        "range": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(index_cols))

    tree_window = Window.partitionBy("tree")
    row_counts = indexed.groupBy("tree", "range").agg(
        F.min("row").alias("low"), F.count("*").alias("n")
    )
    offset = sum_before("n", tree_window.orderBy("range")) - F.col("low")
    range_offsets = materialize(
        row_counts.withColumns({"shift": offset, "width": F.sum("n").over(tree_window)})
    )
    indexed.join(broadcast_if_small(range_offsets), ["tree", "range"]).select(
        *leaves.columns, "width", (F.col("row") + F.col("shift")).alias("position")
    ).write.parquet(path)
    (max_width,) = range_offsets.agg(F.max("width")).first()
    release(unsorted, indexed, range_offsets)
    return max_width or 0


def _extend_proofs(
    manifest: Manifest, forest: str, roots: DataFrame, target_leaves: DataFrame
) -> DataFrame:
    """Attach the root's columns to each target leaf, extending ``proof`` down to that leaf."""
    join_keys = ["tree", "parent"]
    paths = roots.withColumn("position", F.lit(0).cast("bigint"))

    def get_path_nodes(level: int) -> DataFrame:
        if not level:
            return target_leaves.drop("width")
        position = _ancestor_position(F.col("position"), manifest, level)
        return target_leaves.select("tree", position.alias("position")).distinct()

    for level in reversed(range(0, manifest.heights[forest], manifest.stride)):
        parent_paths = paths.withColumnRenamed("position", "parent")
        subtrees = _group_subtrees(manifest, manifest.level(forest, level)).join(
            parent_paths, join_keys
        )
        rebuilt_subtrees = subtrees.withColumn(
            "levels", _rebuild_subtree_levels(manifest)
        )
        paths = (
            _with_parent(manifest, get_path_nodes(level))
            .join(rebuilt_subtrees.drop("children", "width"), join_keys)
            .withColumn("proof", F.concat(_get_proof_siblings(manifest), "proof"))
            .drop("levels", "parent")
        )
    return paths if manifest.heights[forest] else target_leaves.join(roots, "tree")


def _group_subtrees(manifest: Manifest, nodes: DataFrame) -> DataFrame:
    """Collect the ordered ``children`` digests of each ``parent`` at the next persisted level."""
    children = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
    by_parent = _with_parent(manifest, nodes).groupBy("tree", "parent")
    return by_parent.agg(F.max("width").alias("width"), children.alias("children"))


def _rebuild_subtree_levels(manifest: Manifest) -> Column:
    """Recompute a subtree's levels from ``children`` upward, stopping early at the tree's root."""
    arity = manifest.arity

    def add_level(levels: Column, subtree_width: Column) -> Column:
        nodes = F.element_at(levels, -1)
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(arity))
        parents = F.transform(
            starts, lambda start: _hash_nodes(F.slice(nodes, start, arity))
        )
        return F.when(
            F.col("width") > subtree_width, F.array_append(levels, parents)
        ).otherwise(levels)

    initial_levels = F.array("children").cast("array<array<string>>")
    return F.aggregate(_covered(manifest), initial_levels, add_level)


def _get_proof_siblings(manifest: Manifest) -> Column:
    """Return the proof for the node at ``position`` within its subtree's recomputed ``levels``."""
    arity, levels = manifest.arity, F.col("levels")
    local_position = F.col("position") % arity**manifest.stride

    def get_level_siblings(nodes: Column, level: Column) -> Column:
        index = F.call_function("div", local_position, _covered(manifest)[level]).cast(
            "int"
        )
        n_left = index % arity
        left = (index - n_left + 1, n_left)
        right = (index + 2, arity - 1 - n_left)
        return F.struct(
            F.slice(nodes, *left).alias("left"), F.slice(nodes, *right).alias("right")
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), get_level_siblings)


def _covered(manifest: Manifest) -> Column:
    """Return how many persisted nodes one node spans at each level below a subtree's root."""
    return F.array(*(F.lit(manifest.arity**level) for level in range(manifest.stride)))


def _with_parent(manifest: Manifest, nodes: DataFrame) -> DataFrame:
    return nodes.withColumn(
        "parent", _ancestor_position(F.col("position"), manifest, manifest.stride)
    )


def _ancestor_position(position: Column, manifest: Manifest, levels_up: int) -> Column:
    return F.call_function("div", position, F.lit(manifest.arity**levels_up))


def _hash_nodes(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)
