"""Near-duplicate clustering: connected components of a graph with 64-bit integer node ids.

Each iteration sorts the edges by node and splits them into blocks, which keeps neighbourhoods
together while spreading high-degree nodes over multiple blocks. Each block contracts its subgraph.
The next iteration only sees edges between the roots that different blocks chose for the same node.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import splitmix64
from lendscope.llm.skew import join_skewed_groups
from lendscope.llm.tasks import Columns, map_batches
from lendscope.storage.workspace import materialize, release

EDGES_PER_BLOCK = 500_000


def label_components(
    nodes: DataFrame, edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` with ``least``, the minimum ``member`` in its connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has ``node`` and ``neighbour`` columns.
    Iterations are materialised to shared storage and run until no edges remain, regardless of the
    graph's diameter.
    """
    leader_tables = []
    edges = _materialize_symmetric_edges(edges)
    while n_edges := edges.count():
        blocks = edges.coalesce(math.ceil(n_edges / block_links))
        contract = partial(
            _contract_blocks, block_links=block_links, seed=len(leader_tables)
        )
        local_roots = materialize(
            map_batches(blocks, contract, "node bigint, root bigint")
        )
        leaders = materialize(
            local_roots.groupBy("node").agg(F.min("root").alias("leader"))
        )
        leader_tables.append(leaders)
        release(edges)
        root_edges = local_roots.join(leaders, "node").selectExpr(
            "root AS node", "leader AS neighbour"
        )
        edges = _materialize_symmetric_edges(root_edges)
        release(local_roots)

    roots = edges.select("node", F.col("neighbour").alias("root")).filter(F.lit(False))
    for leaders in reversed(leader_tables):
        leader_roots = leaders.join(
            roots.withColumnRenamed("node", "leader"), "leader", "left"
        )
        roots = leader_roots.select("node", F.coalesce("root", "leader").alias("root"))
    connected_nodes = materialize(nodes.select("node", "member").join(roots, "node"))
    release(edges, *leader_tables)
    min_members = connected_nodes.groupBy("root").agg(F.min("member").alias("least"))
    labels = join_skewed_groups(connected_nodes, min_members, ["root"]).select(
        "node", "least"
    )
    return nodes.join(labels, "node", "left").withColumn(
        "least", F.coalesce("least", "member")
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each element points to the minimum of its set."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _materialize_symmetric_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    symmetric_edges = non_loop_edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse_edge))
    )
    return materialize(symmetric_edges.distinct().orderBy("node", "neighbour"))


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_links: int, seed: int
) -> Iterator[Columns]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= block_links:
            yield _contract_edges(pa.concat_batches(block), seed)
            block = []
    if block:
        yield _contract_edges(pa.concat_batches(block), seed)


def _contract_edges(edges: pa.RecordBatch, seed: int) -> Columns:
    """Return each node and its root, chosen by a reseeded hash so sorted chains also contract."""
    endpoints = np.concatenate(
        [edges["node"].to_numpy(), edges["neighbour"].to_numpy()]
    )
    _, first_indices, node_indices = np.unique(
        splitmix64(endpoints + seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return nodes, nodes[union_edges(np.arange(len(nodes)), *np.split(node_indices, 2))]
