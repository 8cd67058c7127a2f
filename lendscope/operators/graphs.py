"""Connected components and shortest paths in undirected graphs with hubs and long chains.

Edges are rows of ``node`` and ``neighbour``. Neighbourhoods are always aggregated, never collected,
and joins on hubs are salted. Each pass is materialized to truncate lineage, so losing an executor
costs at most one pass. Both algorithms run until convergence, with no depth limit.
"""

from collections.abc import Sequence
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import HOT_KEY_ROWS, find_hot_keys, salted_join
from lendscope.operators.versions import latest
from lendscope.storage.workspace import materialize, release

# Number of frontier expansion steps between materializations.
_STEPS_PER_PASS = 4

# A search still running after this many passes is traversing chains, so shortcut edges are added.
_PASSES_BEFORE_SHORTCUTS = 4

# Walks around a cycle would double forever. Shortcuts are only an optimization, so a cap is safe.
_MAX_SHORTCUT_HOPS = 2**31


def connected_components(edges: DataFrame, hub_degree: int = HOT_KEY_ROWS) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of the component's nodes.

    Each pass ranks the nodes by a newly seeded hash and merges every node into a low-ranked one at
    most two hops away. This collapses a star in one pass and shrinks even a chain by a constant
    factor, so few passes are needed, each smaller than the last. It is a variant of randomized
    contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    adjacency = materialize(_symmetrize_edges(edges))
    contractions = []
    while not adjacency.isEmpty():
        contractions.append(_pick_leaders(adjacency, len(contractions), hub_degree))
        previous = adjacency
        adjacency = materialize(_contract_edges(adjacency, *contractions[-1]))
        release(previous)

    labels = adjacency.select("node", F.col("node").alias("component"))
    for leaders, hubs in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = salted_join(leaders, leader_labels, "leader", hubs, "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, hub_degree: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the smallest source. ``sources`` must have distinct ``node`` values. Each pass
    expands only the nodes whose path improved in the last step of the previous pass.
    """
    adjacency = materialize(_symmetrize_edges(edges))
    degrees = materialize(adjacency.groupBy("node").count())
    hubs = find_hot_keys(degrees, "node", "count", hub_degree)
    # Zero-length self-loops carry paths forward, so each step reads the previous one only once.
    self_loops = degrees.select("node", "node", F.lit(0))
    weighted_edges = adjacency.withColumn("length", F.lit(1).cast("bigint")).union(
        self_loops
    )
    shortest_paths = frontier = materialize(
        sources.select(
            "node", F.lit(0).cast("bigint").alias("hops"), F.col("node").alias("source")
        )
    )
    current, shortcuts = shortest_paths, None
    for finished_passes in count():
        if frontier.isEmpty():
            break
        if finished_passes >= _PASSES_BEFORE_SHORTCUTS:
            walks = _find_chain_edges(adjacency) if shortcuts is None else shortcuts
            shortcuts = materialize(_double_walks(walks))
            weighted_edges = weighted_edges.unionByName(
                shortcuts.select(*weighted_edges.columns)
            )
        visited = shortest_paths.withColumn("steps", F.lit(0))
        paths = _select_shortest_paths(
            visited.unionByName(_expand_frontier(frontier, weighted_edges, hubs))
        )
        previous, current = current, materialize(paths)
        release(previous)
        shortest_paths = current.drop("steps")
        frontier = current.filter(F.col("steps") == _STEPS_PER_PASS).drop("steps")
    return shortest_paths


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse))
    ).distinct()


def _pick_leaders(
    edges: DataFrame, seed: int, hub_degree: int
) -> tuple[DataFrame, list[Any]]:
    """Return each node's ``leader`` and the list of hubs.

    The leader is the node's lowest-ranked neighbour or that neighbour's own lowest-ranked
    neighbour, whichever ranks lower.
    """

    def rank_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("name")
        )

    min_neighbour = F.min(rank_key("neighbour"))["name"].alias("first")
    first_hops = materialize(
        edges.groupBy("node").agg(min_neighbour, F.count("*").alias("degree"))
    )
    hubs = find_hot_keys(first_hops, "node", "degree", hub_degree)
    if hubs:
        # A hub's lowest-ranked neighbour may become the leader of all the others, and equally hot.
        hubs += find_hot_keys(first_hops, "first", "degree", hub_degree)
    next_hops = first_hops.select(
        F.col("node").alias("first"), F.col("first").alias("second")
    )
    leader = F.least(rank_key("first"), rank_key("second"))["name"].alias("leader")
    leaders = materialize(
        salted_join(first_hops, next_hops, "first", hubs).select("node", leader)
    )
    release(first_hops)
    return leaders, hubs


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hubs: Sequence[Any]
) -> DataFrame:
    """Map both endpoints to their leaders by relabelling one and reversing the edge, twice."""
    for _ in range(2):
        edges = salted_join(edges, leaders, "node", hubs).select(
            F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
        )
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, hubs: Sequence[Any]
) -> DataFrame:
    """Return the shortest paths that extend the frontier by up to ``_STEPS_PER_PASS`` edges."""
    paths = frontier.withColumn("steps", F.lit(0))
    for _ in range(_STEPS_PER_PASS):
        paths = _select_shortest_paths(
            salted_join(edges, paths, "node", hubs).select(
                F.col("neighbour").alias("node"),
                (F.col("hops") + F.col("length")).alias("hops"),
                "source",
                (F.col("steps") + (F.col("length") > 0).cast("int")).alias("steps"),
            )
        )
    return paths


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest_path = F.min(F.struct("hops", "source", "steps")).alias("path")
    return paths.groupBy("node").agg(shortest_path).select("node", "path.*")


def _find_chain_edges(edges: DataFrame) -> DataFrame:
    """Return the edges into and out of nodes of degree 2.

    ``first`` is the walk's first hop. ``onward`` is the only possible next hop from the walk's last
    node, or null at the end of a chain.
    """
    neighbours = edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.min("neighbour").alias("left"),
        F.max("neighbour").alias("right"),
    )
    left = F.col("left")
    middle = F.col("node")
    right = F.col("right")
    unknown = F.lit(None)
    incoming = (left, middle, right, right, middle, left)
    outgoing = (middle, left, unknown, middle, right, unknown)
    chain_edges = neighbours.filter(F.col("degree") == 2).select(
        F.stack(F.lit(4), *incoming, *outgoing).alias("node", "neighbour", "onward")
    )
    return latest(chain_edges, ["node", "neighbour"], ["onward"]).withColumns(
        {"first": F.col("neighbour"), "length": F.lit(1).cast("bigint")}
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Join each walk to its unique continuation along the chain (path doubling)."""
    continuations = walks.select(
        F.col("node").alias("neighbour"),
        F.col("first").alias("onward"),
        F.struct("neighbour", "onward", "length").alias("rest"),
    )
    total_length = F.col("length") + F.col("rest.length")
    return (
        walks.join(continuations, ["neighbour", "onward"])
        .filter(total_length < _MAX_SHORTCUT_HOPS)
        .select(
            "node",
            "first",
            "rest.neighbour",
            "rest.onward",
            total_length.alias("length"),
        )
    )
