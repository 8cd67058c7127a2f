"""PageRank for many small graphs in parallel."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def pagerank_by_group(
    edges: DataFrame, group_col: str, damping: float = 0.85
) -> DataFrame:
    """Compute the converged PageRank ``score`` of every ``node`` in each group's graph.

    Edges are rows of ``source``, ``target`` and ``weight``; a weight of 0 only declares the nodes.
    Dangling nodes (no outgoing weight) teleport uniformly. Each graph is solved exactly in a single
    task, so its node count must be bounded, as with a market's listed assets.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_pagerank(graph: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(
            graph[["source", "target"]].to_numpy(), return_inverse=True
        )
        adjacency = np.zeros((len(nodes), len(nodes)))
        np.add.at(
            adjacency, tuple(endpoints.reshape(-1, 2).T), graph["weight"].to_numpy()
        )
        out_weight = adjacency.sum(axis=1, keepdims=True)
        transitions = np.divide(
            adjacency, out_weight, out=np.zeros_like(adjacency), where=out_weight > 0
        )
        # Teleportation is uniform, so it only scales the solution, which normalization corrects.
        raw_scores = np.linalg.solve(
            np.eye(len(nodes)) - damping * transitions.T, np.ones(len(nodes))
        )
        scores = raw_scores / raw_scores.sum()
        return pd.DataFrame(
            {group_col: graph[group_col].iloc[0], "node": nodes, "score": scores}
        )

    dtypes = dict(edges.dtypes)
    schema = f"{group_col} {dtypes[group_col]}, node {dtypes['source']}, score double"
    return edges.groupBy(group_col).applyInPandas(solve_pagerank, schema)
