"""Test graph operators against breadth-first search on path, cycle, star and random graphs."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from lendscope.operators.graphs import connected_components, find_nearest_sources
from lendscope.operators.joins import find_hot_keys, salted_join
from tests.builders import make_df
from tests.comparison import sorted_rows


def _edges() -> list[tuple[str, str]]:
    rng = random.Random(4)
    chain = list(pairwise(f"chain{i:03d}" for i in range(400)))
    ring = list(pairwise(f"ring{i % 90:02d}" for i in range(91)))
    star = [("hub", f"spoke{i}") for i in range(300)] + [("spoke0", "chain250")]
    random_edges = [
        (f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(130)
    ]
    return [*chain, *ring, *star, *random_edges, *random_edges[:20], ("alone", "alone")]


EDGES = _edges()


def search(sources: list[str]) -> dict[str, tuple[int, str]]:
    neighbours = defaultdict(set)
    for src, dst in EDGES:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


@pytest.fixture(scope="module")
def edges(spark):
    return make_df(spark, EDGES, node="string", neighbour="string")


def test_connected_components_match_reachable_sets(edges):
    members = defaultdict(list)
    for node, component in connected_components(edges, hub_degree=3).collect():
        members[component].append(node)
    assert sum(map(len, members.values())) == len(
        {node for edge in EDGES for node in edge}
    )
    assert all(
        sorted(nodes) == sorted(search([root])) for root, nodes in members.items()
    )


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark, edges):
    source_ids = ["chain000", "chain100", "ring07", "n3", "n40", "n77", "unlinked"]
    sources_df = make_df(
        spark, [(source_id,) for source_id in source_ids], node="string"
    )
    actual = sorted_rows(
        find_nearest_sources(edges, sources_df, hub_degree=3), "node", "hops", "source"
    )
    assert actual == sorted((node, *path) for node, path in search(source_ids).items())
    assert ("chain050", 50, "chain000") in actual


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, edges, how):
    lookup_df = make_df(
        spark, [("hub", 1), ("hub", 2), ("ring01", 3)], node="string", tag="int"
    )
    hot_keys = find_hot_keys(
        edges.groupBy("node").count(), "node", "count", min_rows=100
    )
    assert hot_keys == ["hub"]
    expected_df = edges.join(lookup_df, "node", how)
    assert sorted_rows(
        salted_join(edges, lookup_df, "node", hot_keys, how)
    ) == sorted_rows(expected_df)
