"""Test connected components against union-find, using blocks much smaller than the graph."""

from random import Random

from lendscope.llm.components import label_components
from tests.comparison import sorted_rows
from tests.llm.corpus import connected_component_ids


def test_labels_chains_stars_and_isolated_nodes_across_blocks(spark):
    rng = Random(1)
    chain_edges = [(node, node + 1) for node in range(599)]
    star_edges = [(1199, node) for node in range(600, 1199)]
    random_edges = [
        (rng.randrange(1200, 2000), rng.randrange(1200, 2000)) for _ in range(500)
    ]
    edge_rows = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (7, 7)]
    nodes = spark.range(2100).selectExpr("id AS node", "id AS member")
    edges = spark.createDataFrame(edge_rows, "node bigint, neighbour bigint")

    labelled = label_components(nodes, edges, block_links=300)

    assert sorted_rows(labelled, "node", "least") == list(
        enumerate(connected_component_ids(2100, edge_rows))
    )
