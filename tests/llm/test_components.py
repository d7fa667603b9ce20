"""Test connected components against a pure-Python reference implementation."""

import random
from collections import defaultdict

from sendback.llm.components import connected_components
from tests.llm.helpers import reference_connected_components, table


def test_contracts_chains_stars_and_random_edges_over_multiple_passes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(-(2**63), node) for node in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    valid_edges = [edge for edge in edges if edge[0] != edge[1]]
    degenerate_edges = [(5000, 5000), (None, 7), *edges[:5]]

    roots_df = connected_components(
        table(session, edges + degenerate_edges, "left long, right long")
    )
    nodes_by_root = defaultdict(list)
    for node, root in roots_df.collect():
        nodes_by_root[root].append(node)
    actual = sorted(
        (node, min(group)) for group in nodes_by_root.values() for node in group
    )
    nodes = {node for edge in valid_edges for node in edge}
    assert actual == sorted(reference_connected_components(nodes, valid_edges).items())


def test_empty_edge_table_returns_no_nodes(spark):
    roots_df = connected_components(table(spark, [], "left long, right long"))
    assert roots_df.columns == ["node", "root"] and roots_df.isEmpty()
