"""Test graph algorithms against brute-force results, on graphs too deep to traverse in a single query plan."""

import random
from functools import cache
from itertools import pairwise

import pytest

from keyatlas.operators import graph
from tests.support import assert_rows, create_df


def build_test_edges() -> set[tuple[int, int]]:
    """Build a long path, a long cycle, two cycles joined by a path, a hub, and a sparse random subgraph."""
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 160)
    walks = [
        ids[:14],
        [*ids[14:25], ids[14]],
        [ids[i] for i in (25, 26, 25, 27, 28, 29, 30, 28, 31)],
    ]
    edges = {edge for walk in walks for edge in pairwise(walk)}
    edges |= {(node, ids[40]) for node in ids[41:80]} | {(ids[0], ids[9])}
    return edges | {tuple(rng.sample(ids[80:], 2)) for _ in range(90)}


EDGES = build_test_edges()
NODES = {node for edge in EDGES for node in edge}


def compute_distances(start: int, edges=frozenset(EDGES)) -> dict[int, int]:
    distances, hops = {start: 0}, 0
    while (
        frontier := {dst for src, dst in edges if distances.get(src) == hops}
        - distances.keys()
    ):
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


DISTANCES_BY_NODE = {node: compute_distances(node) for node in NODES}
SCC_BY_NODE = {
    node: {
        other for other in DISTANCES_BY_NODE[node] if node in DISTANCES_BY_NODE[other]
    }
    for node in NODES
}


@pytest.fixture
def edges(spark):
    return create_df(spark, "src long, dst long", EDGES)


def test_shortest_paths(spark, edges):
    roots = NODES - {dst for _, dst in EDGES}
    starts_df = create_df(spark, "node long", [(node,) for node in [*roots, 9999]])
    paths = {
        node: [
            (DISTANCES_BY_NODE[start][node], start)
            for start in roots
            if node in DISTANCES_BY_NODE[start]
        ]
        for node in NODES
    }
    expected = [
        (node, *min(candidates)) for node, candidates in paths.items() if candidates
    ]
    assert_rows(graph.shortest_paths(edges, starts_df), [*expected, (9999, 0, 9999)])


def test_longest_paths(edges):
    @cache
    def longest_path_length(node: int) -> int | None:
        if any(len(SCC_BY_NODE[other]) > 1 for other in DISTANCES_BY_NODE[node]):
            return None
        return max(
            (1 + longest_path_length(dst) for src, dst in EDGES if src == node),
            default=0,
        )

    assert_rows(
        graph.longest_paths(edges),
        {(src, longest_path_length(src)) for src, _ in EDGES},
    )


def test_strongly_connected_components(edges):
    expected = [
        (node, min(members), len(members))
        for node, members in SCC_BY_NODE.items()
        if len(members) > 1
    ]
    assert_rows(graph.strongly_connected_components(edges), expected)


def test_connected_components_with_long_path(spark):
    path = range(1000, 1500)
    undirected_edges = EDGES | {(dst, src) for src, dst in EDGES}
    components = {
        node: compute_distances(node, undirected_edges) for node in NODES
    } | dict.fromkeys(path, path)
    result_df = graph.connected_components(
        create_df(spark, "src long, dst long", [*EDGES, *pairwise(path)])
    )
    assert_rows(
        result_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_resolve_chains_with_long_chain_and_cycles(spark):
    cyclic_edges = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -6), (-6, -5)]
    resolved_df = graph.resolve_chains(
        create_df(spark, "src long, dst long", [*pairwise(range(101)), *cyclic_edges])
    )
    assert_rows(
        resolved_df.filter("not loops").drop("loops"),
        [(node, 100, 100 - node) for node in range(100)],
    )
    assert_rows(
        resolved_df.filter("loops").select("node"),
        [(node,) for node, _ in cyclic_edges],
    )


def test_strongly_connected_components_with_long_cycle_and_tail(spark):
    edges = create_df(spark, "src long, dst long", [*pairwise(range(600)), (499, 0)])
    assert_rows(
        graph.strongly_connected_components(edges),
        [(node, 0, 500) for node in range(500)],
    )
