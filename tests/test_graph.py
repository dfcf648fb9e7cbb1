"""Test single-task and distributed graph operators against sequential reference algorithms."""

from collections import defaultdict

import numpy as np
import pytest

from framelake.operators import graph
from tests.support import collect_sorted_rows, table

EDGE_SCHEMA = "left_id bigint, right_id bigint"


def bfs_distances(root: int, edges: list[tuple]) -> dict[int, int]:
    distances = {root: 0}
    while True:
        directed_edges = [(a, b) for edge in edges for a, b in (edge, edge[::-1])]
        frontier = {
            b: distances[a] + 1
            for a, b in directed_edges
            if a in distances and b not in distances
        }
        if not frontier:
            return distances
        distances |= frontier


@pytest.mark.parametrize("task_links", [60, graph.TASK_LINKS])
def test_connected_components_of_chain_star_and_small_graphs(
    monkeypatch, spark, task_links
):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    chain = [(n, n + 1) for n in range(-50, 150)]
    star = [(1000, 1001 + n) for n in range(100)]
    edges = [
        *chain,
        *star,
        (2**63 - 1, -(2**63)),
        (500, 501),
        (501, 502),
        (502, 500),
        (500, 501),
    ]
    components = defaultdict(set)
    for node, label in collect_sorted_rows(
        graph.connected_components(table(spark, EDGE_SCHEMA, edges))
    ):
        components[label].add(node)
    assert len(components) == 4
    assert all(
        members == set(bfs_distances(label, edges))
        for label, members in components.items()
    )


@pytest.mark.parametrize("task_links", [3, graph.TASK_LINKS])
def test_hop_counts_match_shortest_paths(monkeypatch, spark, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    cycle = [(n, (n + 1) % 7) for n in range(7)]
    pair = [(20, 21)]
    rooted_edges = [(*edge, 2) for edge in cycle] + [(*edge, 21) for edge in pair]
    actual = graph.compute_hop_counts(
        table(spark, f"{EDGE_SCHEMA}, root bigint", rooted_edges)
    )
    assert collect_sorted_rows(actual) == sorted(
        (bfs_distances(2, cycle) | bfs_distances(21, pair)).items()
    )


@pytest.mark.parametrize("one_range", [True, False])
def test_greedy_independent_set_matches_sequential_algorithm(
    configured, spark, one_range
):
    rng = np.random.default_rng(0)
    ids = rng.permutation(120).tolist()
    chain = {(n, n + 1) for n in range(40)}
    rank_pairs = chain | {tuple(sorted(pair)) for pair in rng.choice(120, (99, 2))}
    edges = [
        (ids[src_rank], ids[dst_rank])
        for src_rank, dst_rank in rank_pairs
        if src_rank != dst_rank
    ]
    selected = set()
    for node in ids:
        if not any(dst == node and src in selected for src, dst in edges):
            selected.add(node)
    nodes = table(spark, "rank bigint, id bigint", enumerate(ids))
    with configured("spark.sql.adaptive.coalescePartitions.enabled", one_range):
        actual = graph.greedy_independent_set(nodes, table(spark, EDGE_SCHEMA, edges))
    assert [node for (node,) in collect_sorted_rows(actual)] == sorted(selected)
