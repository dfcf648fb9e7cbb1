"""Test overlap graph components and hop distances against a brute-force all-pairs search."""

import random

import pytest

from framelake.operators import hash_sets, overlap_graph
from framelake.operators.overlap_graph import OverlapGraph
from framelake.storage.scratch import materialize
from tests.support import collect_sorted_rows, table


def brute_force_components(sets: list[set[int]]) -> list[tuple]:
    """Return (id, smallest reachable id, hop distance to it) for each non-isolated set."""
    visited = {}
    for root in range(len(sets)):
        frontier, hops = {root} - visited.keys(), 0
        while frontier:
            visited |= dict.fromkeys(frontier, (root, hops))
            frontier_sets, hops = [sets[n] for n in frontier], hops + 1
            unvisited = (
                (n, members) for n, members in enumerate(sets) if n not in visited
            )
            frontier = {
                n
                for n, a in unvisited
                if any(2 * len(a & b) >= len(a | b) for b in frontier_sets)
            }
    connected_roots = {root for root, hops in visited.values() if hops}
    return sorted(
        (n, root, hops)
        for n, (root, hops) in visited.items()
        if root in connected_roots
    )


def compute_graph_components(spark, sets: list[set[int]]) -> list[tuple]:
    rows = [(n, [member], 0) for n, members in enumerate(sets) for member in members]
    graph = OverlapGraph(
        table(spark, "id bigint, fp array<bigint>, value bigint", rows), 0.5
    )
    min_ids = {}
    roots = {
        n: min_ids.setdefault(component, n)
        for n, component in collect_sorted_rows(graph.components())
    }
    hops_df = graph.hops(table(spark, "id bigint, root bigint", roots.items()))
    return [(n, roots[n], hops) for n, hops in collect_sorted_rows(hops_df)]


@pytest.fixture(autouse=True)
def few_partitions(configured):
    with configured("spark.sql.shuffle.partitions", 3):
        yield


def test_large_groups_match_brute_force_components_and_distances(monkeypatch, spark):
    monkeypatch.setattr(overlap_graph, "CROWD", 4)
    rng = random.Random(0)
    sets = [
        {100 * group_id + n for n in rng.sample(range(12), rng.randint(5, 8))}
        for group_id, n_sets in enumerate([2, 3, 4, 20, 25, 30, 30])
        for _ in range(n_sets)
    ]
    expected = brute_force_components(sets)
    assert max(hops for *_, hops in expected) >= 3
    assert compute_graph_components(spark, sets) == expected


def test_large_group_materializes_linear_number_of_pairs(monkeypatch, spark):
    pair_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "small_id" in materialized_df.columns:
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(hash_sets, "materialize", materialize_spy)
    sets = [{*range(10), 100 + n} for n in range(1500)]
    assert compute_graph_components(spark, sets) == [
        (n, 0, min(n, 1)) for n in range(len(sets))
    ]
    assert 0 < sum(pair_counts) < 3 * len(sets)
