"""Graph algorithms over edge tables (``left_id``, ``right_id``) with bigint node ids.

Every iteration is checkpointed to truncate lineage, so losing an executor recomputes at most one
iteration.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.arrow import chunk_batches, column_to_numpy
from framelake.storage.scratch import materialize, materialize_and_count

# Maximum number of edges that a task holds in memory at a time.
TASK_LINKS = 500_000

EDGE_COLUMNS = ["left_id", "right_id"]


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    attribute_cols = [name for name in links.columns if name not in EDGE_COLUMNS]
    stack_expr = "stack(2, left_id, right_id, right_id, left_id) AS (left_id, right_id)"
    return links.selectExpr(stack_expr, *attribute_cols)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node ``id`` in ``links`` with its ``component``, identified by a member's id.

    Every task first contracts its edges into star graphs, so a dense cluster of duplicates is
    never shuffled pair by pair. While too many edges remain, each node merges into the neighbour
    with the lowest random rank, which takes O(log n) iterations even on a path graph (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    merge_history = []
    for iteration in count():
        links, n_edges = materialize_and_count(_contract_to_stars(links))
        if n_edges <= TASK_LINKS:
            break
        candidates = symmetrize_edges(links).selectExpr(
            "left_id AS id", "explode(array(left_id, right_id)) AS choice"
        )
        leader = F.min_by("choice", F.xxhash64(F.lit(iteration), "choice")).alias(
            "leader"
        )
        leaders = materialize(candidates.groupBy("id").agg(leader))
        merge_history.append(leaders)
        for endpoint in EDGE_COLUMNS:
            with_leader = links.join(
                leaders.withColumnRenamed("id", endpoint), endpoint
            )
            links = with_leader.withColumn(endpoint, F.col("leader")).drop("leader")
        links = links.filter("left_id != right_id").distinct()

    star_edges = _contract_to_stars(links.coalesce(1), with_centres=True)
    labels = star_edges.selectExpr("right_id AS id", "left_id AS component")
    for leaders in reversed(merge_history):
        labelled = leaders.join(
            labels.withColumnRenamed("id", "leader"), "leader", "left"
        )
        labels = materialize(
            labelled.selectExpr("id", "nvl(component, leader) AS component")
        )
    return labels


def _contract_to_stars(links: DataFrame, with_centres: bool = False) -> DataFrame:
    contract_partition = partial(
        _find_local_components, limit=TASK_LINKS, with_centres=with_centres
    )
    return links.select(*EDGE_COLUMNS).mapInArrow(
        contract_partition, "left_id bigint, right_id bigint"
    )


def _find_local_components(
    batches, limit: int, with_centres: bool
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk, linking each node to the lowest id in its local component."""
    for chunk in chunk_batches(batches, limit):
        ids, endpoint_indices = np.unique(
            [column_to_numpy(chunk, endpoint) for endpoint in EDGE_COLUMNS],
            return_inverse=True,
        )
        parent = np.arange(len(ids))
        while not np.array_equal(*(roots := parent[endpoint_indices.reshape(2, -1)])):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
        output_mask = with_centres | (ids[parent] != ids)
        yield pa.record_batch(
            [ids[parent][output_mask], ids[output_mask]], EDGE_COLUMNS
        )


def compute_hop_counts(links: DataFrame) -> DataFrame:
    """Return the shortest path length, ``hops``, from each node ``id`` to its component's root.

    ``links`` must be materialized and have the component's ``root`` on every row. Components that
    fit in one task use a local breadth-first search; larger ones are searched together, with one
    join per hop.
    """
    edge_counts = links.groupBy("root").count()
    large_roots, n_large = materialize_and_count(
        edge_counts.filter(f"count > {TASK_LINKS}").select("root")
    )
    small_components = links.join(large_roots, "root", "left_anti")
    results = [
        small_components.groupBy("root").applyInArrow(
            _bfs_component, "id bigint, hops int"
        )
    ]
    if n_large:
        adjacency = materialize(
            symmetrize_edges(links.join(large_roots, "root").select(*EDGE_COLUMNS))
        )
        prev_frontier = frontier = large_roots.selectExpr("root AS id")
        for hops in count():
            results.append(frontier.withColumn("hops", F.lit(hops)))
            frontier_edges = adjacency.join(
                frontier.selectExpr("id AS left_id"), "left_id"
            )
            # A visited neighbour can only be in the current or the previous frontier.
            unvisited = frontier_edges.selectExpr("right_id AS id").subtract(
                frontier.union(prev_frontier)
            )
            prev_frontier, (frontier, n_unvisited) = frontier, materialize_and_count(
                unvisited
            )
            if not n_unvisited:
                break
    return reduce(DataFrame.unionByName, results)


def _bfs_component(links: pa.Table) -> pa.Table:
    neighbours = defaultdict(list)
    for left, right in zip(*(links[endpoint].to_pylist() for endpoint in EDGE_COLUMNS)):
        neighbours[left].append(right)
        neighbours[right].append(left)
    hops = {links["root"][0].as_py(): 0}
    queue = deque(hops)
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return pa.table({"id": list(hops), "hops": pa.array(hops.values(), pa.int32())})


def greedy_independent_set(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Select node ids in ``rank`` order, skipping any node with an already selected neighbour.

    ``nodes`` (``id``, unique ``rank``) and ``links`` must be materialized, with the lower-ranked
    endpoint of each edge in ``left_id``. Each iteration range-partitions the unresolved nodes by
    rank, and each task resolves the nodes that don't depend on another partition. The first
    partition has no such dependencies, so a long path takes one iteration per partition rather
    than one per node.
    """
    results = []
    while True:
        with_predecessors = nodes.join(
            links.selectExpr("right_id AS id", "left_id AS earlier"), "id", "left"
        )
        sorted_nodes = with_predecessors.repartitionByRange(
            "rank"
        ).sortWithinPartitions("rank")
        selected = materialize(
            sorted_nodes.select("id", "earlier").mapInArrow(
                _select_independent_nodes, "id bigint"
            )
        )
        results.append(selected)
        excluded = links.join(selected.selectExpr("id AS left_id"), "left_id").select(
            "right_id"
        )
        nodes, n_unresolved = materialize_and_count(
            nodes.join(selected.union(excluded), "id", "left_anti")
        )
        if not n_unresolved:
            return reduce(DataFrame.union, results)
        for endpoint in EDGE_COLUMNS:
            links = links.join(
                nodes.selectExpr(f"id AS {endpoint}"), endpoint, "left_semi"
            )
        links = materialize(links)


def _select_independent_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    selected, excluded = set(), set()
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for node, node_rows in groupby(rows, key=itemgetter(0)):
        has_unresolved_predecessor = False
        for _, predecessor in node_rows:
            if predecessor in selected:
                excluded.add(node)
            elif predecessor is not None and predecessor not in excluded:
                has_unresolved_predecessor = True
        if not has_unresolved_predecessor and node not in excluded:
            selected.add(node)
    yield pa.record_batch([pa.array(selected, pa.int64())], ["id"])
