"""Connected components and hop counts for overlapping sets, without enumerating every edge.

A thousand re-uploads of one video, each with a few unique frames, produce half a million edges.
In such hot buckets each set is first compared with one pivot set, and only the unresolved sets are
compared with all the others. The results are the same as for the full graph.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.operators.graph import (
    EDGE_COLUMNS,
    symmetrize_edges,
    connected_components,
    compute_hop_counts,
)
from framelake.operators.hash_sets import PrefixIndex
from framelake.operators.ordered import first_per_key
from framelake.storage.scratch import materialize, materialize_and_count

# An indexed hash with more sets than this is a hot bucket. Other buckets enumerate all edges.
CROWD = 64


class OverlapGraph:
    """Graph linking sets of materialized ``members`` with Jaccard similarity >= ``min_overlap``."""

    def __init__(self, members: DataFrame, min_overlap: float):
        self._index = index = PrefixIndex(members, min_overlap)
        bucket_sizes = index.entries.groupBy("fp").count()
        hot_hashes, n_hot_hashes = materialize_and_count(
            bucket_sizes.filter(f"count > {CROWD}")
        )
        sparse_entries, self._crowds = index.entries, None
        if n_hot_hashes:
            sparse_entries = materialize(
                index.entries.join(hot_hashes, "fp", "left_anti")
            )
            self._crowds = materialize(
                index.entries.join(hot_hashes, "fp", "left_semi")
            )
        self._listed = materialize(index.links(index.pairs_among(sparse_entries)))

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``id`` that has an edge.

        After the pivot pass, only sets outside a hot bucket's largest component need more edges.
        """
        if self._crowds is None:
            return connected_components(self._listed)
        initial_edges = self._listed.union(
            self._links(_select_pivot_sets(self._crowds), self._crowds)
        )
        initial_components = materialize(connected_components(initial_edges))
        labelled = self._crowds.join(initial_components, "id", "left")
        labelled = materialize(
            labelled.withColumn("party", F.coalesce("component", "id"))
        )
        component_sizes = labelled.groupBy("fp", "party").count()
        largest = first_per_key(component_sizes, ["fp"], [F.desc("count"), "party"])
        unresolved = materialize(labelled.join(largest, ["fp", "party"], "left_anti"))
        return connected_components(
            self._links(unresolved, labelled).union(initial_components)
        )

    def hops(self, roots: DataFrame) -> DataFrame:
        """Return each connected ``id`` with its shortest distance, ``hops``, to its component root.

        ``roots`` must be materialized and map every set's ``id`` to its ``root``. Components with
        a hot bucket share one breadth-first search, which discovers edges one hop at a time.
        """
        edges = self._listed.join(roots.withColumnRenamed("id", "left_id"), "left_id")
        if self._crowds is None:
            return compute_hop_counts(materialize(edges))
        hot_roots = materialize(
            roots.join(self._crowds, "id", "left_semi").select("root").distinct()
        )
        hop_counts = [
            compute_hop_counts(materialize(edges.join(hot_roots, "root", "left_anti")))
        ]
        known_edges = materialize(
            symmetrize_edges(edges.join(hot_roots, "root").select(*EDGE_COLUMNS))
        )
        frontier = hot_roots.toDF("id")
        unvisited = roots.join(hot_roots, "root").select("id")
        for hops in count():
            hop_counts.append(frontier.withColumn("hops", F.lit(hops)))
            unvisited, n_unvisited = materialize_and_count(
                unvisited.join(frontier, "id", "left_anti")
            )
            if not n_unvisited or frontier.isEmpty():
                return reduce(DataFrame.unionByName, hop_counts)
            frontier = self._next_frontier(frontier, unvisited, known_edges)

    def _next_frontier(
        self, frontier: DataFrame, unvisited: DataFrame, known_edges: DataFrame
    ) -> DataFrame:
        """Return the unvisited sets adjacent to the frontier via a known or hot-bucket edge."""
        reached = known_edges.join(frontier.toDF("left_id"), "left_id").selectExpr(
            "right_id AS id"
        )
        frontier_entries, n_frontier_entries = materialize_and_count(
            self._crowds.join(frontier, "id", "left_semi")
        )
        pending = self._crowds.join(unvisited, "id", "left_semi")
        for sources in (
            (_select_pivot_sets(frontier_entries), frontier_entries)
            if n_frontier_entries
            else ()
        ):
            pending, n_pending = materialize_and_count(
                pending.join(reached, "id", "left_anti")
            )
            if not n_pending:
                break
            endpoints = symmetrize_edges(self._links(sources, pending)).select(
                "left_id"
            )
            reached = materialize(reached.union(endpoints).distinct())
        return materialize(unvisited.join(reached, "id", "left_semi"))

    def _links(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return self._index.links(self._index.pairs_between(left, right))


def _select_pivot_sets(entries: DataFrame) -> DataFrame:
    """For each hash, select the set with the largest excess of more frequent over rarer hashes."""
    return materialize(
        first_per_key(entries, ["fp"], [F.expr("size - 2 * rest"), "id"])
    )
