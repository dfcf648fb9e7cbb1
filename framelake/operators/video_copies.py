"""Detect full and trimmed duplicate videos.

Each video is represented by the set of its deduplicated frames' hashes, excluding the blank hash.
By default, two videos are duplicates if their sets have a Jaccard similarity of at least 0.5.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.hashes import average_hash, is_blank
from framelake.operators.frames import deduplicate_frames
from framelake.operators.graph import EDGE_COLUMNS
from framelake.operators.hash_sets import compute_set_digests, find_shared_members
from framelake.operators.joins import broadcast_if_small, tiled_join
from framelake.operators.overlap_graph import OverlapGraph
from framelake.storage.scratch import materialize

MIN_OVERLAP = 0.5


class _HashSets:
    """Per-video hash sets, with identical sets collapsed into a single ``node``.

    Videos with identical sets have the same edges to other videos, so only the one with the lowest
    id is compared, however often a video was uploaded. With ``timed``, videos share a node only if
    they also match on each hash's first timestamp, which is stored as the member's ``value``.
    """

    def __init__(self, hashed_frames: DataFrame, timed: bool = False):
        by_hash = hashed_frames.filter(~is_blank()).groupBy(
            F.col("video_id").alias("id"), "fp"
        )
        members = materialize(by_hash.agg(F.min("ts_us").alias("value")))
        digests = compute_set_digests(
            members, "id", ["fp", "value"] if timed else ["fp"]
        )
        representatives = digests.groupBy("digest").agg(F.min("id").alias("node"))
        self.nodes = materialize(
            digests.join(representatives, "digest").selectExpr(
                "id", "node", "digest[0] AS size"
            )
        )
        self.members = members.join(self.nodes.filter("id != node"), "id", "left_anti")

    def votes(self, min_overlap: float) -> DataFrame:
        """Count the shared hashes at each time offset for every candidate node pair."""
        shared_hashes = find_shared_members(self.members, min_overlap)
        offset = F.expr("right_value - left_value AS offset_us")
        return shared_hashes.groupBy(*EDGE_COLUMNS, "n_both", offset).agg(
            F.count("*").alias("votes")
        )

    def among_twins(self) -> DataFrame:
        """Return a self-loop for each node that represents multiple videos."""
        multi_video_nodes = (
            self.nodes.filter("id != node").select("node", "size").distinct()
        )
        return multi_video_nodes.selectExpr(
            "node AS left_id", "node AS right_id", "size AS n_shared"
        )

    def between_videos(self, edges: DataFrame) -> DataFrame:
        """Expand node edges into video pairs ordered by id; ``swapped`` flags reversed pairs."""
        left_videos, right_videos = (
            self.nodes.selectExpr(f"node AS {side}_id", f"id AS {side}_video")
            for side in ("left", "right")
        )
        pairs = tiled_join(
            materialize(edges.join(left_videos, "left_id")), right_videos, ["right_id"]
        )
        return pairs.filter(
            "left_id != right_id OR left_video < right_video"
        ).selectExpr(
            "least(left_video, right_video) AS left_id",
            "greatest(left_video, right_video) AS right_id",
            *edges.drop(*EDGE_COLUMNS).columns,
            "left_video > right_video AS swapped",
        )


def _aggregate_duplicate_pairs(
    votes: DataFrame, min_overlap: float, *aggregates: Column
) -> DataFrame:
    """Return pairs meeting ``min_overlap``, with their shared hash count and top offset's votes."""
    return (
        votes.groupBy(*EDGE_COLUMNS, "n_both")
        .agg(
            F.sum("votes").alias("n_shared"), F.max("votes").alias("votes"), *aggregates
        )
        .withColumn("overlap", F.expr("n_shared / (n_both - n_shared)"))
        .filter(F.col("overlap") >= min_overlap)
    )


def find_duplicate_video_pairs(
    frames: DataFrame, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Return all duplicate pairs with their shared hash count and Jaccard ``overlap``."""
    hash_sets = _HashSets(deduplicate_frames(frames, fp=average_hash()))
    edges = _aggregate_duplicate_pairs(
        hash_sets.votes(min_overlap), min_overlap
    ).select(*EDGE_COLUMNS, "n_shared", "overlap")
    self_loops = hash_sets.among_twins().withColumn("overlap", F.lit(1.0))
    return hash_sets.between_videos(edges.unionByName(self_loops)).drop("swapped")


def align_duplicates(frames: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Return the most frequent time offset among the shared hashes of each duplicate pair.

    Ties go to the smallest absolute offset, then to the negative one.
    """
    hash_sets = _HashSets(deduplicate_frames(frames, fp=average_hash()), timed=True)
    votes = hash_sets.votes(min_overlap)
    # Tie-breaking is asymmetric, so compute the best offset in both directions.
    offset_aggregates = [
        F.expr(f"min_by({offset}, struct(-votes, abs(offset_us), {offset})) AS {name}")
        for name, offset in (("onward_us", "offset_us"), ("back_us", "-offset_us"))
    ]
    edges = _aggregate_duplicate_pairs(votes, min_overlap, *offset_aggregates).drop(
        "n_both", "overlap"
    )
    self_loops = hash_sets.among_twins().selectExpr(
        "*", "n_shared votes", "0L onward_us", "0L back_us"
    )
    return hash_sets.between_videos(edges.unionByName(self_loops)).selectExpr(
        *EDGE_COLUMNS,
        "if(swapped, back_us, onward_us) AS offset_us",
        "votes",
        "n_shared",
    )


def cluster_duplicate_videos(
    videos: DataFrame, frames: DataFrame, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Cluster catalogued videos into connected components of duplicates.

    Each video gets its cluster's original (the member added first), the cluster size and its hop
    count from the original. Videos with identical hash sets are never paired with each other, and
    large groups of similar videos are resolved by comparing only a few of their pairs.
    """
    catalogued_ids = broadcast_if_small(videos.select("video_id"))
    hash_sets = _HashSets(
        deduplicate_frames(frames, fp=average_hash()).join(catalogued_ids, "video_id")
    )
    graph = OverlapGraph(hash_sets.members, min_overlap)
    members = (
        videos.selectExpr("video_id AS id", "added_at")
        .join(hash_sets.nodes, "id", "left")
        .selectExpr("id", "added_at", "nvl(node, id) AS node")
        .join(graph.components().withColumnRenamed("id", "node"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min(F.struct("added_at", "id", "node")).alias("original"),
        F.count("*").alias("family_size"),
    )
    members = materialize(members.join(clusters, "component"))

    distances = graph.hops(
        members.filter("id = node").selectExpr("id", "original.node AS root")
    )
    return members.join(
        distances.withColumnRenamed("id", "node"), "node", "left"
    ).selectExpr(
        "id AS video_id",
        "original.id AS original_id",
        "family_size",
        "if(id = original.id, 0, greatest(hops, 1)) AS hops",
    )
