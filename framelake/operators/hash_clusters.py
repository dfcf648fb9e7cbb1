"""Cluster and deduplicate hashes by Hamming distance, returning at most one row per hash.

A popular image has many near-duplicates. Their hashes are distinct but nearly all within the
distance threshold, producing skewed buckets with a quadratic number of edges. Both operators
resolve these buckets from a small subset of the edges and still return exact results.

Inputs must be materialized tables of ``id`` and ``fp`` with one row per distinct hash.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.operators.close_hashes import (
    assign_lsh_buckets,
    close_pairs,
    exact_bands,
    find_bucket_edges,
)
from framelake.operators.graph import (
    EDGE_COLUMNS,
    connected_components,
    greedy_independent_set,
)
from framelake.operators.ordered import first_per_key
from framelake.storage.scratch import materialize, materialize_and_count

# Number of hashes from a skewed bucket that are compared pairwise at a time.
SUB_BUCKET_SIZE = 64


def _bucket_and_detect_skew(
    hashes: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the bucketed hashes and the ``count`` of each skewed bucket.

    A bucket is skewed if comparing all its pairs costs more than another pass over the data.
    """
    n_hashes = hashes.count()
    buckets = assign_lsh_buckets(hashes, exact_bands(max_distance, n_hashes))
    skew_threshold = max(SUB_BUCKET_SIZE, math.isqrt(SUB_BUCKET_SIZE * n_hashes))
    return buckets, buckets.groupBy("bucket").count().filter(
        f"count > {skew_threshold}"
    )


def cluster_hashes(hashes: DataFrame, max_distance: int) -> DataFrame:
    """Return the connected ``component`` of each ``id`` with a match within ``max_distance``.

    Skewed buckets are first salted into sub-buckets, whose edges already connect most of their
    hashes. Comparisons within each skewed bucket's largest component can then be skipped.
    """
    buckets, skewed_buckets = _bucket_and_detect_skew(hashes, max_distance)
    if skewed_buckets.isEmpty():
        return connected_components(find_bucket_edges(buckets, None, max_distance))

    skewed_rows = materialize(buckets.join(skewed_buckets, "bucket"))
    salted_bucket = F.expr(
        f"xxhash64(bucket, pmod(xxhash64(bucket, id), count div {SUB_BUCKET_SIZE}))"
    )
    sub_buckets = skewed_rows.withColumn("bucket", salted_bucket)
    partial_components = materialize(
        connected_components(find_bucket_edges(sub_buckets, None, max_distance))
    )
    labelled = skewed_rows.select("bucket", "id").join(partial_components, "id")
    component_sizes = labelled.groupBy("bucket", "component").count()
    largest_components = first_per_key(component_sizes, ["bucket"], [F.desc("count")])
    largest_component_rows = labelled.join(largest_components, ["bucket", "component"])
    remaining_rows = materialize(
        buckets.join(largest_component_rows, ["bucket", "id"], "left_anti")
    )
    edges = find_bucket_edges(remaining_rows, buckets, max_distance).select(
        *EDGE_COLUMNS
    )
    return connected_components(edges.union(partial_components))


def stand_ins(hashes: DataFrame, max_distance: int) -> DataFrame:
    """Greedily deduplicate hashes in ``id`` order, mapping each duplicate to its representative.

    A hash is a duplicate if it is within ``max_distance`` of an earlier retained hash. ``id`` is a
    struct whose last field is a unique bigint. The result has one row per duplicate: its
    ``right_id``, the first matching retained hash as ``left_id``, and their ``distance``.

    While a bucket is skewed, only the hashes up to its first few members are resolved. The
    retained ones then represent most of the bucket, so its pairwise edges are never generated.
    """
    results, should_continue = [], True
    while should_continue:
        buckets, skewed_buckets = _bucket_and_detect_skew(hashes, max_distance)
        largest_bucket = skewed_buckets.orderBy(F.desc("count")).first()
        if largest_bucket is None:
            break
        first_members = (
            buckets.filter(F.col("bucket") == largest_bucket.bucket)
            .orderBy("id")
            .limit(SUB_BUCKET_SIZE)
        )
        (cutoff_id,) = first_members.agg(F.max("id")).first()
        in_prefix = F.col("id") <= F.struct(*map(F.lit, cutoff_id)).cast(
            hashes.schema["id"].dataType
        )
        prefix = hashes.filter(in_prefix)
        remaining = hashes.filter(~in_prefix)

        prefix_duplicates = materialize(_assign_representatives(prefix, max_distance))
        candidates = close_pairs(
            materialize(_exclude_hashes(prefix, prefix_duplicates)),
            remaining,
            max_distance,
        )
        matched, n_matched = materialize_and_count(
            first_per_key(candidates, ["right_id"], ["left_id"])
        )
        results += [prefix_duplicates, matched]
        hashes = materialize(_exclude_hashes(remaining, matched))
        should_continue = 8 * n_matched >= largest_bucket["count"]
    return reduce(
        DataFrame.unionByName, results, _assign_representatives(hashes, max_distance)
    )


def _exclude_hashes(hashes: DataFrame, duplicates: DataFrame) -> DataFrame:
    return hashes.join(duplicates.selectExpr("right_id AS id"), "id", "left_anti")


def _assign_representatives(hashes: DataFrame, max_distance: int) -> DataFrame:
    id_field = hashes.schema["id"].dataType.names[-1]
    pairs = materialize(close_pairs(hashes, None, max_distance))
    representatives = greedy_independent_set(
        hashes.selectExpr(f"id.{id_field} AS id", "id AS rank"),
        pairs.selectExpr(
            *(f"{endpoint}.{id_field} AS {endpoint}" for endpoint in EDGE_COLUMNS)
        ),
    )
    candidates = pairs.join(
        representatives, F.col(f"left_id.{id_field}") == F.col("id"), "left_semi"
    )
    return first_per_key(candidates, ["right_id"], ["left_id"])
