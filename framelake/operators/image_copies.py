"""Detect duplicate and near-duplicate images by Hamming distance.

Every operator takes tables with a hash column ``fp`` and first selects one representative row per
distinct hash, so all exact duplicates of an image enter the distance join as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.hashes import (
    HEAVY_EDIT_DISTANCE,
    LIGHT_EDIT_DISTANCE,
    is_blank,
)
from framelake.operators.close_hashes import (
    BAND_CELLS,
    MISS_RATE,
    close_pairs,
    sample_lsh_bands,
)
from framelake.operators.hash_clusters import cluster_hashes, stand_ins
from framelake.operators.hash_sets import compute_set_digests
from framelake.operators.ordered import first_per_key
from framelake.storage.scratch import materialize


def _select_representatives(images: DataFrame) -> DataFrame:
    """Return each distinct hash with its lowest ``image_id`` as ``id`` and its image count."""
    representatives = images.groupBy("fp").agg(
        F.min("image_id").alias("id"), F.count("*").alias("n_images")
    )
    return materialize(representatives)


def find_near_duplicates(
    images: DataFrame, max_distance: int = LIGHT_EDIT_DISTANCE
) -> DataFrame:
    """Return exact and near-duplicate image pairs.

    Each exact duplicate is paired with the lowest id that has its hash. Those representatives are
    paired with each other if they are within ``max_distance``.
    """
    images = materialize(images)
    representatives = _select_representatives(images)
    duplicates = images.join(representatives, "fp").filter("id != image_id")
    duplicates = duplicates.selectExpr(
        "id AS left_id", "image_id AS right_id", "0 AS distance"
    )
    return duplicates.unionByName(close_pairs(representatives, None, max_distance))


def find_approx_duplicates(
    images: DataFrame,
    max_distance: int = HEAVY_EDIT_DISTANCE,
    band_cells: int = BAND_CELLS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Find pairs of distinct hashes within ``max_distance`` using approximate LSH.

    Intended for distances too large for the exact join. A small fraction of pairs may be missed.
    """
    bands = sample_lsh_bands(max_distance, band_cells, miss_rate)
    return close_pairs(
        _select_representatives(images), None, max_distance, lambda *_: bands
    )


def group_duplicates(
    images: DataFrame, max_distance: int = LIGHT_EDIT_DISTANCE
) -> DataFrame:
    """Group near-duplicates transitively, labelling images with their group's lowest id and size."""
    images = materialize(images)
    representatives = _select_representatives(images)
    labelled = representatives.join(
        cluster_hashes(representatives, max_distance), "id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "id"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("id").alias("group_id"), F.sum("n_images").alias("group_size")
    )
    grouped = images.join(labelled.join(groups, "component"), "fp")
    return grouped.select("image_id", "group_id", "group_size")


def deduplicate_images(
    images: DataFrame,
    order_cols: Sequence[str],
    max_distance: int = LIGHT_EDIT_DISTANCE,
) -> DataFrame:
    """Mark each image as ``kept`` unless an earlier kept image is within ``max_distance``.

    Images are ordered by ``order_cols`` and then by id, both ascending. ``kept_id`` is the image's
    representative: the first kept image within the distance, or the image itself.
    """
    images = materialize(images)
    ranked = images.select("fp", F.struct(*order_cols, "image_id").alias("id"))
    representatives = materialize(first_per_key(ranked, ["fp"], ["id"]))
    duplicates = stand_ins(representatives, max_distance).withColumnRenamed(
        "right_id", "id"
    )
    assignments = representatives.join(duplicates, "id", "left").selectExpr(
        "fp", "nvl(left_id, id).image_id AS kept_id", "nvl(distance, 0) AS distance"
    )
    return images.join(assignments, "fp").selectExpr(
        "image_id", "image_id = kept_id AS kept", "kept_id", "distance"
    )


def screen_against_records(
    images: DataFrame, records: DataFrame, max_distance: int = LIGHT_EDIT_DISTANCE
) -> DataFrame:
    """Return the number of matching external assets and the closest record for each image.

    Blank hashes never match. Assets with identical hash sets match the same images, so they are
    collapsed into one cohort weighted by asset count. Matches are aggregated map-side. Only
    cohorts with several hashes, which could match an image more than once, keep separate rows
    until the final aggregation to avoid double counting.
    """
    images = materialize(images)
    representatives = _select_representatives(images.filter(~is_blank()))
    records = materialize(
        records.filter(~is_blank()).select("hash_id", "asset_id", "fp")
    )
    asset_hashes = records.selectExpr("asset_id AS holder", "fp").distinct()
    cohorts = compute_set_digests(asset_hashes, "holder").groupBy("digest")
    cohorts = cohorts.agg(
        F.min("holder").alias("holder"), F.count("*").alias("n_assets")
    )
    candidates = asset_hashes.join(cohorts, "holder").join(
        first_per_key(records, ["fp"], ["hash_id"]), "fp"
    )
    record_struct = (
        "struct(hash_id, asset_id, n_assets, if(digest[0] > 1, holder, NULL) AS cohort)"
    )
    candidates = materialize(candidates.selectExpr("fp", f"{record_struct} AS id"))

    matched = (
        close_pairs(representatives, candidates, max_distance)
        .selectExpr("left_id AS id", "distance", "right_id.*")
        .groupBy("id", "cohort")
        .agg(
            F.expr("if(cohort IS NULL, sum(n_assets), max(n_assets)) AS n_assets"),
            F.min(F.struct("distance", "hash_id", "asset_id")).alias("closest"),
        )
        .groupBy("id")
        .agg(F.sum("n_assets").alias("n_assets"), F.min("closest").alias("closest"))
    )
    closest_cols = (f"closest.{name}" for name in ("hash_id", "asset_id", "distance"))
    results = images.join(representatives.join(matched, "id"), "fp", "left")
    return results.selectExpr("image_id", "nvl(n_assets, 0) AS n_assets", *closest_cols)
