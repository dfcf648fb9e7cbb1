"""Build image hash tables, compare image pairs, and find exact hash matches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.hashes import (
    average_hash,
    hamming_distance,
    hash_similarity,
    is_blank,
)
from framelake.functions.images import image_error, is_valid_image
from framelake.functions.times import utc_date
from framelake.operators.frames import deduplicate_frames
from framelake.operators.joins import tiled_join
from framelake.operators.ordered import with_preceding_max
from framelake.storage.scratch import materialize

# A HyperLogLog sketch with 2**14 registers has a relative error of about 0.8%.
_HLL_PRECISION = 14


def fingerprint_images(images: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the hash ``fp`` of each valid image. Hashed input passes through."""
    if "fp" in images.columns:
        return images.select(*columns, "fp")
    return images.filter(is_valid_image()).select(*columns, average_hash().alias("fp"))


def find_unusable_images(images: DataFrame) -> DataFrame:
    """Return the rows whose image is missing or invalid, with a ``reason`` column."""
    return images.filter(~is_valid_image()).withColumn("reason", image_error())


def join_pair_sides(
    pairs: DataFrame, left: DataFrame, right: DataFrame, how: str
) -> DataFrame:
    """Join ``left_id`` and ``right_id`` to ``image_id``, prefixing the added columns by side."""
    for side, features in (("left", left), ("right", right)):
        renames = {
            name: f"{side}_{name.removeprefix('image_')}" for name in features.columns
        }
        pairs = pairs.join(features.withColumnsRenamed(renames), f"{side}_id", how)
    return pairs


def compare_images(
    pairs: DataFrame, left: DataFrame, right: DataFrame | None = None
) -> DataFrame:
    """Add the Hamming ``distance`` and ``similarity`` of each pair; null if an image is missing.

    ``left`` and ``right`` contain images or precomputed hashes. ``right`` defaults to ``left``.
    """
    left = fingerprint_images(left, "image_id")
    if right is None:
        left = right = materialize(left)
    joined = join_pair_sides(pairs, left, fingerprint_images(right, "image_id"), "left")
    distances = joined.select(
        *pairs.columns, hamming_distance("left_fp", "right_fp").alias("distance")
    )
    return distances.withColumn("similarity", hash_similarity())


def compare_with_previous(uploads: DataFrame) -> DataFrame:
    """Add the previous upload at the same path, and its ``similarity``, to each hashed upload."""
    order_cols = ["modified_at", "file_id"]
    versions = materialize(
        uploads.withColumn("upload", F.struct(*order_cols, "file_format", "fp"))
    )
    minute_bucket = F.expr("unix_seconds(modified_at) div 60")
    return with_preceding_max(
        versions, "previous", "upload", ["file_path"], order_cols, minute_bucket
    ).select(
        *uploads.columns,
        F.col("previous.file_id").alias("previous_id"),
        F.col("previous.file_format").alias("previous_format"),
        hash_similarity(hamming_distance("fp", "previous.fp")).alias("similarity"),
    )


def match_fingerprints(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two tables on ``fp``, excluding the blank hash shared by all uniform images."""
    return tiled_join(
        *(materialize(side.filter(~is_blank())) for side in (left, right)), ["fp"]
    )


def find_still_sources(images: DataFrame, frames: DataFrame) -> DataFrame:
    """Match images to deduplicated frames by hash, returning counts and the first occurrence."""
    per_video = (
        deduplicate_frames(frames, fp=average_hash())
        .filter(~is_blank())
        .groupBy("fp", "video_id")
        .agg(F.count("*").alias("n_frames"), F.min("ts_us").alias("ts_us"))
    )
    per_hash = per_video.groupBy("fp").agg(
        F.sum("n_frames").alias("n_frames"),
        F.count("*").alias("n_videos"),
        F.min("video_id").alias("video_id"),
        F.min_by("ts_us", "video_id").alias("ts_us"),
    )
    return fingerprint_images(images, "image_id").join(per_hash, "fp").drop("fp")


def estimate_daily_distinct_hashes(frames: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct hash counts by UTC decode date.

    Each day is aggregated into one mergeable HyperLogLog sketch, so the cumulative window
    processes only one row per day.
    """
    deduplicated = deduplicate_frames(
        frames, decoded_on=utc_date("decoded_at"), look=F.xxhash64(average_hash())
    )
    daily_sketches = deduplicated.groupBy("decoded_on").agg(
        F.count("*").alias("n_frames"),
        F.hll_sketch_agg("look", _HLL_PRECISION).alias("seen"),
    )
    cumulative_sketch = F.hll_union_agg("seen").over(Window.orderBy("decoded_on"))
    return daily_sketches.select(
        "decoded_on",
        "n_frames",
        F.hll_sketch_estimate("seen").alias("distinct_that_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def find_frequent_hashes(frames: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Return the hashes found in at least 1 / ``one_in`` of deduplicated frames, with counts."""
    hashed = deduplicate_frames(frames, fp=average_hash())
    counts = materialize(hashed.groupBy("fp").agg(F.count("*").alias("n_frames")))
    (total_frames,) = counts.selectExpr("nvl(sum(n_frames), 0)").first()
    return counts.filter(F.col("n_frames") * one_in >= total_frames)
