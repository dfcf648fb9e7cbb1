"""Validate, deduplicate and classify decoded frames for the video jobs.

A frame is *valid* if it has a non-negative timestamp and a valid image. When several valid frames
of a video share a timestamp, the one with the lowest ``frame_no`` is *kept*. Rows with the same
``video_id`` and ``frame_no`` are duplicates of one frame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.images import image_error, is_valid_image
from framelake.operators.joins import fetch_payload_columns, bloom_prefilter
from framelake.operators.ordered import first_per_key
from framelake.storage.scratch import materialize

VIDEO_KEY = ["video_id"]
FRAME_KEY = ["video_id", "frame_no"]
FRAME_TIME_KEY = ["video_id", "ts_us"]


def frame_rejection_reason() -> Column:
    """Return ``bad_time``, ``no_image`` or ``bad_image`` for an invalid frame, otherwise null."""
    return F.when(F.expr("ts_us IS NULL OR ts_us < 0"), "bad_time").otherwise(
        image_error()
    )


def filter_valid_frames(frames: DataFrame) -> DataFrame:
    """Return the valid frames, including duplicates."""
    return frames.filter("ts_us >= 0").filter(is_valid_image())


def filter_valid_audio(audio_frames: DataFrame) -> DataFrame:
    """Return audio rows with a non-negative timestamp and non-null samples.

    Duplicates and rows with empty samples are retained.
    """
    return audio_frames.filter("ts_us >= 0 AND samples IS NOT NULL")


def deduplicate_frames(
    frames: DataFrame, *columns: str, **features: Column
) -> DataFrame:
    """Return the valid frame with the lowest ``frame_no`` for each ``video_id`` and ``ts_us``.

    The result has those three columns plus ``columns`` and ``features``. Features are computed in
    the scan task, so their values are shuffled instead of the pixel data.
    """
    if not features:
        agg_exprs = (
            F.min_by(name, "frame_no").alias(name) for name in ("frame_no", *columns)
        )
        return filter_valid_frames(frames).groupBy(*FRAME_TIME_KEY).agg(*agg_exprs)
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    frame_features = filter_valid_frames(frames).select(
        *FRAME_TIME_KEY, "frame_no", *columns, *feature_cols
    )
    return first_per_key(frame_features, FRAME_TIME_KEY, ["frame_no"])


def with_images(selected: DataFrame, frames: DataFrame) -> DataFrame:
    """Join ``image`` onto materialized rows by frame key. Duplicate frames may repeat a row."""
    return fetch_payload_columns(
        selected, frames.select(*FRAME_KEY, "image"), FRAME_KEY
    )


def classify_frames(frames: DataFrame) -> DataFrame:
    """Return one full row per distinct frame, with its ``copies`` count and ``status``.

    The status is the rejection reason for an invalid frame, otherwise ``same_time`` or ``kept``.
    Rows with a unique timestamp are classified in the scan task; only possible duplicates and
    timestamp collisions are shuffled.
    """
    collision_key = [*FRAME_TIME_KEY, "if(ts_us >= 0, NULL, frame_no)"]
    collisions = frames.groupBy(*map(F.expr, collision_key))
    collisions = collisions.agg(
        F.min("frame_no").alias("frame_no"), F.count("*").alias("n")
    )
    collisions = materialize(
        collisions.filter("n > 1").select(*FRAME_TIME_KEY, "frame_no")
    )
    unique_frames = bloom_prefilter(
        frames, collisions, collision_key, "left_anti"
    ).withColumns(
        {
            "copies": F.expr("1L"),
            "status": F.coalesce(frame_rejection_reason(), F.lit("kept")),
        }
    )

    non_key_aggs = [
        F.first(name).alias(name) for name in frames.columns if name not in FRAME_KEY
    ]
    candidates = bloom_prefilter(frames, collisions, collision_key).groupBy(*FRAME_KEY)
    candidates = materialize(
        candidates.agg(*non_key_aggs, F.count("*").alias("copies"))
    )
    kept_keys = deduplicate_frames(candidates).select(
        *FRAME_KEY, F.lit("kept").alias("status")
    )
    status = F.coalesce("status", frame_rejection_reason(), F.lit("same_time"))
    return unique_frames.unionByName(
        candidates.join(kept_keys, FRAME_KEY, "left").withColumn("status", status)
    )
