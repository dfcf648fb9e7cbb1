"""Timeline jobs: frame validation, time slots, sampling, ranges, shots and static intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.operators import ranges, sampling, shots, slots
from framelake.operators.frames import classify_frames, deduplicate_frames
from framelake.operators.joins import filter_by_ids
from framelake.sources.library import Library
from framelake.storage.runs import new_run


def validate_frames(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Deduplicate frames, quarantine those with an invalid timestamp or image, and return statuses.

    Writes the partitions ``frames/verdict=kept`` and ``frames/verdict=quarantined``.
    """
    tables = Library(spark, library)
    verdict = F.expr("if(status = 'kept', 'kept', 'quarantined')")
    classified = classify_frames(tables["frames"]).withColumn("verdict", verdict)
    with new_run(spark, out) as run:
        written_frames = run.write("frames", classified, partition_by="verdict")
    known_videos = tables["videos"].selectExpr("video_id", "true AS known")
    return written_frames.join(known_videos, "video_id", "left").selectExpr(
        "video_id",
        "frame_no",
        "ts_us",
        "copies",
        "status",
        "known IS NOT NULL AS catalogued",
    )


def audit_timelines(spark: SparkSession, library: str) -> DataFrame:
    """Reconcile the catalogue with the decoded frames to find videos that need decoding again."""
    tables = Library(spark, library)
    return slots.audit_timelines(tables["videos"], tables["frames"])


def time_slots(
    spark: SparkSession, library: str, *, slot_us: int = slots.SLOT_US
) -> DataFrame:
    """Split each video into the time slots used for search and segmentation."""
    videos = Library(spark, library)["videos"]
    return slots.time_slots(videos, slot_us).select("video_id", "start_us", "end_us")


def sample_frames(
    spark: SparkSession,
    library: str,
    *,
    step_us: int = sampling.STEP_US,
    slot_us: int = slots.SLOT_US,
) -> DataFrame:
    """Return the frames sampled for search, about one per second by default."""
    tables = Library(spark, library)
    deduplicated_frames = deduplicate_frames(tables["frames"])
    samples = sampling.sample_frames(
        deduplicated_frames, tables["videos"], step_us, slot_us
    )
    return samples.select("video_id", "ts_us", "start_us", "sample_no", "frame_no")


def time_range(
    spark: SparkSession,
    library: str,
    *,
    start_us: int = ranges.DEFAULT_START_US,
    end_us: int = ranges.DEFAULT_END_US,
) -> DataFrame:
    """Return each video's frames from ``start_us`` through the first at or after ``end_us``."""
    frames = ranges.select_time_range(
        Library(spark, library)["frames"], start_us, end_us
    )
    return frames.select("video_id", "ts_us", "frame_no", "closing")


def _load_requests_and_frames(tables: Library) -> tuple[DataFrame, DataFrame]:
    requests = tables["clip_requests"]
    frames = filter_by_ids(tables["frames"], requests, "video_id")
    return ranges.filter_valid_requests(requests, tables["videos"]), deduplicate_frames(
        frames
    )


def assign_ranges(spark: SparkSession, library: str) -> DataFrame:
    """Return the frames that belong to each valid clip request."""
    requests, frames = _load_requests_and_frames(Library(spark, library))
    clip_frames = ranges.assign_ranges(frames, requests)
    return clip_frames.select("clip_id", "ts_us", "video_id", "frame_no", "closing")


def merge_clip_requests(spark: SparkSession, library: str) -> DataFrame:
    """Merge overlapping clip requests into intervals so shared footage is extracted only once."""
    return ranges.merge_requests(*_load_requests_and_frames(Library(spark, library)))


def detect_shots(
    spark: SparkSession, library: str, *, min_score: float = shots.SAME_SHOT_THRESHOLD
) -> DataFrame:
    """Split each video into shots at abrupt colour changes."""
    return shots.detect_shots(Library(spark, library)["frames"], min_score)


def static_stretches(
    spark: SparkSession, library: str, *, min_length_us: int = shots.MIN_STATIC_US
) -> DataFrame:
    """Find the intervals in which a video is frozen, blank or nearly static."""
    return shots.find_static_intervals(Library(spark, library)["frames"], min_length_us)
