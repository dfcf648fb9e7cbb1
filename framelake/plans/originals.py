"""Jobs that process MP4 and other compressed videos. They require PyAV on every executor.

``videos`` is any DataFrame with ``video_id`` and ``file_path``, such as the library's catalogue or
the output of ``sources.originals.list_originals``. Files that can't be read are recorded, with a
reason, in the ``unreadable`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from framelake.functions import names
from framelake.functions.histograms import histogram
from framelake.operators.queries import load_queries
from framelake.operators.ranges import (
    DEFAULT_END_US,
    DEFAULT_START_US,
    validate_requests,
    with_range,
)
from framelake.operators.sampling import STEP_US
from framelake.operators.search import best_per_video
from framelake.operators.slots import SLOT_US, time_slots
from framelake.session import ship_package
from framelake.sinks.recoded_clips import write_transcoded_clips
from framelake.sinks.stills import write_stills
from framelake.sources.originals import decode_originals, probe_originals
from framelake.storage.runs import OpenRun, new_run


def _load_readable_videos(videos: DataFrame, run: OpenRun) -> DataFrame:
    ship_package(run.spark)
    catalogue = run.write("catalogue", probe_originals(videos))
    unreadable = catalogue.filter("reason IS NOT NULL").select(
        "video_id", "file_path", "reason"
    )
    run.write_alongside("unreadable", unreadable)
    return catalogue.filter("reason IS NULL").select(
        "video_id", "file_path", "duration_us"
    )


def search_compressed_videos(
    spark: SparkSession,
    videos: DataFrame,
    out: str | None = None,
    *,
    query_images: DataFrame,
    step_us: int = STEP_US,
    slot_us: int = SLOT_US,
) -> DataFrame:
    """Find the best colour match for each query image in each compressed video."""
    with new_run(spark, out) as run:
        videos = _load_readable_videos(videos, run)
        queries = load_queries(query_images)
        samples = decode_originals(time_slots(videos, slot_us), step_us, closing=False)
        features = samples.select(
            "video_id", "ts_us", queries.colours(histogram()).alias("colours")
        )
        return run.write("matches", best_per_video(features, videos, queries))


def segment_compressed_videos(
    spark: SparkSession,
    videos: DataFrame,
    out: str | None = None,
    *,
    slot_us: int = SLOT_US,
) -> DataFrame:
    """Transcode each compressed video into segments without audio in ``segments/<video_id>``."""
    with new_run(spark, out) as run:
        slots = time_slots(_load_readable_videos(videos, run), slot_us)
        segments = names.with_path(
            slots, names.segment_name(), run.path("segments"), "video_id"
        )
        return run.write("manifest", write_transcoded_clips(segments, sound=False))


def extract_compressed_clips(
    spark: SparkSession,
    videos: DataFrame,
    out: str | None = None,
    *,
    requests: DataFrame,
) -> DataFrame:
    """Extract each requested time range, with audio, from its compressed video into ``clips``."""
    with new_run(spark, out) as run:
        videos = _load_readable_videos(videos, run)
        validated = validate_requests(requests, videos)
        run.write_alongside("invalid_requests", validated.filter("reason IS NOT NULL"))
        ranges = (
            validated.filter("reason IS NULL").drop("reason").join(videos, "video_id")
        )
        clips = names.with_path(ranges, names.clip_name(), run.path("clips"), "clip_id")
        return run.write("manifest", write_transcoded_clips(clips, sound=True))


def export_compressed_frames(
    spark: SparkSession,
    videos: DataFrame,
    out: str | None = None,
    *,
    start_us: int = DEFAULT_START_US,
    end_us: int = DEFAULT_END_US,
) -> DataFrame:
    """Export a time range of every compressed video as PNG frames in ``frames/<video_id>``."""
    with new_run(spark, out) as run:
        frames = decode_originals(
            with_range(_load_readable_videos(videos, run), start_us, end_us)
        )
        stills = names.with_path(
            frames, names.still_name(), run.path("frames"), "video_id"
        )
        return run.write("manifest", write_stills(stills))
