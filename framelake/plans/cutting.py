"""Jobs that cut the library's decoded videos into files. Each writes a ``manifest`` table."""

from pyspark.sql import DataFrame, SparkSession

from framelake.functions.histograms import meets_threshold
from framelake.operators import cutting, search
from framelake.operators.frames import FRAME_TIME_KEY, deduplicate_frames
from framelake.operators.joins import filter_by_ids
from framelake.operators.queries import load_queries
from framelake.operators.ranges import assign_ranges, validate_requests, interleave
from framelake.operators.shots import select_key_frames
from framelake.operators.slots import SLOT_US
from framelake.sources.library import Library
from framelake.storage.runs import OpenRun, new_run
from framelake.storage.scratch import materialize

_TIME_BOUND_COLUMNS = ["first_ts_us", "last_ts_us"]


def _quarantine_invalid_requests(
    tables: Library, requests: DataFrame | None, run: OpenRun
) -> DataFrame:
    """Quarantine invalid ``requests`` (default: ``clip_requests``) and return the valid ones."""
    requests = tables["clip_requests"] if requests is None else requests
    validated = materialize(validate_requests(requests, tables["videos"]))
    run.write_alongside("invalid_requests", validated.filter("reason IS NOT NULL"))
    return validated.filter("reason IS NULL").drop("reason")


def segment_videos(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    slot_us: int = SLOT_US,
    closing: bool = True,
) -> DataFrame:
    """Split each video into silent segments at ``segments/<video_id>/<start_us>-<name>``."""
    tables = Library(spark, library)
    videos = tables["videos"]
    frames = tables["frames"]
    with new_run(spark, out) as run:
        segments = cutting.segment_videos(
            videos, frames, run.path("segments"), slot_us, closing
        )
        manifest = run.write("manifest", segments)
    return manifest.select(
        "video_id",
        "start_us",
        "file_name",
        "n_frames",
        *_TIME_BOUND_COLUMNS,
        "pixels_md5",
    )


def segment_with_audio(
    spark: SparkSession, library: str, out: str | None = None, *, slot_us: int = SLOT_US
) -> DataFrame:
    """Split each video into segments that retain their audio and can be concatenated again."""
    tables = Library(spark, library)
    media = tables["videos"], tables["frames"], tables["audio_frames"]
    with new_run(spark, out) as run:
        segments = cutting.segment_with_audio(*media, run.path("segments"), slot_us)
        manifest = run.write("manifest", segments)
    return manifest.select(
        "video_id", "start_us", "n_frames", "n_audio", "pixels_md5", "sound_md5"
    )


def extract_clips(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    requests: DataFrame | None = None,
    closing: bool = True,
) -> DataFrame:
    """Extract each requested range, with audio, to a file in ``clips/<clip_id>``.

    Invalid requests are quarantined in the ``invalid_requests`` table.
    """
    tables = Library(spark, library)
    with new_run(spark, out) as run:
        valid_requests = _quarantine_invalid_requests(tables, requests, run)
        frames = filter_by_ids(tables["frames"], valid_requests, "video_id")
        audio = filter_by_ids(tables["audio_frames"], valid_requests, "video_id")
        timeline = materialize(interleave(deduplicate_frames(frames, "seq"), audio))
        clips = cutting.extract_clips(
            valid_requests,
            tables["videos"],
            timeline,
            frames,
            audio,
            run.path("clips"),
            closing,
        )
        manifest = run.write("manifest", clips)
    return manifest.select(
        "clip_id",
        "video_id",
        "n_frames",
        "n_audio",
        *_TIME_BOUND_COLUMNS,
        "pixels_md5",
        "sound_md5",
    )


def export_frames(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    requests: DataFrame | None = None,
    closing: bool = True,
) -> DataFrame:
    """Save every frame of each requested range as a PNG file in ``frames/<clip_id>``.

    Invalid requests are quarantined in the ``invalid_requests`` table.
    """
    tables = Library(spark, library)
    with new_run(spark, out) as run:
        valid_requests = _quarantine_invalid_requests(tables, requests, run)
        frames = filter_by_ids(tables["frames"], valid_requests, "video_id")
        range_frames = assign_ranges(
            deduplicate_frames(frames), valid_requests, closing
        )
        frame_keys = range_frames.select("clip_id", *FRAME_TIME_KEY, "frame_no")
        stills = cutting.export_stills(
            frame_keys, frames, run.path("frames"), ["clip_id"]
        )
        manifest = run.write("manifest", stills)
    return manifest.select(
        "clip_id",
        "ts_us",
        "video_id",
        "file_name",
        "width",
        "height",
        "nchannels",
        "pixels_md5",
    )


def shot_keyframes(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Save the most representative frame of each shot as a PNG file in ``keyframes/<video_id>``."""
    frames = Library(spark, library)["frames"]
    with new_run(spark, out) as run:
        output_dir = run.path("keyframes")
        stills = cutting.export_stills(
            select_key_frames(frames), frames, output_dir, ["video_id"]
        )
        manifest = run.write("manifest", stills)
    return manifest.select("video_id", "shot_no", "ts_us", "similarity", "pixels_md5")


def storyboards(spark: SparkSession, library: str, out: str | None = None) -> DataFrame:
    """Save one thumbnail contact sheet per slot in ``sheets/<video_id>`` for visual browsing."""
    tables = Library(spark, library)
    with new_run(spark, out) as run:
        sheets = cutting.write_storyboards(
            tables["videos"], tables["frames"], run.path("sheets")
        )
        manifest = run.write("manifest", sheets)
    return manifest.select("video_id", "start_us", "n_tiles", "pixels_md5")


def clip_best_matches(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    min_score: float = search.STRONG_MATCH_THRESHOLD,
    margin_us: int = 5_000_000,
) -> DataFrame:
    """Search the library, then save a silent preview and a still of every strong match.

    Files are written to ``previews/<query_id>/<video_id>`` and ``stills/<query_id>/<video_id>``.
    """
    tables = Library(spark, library)
    videos = tables["videos"]
    frames = tables["frames"]
    key_columns = search.SEARCH_KEY
    matches = search.search_videos(videos, frames, load_queries(tables["query_images"]))
    matches = materialize(matches.filter(meets_threshold(min_score)))
    frames = filter_by_ids(frames, matches, "video_id")
    deduplicated = materialize(deduplicate_frames(frames))
    preview_ranges = matches.selectExpr(
        *key_columns,
        f"ts_us - {margin_us} AS start_us",
        f"ts_us + {margin_us} AS end_us",
    )
    with new_run(spark, out) as run:
        stills = cutting.export_stills(
            matches.join(deduplicated, FRAME_TIME_KEY),
            frames,
            run.path("stills"),
            key_columns,
        )
        stills = stills.selectExpr(
            *key_columns, "ts_us", "similarity", "path AS still_path"
        )
        previews = cutting.write_previews(
            preview_ranges,
            videos,
            deduplicated,
            frames,
            run.path("previews"),
            key_columns,
        )
        manifest = run.write("manifest", stills.join(previews, key_columns))
    return manifest.select(
        *key_columns,
        "ts_us",
        "similarity",
        "n_frames",
        *_TIME_BOUND_COLUMNS,
        "pixels_md5",
    )
