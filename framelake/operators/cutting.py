"""Export decoded videos as segment, clip and image files.

Each function returns a lazy manifest with one row per file and its ``path``; evaluating the
manifest writes the files. Rows are assigned to files by timestamp alone, and pixel data is joined
in last. Selected pixel data is shuffled once, or twice if the assignments are too large to
broadcast.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from framelake.functions import names
from framelake.functions.arrow import binary_rows, get_binary_buffer, vectorized_udf
from framelake.functions.images import THUMBNAIL_SIDE, bgr_image, thumbnail
from framelake.operators.frames import (
    FRAME_TIME_KEY,
    VIDEO_KEY,
    filter_valid_audio,
    filter_valid_frames,
    with_images,
)
from framelake.operators.joins import (
    fetch_payload_columns,
    materialize_join_side,
    repartition_across_cores,
    deduplicate_hot_keys,
)
from framelake.operators.ordered import first_per_key, with_preceding_sum
from framelake.operators.ranges import (
    DECODE_ORDER,
    assign_interleaved,
    assign_ranges,
    decode_block,
)
from framelake.operators.sampling import extract_sample_features
from framelake.operators.slots import (
    SLOT_KEY,
    SLOT_US,
    slot_count,
    slot_start,
    time_slots,
    explode_series,
)
from framelake.sinks.clips import PART_SUFFIX_BYTES, write_clips
from framelake.sinks.stills import write_stills
from framelake.storage.scratch import materialize

# A requested clip is written in parts of this many rows, so no task has to sort a long clip.
PART_LENGTH = 2048

SHEET_ROWS, SHEET_COLUMNS = 5, 6

_VIDEO_SETTINGS = [
    "width",
    "height",
    "frame_rate",
    "file_format",
    "video_codec",
    "video_bitrate",
]
_AUDIO_SETTINGS = ["audio_channels", "sample_rate", "audio_codec", "audio_bitrate"]


def _build_clip_targets(
    clips: DataFrame,
    videos: DataFrame,
    name: Column,
    folder: str,
    *subfolders: str,
    sound: bool,
) -> DataFrame:
    """Add each clip's ``file_name``, ``path`` and source video encoding ``settings``."""
    audio_cols = _AUDIO_SETTINGS if sound else [F.lit(0).alias("audio_channels")]
    settings = F.to_json(
        F.struct(*_VIDEO_SETTINGS, *audio_cols), {"ignoreNullFields": "false"}
    )
    sources = videos.select("video_id", "file_path", settings.alias("settings"))
    suffix_bytes = PART_SUFFIX_BYTES if "part" in clips.columns else 0
    clips = clips.join(sources, VIDEO_KEY)
    return names.with_path(
        clips, name, folder, *subfolders, suffix_bytes=suffix_bytes
    ).drop("file_path")


def _count_timestamped_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.filter("ts_us >= 0").groupBy(*key).count()


def _select_clip_frames(frames: DataFrame, timestamp_counts: DataFrame) -> DataFrame:
    """Select valid frames and deduplicate hot timestamps; the clip writer deduplicates the rest."""
    valid_frames = deduplicate_hot_keys(
        filter_valid_frames(frames), timestamp_counts, FRAME_TIME_KEY, ["frame_no"]
    )
    return valid_frames.selectExpr(
        *FRAME_TIME_KEY, "frame_no AS row_no", "image", "binary(NULL) AS samples"
    )


def _build_segment_targets(
    videos: DataFrame, folder: str, slot_us: int, sound: bool
) -> DataFrame:
    slots = time_slots(videos, slot_us).select(*SLOT_KEY)
    return _build_clip_targets(
        slots, videos, names.segment_name(), folder, "video_id", sound=sound
    )


def segment_videos(
    videos: DataFrame,
    frames: DataFrame,
    folder: str,
    slot_us: int = SLOT_US,
    closing: bool = True,
) -> DataFrame:
    """Write one silent segment per slot, by default including the first frame after the slot."""
    # Finding a slot's closing frame depends on image lengths; detecting hot timestamps does not.
    timestamp_counts = materialize(
        _count_timestamped_rows(
            filter_valid_frames(frames) if closing else frames, FRAME_TIME_KEY
        )
    )
    rows = _select_clip_frames(frames, timestamp_counts).withColumn(
        "start_us", slot_start(slot_us)
    )
    if closing:
        slot_segments = materialize_join_side(
            _map_slots_to_segments(videos, timestamp_counts, slot_us)
        )
        segment_rows = rows.join(slot_segments, SLOT_KEY).filter(
            "segment_us = start_us OR ts_us = first_ts_us"
        )
        rows = segment_rows.withColumn("start_us", F.col("segment_us")).select(
            *rows.columns
        )
    targets = _build_segment_targets(videos, folder, slot_us, sound=False)
    return write_clips(rows, targets, SLOT_KEY, ["ts_us"])


def _map_slots_to_segments(
    videos: DataFrame, timestamp_counts: DataFrame, slot_us: int
) -> DataFrame:
    """Return each non-empty slot's first timestamp and the start of every segment that uses it.

    A slot's first frame belongs to its own segment and is also the closing frame of the previous
    non-empty slot and of every empty slot in between.
    """
    prev_start_us = F.lag("start_us", 1, 0).over(
        Window.partitionBy(*VIDEO_KEY).orderBy("start_us")
    )
    non_empty_slots = (
        timestamp_counts.groupBy(*VIDEO_KEY, slot_start(slot_us).alias("start_us"))
        .agg(F.min("ts_us").alias("first_ts_us"))
        .withColumn("before_us", prev_start_us)
        .join(
            videos.select(*VIDEO_KEY, slot_count(slot_us).alias("n_slots")), VIDEO_KEY
        )
    )
    last_segment_sql = f"least(start_us div {slot_us}, n_slots - 1)"
    slot_segments = explode_series(
        non_empty_slots, "segment", f"before_us div {slot_us}", last_segment_sql
    )
    return slot_segments.selectExpr(
        *SLOT_KEY, "first_ts_us", f"segment * {slot_us} AS segment_us"
    )


def segment_with_audio(
    videos: DataFrame,
    frames: DataFrame,
    audio_frames: DataFrame,
    folder: str,
    slot_us: int = SLOT_US,
) -> DataFrame:
    """Write each slot's video and audio frames as one segment, with no overlap between segments."""
    audio_key = [*VIDEO_KEY, "seq"]
    audio_rows = deduplicate_hot_keys(
        filter_valid_audio(audio_frames),
        _count_timestamped_rows(audio_frames, audio_key),
        audio_key,
        ["seq"],
    )
    audio_rows = audio_rows.selectExpr(
        *FRAME_TIME_KEY, "seq AS row_no", "seq AS sound_no", "samples"
    )
    video_rows = _select_clip_frames(
        frames, _count_timestamped_rows(frames, FRAME_TIME_KEY)
    )
    rows = video_rows.unionByName(audio_rows, allowMissingColumns=True)
    rows = rows.withColumn("start_us", slot_start(slot_us))
    targets = _build_segment_targets(videos, folder, slot_us, sound=True)
    return write_clips(rows, targets, SLOT_KEY, ["ts_us", "sound_no"])


def extract_clips(
    requests: DataFrame,
    videos: DataFrame,
    timeline: DataFrame,
    frames: DataFrame,
    audio_frames: DataFrame,
    folder: str,
    closing: bool = True,
) -> DataFrame:
    """Write a clip with audio for each valid request that covers at least one ``timeline`` row.

    ``timeline`` is the materialized ``ranges.interleave`` of ``frames`` and ``audio_frames``.
    """
    clip_key = ["clip_id", "video_id"]
    row_key = ["is_audio", "row_no"]
    assignments = assign_interleaved(timeline, requests, closing)
    assignments = materialize(
        assignments.selectExpr(*clip_key, *row_key, "seq", "ts_us", "1 AS one")
    )
    assignments = with_preceding_sum(
        assignments, "offset", "one", clip_key, DECODE_ORDER, decode_block()
    )
    assignments, parts = _assign_parts(assignments, clip_key, *row_key, "seq", "ts_us")
    video_rows = frames.selectExpr(
        *VIDEO_KEY, "false AS is_audio", "frame_no AS row_no", "image"
    )
    audio_rows = audio_frames.selectExpr(
        *VIDEO_KEY, "true AS is_audio", "seq AS row_no", "samples"
    )
    rows = fetch_payload_columns(
        assignments,
        video_rows.unionByName(audio_rows, allowMissingColumns=True),
        [*VIDEO_KEY, *row_key],
    )
    targets = _build_clip_targets(
        parts, videos, names.clip_name(), folder, "clip_id", sound=True
    )
    return write_clips(rows, targets, clip_key, DECODE_ORDER)


def write_previews(
    ranges: DataFrame,
    videos: DataFrame,
    kept: DataFrame,
    frames: DataFrame,
    folder: str,
    key: Sequence[str],
) -> DataFrame:
    """Write one silent clip per range, in subfolders by ``key``, which must include the video id."""
    assignments, parts = _assign_parts(
        assign_ranges(kept, ranges), key, "frame_no", "ts_us"
    )
    rows = with_images(assignments, frames).withColumnRenamed("frame_no", "row_no")
    targets = _build_clip_targets(
        parts, videos, names.clip_name(), folder, *key, sound=False
    )
    return write_clips(
        rows.selectExpr("*", "binary(NULL) AS samples"), targets, key, ["ts_us"]
    )


def _assign_parts(
    assignments: DataFrame, key: Sequence[str], *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized range assignments with a ``part`` column, and the distinct parts."""
    assignments = materialize(
        assignments.selectExpr(*key, *columns, f"offset div {PART_LENGTH} AS part")
    )
    return assignments, assignments.select(*key, "part").distinct()


def export_stills(
    selected_frames: DataFrame,
    frames: DataFrame,
    folder: str,
    subfolders: Sequence[str],
    name: Column | None = None,
) -> DataFrame:
    """Write ``selected_frames`` as PNG files, one per ``subfolders`` and timestamp."""
    still_key = [*subfolders, "ts_us"]
    images = with_images(materialize(selected_frames), frames)
    stills = first_per_key(
        repartition_across_cores(images, *still_key), still_key, ["frame_no"]
    )
    name = names.still_name() if name is None else name
    return write_stills(names.with_path(stills, name, folder, *subfolders))


def write_storyboards(videos: DataFrame, frames: DataFrame, folder: str) -> DataFrame:
    """Write one contact sheet per slot, with thumbnails of its sampled frames (at most 30)."""
    samples = extract_sample_features(frames, videos, tile=thumbnail())
    tiles = F.sort_array(F.collect_list(F.struct("sample_no", "tile")))["tile"]
    slots = (
        repartition_across_cores(samples, *SLOT_KEY)
        .groupBy(*SLOT_KEY)
        .agg(tiles.alias("tiles"))
    )
    sheet_image = bgr_image(
        F.lit(SHEET_COLUMNS * THUMBNAIL_SIDE),
        F.lit(SHEET_ROWS * THUMBNAIL_SIDE),
        vectorized_udf(_lay_out_tiles, BinaryType())("tiles"),
    )
    sheets = slots.select(
        *SLOT_KEY, F.size("tiles").alias("n_tiles"), sheet_image.alias("image")
    )
    name = F.concat(F.lit("storyboard-"), "start_us", F.lit(".png"))
    return write_stills(names.with_path(sheets, name, folder, "video_id"))


def _lay_out_tiles(tiles: pa.Array) -> pa.Array:
    tile_shape = (THUMBNAIL_SIDE, THUMBNAIL_SIDE * 3)
    grid = np.zeros((len(tiles), SHEET_ROWS * SHEET_COLUMNS, *tile_shape), np.uint8)
    has_tile = np.arange(grid.shape[1]) < tiles.value_lengths().to_numpy()[:, None]
    grid[has_tile] = np.frombuffer(
        get_binary_buffer(tiles.flatten()), np.uint8
    ).reshape(-1, *tile_shape)
    return binary_rows(
        grid.reshape(-1, SHEET_ROWS, SHEET_COLUMNS, *tile_shape).swapaxes(2, 3)
    )
