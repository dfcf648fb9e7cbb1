"""Extract segments of uncompressed video files into new videos with the same layout."""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions import names
from framelake.functions.arrow import with_computed_fields
from framelake.operators.joins import repartition_across_cores
from framelake.sources.raw_video import (
    HEADER_SUFFIX,
    SOUND_SUFFIX,
    RawVideo,
    read_byte_range,
)
from framelake.sources.video_files import with_frame_bounds, get_range_key_columns
from framelake.storage import files

MANIFEST_SCHEMA = """
    file_id bigint, start_us bigint, file_name string, path string, renamed boolean,
    n_frames bigint, first_ts_us bigint, last_ts_us bigint, pixels_md5 string, sound_bytes bigint,
    sound_md5 string, width int, height int, frame_us bigint"""

_VIDEO_SETTINGS = (
    "width, height, frame_us, file_format AS format, video_codec, video_bitrate"
)
_AUDIO_SETTINGS = "audio_channels, sample_rate, audio_codec, audio_bitrate"
_WRITE_RESULT_SCHEMA = (
    "n_frames bigint, pixels_md5 string, sound_bytes bigint, sound_md5 string"
)


def write_raw_clips(
    ranges: DataFrame, file_name: Column, folder: str, sound: bool, closing: bool = True
) -> DataFrame:
    """Write each range that contains frames as a video with its source's settings.

    ``ranges`` holds catalogue rows with ``start_us`` and ``end_us``. Each key gets its own folder.
    Only these rows are shuffled; media bytes are copied directly between files. The returned
    manifest is lazy: evaluating it writes the clips and reads them back to compute their metadata.
    """
    key_cols = get_range_key_columns(ranges)
    frame_ranges = with_frame_bounds(ranges, closing).select(
        *key_cols,
        "file_path",
        "start_us",
        "end_us",
        "first",
        "last",
        _build_header(sound),
        RawVideo.column(),
    )
    clips = names.with_path(
        frame_ranges, file_name, folder, *key_cols, suffix_bytes=len(HEADER_SUFFIX)
    )
    input_cols = ["video", "first", "last", "end_us", "path", "header"]
    clips = repartition_across_cores(clips, *key_cols, "start_us")
    manifest = with_computed_fields(
        clips, partial(_write_clip, sound), input_cols, _WRITE_RESULT_SCHEMA
    )
    return manifest.selectExpr(
        *key_cols,
        *("start_us", "file_name", "path", "renamed", "n_frames"),
        "first * video.frame_us AS first_ts_us",
        "last * video.frame_us AS last_ts_us",
        *("pixels_md5", "sound_bytes", "sound_md5", "video.width", "video.height"),
        "bigint(video.frame_us) AS frame_us",
    )


def write_without_cuts(videos: DataFrame, file_name: Column, folder: str) -> DataFrame:
    """Write each video with its ``cuts`` removed, preserving its audio and settings.

    ``videos`` holds catalogue rows whose ``cuts`` are the sorted ``[first, past)`` frame ranges
    to remove. The returned manifest is lazy and has a null ``path`` where no frames remain.
    """
    source_cols = _build_header(sound=True), RawVideo.column()
    df = repartition_across_cores(
        videos.select("file_id", "file_path", "cuts", "duration_us", *source_cols),
        "file_id",
    )
    df = names.with_path(
        df, file_name, folder, "file_id", suffix_bytes=len(HEADER_SUFFIX)
    )
    input_cols = ["video", "duration_us", "cuts", "path", "header"]
    manifest = with_computed_fields(
        df,
        _write_spliced_video,
        input_cols,
        _WRITE_RESULT_SCHEMA,
        drop=["video", "header"],
    )
    return manifest.drop("duration_us").withColumn(
        "path", F.expr("if(n_frames > 0, path, NULL)")
    )


def _build_header(sound: bool) -> Column:
    audio_fields = _AUDIO_SETTINGS if sound else "0 AS audio_channels"
    return F.expr(f"to_json(struct({_VIDEO_SETTINGS}, {audio_fields})) AS header")


def _write_clip(
    sound: bool,
    source: dict,
    first: int,
    last: int,
    end_us: int,
    path: str,
    header: str,
):
    video = RawVideo(**source)
    # A closing frame (at or after end_us) ends the clip, so that frame's audio is excluded.
    audio_range = first, last if last * video.frame_us >= end_us else last + 1
    return _write_frame_ranges(
        video, [(first, last + 1)], [audio_range] if sound else [], path, header
    )


def _write_spliced_video(
    source: dict, duration_us: int, cuts: list[dict], path: str, header: str
):
    video = RawVideo(**source)
    starts = [0, *(cut["past"] for cut in cuts)]
    stops = [*(cut["first"] for cut in cuts), duration_us // video.frame_us]
    retained_ranges = [
        (start, stop) for start, stop in zip(starts, stops) if start < stop
    ]
    return (
        _write_frame_ranges(video, retained_ranges, retained_ranges, path, header)
        if retained_ranges
        else (0, None, 0, None)
    )


def _write_frame_ranges(
    video: RawVideo,
    video_ranges: list[tuple],
    audio_ranges: list[tuple],
    path: str,
    header: str,
):
    """Copy the frames and audio for half-open ranges of frame numbers into a new video."""
    frame_size = video.picture_size
    n_bytes, pixels_md5 = _copy_byte_ranges(
        video.path,
        ((start * frame_size, stop * frame_size) for start, stop in video_ranges),
        path,
    )
    audio_byte_ranges = [
        tuple(map(video.sound_offset, frame_range)) for frame_range in audio_ranges
    ]
    sound_bytes, sound_md5 = 0, None
    if any(start < stop for start, stop in audio_byte_ranges):
        sound_bytes, sound_md5 = _copy_byte_ranges(
            video.path + SOUND_SUFFIX, audio_byte_ranges, path + SOUND_SUFFIX
        )
    # Write the header last, because its presence makes the video readable.
    files.write_bytes(path + HEADER_SUFFIX, header.encode())
    return n_bytes // frame_size, pixels_md5, sound_bytes, sound_md5


def _copy_byte_ranges(
    source: str, ranges: Iterable[tuple[int, int]], target: str
) -> tuple[int, str]:
    """Copy byte ranges to a new file and return that file's size and MD5 checksum."""
    with files.create(target) as stream:
        for start, stop in ranges:
            for chunk in read_byte_range(source, start, stop):
                stream.write(chunk)
    size = files.get_file_size(target)
    digest = hashlib.md5()
    for chunk in read_byte_range(target, 0, size):
        digest.update(chunk)
    return size, digest.hexdigest()
