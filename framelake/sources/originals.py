"""Read MP4 and other compressed source videos. Requires PyAV on every executor.

The unit of work is a row with a ``file_path``, ``start_us`` and ``end_us``. Only these rows are
shuffled. Each task seeks to its range, so a long video is decoded by many tasks in parallel.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from framelake.functions.arrow import with_computed_fields
from framelake.functions.images import bgr_image
from framelake.operators.joins import repartition_across_cores
from framelake.session import prepare
from framelake.sources.uploads import list_files
from framelake.storage import files

_PROBE_SCHEMA = """
    duration_us bigint, width int, height int, frame_rate double, file_format string,
    video_codec string, video_bitrate bigint, audio_channels int, sample_rate int,
    audio_codec string, audio_bitrate bigint, reason string"""


def import_pyav():
    """Return the ``av`` module, imported lazily because it is an optional dependency."""
    try:
        import av
    except ImportError as error:
        raise ImportError(
            "compressed videos need PyAV: install framelake[compressed]"
        ) from error
    return av


@contextmanager
def open_original(path: str):
    """Open a PyAV input container on any file system supported by ``storage.files``."""
    with files.open_input(path) as stream, import_pyav().open(stream, "r") as container:
        yield container


def decode_frames_in_range(
    container, streams: list, start_us: int, end_us: int
) -> Iterator[tuple]:
    """Yield ``(ts_us, frame)`` pairs in decode order, starting at ``start_us``.

    The first frame at or after ``end_us`` is included and ends the range.
    """
    origin_us = container.start_time or 0
    # Seeking moves to the keyframe before the target timestamp.
    container.seek(origin_us + min(max(start_us, 0), container.duration or 0))
    for frame in container.decode(*streams):
        if frame.pts is None:
            continue
        ts_us = int(frame.pts * frame.time_base * 1_000_000) - origin_us
        if ts_us >= max(start_us, 0):
            yield ts_us, frame
            if ts_us >= end_us:
                return


def list_originals(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_path`` of every file under a folder, with a ``video_id`` derived from it."""
    listing = list_files(prepare(spark), files.qualify_path(spark, folder))
    return listing.selectExpr("file_id AS video_id", "file_path")


def probe_originals(videos: DataFrame) -> DataFrame:
    """Return each video's duration and settings from its metadata, or the failure ``reason``."""
    listing = repartition_across_cores(
        videos.select("video_id", "file_path"), "video_id"
    )
    return with_computed_fields(listing, _probe, ["file_path"], _PROBE_SCHEMA)


def _probe(path: str) -> dict:
    ffmpeg_error = import_pyav().FFmpegError
    try:
        with open_original(path) as container:
            return (
                _extract_metadata(container)
                if container.streams.video
                else {"reason": "no_pictures"}
            )
    except FileNotFoundError:
        return {"reason": "missing"}
    except ffmpeg_error:
        return {"reason": "corrupt"}


def _extract_metadata(container) -> dict:
    video = container.streams.video[0]
    metadata = {
        "duration_us": container.duration,
        "width": video.codec_context.width,
        "height": video.codec_context.height,
        "frame_rate": float(video.average_rate) if video.average_rate else None,
        "file_format": container.format.name,
        "video_codec": video.codec_context.name,
        "video_bitrate": video.codec_context.bit_rate,
        "audio_channels": 0,
    }
    for audio in container.streams.audio[:1]:
        metadata["audio_channels"] = len(audio.codec_context.layout.channels)
        metadata["sample_rate"] = audio.codec_context.sample_rate
        metadata["audio_codec"] = audio.codec_context.name
        metadata["audio_bitrate"] = audio.codec_context.bit_rate
    return metadata


def decode_originals(
    ranges: DataFrame, step_us: int = 1, closing: bool = True
) -> DataFrame:
    """Decode each range's video frames into ``video_id``, ``ts_us`` and ``image`` rows.

    Sample a range's first frame, then each frame at least ``step_us`` after the previous sample.
    """
    decode_ranges = ranges.select("video_id", "file_path", "start_us", "end_us")
    frames = repartition_across_cores(decode_ranges, "video_id", "start_us").mapInArrow(
        partial(_decode, step_us=step_us, closing=closing),
        "video_id bigint, ts_us bigint, width int, height int, data binary",
    )
    return frames.select(
        "video_id", "ts_us", bgr_image("width", "height", "data").alias("image")
    )


def _decode(batches, step_us: int, closing: bool) -> Iterator[pa.RecordBatch]:
    ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for video_id, path, start_us, end_us in ranges:
        with open_original(path) as container:
            streams, next_sample_us = container.streams.video[:1], start_us
            for ts_us, frame in decode_frames_in_range(
                container, streams, start_us, end_us
            ):
                if ts_us >= next_sample_us and (closing or ts_us < end_us):
                    next_sample_us = ts_us + step_us
                    yield _frame_to_record_batch(video_id, ts_us, frame)


def _frame_to_record_batch(video_id: int, ts_us: int, frame) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "video_id": [video_id],
            "ts_us": [ts_us],
            "width": pa.array([frame.width], pa.int32()),
            "height": pa.array([frame.height], pa.int32()),
            "data": [frame.to_ndarray(format="bgr24").tobytes()],
        }
    )
