"""Extract time ranges from compressed source videos by re-encoding them with PyAV."""

import posixpath
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from framelake.functions.arrow import with_computed_fields
from framelake.operators.joins import repartition_across_cores
from framelake.sources.originals import (
    decode_frames_in_range,
    open_original,
    import_pyav,
)
from framelake.storage import files

# Fragmented MP4 is written sequentially; object stores and HDFS don't support random writes.
_FRAGMENTED_MP4_OPTIONS = {"movflags": "frag_keyframe+empty_moov"}


def write_transcoded_clips(ranges: DataFrame, sound: bool) -> DataFrame:
    """Write each range of a ``file_path`` to its ``path``, using the source's codecs and settings.

    Return a lazy manifest that omits ranges with no frames. Evaluating it writes the files.
    """
    manifest = with_computed_fields(
        repartition_across_cores(ranges, "path"),
        partial(_transcode_clip, sound),
        ["file_path", "start_us", "end_us", "path"],
        "n_frames bigint, n_audio bigint, first_ts_us bigint, last_ts_us bigint",
    )
    return manifest.filter("n_frames + n_audio > 0")


def _transcode_clip(
    sound: bool, source_path: str, start_us: int, end_us: int, path: str
) -> tuple:
    av = import_pyav()
    with open_original(source_path) as source:
        input_streams = [
            source.streams.video[0],
            *(source.streams.audio[:1] if sound else ()),
        ]
        frames = decode_frames_in_range(source, input_streams, start_us, end_us)
        first = next(frames, None)
        if first is None:
            return 0, 0, None, None
        frame_counts, min_ts_us, max_ts_us = [0, 0], first[0], first[0]
        offset_us = (source.start_time or 0) + max(start_us, 0)
        with (
            files.create(path) as stream,
            av.open(
                stream,
                "w",
                format=_select_muxer(source, path),
                options=_FRAGMENTED_MP4_OPTIONS,
            ) as output,
        ):
            encoders = [
                _create_matching_encoder(output, input_stream)
                for input_stream in input_streams
            ]
            for ts_us, frame in chain([first], frames):
                stream_index = 0 if isinstance(frame, av.VideoFrame) else 1
                frame.pts -= offset_us // (frame.time_base * 1_000_000)
                output.mux(encoders[stream_index].encode(frame))
                frame_counts[stream_index] += 1
                min_ts_us, max_ts_us = min(min_ts_us, ts_us), max(max_ts_us, ts_us)
            for encoder in encoders:
                output.mux(encoder.encode(None))
    return *frame_counts, min_ts_us, max_ts_us


def _select_muxer(source, path: str) -> str:
    """Pick one of the demuxer's formats (e.g. ``mov,mp4,m4a``) by extension, else the first."""
    formats = source.format.name.split(",")
    extension = posixpath.splitext(path)[1][1:].lower()
    return extension if extension in formats else formats[0]


def _create_matching_encoder(output, input_stream):
    codec = input_stream.codec_context
    if input_stream.type == "video":
        encoder = output.add_stream(codec.name, rate=input_stream.average_rate)
        encoder.width, encoder.height, encoder.pix_fmt = (
            codec.width,
            codec.height,
            codec.pix_fmt,
        )
    else:
        encoder = output.add_stream(codec.name, rate=codec.sample_rate)
        encoder.layout = codec.layout.name
    if codec.bit_rate:
        encoder.bit_rate = codec.bit_rate
    return encoder
