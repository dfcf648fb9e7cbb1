"""Scan a folder of uncompressed videos (see ``raw_video``) into DataFrames.

Spark determines the required frames from the catalogue alone and distributes them in size-bounded
splits. Tasks seek directly to their frames, so a long video is read in parallel.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions.arrow import with_computed_fields
from framelake.functions.images import bgr_image
from framelake.operators.joins import repartition_across_cores
from framelake.operators.slots import explode_series
from framelake.session import prepare
from framelake.sources import uploads
from framelake.sources.raw_video import (
    CHUNK_BYTES,
    HEADER_SUFFIX,
    SOUND_SUFFIX,
    RawVideo,
)
from framelake.storage import files

# Video header fields and their required types.
HEADER_FIELDS = {
    "width": "int",
    "height": "int",
    "frame_us": "int",
    "format": "string",
    "video_codec": "string",
    "video_bitrate": "bigint",
    "audio_channels": "int",
    "sample_rate": "int",
    "audio_codec": "string",
    "audio_bitrate": "bigint",
}

# Maximum bytes of selected frames in each input split of a video.
STRETCH_BYTES = 128 << 20

_METADATA_COLUMNS = [
    *(
        "n_frames",
        "duration_us",
        "frame_rate",
        "width",
        "height",
        "frame_us",
        "file_format",
    ),
    *("video_codec", "video_bitrate", "audio_channels", "sample_rate", "audio_codec"),
    *("audio_bitrate", "sound_size"),
]


def scan_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalogue of the videos under a folder; see ``probe_videos``.

    Without a ledger, every file is treated as part of a video, so none is silently skipped.
    """
    spark = prepare(spark)
    folder = files.qualify_path(spark, folder)
    listing = uploads.read_ledger(spark, folder)
    if listing is None:
        suffix_pattern = rf"({re.escape(HEADER_SUFFIX)}|{re.escape(SOUND_SUFFIX)})\z"
        base_path = F.regexp_replace("path", suffix_pattern, "").alias("path")
        files_by_video = uploads.list_files(spark, folder).groupBy(base_path)
        listing = uploads.with_file_identifiers(
            files_by_video.agg(F.max("modified_at").alias("modified_at"))
        )
    return probe_videos(listing)


def probe_videos(listing: DataFrame) -> DataFrame:
    """Read the header and file sizes of each listed upload without reading its frames.

    ``status`` is ``bad_header`` unless the header is a JSON object with positive integer dimensions
    and frame duration; otherwise it is ``no_pictures`` or ``ok``. Only ``ok`` videos get metadata.
    Missing or wrongly typed fields are null, and a truncated final frame is not counted.
    """
    probe_schema = "header_json string, pictures_size bigint, sound_size bigint"
    listing = repartition_across_cores(
        listing.select(*uploads.UPLOAD_COLUMNS, "path"), "file_id"
    )
    probed = with_computed_fields(listing, _probe, ["path"], probe_schema).withColumn(
        "header", _parse_header()
    )
    status = """
        CASE WHEN (width > 0 AND height > 0 AND frame_us > 0) IS NOT TRUE THEN 'bad_header'
             WHEN pictures_size IS NULL THEN 'no_pictures' ELSE 'ok' END AS status"""
    n_frames = (
        "if(status = 'ok', pictures_size div width div height div 3, NULL) AS n_frames"
    )
    return (
        probed.selectExpr("*", *map(_header_field_expr, HEADER_FIELDS))
        .selectExpr("*", status, "format AS file_format")
        .selectExpr("*", n_frames, "try_divide(1e6, frame_us) AS frame_rate")
        .selectExpr("*", "n_frames * frame_us AS duration_us")
        .selectExpr(
            *uploads.UPLOAD_COLUMNS,
            "path",
            "status",
            *(
                f"if(status = 'ok', {name}, NULL) AS {name}"
                for name in _METADATA_COLUMNS
            ),
        )
    )


def _probe(path: str) -> tuple:
    try:
        header = files.read_bytes(path + HEADER_SUFFIX).decode()
    except (FileNotFoundError, UnicodeDecodeError):
        header = None
    return header, files.get_file_size(path), files.get_file_size(path + SOUND_SUFFIX)


def _parse_header() -> Column:
    """Parse the header fields as variants, which preserve each value's JSON type."""
    schema = ", ".join(f"{key} variant" for key in HEADER_FIELDS)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # ``from_json`` ignores trailing content; wrapping the header in an array makes it a parse error.
    is_single_value = F.expr("json_array_length('[' || header_json || ', 0]') = 2")
    return F.when(is_single_value, F.from_json("header_json", schema, strict_options))


def _header_field_expr(key: str) -> str:
    target_type = HEADER_FIELDS[key]
    variant_type = "STRING" if target_type == "string" else "BIGINT"
    cast_expr = f"try_cast(header.{key} AS {target_type})"
    return f"if(schema_of_variant(header.{key}) = '{variant_type}', {cast_expr}, NULL) AS {key}"


def get_unreadable_videos(catalogue: DataFrame) -> DataFrame:
    """Return the uploads that cannot be decoded, with a ``reason`` column."""
    return catalogue.filter("status != 'ok'").selectExpr(
        *uploads.UPLOAD_COLUMNS, "status AS reason"
    )


def get_range_key_columns(ranges: DataFrame) -> list[str]:
    """Return the columns that identify a range: ``file_id`` and, if present, ``clip_id``."""
    return [name for name in ("file_id", "clip_id") if name in ranges.columns]


def with_frame_bounds(videos: DataFrame, closing: bool = True) -> DataFrame:
    """Add the ``first`` and ``last`` frame numbers of each row's range, dropping empty ranges.

    Takes catalogue rows with ``start_us`` and ``end_us``; without those columns, the range is the
    whole video. With ``closing``, the range includes the first frame at or after its end.
    """
    if "start_us" not in videos.columns:
        videos = videos.selectExpr("*", "0L AS start_us", "duration_us AS end_us")
    first, end_exclusive = (
        f"(least(greatest({bound}, 0), duration_us) + frame_us - 1) div frame_us"
        for bound in ("start_us", "end_us")
    )
    last = f"least({end_exclusive} - {int(not closing)}, n_frames - 1)"
    return videos.selectExpr("*", f"{first} AS first", f"{last} AS last").filter(
        "first <= last"
    )


def scan_frames(videos: DataFrame, step_us: int = 1, closing: bool = True) -> DataFrame:
    """Decode frames into the range key columns, ``frame_no``, ``ts_us`` and ``image``.

    Ranges are defined by ``with_frame_bounds``. Sampling starts at a range's first frame and takes
    each next frame that is at least ``step_us`` after the previous sample.
    """
    decoded = _decode_spans(with_frame_bounds(videos, closing), step_us, sound=False)
    return decoded.drop("samples")


def scan_av(videos: DataFrame, closing: bool = True) -> DataFrame:
    """Decode video and audio, interleaved by ``seq`` so each frame is followed by its audio.

    ``kind`` is ``video`` for a row with an ``image`` and ``audio`` for one with ``samples``.
    No audio is emitted for a closing frame (one at or after the end of the range).
    """
    decoded = _decode_spans(with_frame_bounds(videos, closing), 1, sound=True)
    stack_expr = """
        stack(2, 2 * frame_no, 'video', image, NULL, 2 * frame_no + 1, 'audio', NULL, samples)
        AS (seq, kind, image, samples)"""
    interleaved = decoded.selectExpr(
        *decoded.drop("frame_no", "image", "samples").columns, stack_expr
    )
    return interleaved.filter("kind = 'video' OR length(samples) > 0")


def _decode_spans(ranges: DataFrame, step_us: int, sound: bool) -> DataFrame:
    key_cols = get_range_key_columns(ranges)
    stride = f"({step_us}L + frame_us - 1) div frame_us AS stride"
    split_length = (
        f"stride * greatest({STRETCH_BYTES} div width div height div 3, 1) AS reach"
    )
    strided = ranges.selectExpr("*", stride).selectExpr("*", split_length)
    splits = explode_series(
        strided, "stretch", "0L", "(last - first) div reach"
    ).select(
        *key_cols,
        *("width", "height", "frame_us", "end_us", "stride"),
        F.expr("first + stretch * reach").alias("start"),
        F.expr("least(first + (stretch + 1) * reach, last + 1)").alias("stop"),
        RawVideo.column(),
    )
    passthrough_schema = splits.drop("stride", "start", "stop", "video").schema
    decoded = repartition_across_cores(splits, *key_cols, "start").mapInArrow(
        partial(_decode_frame_ranges, carried=passthrough_schema.names, sound=sound),
        f"{passthrough_schema.toDDL()}, frame_no bigint, data binary, samples binary",
    )
    return decoded.select(
        *key_cols,
        "frame_no",
        F.expr("frame_no * frame_us AS ts_us"),
        bgr_image("width", "height", "data").alias("image"),
        F.expr("if(frame_no * frame_us < end_us, samples, NULL) AS samples"),
    )


def _decode_frame_ranges(
    batches, carried: list[str], sound: bool
) -> Iterator[pa.RecordBatch]:
    def build_record_batch(splits, decoded):
        row_indices, frame_nos, frames, audio_chunks = zip(*decoded)
        decoded_cols = [
            pa.array(frame_nos),
            pa.array(frames),
            pa.array(audio_chunks, pa.binary()),
        ]
        passthrough_cols = splits.select(carried).take(list(row_indices)).columns
        return pa.record_batch(
            passthrough_cols + decoded_cols, [*carried, "frame_no", "data", "samples"]
        )

    for batch in batches:
        decoded, n_bytes = [], 0
        for row_index, split in enumerate(batch.to_pylist()):
            video = RawVideo(**split["video"])
            frame_nos = range(split["start"], split["stop"], split["stride"])
            audio_chunks = (
                video.sounds(frame_nos) if sound else (b"" for _ in frame_nos)
            )
            for frame_no, frame, samples in zip(
                frame_nos, video.pictures(frame_nos), audio_chunks
            ):
                decoded.append((row_index, frame_no, frame, samples))
                n_bytes += len(frame) + len(samples)
                if n_bytes >= CHUNK_BYTES:
                    yield build_record_batch(batch, decoded)
                    decoded, n_bytes = [], 0
        if decoded:
            yield build_record_batch(batch, decoded)
