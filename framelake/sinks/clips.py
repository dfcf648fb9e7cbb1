"""Write decoded video frames and audio as lossless clip files, and read them back.

Decoded frames may vary in size and have irregular timestamps, so a clip file is an LZ4-compressed
Arrow IPC stream of the rows themselves (``ts_us``, ``image``, ``samples``), with the source
settings stored as JSON in the schema metadata. Long clips continue in ``<path>.part1``,
``<path>.part2`` and so on, each written by a different task.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake import schemas
from framelake.functions.arrow import (
    get_binary_buffer,
    column_to_numpy,
    with_computed_fields,
)
from framelake.operators.joins import repartition_across_cores
from framelake.operators.ordered import first_per_key
from framelake.storage import files

CONTENT_COLUMNS = ["ts_us", "image", "samples"]
PART_SUFFIX_BYTES = len(".part1000000")

_SUMMARY_SCHEMA = """
    n_frames bigint, n_audio bigint, first_ts_us bigint, last_ts_us bigint,
    pixels_md5 string, sound_md5 string"""


def write_clips(
    df: DataFrame,
    targets: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Write one clip per key and return a manifest computed by reading the files back.

    ``df`` has the ``CONTENT_COLUMNS``, with either ``image`` or ``samples`` set in each row, and
    an optional zero-based ``part`` that increases with ``order_cols``. Each clip's rows are
    deduplicated on ``order_cols``, keeping the lowest ``row_no``. ``targets`` supplies the clip's
    ``path`` and ``settings`` for each clip or part; unmatched rows and targets are dropped.

    Pixel data is shuffled once and streamed through the writer, so no clip is held in memory.
    Every evaluation of the result writes the files, so materialize it. Writes are idempotent.
    """
    has_parts = "part" in df.columns
    file_key = [*key_cols, "part"] if has_parts else list(key_cols)
    manifest_cols = targets.drop("part", "settings").columns
    joined = repartition_across_cores(df, *file_key).join(
        repartition_across_cores(targets, *file_key).hint("shuffle_hash"), file_key
    )
    deduplicated = first_per_key(joined, [*file_key, *order_cols], ["row_no"])
    # Already partitioned by file, so Spark elides this shuffle; it states the writer's requirement.
    ordered = repartition_across_cores(deduplicated, *file_key).sortWithinPartitions(
        *file_key, *order_cols
    )
    parts = ordered.selectExpr(
        *manifest_cols,
        "part" if has_parts else "0 AS part",
        "settings",
        *CONTENT_COLUMNS,
    )
    written_parts = parts.mapInArrow(
        _write_parts, parts.select(*manifest_cols, "part").schema
    )
    clips = (
        repartition_across_cores(written_parts, *key_cols)
        .groupBy(*manifest_cols)
        .agg(F.count("*").alias("n_parts"))
    )
    return with_computed_fields(clips, _summarize, ["path", "n_parts"], _SUMMARY_SCHEMA)


def read_clips(manifest: DataFrame) -> DataFrame:
    """Read the rows of the clips listed in a manifest, numbered by ``seq`` within each clip."""

    def read_partition(batches):
        for clip in (clip for batch in batches for clip in batch.to_pylist()):
            seq = 0
            for clip_batch in _read_part_batches(**clip):
                metadata = (
                    clip["path"],
                    clip_batch.schema.metadata[b"settings"].decode(),
                )
                columns = [pa.repeat(value, len(clip_batch)) for value in metadata]
                columns.append(pa.array(range(seq, seq + len(clip_batch))))
                yield pa.record_batch(
                    columns + clip_batch.columns,
                    ["path", "settings", "seq", *CONTENT_COLUMNS],
                )
                seq += len(clip_batch)

    schema = f"""
        path string, settings string, seq bigint,
        ts_us bigint, image {schemas.IMAGE_SCHEMA}, samples binary"""
    return repartition_across_cores(
        manifest.select("path", "n_parts"), "path"
    ).mapInArrow(read_partition, schema)


def _part_path(path: str, part: int) -> str:
    return f"{path}.part{part}" if part else path


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches at output file boundaries."""
    for batch in batches:
        paths = batch["path"]
        parts = column_to_numpy(batch, "part")
        is_boundary = np.logical_or(pc.not_equal(paths[1:], paths[:-1]), np.diff(parts))
        for start, stop in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
        ):
            yield _part_path(paths[start].as_py(), parts[start]), batch[start:stop]


def _write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for path, group in groupby(_split_batches_by_file(batches), key=itemgetter(0)):
        file_batches = map(itemgetter(1), group)
        first_batch = next(file_batches)
        metadata = {"settings": first_batch["settings"][0].as_py()}
        schema = first_batch.select(CONTENT_COLUMNS).schema.with_metadata(metadata)
        with files.create(path) as stream, pa.ipc.new_stream(
            stream, schema, options=options
        ) as writer:
            for batch in chain([first_batch], file_batches):
                writer.write_batch(batch.select(CONTENT_COLUMNS))
        yield first_batch[:1].drop_columns(["settings", *CONTENT_COLUMNS])


def _read_part_batches(path: str, n_parts: int) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for part in range(n_parts):
        with files.open_input(_part_path(path, part)) as stream:
            yield from pa.ipc.open_stream(stream, options=options)


def _summarize(path: str, n_parts: int) -> tuple:
    pixel_hash = hashlib.md5()
    audio_hash = hashlib.md5()
    n_frames = n_audio = 0
    ts_bounds = []
    for batch in _read_part_batches(path, n_parts):
        images = batch["image"].drop_null()
        samples = batch["samples"].drop_null()
        pixel_hash.update(get_binary_buffer(images.field("data")))
        audio_hash.update(get_binary_buffer(samples))
        n_frames += len(images)
        n_audio += len(samples)
        ts_bounds += batch["ts_us"].to_pylist()
        ts_bounds = [min(ts_bounds), max(ts_bounds)]
    digests = pixel_hash.hexdigest() if n_frames else None, (
        audio_hash.hexdigest() if n_audio else None
    )
    return n_frames, n_audio, *ts_bounds, *digests
