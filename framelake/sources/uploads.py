"""Upload folders: uploaded files plus a ledger table that maps each file to its upload.

Uploaded paths are not unique and may contain any characters, so files are stored by upload ID. The
ledger is the Parquet table ``_uploads`` in the folder; a row is appended once its files are fully
written. A folder without a ledger can also be scanned, with its files identified by path.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from framelake.functions.arrow import with_computed_fields
from framelake.functions.columns import column_of
from framelake.operators.joins import repartition_across_cores
from framelake.sources.raw_video import HEADER_SUFFIX, SOUND_SUFFIX
from framelake.storage import files
from framelake.storage.scratch import materialize

LEDGER_FOLDER = "_uploads"
LEDGER_SCHEMA = """
    file_id bigint, file_path string, modified_at timestamp, location string, n_bytes bigint"""

UPLOAD_COLUMNS = ["file_id", "file_path", "modified_at"]

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
        "beside_folders": pa.bool_(),
    }
)


def unpack_videos(video_files: DataFrame, folder: str) -> str:
    """Write each upload's header, frames and audio as a raw video, and return the folder."""
    header = F.encode("header_json", "UTF-8")
    columns_by_suffix = {"": "pictures", HEADER_SUFFIX: header, SOUND_SUFFIX: "sound"}
    return _unpack_uploads(video_files, folder, columns_by_suffix)


def unpack_images(image_files: DataFrame, folder: str) -> str:
    """Write each upload's bytes to a file, and return the folder.

    Files are partitioned by their first byte, so a job for one format never opens the others.
    """
    return _unpack_uploads(
        image_files, folder, {"": "file_bytes"}, F.hex(F.substring("file_bytes", 1, 1))
    )


def _unpack_uploads(
    uploads: DataFrame,
    folder: str,
    pieces: Mapping[str, Column | str],
    *partition_cols: Column,
) -> str:
    folder = files.qualify_path(uploads.sparkSession, folder)
    # Each task writes to its own subfolder, which avoids shuffling the bytes and limits folder size.
    subfolder = F.concat_ws("-", F.spark_partition_id(), *partition_cols)
    contents = uploads.select(
        *UPLOAD_COLUMNS,
        F.concat_ws("/", subfolder, "file_id").alias("location"),
        F.array(*map(column_of, pieces.values())).alias("pieces"),
    )
    write_fn = partial(_write_upload, folder, list(pieces))
    ledger = with_computed_fields(
        contents, write_fn, ["location", "pieces"], "n_bytes bigint", drop=["pieces"]
    )
    ledger.write.mode("append").parquet(f"{folder}/{LEDGER_FOLDER}")
    return folder


def _write_upload(
    folder: str, suffixes: list[str], location: str, pieces: list[bytes | None]
) -> tuple:
    content_by_suffix = {
        suffix: content
        for suffix, content in zip(suffixes, pieces)
        if content is not None
    }
    for suffix, content in content_by_suffix.items():
        files.write_bytes(f"{folder}/{location}{suffix}", content)
    return (sum(map(len, content_by_suffix.values())),)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the folder's uploads with their full ``path``, or None if it has no ledger."""
    if not files.exists(f"{folder}/{LEDGER_FOLDER}"):
        return None
    return resolve_upload_paths(
        spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/{LEDGER_FOLDER}"), folder
    )


def resolve_upload_paths(ledger: DataFrame, folder: str) -> DataFrame:
    """Select the upload columns and resolve each relative ``location`` to a full ``path``."""
    return ledger.select(
        *UPLOAD_COLUMNS, F.concat_ws("/", F.lit(folder), "location").alias("path")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files, regardless of name or size, with the ledger's upload columns.

    The listing runs on executors, one directory level at a time. ``beside_folders`` indicates
    whether a file's parent folder has subfolders.
    """
    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit(folder).alias("path"))
    while not levels or not folders.isEmpty():
        levels.append(
            materialize(
                folders.mapInArrow(_list_entries, from_arrow_schema(_ENTRY_SCHEMA))
            )
        )
        folders = repartition_across_cores(
            levels[-1].where("is_folder").select("path"), "path"
        )
    listing = reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")
    return repartition_across_cores(with_file_identifiers(listing), "file_id")


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = files.list_entries(folder)
        is_folder = [entry.type == FileType.Directory for entry in entries]
        paths = [f"{folder}/{entry.base_name}" for entry in entries]
        mtimes = [entry.mtime for entry in entries]
        parent_has_subfolders = [any(is_folder)] * len(entries)
        yield pa.record_batch(
            [paths, mtimes, is_folder, parent_has_subfolders], schema=_ENTRY_SCHEMA
        )


def with_file_identifiers(listing: DataFrame) -> DataFrame:
    """Derive ``file_id`` and ``file_path`` from ``path`` for files that have no ledger."""
    return listing.withColumns(
        {"file_id": F.xxhash64("path"), "file_path": F.col("path")}
    )
