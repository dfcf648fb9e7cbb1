"""Backfills that run ``framelake.streaming`` jobs over library tables in micro-batches.

Rerunning a backfill with the same ``out`` resumes where it stopped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from framelake import schemas
from framelake.operators.queries import load_queries
from framelake.sources import uploads
from framelake.sources.library import Library
from framelake.storage.runs import resolve_output_folder
from framelake.storage.versions import write_once
from framelake.streaming.clips import ClipService
from framelake.streaming.frames import (
    AppearanceLog,
    FrameIngest,
    MatchAlerts,
    IncrementalSearch,
)
from framelake.streaming.hashes import AssetHashes, FingerprintIndex
from framelake.streaming.job import StreamJob
from framelake.streaming.uploads import CatalogSync, ImageUploads, UploadSegmenter


def _backfill(job: StreamJob, tables: Library, table_name: str) -> DataFrame:
    return job.backfill(tables.path(table_name), schemas.TABLE_SCHEMAS[table_name])


def _backfill_inbox(job_class: type, tables: Library, out: str | None) -> DataFrame:
    """Stage the uploaded videos in an inbox folder and backfill a job from its ledger."""
    out = resolve_output_folder(tables.spark, out)
    inbox = write_once(
        f"{out}/_inbox", partial(uploads.unpack_videos, tables["video_files"])
    )
    job = job_class(tables.spark, out, inbox)
    return job.backfill(f"{inbox}/{uploads.LEDGER_FOLDER}", uploads.LEDGER_SCHEMA)


def stream_ingest_frames(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Ingest and deduplicate incoming frames, counting stored and rejected frames per hour."""
    return _backfill(FrameIngest(spark, out), Library(spark, library), "frames")


def stream_search_videos(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the best match per video and query image as frames arrive."""
    tables = Library(spark, library)
    job = IncrementalSearch(
        spark, out, tables["videos"], load_queries(tables["query_images"])
    )
    return _backfill(job, tables, "frames")


def stream_match_alerts(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming frame that matches a query image by both colour and hash."""
    tables = Library(spark, library)
    job = MatchAlerts(spark, out, load_queries(tables["query_images"]))
    return _backfill(job, tables, "frames")


def stream_appearances(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Track the intervals where each query image appears, merging them as late frames fill gaps."""
    tables = Library(spark, library)
    job = AppearanceLog(spark, out, load_queries(tables["query_images"]))
    return _backfill(job, tables, "frames")


def stream_clip_requests(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Process incoming clip requests, extracting each clip once and recording its status."""
    tables = Library(spark, library)
    job = ClipService(
        spark, out, tables["videos"], tables["frames"], tables["audio_frames"]
    )
    return _backfill(job, tables, "clip_requests")


def stream_segment_files(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Split each incoming video upload into 30-second segments without audio."""
    return _backfill_inbox(UploadSegmenter, Library(spark, library), out)


def sync_video_catalog(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Upsert new and re-uploaded videos into a catalogue keyed by file path."""
    return _backfill_inbox(CatalogSync, Library(spark, library), out)


def stream_image_uploads(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Hash incoming PNG uploads and flag duplicates of library images or earlier uploads."""
    tables = Library(spark, library)
    return _backfill(ImageUploads(spark, out, tables["images"]), tables, "image_files")


def stream_hash_upserts(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Upsert incoming hash records, keeping the latest valid hash for each external asset."""
    return _backfill(AssetHashes(spark, out), Library(spark, library), "stored_hashes")


def refresh_fingerprint_index(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes from the image change feed into the hash index."""
    tables = Library(spark, library)
    return _backfill(
        FingerprintIndex(spark, out, tables["images"]), tables, "image_changes"
    )
