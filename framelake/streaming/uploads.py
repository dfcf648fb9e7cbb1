"""Streaming jobs that process uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions.hashes import to_hex
from framelake.operators.file_cutting import segment_files
from framelake.operators.fingerprints import fingerprint_images
from framelake.operators.ordered import first_per_key, latest_per_key
from framelake.sinks.raw_clips import MANIFEST_SCHEMA
from framelake.sources.image_files import ImageFolder
from framelake.sources.uploads import (
    UPLOAD_COLUMNS,
    unpack_images,
    resolve_upload_paths,
)
from framelake.sources.video_files import probe_videos, get_unreadable_videos
from framelake.storage import files
from framelake.storage.runs import OpenRun
from framelake.storage.scratch import materialize
from framelake.streaming.job import StreamJob

_UPLOAD_SCHEMA = "file_id bigint, file_path string, modified_at timestamp"


class _VideoUploadJob(StreamJob):
    """Streams the ledger of an upload directory and quarantines unreadable videos."""

    def __init__(self, spark: SparkSession, out: str | None, inbox: str):
        super().__init__(spark, out)
        self._inbox = files.qualify_path(spark, inbox)
        self.unreadable = self.appended_table(
            "unreadable", f"{_UPLOAD_SCHEMA}, reason string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return resolve_upload_paths(stream, self._inbox)

    def _probe(self, batch: DataFrame, run: OpenRun) -> DataFrame:
        videos = run.write("uploads", probe_videos(batch))
        self.unreadable.append(run, get_unreadable_videos(videos))
        return videos


class CatalogSync(_VideoUploadJob):
    """Maintains the latest readable upload and the count of readable uploads for each path."""

    def __init__(self, spark: SparkSession, out: str | None, inbox: str):
        super().__init__(spark, out, inbox)
        schema = f"{_UPLOAD_SCHEMA}, duration_us bigint, width int, height int, n_uploads bigint"
        self._catalogue = self.keyed_table("catalogue", schema, "file_path")

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        readable = self._probe(batch, run).filter("status = 'ok'")
        entries = readable.selectExpr(
            *UPLOAD_COLUMNS, "duration_us", "width", "height", "1L AS n_uploads"
        )
        self._catalogue.merge(run, entries, self._newest)

    @staticmethod
    def _newest(entries: DataFrame) -> DataFrame:
        return latest_per_key(
            entries, "file_path", ["modified_at", "file_id"], "n_uploads"
        )

    def result(self) -> DataFrame:
        columns = "file_path", "file_id", "duration_us", "width", "height", "n_uploads"
        return self._catalogue.read().select(*columns)


class UploadSegmenter(_VideoUploadJob):
    """Splits each uploaded video into segments without audio and records them in ``manifest``."""

    def __init__(self, spark: SparkSession, out: str | None, inbox: str):
        super().__init__(spark, out, inbox)
        self._uploads = self.appended_table("uploads", "file_id bigint, status string")
        self.manifest = self.appended_table("manifest", MANIFEST_SCHEMA)

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        self.manifest.append(
            run, segment_files(self._probe(batch, run), run.path("segments"))
        )

    def result(self) -> DataFrame:
        totals = self.manifest.read().groupBy("file_id")
        totals = totals.agg(
            F.count("*").alias("n_segments"), F.sum("n_frames").alias("n_frames")
        )
        return self._uploads.read().join(totals, "file_id", "left").fillna(0)


class ImageUploads(StreamJob):
    """Hashes PNG uploads and matches each by hash to a library image and the earliest upload.

    The earliest upload is stored once per hash, so an older file that arrives late corrects the
    result for all uploads with that hash by updating a single row.
    """

    def __init__(self, spark: SparkSession, out: str | None, images: DataFrame):
        super().__init__(spark, out)
        images_by_hash = fingerprint_images(images, "image_id").groupBy("fp")
        self._library = materialize(
            images_by_hash.agg(F.min("image_id").alias("image_id"))
        )
        hash_schema = "file_id bigint, modified_at timestamp, fp array<bigint>"
        self._hashes = self.appended_table("hashes", hash_schema)
        self._firsts = self.keyed_table("first_uploads", hash_schema, "fp")
        self.set_aside = self.appended_table(
            "set_aside", f"{_UPLOAD_SCHEMA}, reason string"
        )

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        folder = ImageFolder(self.spark, unpack_images(batch, run.path("files")))
        hashes = folder.images(
            "png", lambda png: fingerprint_images(png, "file_id", "modified_at")
        )
        non_png_files = folder.files().filter("file_format != 'png'")
        non_png_files = non_png_files.selectExpr(*UPLOAD_COLUMNS, "'not_png' AS reason")
        self.set_aside.append(
            run, folder.unreadable(hashes, "png").unionByName(non_png_files)
        )
        self._hashes.append(run, hashes)
        self._firsts.merge(run, hashes, self._oldest)

    @staticmethod
    def _oldest(hashes: DataFrame) -> DataFrame:
        return first_per_key(hashes, ["fp"], ["modified_at", "file_id"])

    def result(self) -> DataFrame:
        first_uploads = self._firsts.read().selectExpr("fp", "file_id AS first_file_id")
        matched = self._hashes.read().join(
            first_uploads.join(self._library, "fp", "left"), "fp"
        )
        return matched.select(
            "file_id", to_hex().alias("hash_hex"), "image_id", "first_file_id"
        )
