"""Scan a folder of PNG and JPEG files with Spark's image source.

Executors list the files and detect each format from the file's header and trailer. The image source
lists files on the driver and skips some names, so it is only given bounded batches of subfolders.
"""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import schemas
from framelake.functions.arrow import with_computed_fields
from framelake.functions.images import is_valid_image
from framelake.operators.joins import repartition_across_cores
from framelake.session import prepare
from framelake.sources import uploads
from framelake.storage import files
from framelake.storage.scratch import materialize, new_scratch_path

# Approximate maximum number of files that the image source lists per batch.
GROUP_FILES = 100_000

# Header and trailer bytes for each format, plus the JPEG start-of-scan marker.
_PNG_START = b"\x89PNG\r\n\x1a\n"
_PNG_END = b"IEND\xaeB`\x82"
_JPEG_START = b"\xff\xd8\xff"
_JPEG_SCAN = b"\xff\xda"
_JPEG_END = b"\xff\xd9"

# Byte offsets of the PNG bit depth and colour type fields, and the grayscale colour types.
_PNG_DEPTH = 24
_PNG_COLOUR_TYPE = 25
_PNG_GRAYS = (0, 4)

# Paths that Spark's file sources skip, interpret as globs or cannot parse.
_SPARK_UNREADABLE_PATH_PATTERN = (
    r"(?s)/[._][^/]*(/[^/]*)?\z|\._COPYING_\z|[*?\[\]{}\\]|/.*:[^/]*\z"
)

_PARENT_FOLDER_EXPR = r"regexp_replace(path, r'/[^/]*\z', '')"


class ImageFolder:
    """Reads the image files under a folder, detecting formats by content, never by file name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark = prepare(spark)
        folder = files.qualify_path(spark, folder)
        listing = uploads.read_ledger(spark, folder)
        if listing is None:
            listing = uploads.list_files(spark, folder)
        else:
            listing = repartition_across_cores(listing, "file_id").withColumn(
                "beside_folders", F.lit(False)
            )
        result_schema = "file_format string, is_gray boolean, reason string"
        self._listing = materialize(
            with_computed_fields(listing, _inspect_image_file, ["path"], result_schema)
        )

    def files(self) -> DataFrame:
        """Return all files with the ``file_format`` detected from header and trailer, if any."""
        return self._listing.select(*uploads.UPLOAD_COLUMNS, "file_format")

    def images(
        self,
        file_format: str | None = None,
        describe: Callable[[DataFrame], DataFrame] = lambda images: images,
    ) -> DataFrame:
        """Return fully decodable files with their ``image``, optionally filtered by format.

        The result is materialized after ``describe`` has reduced it to what the caller needs.
        """
        listing = self._readable_by_spark(self._wanted(file_format))
        decoded_batches = (
            self._decode(listing, folders) for folders in _batch_folders(listing)
        )
        empty_df = (
            self.files()
            .limit(0)
            .selectExpr("*", f"CAST(NULL AS {schemas.IMAGE_SCHEMA}) AS image")
        )
        results = [materialize(describe(images)) for images in decoded_batches] or [
            describe(empty_df)
        ]
        return reduce(DataFrame.union, results)

    def unreadable(
        self, decoded: DataFrame, file_format: str | None = None
    ) -> DataFrame:
        """Return the files that ``images`` could not decode, with the failure ``reason``."""
        candidates = self._listing.filter(
            self._wanted(file_format) | F.isnull("file_format")
        )
        failed = candidates.join(decoded, "file_id", "left_anti")
        return failed.selectExpr(
            *uploads.UPLOAD_COLUMNS, "nvl(reason, 'corrupt') AS reason"
        )

    @staticmethod
    def _wanted(file_format: str | None) -> Column:
        format_col = F.col("file_format")
        return (
            format_col.isNotNull()
            if file_format is None
            else format_col.eqNullSafe(file_format)
        )

    def _readable_by_spark(self, predicate: Column) -> DataFrame:
        """Return the files matching ``predicate``, with their ``folder`` and its ``n_files``.

        Files that Spark would skip, or need too large a listing to find, are staged in scratch.
        """
        listing = self._listing.selectExpr("*", f"{_PARENT_FOLDER_EXPR} AS folder")
        file_counts = listing.groupBy("folder").agg(F.count("*").alias("n_files"))
        listing = materialize(listing.filter(predicate).join(file_counts, "folder"))
        listing_too_large = F.expr(f"beside_folders OR n_files > {GROUP_FILES}")
        needs_staging = (
            F.col("path").rlike(_SPARK_UNREADABLE_PATH_PATTERN) | listing_too_large
        )
        to_stage = listing.filter(needs_staging)
        if not (n_to_stage := to_stage.count()):
            return listing
        n_folders = -(-n_to_stage // GROUP_FILES)
        bucket = F.pmod(F.xxhash64("file_id"), F.lit(n_folders))
        folder = F.concat_ws(
            "/", F.lit(new_scratch_path(self._spark, "pictures")), bucket
        )
        staged = to_stage.withColumn("source", F.col("path")).withColumns(
            {
                "folder": folder,
                "path": F.concat_ws("/", folder, "file_id"),
                "n_files": F.lit(n_to_stage // n_folders),
            }
        )
        staged = with_computed_fields(
            staged, _copy_file, ["source", "path"], "n_bytes bigint", drop=["source"]
        )
        return listing.filter(~needs_staging).unionByName(
            materialize(staged).drop("n_bytes")
        )

    def _decode(self, listing: DataFrame, folders: list[str]) -> DataFrame:
        unescaped_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        decoded = self._spark.read.load(
            folders, "image", recursiveFileLookup=True
        ).select(
            _normalize_path(unescaped_path), F.col("image").cast(schemas.IMAGE_SCHEMA)
        )
        batch_listing = listing.filter(F.col("folder").isin(folders)).select(
            "*", _normalize_path(F.col("path"))
        )
        valid_images = decoded.filter(is_valid_image()).join(
            F.broadcast(batch_listing), "place"
        )
        return valid_images.select(
            *uploads.UPLOAD_COLUMNS, "file_format", _restore_grayscale().alias("image")
        )


def _batch_folders(listing: DataFrame) -> Iterator[list[str]]:
    """Yield batches of folders that together contain at most ``GROUP_FILES`` files."""
    batch, n_batch_files = [], 0
    for folder, n_files in (
        listing.select("folder", "n_files").distinct().toLocalIterator()
    ):
        if batch and n_batch_files + n_files > GROUP_FILES:
            yield batch
            batch, n_batch_files = [], 0
        batch.append(folder)
        n_batch_files += n_files
    if batch:
        yield batch


def _normalize_path(path: Column) -> Column:
    """Strip the URI scheme, authority and repeated slashes, which Spark formats differently."""
    return F.regexp_replace(path, r"\A[a-z][a-z0-9+.-]*:(//[^/]*)?|/(?=/)", "").alias(
        "place"
    )


def _restore_grayscale() -> Column:
    """Keep one channel of grayscale images, which the decoder replicates at bit depths below 8."""
    image = F.col("image")
    extra_channels_expr = "repeat('..', image.nchannels - 1)"
    data = F.expr(
        f"unhex(regexp_replace(hex(image.data), '(..)' || {extra_channels_expr}, '$1'))"
    )
    grayscale = image.withField("data", data)
    grayscale = grayscale.withField("nchannels", F.lit(1)).withField("mode", F.lit(0))
    return F.when(F.expr("is_gray AND image.nchannels > 1"), grayscale).otherwise(image)


def _inspect_image_file(path: str) -> tuple[str | None, bool, str | None]:
    """Return a file's format, whether it is a grayscale PNG, and the rejection reason, if any.

    The decoder can't validate files: it accepts other formats and silently pads truncated data.
    The whole file is read only if it does not end with the expected trailer.
    """
    if files.get_file_size(path):
        with files.open_input(path) as stream:
            head = stream.read(_PNG_COLOUR_TYPE + 1)
            tail = stream.read_at(
                len(_PNG_END), max(stream.size() - len(_PNG_END), len(head))
            )
        if head.startswith(_PNG_START) and tail:
            if tail == _PNG_END or _PNG_END in files.read_bytes(path):
                is_gray = head[_PNG_COLOUR_TYPE] in _PNG_GRAYS
                # The decoder keeps the wrong byte of 16-bit grayscale values.
                if is_gray and head[_PNG_DEPTH] > 8:
                    return None, True, "gray_of_16_bits"
                return "png", is_gray, None
        if head.startswith(_JPEG_START):
            content = tail if tail.endswith(_JPEG_END) else files.read_bytes(path)
            if _JPEG_END in content.rpartition(_JPEG_SCAN)[2]:
                return "jpeg", False, None
    return None, False, "not_a_whole_png_or_jpeg"


def _copy_file(source: str, target: str) -> tuple[int]:
    files.write_bytes(target, content := files.read_bytes(source))
    return (len(content),)
