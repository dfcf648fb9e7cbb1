"""Jobs that process the library's uploads, which are stored in binary columns.

Each job stages the uploads as files in a shared folder and runs a ``plans.folders`` job on it.
"""

from pyspark.sql import DataFrame, SparkSession

from framelake.operators.ranges import DEFAULT_END_US, DEFAULT_START_US
from framelake.plans import folders
from framelake.sources.library import Library
from framelake.sources.uploads import unpack_images, unpack_videos
from framelake.storage.scratch import new_scratch_path

_CLIP_COLUMNS = ["file_name", "n_frames", "first_ts_us", "last_ts_us"]
_CONTENT_COLUMNS = ["sound_bytes", "pixels_md5", "sound_md5"]


def _stage_video_folder(spark: SparkSession, library: str) -> str:
    return unpack_videos(
        Library(spark, library)["video_files"], new_scratch_path(spark, "videos")
    )


def _stage_image_folder(spark: SparkSession, library: str) -> str:
    return unpack_images(
        Library(spark, library)["image_files"], new_scratch_path(spark, "images")
    )


def scan_videos(spark: SparkSession, library: str, out: str | None = None) -> DataFrame:
    """Catalogue each uploaded video's duration and encoding settings, flagging unreadable files."""
    catalogue = folders.catalogue_folder(
        spark, _stage_video_folder(spark, library), out
    )
    return catalogue.drop("file_path", "modified_at", "path", "frame_us", "sound_size")


def scan_frames(spark: SparkSession, library: str, out: str | None = None) -> DataFrame:
    """Decode the uploaded videos and return each frame's timestamp, dimensions and checksum."""
    frames = folders.decode_folder(spark, _stage_video_folder(spark, library), out)
    image_exprs = "image.width", "image.height", "md5(image.data) AS pixels_md5"
    return frames.selectExpr("file_id", "frame_no", "ts_us", *image_exprs)


def scan_av(spark: SparkSession, library: str, out: str | None = None) -> DataFrame:
    """Decode the uploaded videos into interleaved video and audio frames, each with a checksum."""
    av_frames = folders.decode_folder(
        spark, _stage_video_folder(spark, library), out, sound=True
    )
    payload_expr = "nvl(image.data, samples)"
    summary_exprs = (
        f"bigint(length({payload_expr})) AS n_bytes",
        f"md5({payload_expr}) AS bytes_md5",
    )
    return av_frames.selectExpr("file_id", "seq", "kind", "ts_us", *summary_exprs)


def search_video_files(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    save_samples: bool = False,
) -> DataFrame:
    """Find the timestamp of the best colour match for each uploaded video and query image."""
    queries = Library(spark, library)["query_images"]
    matches = folders.search_folder(
        spark,
        _stage_video_folder(spark, library),
        out,
        query_images=queries,
        save_samples=save_samples,
    )
    return matches.select("query_id", "file_id", "ts_us", "similarity", "n_samples")


def segment_video_files(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Split each uploaded video into 30-second segments without audio."""
    manifest = folders.segment_folder(spark, _stage_video_folder(spark, library), out)
    return manifest.drop("path", "renamed", "sound_bytes", "sound_md5")


def extract_file_clips(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    start_us: int = DEFAULT_START_US,
    end_us: int = DEFAULT_END_US,
) -> DataFrame:
    """Extract the given time range, with audio, from each uploaded video."""
    folder = _stage_video_folder(spark, library)
    manifest = folders.clip_folder(spark, folder, out, start_us=start_us, end_us=end_us)
    return manifest.select("file_id", *_CLIP_COLUMNS, *_CONTENT_COLUMNS)


def extract_requested_file_clips(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Extract each requested clip, with audio, directly from its uploaded video."""
    requests = Library(spark, library)["file_clip_requests"]
    manifest = folders.clip_folder(
        spark, _stage_video_folder(spark, library), out, requests=requests
    )
    return manifest.select("clip_id", "file_id", *_CLIP_COLUMNS, *_CONTENT_COLUMNS)


def remove_watched_footage(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Remove the intervals that match a query image from each uploaded video."""
    folder = _stage_video_folder(spark, library)
    queries = Library(spark, library)["query_images"]
    manifest = folders.remove_folder_footage(spark, folder, out, query_images=queries)
    return manifest.select(
        "file_id", "n_removed", "n_cuts", "n_frames", *_CONTENT_COLUMNS
    )


def locate_uploaded_footage(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Find the longest frame sequence in each uploaded video that already exists in the library."""
    frames = Library(spark, library)["frames"]
    return folders.locate_folder_footage(
        spark, _stage_video_folder(spark, library), out, frames=frames
    )


def export_file_frames(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    start_us: int = DEFAULT_START_US,
    end_us: int = DEFAULT_END_US,
) -> DataFrame:
    """Export each uploaded video's frames in the given time range as PNG files."""
    folder = _stage_video_folder(spark, library)
    manifest = folders.export_folder_frames(
        spark, folder, out, start_us=start_us, end_us=end_us
    )
    return manifest.select(
        "file_id", "ts_us", "file_name", "width", "height", "pixels_md5"
    )


def scan_images(spark: SparkSession, library: str, out: str | None = None) -> DataFrame:
    """Decode the uploaded images, flagging unreadable files.

    Only PNG files get a checksum, because JPEG decoding is not bit-exact across decoders.
    """
    images = folders.decode_image_folder(
        spark, _stage_image_folder(spark, library), out
    )
    checksum = "if(file_format = 'png', md5(image.data), NULL) AS pixels_md5"
    return images.selectExpr(
        "file_id",
        "file_format",
        "image.width",
        "image.height",
        "image.nchannels",
        checksum,
    )


def _compare_files(
    spark: SparkSession, library: str, out: str | None, file_format: str
):
    queries = Library(spark, library)["query_images"]
    scores = folders.compare_image_folder(
        spark,
        _stage_image_folder(spark, library),
        out,
        query_images=queries,
        file_format=file_format,
    )
    return scores.select("file_id", "query_id", "similarity")


def compare_png_files(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Compute the hash similarity between each uploaded PNG file and each query image."""
    return _compare_files(spark, library, out, "png")


def compare_jpeg_files(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Compute the hash similarity between each uploaded JPEG file and each query image."""
    return _compare_files(spark, library, out, "jpeg")


def compare_reuploaded_files(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Compare each uploaded image's hash with that of the previous upload at the same path."""
    return folders.compare_folder_reuploads(
        spark, _stage_image_folder(spark, library), out
    )
