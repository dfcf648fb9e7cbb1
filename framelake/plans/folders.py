"""Jobs that process a folder of uncompressed videos or of PNG and JPEG files.

Each job records the files it could not read, with a reason, in the ``unreadable`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions import names
from framelake.functions.hashes import hash_similarity, to_grid
from framelake.operators import file_cutting
from framelake.operators.fingerprints import (
    compare_with_previous,
    fingerprint_images,
    find_unusable_images,
)
from framelake.operators.passages import find_longest_passages
from framelake.operators.queries import load_queries
from framelake.operators.ranges import DEFAULT_END_US, DEFAULT_START_US, with_range
from framelake.operators.sampling import STEP_US
from framelake.operators.slots import SLOT_US
from framelake.sinks.stills import write_stills
from framelake.sources import video_files
from framelake.sources.image_files import ImageFolder
from framelake.storage.runs import OpenRun, new_run
from framelake.storage.scratch import materialize


def _catalogue(video_folder: str, run: OpenRun) -> DataFrame:
    catalogue = run.write("catalogue", video_files.scan_videos(run.spark, video_folder))
    run.write_alongside("unreadable", video_files.get_unreadable_videos(catalogue))
    return catalogue


def _resolve_ranges(
    catalogue: DataFrame,
    time_range: tuple,
    requests: DataFrame | None,
    closing: bool,
    run: OpenRun,
) -> DataFrame:
    """Return the valid requested ranges, or ``time_range`` for every video if ``requests`` is None.

    Requests that yield no frames are recorded in the ``invalid_requests`` table.
    """
    if requests is None:
        return with_range(catalogue, *time_range)
    request_cols = ["clip_id", "file_id", "start_us", "end_us"]
    ranges = materialize(
        catalogue.join(requests.select(*request_cols).distinct(), "file_id", "right")
    )
    valid = ranges.filter("status = 'ok' AND start_us < end_us")
    reason_expr = """
        CASE WHEN status IS NULL THEN 'unknown_file' WHEN status != 'ok' THEN 'unreadable_file'
             WHEN start_us < end_us THEN 'no_picture_in_range' ELSE 'bad_range' END AS reason"""
    invalid = ranges.join(
        video_files.with_frame_bounds(valid, closing), request_cols, "left_anti"
    )
    run.write_alongside(
        "invalid_requests", invalid.selectExpr(*request_cols, reason_expr)
    )
    return valid


def catalogue_folder(
    spark: SparkSession, video_folder: str, out: str | None = None
) -> DataFrame:
    """Write every video's status, duration and settings to the ``catalogue`` table."""
    with new_run(spark, out) as run:
        return _catalogue(video_folder, run)


def decode_folder(
    spark: SparkSession,
    video_folder: str,
    out: str | None = None,
    *,
    sound: bool = False,
) -> DataFrame:
    """Decode every video into the ``frames`` table, or with audio into ``av`` if ``sound``."""
    with new_run(spark, out) as run:
        catalogue = _catalogue(video_folder, run)
        if sound:
            return run.write("av", video_files.scan_av(catalogue))
        return run.write("frames", video_files.scan_frames(catalogue))


def search_folder(
    spark: SparkSession,
    video_folder: str,
    out: str | None = None,
    *,
    query_images: DataFrame,
    save_samples: bool = False,
    step_us: int = STEP_US,
    slot_us: int = SLOT_US,
) -> DataFrame:
    """Find the sampled frame in each video file that best matches each query image by colour.

    Writes the ``matches`` table and optionally saves samples as ``samples/<file_id>/<ts_us>.png``.
    """
    with new_run(spark, out) as run:
        catalogue = _catalogue(video_folder, run)
        run.write_alongside("unusable_queries", find_unusable_images(query_images))
        samples = file_cutting.sample_files(catalogue, step_us, slot_us)
        if save_samples:
            file_name = names.still_name(prefix="")
            stills = names.with_path(samples, file_name, run.path("samples"), "file_id")
            run.write_alongside("sample_manifest", write_stills(stills))
        matches = file_cutting.search_samples(
            samples, catalogue, load_queries(query_images)
        )
        return run.write("matches", matches)


def segment_folder(
    spark: SparkSession,
    video_folder: str,
    out: str | None = None,
    *,
    slot_us: int = SLOT_US,
    closing: bool = True,
) -> DataFrame:
    """Split every video into segments without audio, ``segments/<file_id>/<start_us>-<name>``."""
    with new_run(spark, out) as run:
        catalogue = _catalogue(video_folder, run)
        segments = file_cutting.segment_files(
            catalogue, run.path("segments"), slot_us, closing
        )
        return run.write("manifest", segments)


def clip_folder(
    spark: SparkSession,
    video_folder: str,
    out: str | None = None,
    *,
    start_us: int = DEFAULT_START_US,
    end_us: int = DEFAULT_END_US,
    requests: DataFrame | None = None,
    closing: bool = True,
) -> DataFrame:
    """Extract a time range, with audio, from every video file into ``clips/<file_id>``.

    If ``requests`` (``clip_id``, ``file_id``, ``start_us``, ``end_us``) is given, its ranges are
    used instead and each is written to its own subfolder.
    """
    with new_run(spark, out) as run:
        ranges = _resolve_ranges(
            _catalogue(video_folder, run), (start_us, end_us), requests, closing, run
        )
        return run.write(
            "manifest", file_cutting.clip_files(ranges, run.path("clips"), closing)
        )


def export_folder_frames(
    spark: SparkSession,
    video_folder: str,
    out: str | None = None,
    *,
    start_us: int = DEFAULT_START_US,
    end_us: int = DEFAULT_END_US,
    requests: DataFrame | None = None,
    closing: bool = True,
) -> DataFrame:
    """Export a time range of every video file as PNG frames in ``frames/<file_id>``.

    If ``requests`` (``clip_id``, ``file_id``, ``start_us``, ``end_us``) is given, its ranges are
    used instead and each is written to its own subfolder.
    """
    with new_run(spark, out) as run:
        ranges = _resolve_ranges(
            _catalogue(video_folder, run), (start_us, end_us), requests, closing, run
        )
        frames = video_files.scan_frames(ranges, closing=closing)
        stills = names.with_path(
            frames, names.still_name(), run.path("frames"), "file_id"
        )
        return run.write("manifest", write_stills(stills))


def remove_folder_footage(
    spark: SparkSession,
    video_folder: str,
    out: str | None = None,
    *,
    query_images: DataFrame,
) -> DataFrame:
    """Remove all footage matching a query image, such as an advert, from each video file.

    The edited videos are written, with audio, to ``videos/<file_id>`` and listed in ``manifest``.
    """
    with new_run(spark, out) as run:
        catalogue = _catalogue(video_folder, run)
        run.write_alongside("unusable_queries", find_unusable_images(query_images))
        queries = load_queries(query_images)
        output_dir = run.path("videos")
        return run.write(
            "manifest", file_cutting.remove_footage(catalogue, queries, output_dir)
        )


def locate_folder_footage(
    spark: SparkSession, video_folder: str, out: str | None = None, *, frames: DataFrame
) -> DataFrame:
    """Locate each video file's longest matching frame sequence in the decoded ``frames``.

    Writes the ``passages`` table, where ``n_frames`` is 0 for files with no match.
    """
    with new_run(spark, out) as run:
        catalogue = _catalogue(video_folder, run)
        matches = find_longest_passages(video_files.scan_frames(catalogue), frames)
        readable = catalogue.filter("status = 'ok'").select("file_id")
        return run.write(
            "passages", readable.join(matches, "file_id", "left").fillna(0, "n_frames")
        )


def decode_image_folder(
    spark: SparkSession, image_folder: str, out: str | None = None
) -> DataFrame:
    """Decode every PNG and JPEG file into the ``images`` table, and return one row per file.

    Files that fail to decode completely have ``file_format`` set to ``unreadable``.
    """
    folder = ImageFolder(spark, image_folder)
    with new_run(spark, out) as run:
        images = run.write("images", folder.images())
        unreadable = run.write("unreadable", folder.unreadable(images))
    flagged = unreadable.withColumn("file_format", F.lit("unreadable"))
    return images.unionByName(flagged, allowMissingColumns=True)


def _fingerprint_files(images: DataFrame) -> DataFrame:
    return fingerprint_images(images, "file_id", "file_path", "file_format")


def compare_image_folder(
    spark: SparkSession,
    image_folder: str,
    out: str | None = None,
    *,
    query_images: DataFrame,
    file_format: str | None = None,
) -> DataFrame:
    """Compare image files, optionally filtered by format, with each query image by hash.

    Writes the ``similarities`` table.
    """
    folder = ImageFolder(spark, image_folder)
    with new_run(spark, out) as run:
        hashes = folder.images(file_format, _fingerprint_files)
        run.write_alongside("unreadable", folder.unreadable(hashes, file_format))
        distances = load_queries(query_images).pair(hashes)
        return run.write(
            "similarities", distances.withColumn("similarity", hash_similarity())
        )


def compare_folder_reuploads(
    spark: SparkSession, image_folder: str, out: str | None = None
) -> DataFrame:
    """Compare every file in an upload folder with its previous version by hash.

    Writes the ``changes`` table with one row per file, including unreadable files.
    """
    folder = ImageFolder(spark, image_folder)
    with new_run(spark, out) as run:
        hashes = folder.images(describe=_fingerprint_files).drop("file_path")
        run.write_alongside("unreadable", folder.unreadable(hashes))
        uploads = folder.files().drop("file_format").join(hashes, "file_id", "left")
        changes = compare_with_previous(
            uploads.fillna("unreadable", "file_format")
        ).select(
            *("file_id", "file_path", "file_format"),
            to_grid().alias("hash_grid"),
            *("previous_id", "previous_format", "similarity"),
        )
        return run.write("changes", changes)
