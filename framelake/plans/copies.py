"""Jobs that detect duplicates and near-duplicates among the library's images and videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions.hashes import HEAVY_EDIT_DISTANCE, LIGHT_EDIT_DISTANCE
from framelake.operators import image_copies, video_copies
from framelake.operators.close_hashes import BAND_CELLS, MISS_RATE
from framelake.operators.fingerprints import fingerprint_images
from framelake.operators.stored_hashes import accepted_records
from framelake.operators.video_copies import MIN_OVERLAP
from framelake.sources.library import Library


def _image_hashes(spark: SparkSession, library: str, *columns) -> DataFrame:
    return fingerprint_images(Library(spark, library)["images"], "image_id", *columns)


def near_duplicate_images(
    spark: SparkSession, library: str, *, max_distance: int = LIGHT_EDIT_DISTANCE
) -> DataFrame:
    """Find all images that are duplicates or lightly edited copies of each other."""
    return image_copies.find_near_duplicates(
        _image_hashes(spark, library), max_distance
    )


def approx_near_duplicates(
    spark: SparkSession,
    library: str,
    *,
    max_distance: int = HEAVY_EDIT_DISTANCE,
    band_cells: int = BAND_CELLS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Find pairs of more heavily edited duplicates using approximate matching.

    A pair at ``max_distance`` is missed with probability at most ``miss_rate``. Above roughly ten
    million images, raise ``band_cells`` to about the base-2 logarithm of the image count.
    """
    hashes = _image_hashes(spark, library)
    return image_copies.find_approx_duplicates(
        hashes, max_distance, band_cells, miss_rate
    )


def duplicate_image_groups(
    spark: SparkSession, library: str, *, max_distance: int = LIGHT_EDIT_DISTANCE
) -> DataFrame:
    """Group images into connected components of near-duplicate hashes."""
    return image_copies.group_duplicates(_image_hashes(spark, library), max_distance)


def pick_distinct_images(
    spark: SparkSession, library: str, *, max_distance: int = LIGHT_EDIT_DISTANCE
) -> DataFrame:
    """Deduplicate images, preferring the largest.

    No two retained images are near-duplicates, and every other image has a retained representative.
    """
    negative_area = F.expr("-bigint(image.width) * image.height AS smallness")
    hashes = _image_hashes(spark, library, negative_area)
    return image_copies.deduplicate_images(hashes, ["smallness"], max_distance)


def screen_images(
    spark: SparkSession, library: str, *, max_distance: int = LIGHT_EDIT_DISTANCE
) -> DataFrame:
    """Check every image against the other archives' hashes, allowing for small edits."""
    records = accepted_records(Library(spark, library)["stored_hashes"])
    return image_copies.screen_against_records(
        _image_hashes(spark, library), records, max_distance
    )


def duplicate_videos(
    spark: SparkSession, library: str, *, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Find pairs of videos that are full or trimmed duplicates of each other."""
    return video_copies.find_duplicate_video_pairs(
        Library(spark, library)["frames"], min_overlap
    )


def align_duplicate_videos(
    spark: SparkSession, library: str, *, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Find the offset that maps timestamps from one video to the other in each duplicate pair."""
    return video_copies.align_duplicates(Library(spark, library)["frames"], min_overlap)


def video_families(
    spark: SparkSession, library: str, *, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Cluster duplicate videos transitively and identify each cluster's likely original."""
    tables = Library(spark, library)
    return video_copies.cluster_duplicate_videos(
        tables["videos"], tables["frames"], min_overlap
    )
