"""Jobs that extract image features: HSV planes, histograms, thumbnails, grayscale and masks."""

from pyspark.sql import DataFrame, SparkSession

from framelake.functions import images
from framelake.functions.histograms import HUE_BINS, SATURATION_BINS, histogram
from framelake.operators.colour import (
    explode_bin_counts,
    compute_bin_shares,
    explode_bin_weights,
)
from framelake.operators.sampling import extract_sample_features
from framelake.sources.library import Library


def _usable_images(spark: SparkSession, library: str) -> DataFrame:
    return Library(spark, library)["images"].filter(images.is_valid_image())


def hsv_planes(spark: SparkSession, library: str) -> DataFrame:
    """Split every image into its 8-bit hue, saturation and value planes."""
    planes = _usable_images(spark, library).withColumn("planes", images.hsv_planes())
    return planes.select("image_id", "planes.*")


def hs_histogram(
    spark: SparkSession,
    library: str,
    *,
    hue_bins: int = HUE_BINS,
    saturation_bins: int = SATURATION_BINS,
) -> DataFrame:
    """Compute every image's hue-saturation histogram, ignoring brightness."""
    histogram_col = histogram("image", hue_bins, saturation_bins).alias("histogram")
    return explode_bin_counts(
        _usable_images(spark, library).select("image_id", histogram_col), ["image_id"]
    )


def normalize_histogram(spark: SparkSession, library: str) -> DataFrame:
    """Min-max normalize every image's histogram to the range [0, 1]."""
    histograms = _usable_images(spark, library).select(
        "image_id", histogram().alias("histogram")
    )
    return explode_bin_weights(histograms, ["image_id"])


def video_histograms(spark: SparkSession, library: str) -> DataFrame:
    """Aggregate the sampled frames into one colour histogram per video."""
    tables = Library(spark, library)
    samples = extract_sample_features(
        tables["frames"], tables["videos"], histogram=histogram()
    )
    return compute_bin_shares(samples, ["video_id"])


def resize_images(
    spark: SparkSession,
    library: str,
    *,
    width: int = images.THUMBNAIL_SIDE,
    height: int = images.THUMBNAIL_SIDE,
) -> DataFrame:
    """Resize every image to a colour thumbnail with smooth resampling."""
    pixels = images.thumbnail("image", width, height).alias("pixels")
    return _usable_images(spark, library).select("image_id", pixels)


def grayscale_images(spark: SparkSession, library: str) -> DataFrame:
    """Convert every image to single-channel grayscale in linear light."""
    pixels = images.grayscale().alias("pixels")
    return _usable_images(spark, library).select(
        "image_id", "image.width", "image.height", pixels
    )


def binarize_images(spark: SparkSession, library: str) -> DataFrame:
    """Threshold every image at its mean brightness to produce a binary mask."""
    masks = _usable_images(spark, library).withColumn("mask", images.brightness_mask())
    return masks.select("image_id", "mask.*")
