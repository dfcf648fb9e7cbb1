"""Feature engineering for duplicate image and cut detection. Ids are never used as features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.hashes import (
    N_CELLS,
    average_hash,
    hamming_distance,
    mirror_hash,
)
from framelake.functions.histograms import colour_score, histogram
from framelake.learning.verdicts import as_features
from framelake.operators.fingerprints import fingerprint_images, join_pair_sides
from framelake.operators.frames import FRAME_KEY, deduplicate_frames
from framelake.operators.ordered import with_neighbours
from framelake.storage.scratch import materialize

# Unrelated images differ in about half of their hash bits; the threshold is half that distance.
_SAME_LAYOUT_DISTANCE = N_CELLS // 4


def build_pair_features(pairs_df: DataFrame, images_df: DataFrame) -> DataFrame:
    """Return the pairs where both images are valid, with hash ``distance`` and ``features``.

    Layout distance is the minimum over the original and mirrored hashes. Tinting preserves layout
    and panning preserves colours, so the colour score is used only when the layouts differ. All
    features are symmetric in the two images.
    """
    descriptors_df = fingerprint_images(
        images_df, "image_id", histogram().alias("histogram")
    )
    descriptors_df = materialize(descriptors_df.withColumn("mirror", mirror_hash()))
    distance = hamming_distance("left_fp", "right_fp")
    scored_df = join_pair_sides(
        pairs_df, descriptors_df, descriptors_df, "inner"
    ).select(
        *pairs_df.columns,
        distance.alias("distance"),
        F.least(distance, hamming_distance("left_fp", "right_mirror")).alias("layout"),
        colour_score("left_histogram", "right_histogram").alias("colour"),
    )
    mismatch = (F.col("layout") > _SAME_LAYOUT_DISTANCE).cast("int")
    features = as_features(
        [mismatch, mismatch * F.col("layout"), mismatch * F.col("colour")]
    )
    return scored_df.select(*pairs_df.columns, "distance", features)


def build_cut_features(frames_df: DataFrame) -> DataFrame:
    """Compute ``features`` and previous-frame ``similarity`` for each deduplicated frame.

    Each video's first frame is excluded. The image reverts after a flash but not after a cut, so
    colour and layout are compared for frames (t-2, t) and (t-1, t+1) as well as (t-1, t).
    """
    descriptor = F.struct(histogram().alias("histogram"), average_hash().alias("fp"))
    neighbours_df = with_neighbours(
        deduplicate_frames(frames_df, look=descriptor),
        "look",
        ["video_id"],
        two_before=-2,
        before=-1,
        after=1,
    ).filter("before IS NOT NULL")
    lag1, current = F.col("before"), F.col("look")
    lag2 = F.coalesce("two_before", lag1)
    lead1 = F.coalesce("after", current)
    frame_pairs = [(lag1, current), (lag2, current), (lag1, lead1)]
    scores = [colour_score(a["histogram"], b["histogram"]) for a, b in frame_pairs]
    distances = [hamming_distance(a["fp"], b["fp"]) for a, b in frame_pairs]
    features_df = neighbours_df.select(
        *FRAME_KEY, "ts_us", as_features(scores + distances)
    )
    return features_df.withColumn("similarity", F.col("features")[0])
