"""Search videos and images for query images by colour similarity and hash distance.

Scores are rounded to nine decimal places for ranking, and ties go to the earliest timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.hashes import hash_similarity
from framelake.functions.histograms import quantize_score, histogram, meets_threshold
from framelake.operators.frames import FRAME_TIME_KEY, deduplicate_frames
from framelake.operators.ordered import first_per_key, group_into_runs, top_k_per_key
from framelake.operators.queries import Queries
from framelake.operators.ranges import RANGE_KEY, LocatedRanges
from framelake.operators.sampling import STEP_US, extract_sample_features, sample_frames
from framelake.operators.slots import SLOT_KEY, SLOT_US, time_slots
from framelake.storage.scratch import materialize

# Minimum colour score for a query image to count as being on screen.
STRONG_MATCH_THRESHOLD = 0.9
# Minimum colour score for a frame to be a candidate for re-ranking by hash distance.
SHORTLIST_THRESHOLD = 0.8
# Maximum gap between consecutive hits in the same appearance.
APPEARANCE_GAP_US = 3_000_000

SEARCH_KEY = ["query_id", "video_id"]
# SEARCH_KEY reordered for sorting, which is fastest with the high-cardinality column first.
_VIDEO_QUERY_KEY = ["video_id", "query_id"]


def similarity_sort_order(tie_break: str) -> list[Column | str]:
    """Return sort keys: ``similarity`` descending (at nine decimals), then ``tie_break``."""
    return [quantize_score().desc(), tie_break]


def prepare_frames_for_scoring(frames: DataFrame, queries: Queries) -> DataFrame:
    """Deduplicate frames and extract the colour features for scoring against ``queries``."""
    return deduplicate_frames(frames, colours=queries.colours(histogram()))


def prepare_samples_for_scoring(
    frames: DataFrame,
    videos: DataFrame,
    queries: Queries,
    step_us: int = STEP_US,
    slot_us: int = SLOT_US,
) -> DataFrame:
    """Sample frames and extract the colour features for scoring against ``queries``."""
    return extract_sample_features(
        frames, videos, step_us, slot_us, colours=queries.colours(histogram())
    )


def best_matches(
    scores: DataFrame, fallbacks: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return each key's ``n_samples`` and the ``ts_us`` and ``similarity`` of its best match.

    ``fallbacks`` lists every key with the ``ts_us`` to report, with similarity 0.0, if no score is
    positive.
    """
    sample_rows = scores.selectExpr(
        *key_columns, "ts_us", "similarity", "1L AS n_samples"
    )
    fallback_rows = fallbacks.selectExpr(
        *key_columns, "ts_us", "0D AS similarity", "0L AS n_samples"
    )
    is_candidate = (quantize_score() > 0) | (F.col("n_samples") == 0)
    best = F.min(
        F.when(is_candidate, F.struct(-quantize_score(), "ts_us", "similarity"))
    )
    return (
        sample_rows.unionByName(fallback_rows)
        .groupBy(*key_columns)
        .agg(F.sum("n_samples").alias("n_samples"), best.alias("best"))
        .select(*key_columns, "n_samples", "best.ts_us", "best.similarity")
    )


def best_per_slot(
    samples: DataFrame, videos: DataFrame, queries: Queries, slot_us: int = SLOT_US
) -> DataFrame:
    """Return the best sample per query and slot, or the slot start if no score is positive."""
    slots = time_slots(videos.select("video_id", "duration_us"), slot_us)
    fallbacks = queries.pair(slots.selectExpr(*SLOT_KEY, "start_us AS ts_us"))
    return best_matches(queries.pair(samples), fallbacks, ["query_id", *SLOT_KEY])


def merge_slot_matches(slot_matches: DataFrame) -> DataFrame:
    """Aggregate per-slot matches to the best slot per query and video, summing ``n_samples``."""
    best = F.min(F.struct(-quantize_score(), "ts_us", "start_us", "similarity")).alias(
        "best"
    )
    return (
        slot_matches.groupBy(*SEARCH_KEY)
        .agg(best, F.sum("n_samples").alias("n_samples"))
        .select(
            *SEARCH_KEY, "best.start_us", "best.ts_us", "best.similarity", "n_samples"
        )
    )


def best_positive_matches(features: DataFrame, queries: Queries) -> DataFrame:
    """Return the highest-scoring frame per query and video, if its score is positive."""
    return first_per_key(
        _positive_scores(features, queries),
        _VIDEO_QUERY_KEY,
        similarity_sort_order("ts_us"),
    )


def _positive_scores(features: DataFrame, queries: Queries) -> DataFrame:
    return (
        queries.pair(features)
        .filter(quantize_score() > 0)
        .select(*SEARCH_KEY, "ts_us", "similarity")
    )


def best_per_video(
    features: DataFrame, videos: DataFrame, queries: Queries
) -> DataFrame:
    """Return the best frame per query and video, or timestamp 0 if no score is positive.

    The fallback applies only to videos with a positive duration. Any other video in ``features``
    is included only where it has a positive score.
    """
    query_video_pairs = queries.pair(
        videos.filter("duration_us > 0").select("video_id")
    )
    fallbacks = query_video_pairs.selectExpr(
        *SEARCH_KEY, "0L AS ts_us", "0D AS similarity"
    )
    return first_per_key(
        _positive_scores(features, queries).union(fallbacks),
        _VIDEO_QUERY_KEY,
        similarity_sort_order("ts_us"),
    )


def search_videos(
    videos: DataFrame,
    frames: DataFrame,
    queries: Queries,
    step_us: int = STEP_US,
    slot_us: int = SLOT_US,
) -> DataFrame:
    """Find the sampled frame with the highest colour similarity per query and video."""
    samples = prepare_samples_for_scoring(frames, videos, queries, step_us, slot_us)
    return best_per_video(samples, videos, queries)


def search_every_frame(
    videos: DataFrame, frames: DataFrame, queries: Queries
) -> DataFrame:
    """Search all deduplicated frames, adding the sampled score and whether it missed a match."""
    features = materialize(prepare_frames_for_scoring(frames, queries))
    samples = features.join(
        sample_frames(features, videos), FRAME_TIME_KEY, "left_semi"
    )
    sampled_matches = best_per_video(samples, videos, queries)
    is_missed = meets_threshold(STRONG_MATCH_THRESHOLD) & ~meets_threshold(
        STRONG_MATCH_THRESHOLD, "sampled_similarity"
    )
    return (
        best_per_video(features, videos, queries)
        .join(
            sampled_matches.selectExpr(*SEARCH_KEY, "similarity AS sampled_similarity"),
            SEARCH_KEY,
        )
        .withColumn("missed", is_missed)
    )


def search_ranges(ranges: DataFrame, frames: DataFrame, queries: Queries) -> DataFrame:
    """Find the best frame per query and non-empty range, or its start if no score is positive."""

    def positive_scores(df):
        return queries.pair(df).filter(quantize_score() > 0)

    features = prepare_frames_for_scoring(frames, queries).drop("frame_no")
    located_ranges = LocatedRanges(features, ranges.select(*RANGE_KEY).distinct())
    best = located_ranges.best(
        positive_scores, ["query_id"], similarity_sort_order("ts_us")
    )
    query_range_pairs = queries.pair(
        located_ranges.counted().filter("n_frames > 0").drop("n_frames")
    )
    matches = query_range_pairs.join(best, [*RANGE_KEY, "query_id"], "left").selectExpr(
        *RANGE_KEY,
        "query_id",
        "nvl(ts_us, start_us) AS ts_us",
        "nvl(similarity, 0) AS similarity",
    )
    return ranges.join(matches, RANGE_KEY)


def top_matches(scores: DataFrame, tie_break: str, k: int) -> DataFrame:
    """Return the top ``k`` per query, ranked in ``place``; ties go to the lowest ``tie_break``."""
    return top_k_per_key(scores, ["query_id"], similarity_sort_order(tie_break), k)


def nearest_by_hash(distances: DataFrame) -> DataFrame:
    """Return the earliest frame with the minimum hash distance per query and video."""
    nearest = first_per_key(distances, _VIDEO_QUERY_KEY, ["distance", "ts_us"])
    return nearest.select(
        *SEARCH_KEY, "ts_us", "distance", hash_similarity().alias("similarity")
    )


def nearest_of_shortlist(
    comparisons: DataFrame, min_score: float = SHORTLIST_THRESHOLD
) -> DataFrame:
    """Filter frames by colour score, then return the nearest by hash per query and video."""
    sort_key = F.struct("distance", -quantize_score(), "ts_us", "similarity")
    return (
        comparisons.filter(meets_threshold(min_score))
        .groupBy(*SEARCH_KEY)
        .agg(F.count("*").alias("n_candidates"), F.min(sort_key).alias("best"))
        .select(
            *SEARCH_KEY,
            "n_candidates",
            "best.ts_us",
            "best.distance",
            "best.similarity",
        )
    )


def appearances(
    scores: DataFrame,
    min_score: float = STRONG_MATCH_THRESHOLD,
    max_gap_us: int = APPEARANCE_GAP_US,
) -> DataFrame:
    """Sessionize hits into on-screen intervals, each with its hit count and maximum score."""

    def is_within_gap(window):
        return F.col("first_ts_us") - F.lag("last_ts_us").over(window) <= max_gap_us

    intervals = group_into_runs(
        scores.filter(meets_threshold(min_score)),
        SEARCH_KEY,
        is_within_gap,
        ["similarity"],
    )
    return intervals.withColumnRenamed("n_rows", "n_hits")


def score_quantiles(
    scores: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each query's score quantiles, within a relative error of ``1 / accuracy``."""
    probabilities = [permille / 1000 for permille in permilles]
    aggregated = scores.groupBy("query_id").agg(
        F.count("*").alias("n_scores"),
        F.lit(list(permilles)).alias("permille"),
        F.percentile_approx("similarity", probabilities, accuracy).alias("similarity"),
    )
    exploded_quantiles = F.inline(F.arrays_zip("permille", "similarity"))
    quantiles = aggregated.select("query_id", "n_scores", exploded_quantiles)
    return quantiles.select("query_id", "permille", "n_scores", "similarity")
