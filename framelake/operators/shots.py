"""Shot detection, key frame selection and static interval detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.hashes import average_hash, is_blank
from framelake.functions.histograms import (
    colour_score,
    quantize_score,
    histogram,
    meets_threshold,
)
from framelake.operators.colour import sum_histograms
from framelake.operators.frames import FRAME_TIME_KEY, deduplicate_frames
from framelake.operators.ordered import (
    first_per_key,
    group_into_runs,
    time_block,
    with_neighbours,
    with_preceding_sum,
)
from framelake.storage.scratch import materialize

# A frame starts a new shot if its colour score against the previous frame is below this threshold.
SAME_SHOT_THRESHOLD = 0.5
MIN_STATIC_US = 3_000_000

SHOT_KEY = ["video_id", "shot_no"]


def _assign_shot_numbers(
    frames: DataFrame, min_score: float, *columns: str
) -> DataFrame:
    """Return the time key, ``columns`` and ``shot_no`` of each deduplicated frame."""
    deduplicated = deduplicate_frames(frames, histogram=histogram())
    with_previous = with_neighbours(deduplicated, "histogram", ["video_id"], before=-1)
    is_cut = ~meets_threshold(min_score, colour_score("histogram", "before"))
    cut_flags = with_previous.select(
        *FRAME_TIME_KEY, *columns, F.when(is_cut, 1).otherwise(0).alias("is_cut")
    )
    cut_counts = with_preceding_sum(
        materialize(cut_flags),
        "n_cuts",
        "is_cut",
        ["video_id"],
        ["ts_us"],
        time_block(),
    )
    return cut_counts.selectExpr(
        *FRAME_TIME_KEY, *columns, "n_cuts + is_cut AS shot_no"
    )


def detect_shots(
    frames: DataFrame, min_score: float = SAME_SHOT_THRESHOLD
) -> DataFrame:
    """Split each video at abrupt colour changes into shots, numbered from 0 in time order."""
    return (
        _assign_shot_numbers(frames, min_score)
        .groupBy(*SHOT_KEY)
        .agg(
            F.min("ts_us").alias("first_ts_us"),
            F.max("ts_us").alias("last_ts_us"),
            F.count("*").alias("n_frames"),
        )
    )


def select_key_frames(
    frames: DataFrame, min_score: float = SAME_SHOT_THRESHOLD
) -> DataFrame:
    """Select the frame in each shot that is most similar to the shot's summed colour histogram."""
    shot_frames = materialize(
        _assign_shot_numbers(frames, min_score, "frame_no", "histogram")
    )
    shot_histograms = sum_histograms(shot_frames, SHOT_KEY).withColumnRenamed(
        "histogram", "total"
    )
    scored = shot_frames.join(shot_histograms, SHOT_KEY).select(
        *SHOT_KEY,
        "ts_us",
        "frame_no",
        colour_score("histogram", "total").alias("similarity"),
    )
    return first_per_key(scored, SHOT_KEY, [quantize_score().desc(), "ts_us"])


def find_static_intervals(
    frames: DataFrame, min_duration_us: int = MIN_STATIC_US
) -> DataFrame:
    """Find long runs of consecutive deduplicated frames with the same hash, flagging blank runs."""

    def has_same_hash(window):
        return F.col("fp") == F.lag("fp").over(window)

    intervals = group_into_runs(
        deduplicate_frames(frames, fp=average_hash()),
        ["video_id"],
        has_same_hash,
        ["fp"],
    )
    return intervals.filter(f"last_ts_us - first_ts_us >= {min_duration_us}").select(
        "video_id",
        "first_ts_us",
        "last_ts_us",
        F.col("n_rows").alias("n_frames"),
        is_blank().alias("blank"),
    )
