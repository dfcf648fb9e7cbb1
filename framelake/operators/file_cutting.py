"""Sample, search and clip videos directly from their source files.

Every function takes the catalogue returned by ``sources.video_files.scan_videos``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions import names
from framelake.functions.hashes import HEAVY_EDIT_DISTANCE, average_hash
from framelake.functions.histograms import histogram, meets_threshold
from framelake.operators.ordered import merge_intervals
from framelake.operators.queries import Queries
from framelake.operators.sampling import STEP_US
from framelake.operators.search import (
    APPEARANCE_GAP_US,
    STRONG_MATCH_THRESHOLD,
    best_matches,
)
from framelake.operators.slots import SLOT_US, time_slots
from framelake.sinks.raw_clips import write_raw_clips, write_without_cuts
from framelake.sources.video_files import scan_frames
from framelake.storage.scratch import materialize


def sample_files(
    catalogue: DataFrame, step_us: int = STEP_US, slot_us: int = SLOT_US
) -> DataFrame:
    """Decode only the frames that ``sampling.sample_frames`` would select."""
    return scan_frames(time_slots(catalogue, slot_us), step_us, closing=False)


def search_samples(
    samples: DataFrame, catalogue: DataFrame, queries: Queries
) -> DataFrame:
    """Return the best-matching sample and the sample count for each query and non-empty file."""
    scored = samples.select(
        "file_id", "ts_us", queries.colours(histogram()).alias("colours")
    )
    fallbacks = catalogue.filter("duration_us > 0").selectExpr("file_id", "0L AS ts_us")
    return best_matches(
        queries.pair(scored), queries.pair(fallbacks), ["query_id", "file_id"]
    )


def segment_files(
    catalogue: DataFrame, output_dir: str, slot_us: int = SLOT_US, closing: bool = True
) -> DataFrame:
    """Return a lazy manifest that writes each time slot of each file as a video without audio."""
    slots = time_slots(catalogue, slot_us)
    return write_raw_clips(
        slots, names.segment_name(), output_dir, sound=False, closing=closing
    )


def clip_files(ranges: DataFrame, output_dir: str, closing: bool = True) -> DataFrame:
    """Return a lazy manifest that writes each time range of each file as a video with audio."""
    return write_raw_clips(
        ranges, names.clip_name(), output_dir, sound=True, closing=closing
    )


def remove_footage(
    catalogue: DataFrame,
    queries: Queries,
    output_dir: str,
    gap_us: int = APPEARANCE_GAP_US,
) -> DataFrame:
    """Return a lazy manifest that writes each readable file with matching intervals removed.

    A frame matches a query if both its colour histogram and its hash match. Frames between two
    matches of the same query are also removed if the matches are at most ``gap_us`` apart.
    """
    features = queries.colours(histogram()).alias("colours"), average_hash().alias("fp")
    frame_features = scan_frames(catalogue).select("file_id", "ts_us", *features)
    hits = queries.pair(frame_features).filter(
        meets_threshold(STRONG_MATCH_THRESHOLD)
        & (F.col("distance") <= HEAVY_EDIT_DISTANCE)
    )
    interval_cols = "start_us", "end_us", "n_hits"
    point_interval_exprs = "ts_us AS start_us", "ts_us AS end_us", "1 AS n_hits"
    hits = materialize(hits.selectExpr("file_id", "query_id", *point_interval_exprs))
    intervals = merge_intervals(hits, ["file_id", "query_id"], *interval_cols, gap_us)

    # Extend each interval to the next frame so that intervals with no frame between them merge.
    intervals = intervals.join(catalogue.select("file_id", "frame_us"), "file_id")
    intervals = materialize(intervals.withColumn("end_us", F.expr("end_us + frame_us")))
    cut_range = F.expr(
        "struct(start_us div frame_us AS first, end_us div frame_us AS past)"
    )
    merged = merge_intervals(intervals, ["file_id", "frame_us"], *interval_cols)
    cuts = merged.groupBy("file_id").agg(
        F.sort_array(F.collect_list(cut_range)).alias("cuts")
    )
    videos = catalogue.filter("status = 'ok'").join(cuts, "file_id", "left")
    videos = videos.withColumn("cuts", F.coalesce("cuts", F.array()))
    return write_without_cuts(videos, names.clip_name(), output_dir).selectExpr(
        "*",
        "aggregate(cuts, 0L, (total, cut) -> total + cut.past - cut.first) AS n_removed",
        "bigint(size(cuts)) AS n_cuts",
    )
