"""Generate fixed-length time slots and audit their coverage by decoded frames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake.operators.frames import deduplicate_frames
from framelake.operators.joins import broadcast_if_small

SLOT_US = 30_000_000
SLOT_KEY = ["video_id", "start_us"]

# Generate long series in chunks of this size so that no row holds a huge array.
_SERIES_CHUNK_SIZE = 4096


def explode_series(
    df: DataFrame, output_column: str, first: str, last: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` (inclusive SQL expressions)."""
    chunk_end = f"_piece + least({_SERIES_CHUNK_SIZE - 1}, ({last}) - _piece)"
    return (
        df.filter(f"({first}) <= ({last})")
        .selectExpr(
            "*", f"explode(sequence({first}, {last}, {_SERIES_CHUNK_SIZE}L)) AS _piece"
        )
        .selectExpr("*", f"explode(sequence(_piece, {chunk_end})) AS {output_column}")
        .drop("_piece")
    )


def slot_start(slot_us: int = SLOT_US) -> Column:
    """Return the start of the slot containing ``ts_us``."""
    return F.expr(f"ts_us - ts_us % {slot_us}")


def slot_count(slot_us: int = SLOT_US) -> Column:
    """Return the number of slots covering ``duration_us``, or 0 if it is null or not positive."""
    return F.expr(f"if(duration_us > 0, (duration_us - 1) div {slot_us} + 1, 0)")


def time_slots(videos: DataFrame, slot_us: int = SLOT_US) -> DataFrame:
    """Explode each video into slots with ``start_us`` and ``end_us``; the last may be shorter."""
    with_slot_counts = videos.withColumn("_slots", slot_count(slot_us))
    return explode_series(with_slot_counts, "_slot", "0L", "_slots - 1").selectExpr(
        *videos.columns,
        f"_slot * {slot_us} AS start_us",
        f"_slot * {slot_us} + least({slot_us}, duration_us - _slot * {slot_us}) AS end_us",
    )


def filter_catalogued_slots(df: DataFrame, videos: DataFrame) -> DataFrame:
    """Keep rows whose ``video_id`` and ``start_us`` identify a slot of a catalogued video."""
    durations = broadcast_if_small(videos.select("video_id", "duration_us"))
    return (
        df.join(durations, "video_id")
        .filter("start_us < duration_us")
        .drop("duration_us")
    )


def audit_timelines(
    videos: DataFrame, frames: DataFrame, slot_us: int = SLOT_US
) -> DataFrame:
    """Report decoded frame coverage against the catalogue for every video in either table."""
    catalogue = videos.select("video_id", "duration_us")
    previous_ts = F.lag("ts_us").over(Window.partitionBy(*SLOT_KEY).orderBy("ts_us"))
    slot_stats = (
        deduplicate_frames(frames)
        .join(broadcast_if_small(catalogue), "video_id", "left")
        .withColumn("start_us", slot_start(slot_us))
        .withColumn("gap_us", F.col("ts_us") - previous_ts)
        .groupBy(*SLOT_KEY, "duration_us")
        .agg(
            F.count("*").alias("n_kept"),
            F.min("ts_us").alias("first_ts_us"),
            F.max("ts_us").alias("last_ts_us"),
            F.max("gap_us").alias("gap_us"),
            F.expr("count_if(ts_us >= duration_us) AS n_past_end"),
        )
    )
    previous_ts = F.lag("last_ts_us").over(
        Window.partitionBy("video_id").orderBy("start_us")
    )
    coverage = (
        slot_stats.withColumn(
            "gap_us", F.greatest("gap_us", F.col("first_ts_us") - previous_ts)
        )
        .groupBy("video_id")
        .agg(
            F.sum("n_kept").alias("n_kept"),
            F.max("last_ts_us").alias("last_ts_us"),
            F.max("gap_us").alias("max_gap_us"),
            F.sum("n_past_end").alias("n_past_end"),
            F.expr("count_if(start_us < duration_us) AS n_filled_slots"),
        )
    )
    missing_count_sql = (
        "greatest(max(frame_no), -1) - count_if(frame_no >= 0) + 1 AS n_missing"
    )
    frame_numbers = frames.select("video_id", "frame_no").distinct().groupBy("video_id")
    return (
        catalogue.withColumn("n_slots", slot_count(slot_us))
        .join(
            frame_numbers.agg(F.expr(missing_count_sql)).join(
                coverage, "video_id", "left"
            ),
            "video_id",
            "full",
        )
        .selectExpr(
            "video_id",
            "n_slots IS NOT NULL AS catalogued",
            "nvl(n_kept, 0) AS n_kept",
            "nvl(n_missing, 0) AS n_missing",
            "last_ts_us",
            "max_gap_us",
            "if(duration_us IS NULL, NULL, nvl(n_past_end, 0)) AS n_past_end",
            "nvl(n_slots, 0) - nvl(n_filled_slots, 0) AS n_empty_slots",
        )
    )
