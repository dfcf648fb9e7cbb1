"""Time range joins and range merging over deduplicated frames.

A video cutter writes each frame before checking its timestamp. By default a range therefore runs
from its start *through* the first frame at or after its end, the closing frame. With
``closing=False`` the range is half-open, so adjacent ranges share no frame.

Ranges are never matched to frames with a non-equi join. Frames are numbered in time order and
each bound is mapped to the number of frames before it. A range is then a span of positions, and
cost scales with the output size, however long the video or open-ended the range.
"""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.images import has_valid_shape
from framelake.operators.frames import (
    FRAME_TIME_KEY,
    VIDEO_KEY,
    filter_valid_audio,
    filter_valid_frames,
)
from framelake.operators.joins import (
    filter_by_ids,
    broadcast_if_small,
    bloom_prefilter,
    materialize_join_side,
    tiled_join,
)
from framelake.operators.ordered import (
    first_per_key,
    merge_intervals,
    time_block,
    with_preceding_max,
    with_preceding_sum,
)
from framelake.operators.slots import explode_series
from framelake.storage.scratch import materialize

RANGE_KEY = ["video_id", "start_us", "end_us"]
DECODE_ORDER = ["seq", "is_audio", "ts_us"]

# Default time range for the single-range jobs.
DEFAULT_START_US = 25_000_000
DEFAULT_END_US = 35_000_000

# Spans are joined to their frames in pages of this many positions.
_PAGE_SIZE = 64

# Width of the ``clock_us`` buckets used to join ranges to an interleaved timeline.
_TIME_BUCKET_US = 8_000_000

# Widths, in frames, of the segment tree nodes that ``LocatedRanges.best`` reuses across ranges.
_NODE_WIDTHS = (1, 32, 32**2, 32**3, 32**4)


def with_range(df: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Add constant ``start_us`` and ``end_us`` columns."""
    if start_us >= end_us:
        raise ValueError(f"start_us {start_us} must lie before end_us {end_us}")
    return df.selectExpr("*", f"{start_us:d}L AS start_us", f"{end_us:d}L AS end_us")


def select_time_range(
    frames: DataFrame,
    start_us: int = DEFAULT_START_US,
    end_us: int = DEFAULT_END_US,
    closing: bool = True,
) -> DataFrame:
    """Return every video's deduplicated frames in one time range, flagging the closing frame.

    Both bounds are pushed down to the scan. Past the end, pixels are read only at candidate
    closing timestamps.
    """
    with_bounds = with_range(frames, start_us, end_us)
    selected = with_bounds.filter("ts_us >= start_us AND ts_us < end_us")
    if closing:
        past_end = with_bounds.filter("ts_us >= greatest(end_us, 0)")
        closing_times = _find_first_valid_times(past_end)
        selected = selected.union(
            bloom_prefilter(
                filter_by_ids(past_end, closing_times, "ts_us"),
                closing_times,
                FRAME_TIME_KEY,
            )
        )
    selected = filter_valid_frames(selected)
    # Timestamps at or past the end share one deduplication key, so only the earliest is kept.
    deduplicated = first_per_key(
        selected, ["video_id", F.least("ts_us", "end_us")], ["ts_us", "frame_no"]
    )
    return deduplicated.selectExpr(*frames.columns, "ts_us >= end_us AS closing")


def _find_first_valid_times(frames: DataFrame) -> DataFrame:
    """Return candidate timestamps that include each video's first valid frame.

    Candidates are chosen without reading pixels; the few videos where that fails are rescanned.
    """

    def get_earliest_times(df: DataFrame) -> DataFrame:
        return df.groupBy(*VIDEO_KEY).agg(F.min("ts_us").alias("ts_us"))

    candidates = materialize(get_earliest_times(frames.filter(has_valid_shape())))
    confirmed = get_earliest_times(
        filter_valid_frames(filter_by_ids(frames, candidates, "ts_us"))
    )
    unconfirmed = materialize(candidates.join(confirmed, FRAME_TIME_KEY, "left_anti"))
    return materialize(
        candidates.union(
            get_earliest_times(
                filter_valid_frames(filter_by_ids(frames, unconfirmed, "video_id"))
            )
        )
    )


def validate_requests(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Return distinct clip requests with a rejection ``reason``, which is null for valid ones."""
    known_videos = broadcast_if_small(videos.selectExpr("video_id", "true AS known"))
    reason = """
        CASE WHEN known IS NULL THEN 'unknown_video'
             WHEN (start_us < end_us) IS NOT TRUE THEN 'bad_range' END AS reason"""
    distinct_requests = requests.select("clip_id", *RANGE_KEY).distinct()
    return distinct_requests.join(known_videos, "video_id", "left").selectExpr(
        "clip_id", *RANGE_KEY, reason
    )


def filter_valid_requests(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the distinct requests that reference a catalogued video and start before they end."""
    return validate_requests(requests, videos).filter("reason IS NULL").drop("reason")


class LocatedRanges:
    """Time ranges resolved to spans of positions in their videos' deduplicated frames.

    ``frames`` has an added ``position``, and ``spans`` holds the ranges with their ``first`` and
    ``last`` positions. A span that overruns its video refers to the position after the last frame.
    """

    def __init__(self, kept: DataFrame, ranges: DataFrame, closing: bool = True):
        bounds = ranges.selectExpr(
            "video_id", "explode(array(start_us, end_us)) AS ts_us"
        )
        events = kept.withColumn("is_frame", F.lit(1)).unionByName(
            bounds.distinct().withColumn("is_frame", F.lit(0)), allowMissingColumns=True
        )
        order = ["ts_us", "is_frame"]
        events = materialize(
            with_preceding_sum(
                materialize(events),
                "position",
                "is_frame",
                VIDEO_KEY,
                order,
                time_block(),
            )
        )
        bounds = events.filter("is_frame = 0")
        last_position = "position" if closing else "position - 1"
        starts = bounds.selectExpr("video_id", "ts_us AS start_us", "position AS first")
        ends = bounds.selectExpr(
            "video_id", "ts_us AS end_us", f"{last_position} AS last"
        )
        self.frames = events.filter("is_frame = 1").drop("is_frame")
        self.spans = ranges.join(starts, [*VIDEO_KEY, "start_us"]).join(
            ends, [*VIDEO_KEY, "end_us"]
        )

    def members(self) -> DataFrame:
        """Join each range to the frames it contains, keeping the columns of both.

        ``closing`` flags the frame at or past the end; ``offset`` is the 0-based index in the range.
        """
        pages = explode_series(
            self.spans, "page", f"first div {_PAGE_SIZE}", f"last div {_PAGE_SIZE}"
        )
        frames = self.frames.withColumn("page", F.expr(f"position div {_PAGE_SIZE}"))
        return (
            tiled_join(materialize(pages), frames, [*VIDEO_KEY, "page"])
            .filter("position BETWEEN first AND last")
            .selectExpr("*", "ts_us >= end_us AS closing", "position - first AS offset")
            .drop("page", "position", "first", "last")
        )

    def counted(self) -> DataFrame:
        """Return the ranges with their frame count, ``n_frames``, which may be 0."""
        frame_counts = self.frames.groupBy(*VIDEO_KEY).agg(F.count("*").alias("n_kept"))
        n_frames = F.expr("least(last + 1, nvl(n_kept, 0)) - first")
        spans = self.spans.join(frame_counts, VIDEO_KEY, "left").withColumn(
            "n_frames", n_frames
        )
        return spans.drop("first", "last", "n_kept")

    def best(
        self,
        get_candidates: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        order: Sequence[Column | str],
    ) -> DataFrame:
        """Return the top candidate by ``order`` for each distinct range and ``key``.

        The top candidate is computed once per node of a segment tree over the frame positions, and
        each range reads only the few nodes that cover it. This avoids rescanning a video's frames
        for each of many long ranges.
        """
        node_key = [*VIDEO_KEY, "width", "node"]
        range_nodes = explode_series(
            self._node_runs(), "node", "first_node", "last_node"
        )
        range_nodes = materialize(range_nodes.select(*RANGE_KEY, "width", "node"))
        node_frames = (
            self.frames.selectExpr("*", f"explode(array{_NODE_WIDTHS}) AS width")
            .withColumn("node", F.expr("position div width"))
            .join(
                materialize_join_side(range_nodes.select(*node_key).distinct()),
                node_key,
            )
        )
        best_per_node = first_per_key(
            get_candidates(node_frames.drop("position")), [*node_key, *key], order
        )
        range_candidates = range_nodes.join(best_per_node, node_key).drop(
            "width", "node"
        )
        return first_per_key(range_candidates, [*RANGE_KEY, *key], order)

    def _node_runs(self) -> DataFrame:
        """Return, per span and width, the runs of nodes inside the span whose parents are not."""
        runs = []
        for width, parent_width in zip_longest(_NODE_WIDTHS, _NODE_WIDTHS[1:]):
            low, high = f"(first + {width - 1}) div {width}", f"(last + 1) div {width}"
            if parent_width is None:
                runs.append((width, low, high))
            else:
                gap_low = f"least((first + {parent_width - 1}) div {parent_width} * {parent_width // width}, {high})"
                gap_high = f"greatest((last + 1) div {parent_width} * {parent_width // width}, {gap_low})"
                runs += [(width, low, gap_low), (width, gap_high, high)]
        values = ", ".join(f"{width}, {low}, {high} - 1" for width, low, high in runs)
        stack_expr = f"stack({len(runs)}, {values}) AS (width, first_node, last_node)"
        return self.spans.selectExpr(*RANGE_KEY, stack_expr)


def assign_ranges(
    kept: DataFrame, ranges: DataFrame, closing: bool = True
) -> DataFrame:
    """Join deduplicated frames to the ranges that contain them; see ``LocatedRanges.members``."""
    return LocatedRanges(kept, ranges, closing).members()


def merge_requests(requests: DataFrame, kept: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent valid requests, counting requests and frames per interval."""
    by_start = requests.groupBy(*VIDEO_KEY, "start_us").agg(
        F.max("end_us").alias("end_us"), F.count("*").alias("n_requests")
    )
    merged = merge_intervals(
        materialize(by_start), VIDEO_KEY, "start_us", "end_us", "n_requests"
    )
    with_counts = LocatedRanges(
        kept.select(*FRAME_TIME_KEY), materialize(merged)
    ).counted()
    return with_counts.select(*RANGE_KEY, "n_requests", "n_frames")


def decode_block() -> Column:
    """Return a block id that groups consecutive rows in ``DECODE_ORDER``."""
    return F.expr("seq div 1024")


def interleave(kept: DataFrame, audio_frames: DataFrame) -> DataFrame:
    """Interleave deduplicated frames (with ``seq``) and timestamped audio, without their payloads.

    Audio may lead or lag the video, so timestamps need not be monotonic in decode order.
    ``clock_us`` is the running maximum timestamp, and ``before_us`` is its value before the row.
    """
    video_rows = kept.selectExpr(
        *FRAME_TIME_KEY, "seq", "false AS is_audio", "frame_no AS row_no"
    )
    audio_rows = filter_valid_audio(audio_frames).selectExpr(
        *FRAME_TIME_KEY, "seq", "true AS is_audio", "seq AS row_no"
    )
    combined = materialize(video_rows.unionByName(audio_rows.distinct()))
    timeline = with_preceding_max(
        combined, "before_us", "ts_us", VIDEO_KEY, DECODE_ORDER, decode_block()
    )
    return timeline.withColumn("clock_us", F.greatest("ts_us", "before_us"))


def assign_interleaved(
    timeline: DataFrame, ranges: DataFrame, closing: bool = True
) -> DataFrame:
    """Join each range to the rows it contains in a materialized ``interleave`` timeline.

    A range contains the rows timestamped at or after its start, through the first audio or video
    row at or past its end; later rows in decode order are excluded. The maximum ``clock_us`` per
    time bucket increases like deduplicated frame timestamps, so ranges are assigned to those few
    buckets and the rows themselves are shuffled only once. One far-future timestamp puts all later
    rows in the same bucket, so the join key also includes the block to avoid skew.
    """
    bucket_key = [*VIDEO_KEY, "stretch"]
    join_key = [*VIDEO_KEY, "stretch", "block"]
    bucket_cols = {
        "stretch": F.expr(f"clock_us div {_TIME_BUCKET_US}"),
        "block": decode_block(),
    }
    bucketed = timeline.withColumns(bucket_cols)
    aggregations = F.max("clock_us").alias("ts_us"), F.collect_set("block").alias(
        "blocks"
    )
    range_blocks = assign_ranges(
        bucketed.groupBy(*bucket_key).agg(*aggregations), ranges
    )
    range_blocks = materialize(
        range_blocks.select(
            *ranges.columns, "stretch", F.explode("blocks").alias("block")
        )
    )
    clock_col = "before_us" if closing else "clock_us"
    return (
        tiled_join(
            range_blocks, bloom_prefilter(bucketed, range_blocks, join_key), join_key
        )
        .filter(f"ts_us >= start_us AND ({clock_col} < end_us) IS NOT FALSE")
        .withColumn("closing", F.expr("clock_us >= end_us"))
        .drop("clock_us", "before_us", *bucket_cols)
    )
