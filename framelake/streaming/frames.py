"""Streaming jobs over decoded frames, including late and duplicate ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import schemas
from framelake.functions.hashes import HEAVY_EDIT_DISTANCE, average_hash
from framelake.functions.histograms import histogram, meets_threshold
from framelake.functions.times import utc_hour
from framelake.operators.frames import (
    FRAME_KEY,
    FRAME_TIME_KEY,
    frame_rejection_reason,
    filter_valid_frames,
)
from framelake.operators.joins import bloom_prefilter
from framelake.operators.ordered import first_per_key, merge_intervals
from framelake.operators.queries import Queries
from framelake.operators.sampling import slot_samples_sql
from framelake.operators.search import (
    APPEARANCE_GAP_US,
    SEARCH_KEY,
    STRONG_MATCH_THRESHOLD,
    best_matches,
    merge_slot_matches,
)
from framelake.operators.slots import SLOT_KEY, filter_catalogued_slots, slot_start
from framelake.storage.runs import OpenRun
from framelake.storage.scratch import materialize
from framelake.streaming.job import StreamJob
from framelake.streaming.repeats import deduplicate_within_batches

_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, video_id bigint, n_stored bigint, n_rejected bigint"
)
_SEARCH_KEY_SCHEMA = "query_id bigint, video_id bigint"
_ALERT_SCHEMA = f"{_SEARCH_KEY_SCHEMA}, frame_no bigint, ts_us bigint, similarity double, distance int"
_APPEARANCE_SCHEMA = (
    f"{_SEARCH_KEY_SCHEMA}, first_ts_us bigint, last_ts_us bigint, n_hits bigint"
)
_MATCH_SCHEMA = f"{_SEARCH_KEY_SCHEMA}, start_us bigint, ts_us bigint, similarity double, n_samples bigint"


class FrameIngest(StreamJob):
    """Stores each valid frame once, quarantines invalid frames, and keeps hourly counts of both.

    Duplicates are detected from the key columns alone, so the pixel data of all other frames is
    written without a shuffle.
    """

    def __init__(self, spark: SparkSession, out: str | None):
        super().__init__(spark, out)
        frame_schema = schemas.TABLE_SCHEMAS["frames"]
        self.stored = self.appended_table("frames/verdict=stored", frame_schema)
        self.rejected = self.appended_table(
            "frames/verdict=rejected", f"{frame_schema}, reason string"
        )
        self._tallies = self.appended_table("tallies", _HOURLY_COUNTS_SCHEMA)
        seen_schema = "stretch bigint, video_id bigint, frame_no bigint"
        self._seen = self.keyed_table("seen", seen_schema, "stretch", *FRAME_KEY)

    def _first_arrivals(self, batch: DataFrame, run: OpenRun) -> DataFrame:
        bucket = F.expr("xxhash64(video_id, frame_no div 1024) AS stretch")
        key_counts = materialize(batch.groupBy(bucket, *FRAME_KEY).count())
        seen_keys = self._seen.read(only=key_counts).selectExpr(
            *FRAME_KEY, "true AS known"
        )
        duplicate_keys = materialize(
            key_counts.join(seen_keys, FRAME_KEY, "left").filter("known OR count > 1")
        )
        self._seen.upsert(run, key_counts.drop("count"))
        deduplicated = first_per_key(
            bloom_prefilter(batch, duplicate_keys, FRAME_KEY), FRAME_KEY, FRAME_KEY
        )
        unseen_frames = deduplicated.join(
            duplicate_keys.filter("known"), FRAME_KEY, "left_anti"
        )
        return bloom_prefilter(
            batch, duplicate_keys, FRAME_KEY, "left_anti"
        ).unionByName(unseen_frames)

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        validated = self._first_arrivals(batch, run).withColumn(
            "reason", frame_rejection_reason()
        )
        validated = validated.withColumn(
            "verdict", F.expr("if(reason IS NULL, 'stored', 'rejected')")
        )
        frames = run.write("frames", validated, partition_by="verdict")
        hourly_counts = frames.groupBy(
            utc_hour("decoded_at").alias("hour_start"), "video_id"
        ).agg(
            F.count_if(F.isnull("reason")).alias("n_stored"),
            F.count("reason").alias("n_rejected"),
        )
        self._tallies.append(run, hourly_counts)

    def result(self) -> DataFrame:
        return (
            self._tallies.read()
            .groupBy("hour_start")
            .agg(
                F.sum("n_stored").alias("n_stored"),
                F.sum("n_rejected").alias("n_rejected"),
                F.count_distinct("video_id").alias("n_videos"),
            )
        )


class MatchAlerts(StreamJob):
    """Raises one alert for each frame that shows a watched picture by both colour and hash."""

    def __init__(self, spark: SparkSession, out: str | None, queries: Queries):
        super().__init__(spark, out)
        self.pin("queries", queries.digest())
        self._queries = queries
        self._alerts = self.appended_table("alerts", _ALERT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        features = {"colours": self._queries.colours(histogram()), "fp": average_hash()}
        frame_features = deduplicate_within_batches(
            filter_valid_frames(stream), FRAME_KEY, **features
        )
        scores = self._queries.pair(
            frame_features.select(*FRAME_TIME_KEY, "frame_no", *features)
        )
        # Deduplicate across batches last, so the state store holds only alert keys, not all frame keys.
        alerts = scores.filter(
            meets_threshold(STRONG_MATCH_THRESHOLD)
            & (F.col("distance") <= HEAVY_EDIT_DISTANCE)
        )
        return alerts.dropDuplicates(["query_id", *FRAME_KEY])

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        self._alerts.append(run, batch)

    def result(self) -> DataFrame:
        return self._alerts.read()


class AppearanceLog(StreamJob):
    """Maintains the intervals in which a query image appears; a late frame may merge two of them."""

    def __init__(self, spark: SparkSession, out: str | None, queries: Queries):
        super().__init__(spark, out)
        self.pin("queries", queries.digest())
        self._queries = queries
        key_cols = "video_id", "query_id", "first_ts_us"
        self._log = self.keyed_table("appearances", _APPEARANCE_SCHEMA, *key_cols)
        self._hits = self.keyed_table(
            "hits", f"{_SEARCH_KEY_SCHEMA}, ts_us bigint", *FRAME_TIME_KEY, "query_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        colours = self._queries.colours(histogram()).alias("colours")
        scores = self._queries.pair(
            filter_valid_frames(stream).select(*FRAME_TIME_KEY, colours)
        )
        return scores.filter(meets_threshold(STRONG_MATCH_THRESHOLD)).drop("similarity")

    def _new_hits(self, batch: DataFrame, run: OpenRun) -> DataFrame:
        batch_hits = materialize(batch.distinct())
        new_hits = materialize(
            batch_hits.subtract(
                self._hits.read(only=batch_hits).select(batch_hits.columns)
            )
        )
        self._hits.upsert(run, new_hits)
        return new_hits

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        point_interval_exprs = (
            "ts_us AS first_ts_us",
            "ts_us AS last_ts_us",
            "1L AS n_hits",
        )
        new_intervals = self._new_hits(batch, run).selectExpr(
            *SEARCH_KEY, *point_interval_exprs
        )
        existing = materialize(self._log.read(only=new_intervals))
        merged = merge_intervals(
            existing.unionByName(new_intervals),
            SEARCH_KEY,
            "first_ts_us",
            "last_ts_us",
            "n_hits",
            APPEARANCE_GAP_US,
        )
        self._log.upsert(run, merged, removed=existing)

    def result(self) -> DataFrame:
        return self._log.read()


class IncrementalSearch(StreamJob):
    """Maintains the best sampled match per video and query, with the same results as a batch search.

    A late frame can change which frames of its slot are sampled, invalidating a previous best match.
    The state store therefore holds the scores of the retained frames in each catalogued slot, and
    each batch resamples only the slots that it updates.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, out: str | None, videos: DataFrame, queries: Queries
    ):
        super().__init__(spark, out)
        self.pin("queries", queries.digest())
        self._videos, self._queries = videos, queries
        self._by_slot = self.keyed_table(
            "slot_matches", _MATCH_SCHEMA, *SLOT_KEY, "query_id"
        )
        self._by_video = self.keyed_table(
            "matches", _MATCH_SCHEMA, "video_id", "query_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        colours = self._queries.colours(histogram())
        scored = deduplicate_within_batches(
            filter_valid_frames(stream),
            FRAME_TIME_KEY,
            rank="frame_no",
            colours=colours,
        )
        scored = filter_catalogued_slots(
            scored.withColumn("start_us", slot_start()), self._videos
        )
        slot_frames = F.collect_set(F.struct("ts_us", "frame_no", "colours"))
        return scored.groupBy(*SLOT_KEY).agg(F.sort_array(slot_frames).alias("moments"))

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        samples = batch.selectExpr(*SLOT_KEY, f"inline({slot_samples_sql()})").drop(
            "frame_no"
        )
        samples = run.write("samples", samples)
        fallbacks = self._queries.pair(
            samples.selectExpr(*SLOT_KEY, "0L AS ts_us").distinct()
        )
        scores = self._queries.pair(samples)
        changed = materialize(best_matches(scores, fallbacks, [*SLOT_KEY, "query_id"]))
        unchanged = self._by_slot.read(only=changed).join(
            changed, SLOT_KEY, "left_anti"
        )
        self._by_slot.upsert(run, changed)
        self._by_video.upsert(run, merge_slot_matches(changed.unionByName(unchanged)))

    def result(self) -> DataFrame:
        return self._by_video.read().drop("start_us")
