"""Streaming job that processes clip requests."""

from pyspark.sql import DataFrame, SparkSession

from framelake.operators.cutting import extract_clips
from framelake.operators.frames import deduplicate_frames
from framelake.operators.joins import filter_by_ids
from framelake.operators.ranges import validate_requests, interleave
from framelake.storage.runs import OpenRun
from framelake.storage.scratch import materialize, new_scratch_path
from framelake.streaming.job import StreamJob
from framelake.streaming.repeats import deduplicate_stream

_OUTCOME_SCHEMA = """
    clip_id bigint, status string, n_frames bigint, n_audio bigint, path string, n_parts bigint"""


class ClipService(StreamJob):
    """Extracts each requested clip once and records ``done``, ``empty`` or a rejection reason.

    The library's timeline is written once at startup. Each batch reads timeline, frame and audio
    data only for the videos that it requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str | None,
        videos: DataFrame,
        frames: DataFrame,
        audio_frames: DataFrame,
    ):
        super().__init__(spark, out)
        timeline = interleave(deduplicate_frames(frames, "seq"), audio_frames)
        timeline_path = new_scratch_path(spark, "timeline")
        timeline.sortWithinPartitions("video_id").write.parquet(timeline_path)
        self._videos = videos
        self._media = (
            spark.read.schema(timeline.schema).parquet(timeline_path),
            frames,
            audio_frames,
        )
        self.outcomes = self.appended_table("outcomes", _OUTCOME_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, ["clip_id"])

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        raw_requests = run.write("requests", batch)
        media = [
            filter_by_ids(table, raw_requests, "video_id") for table in self._media
        ]
        requests = materialize(validate_requests(raw_requests, self._videos))
        valid_requests = requests.filter("reason IS NULL").drop("reason")
        clips = extract_clips(valid_requests, self._videos, *media, run.path("clips"))
        outcomes = requests.join(clips, "clip_id", "left").selectExpr(
            "clip_id",
            "nvl(reason, if(path IS NULL, 'empty', 'done')) AS status",
            "nvl(n_frames, 0) AS n_frames",
            "nvl(n_audio, 0) AS n_audio",
            "path",
            "n_parts",
        )
        self.outcomes.append(run, outcomes)

    def result(self) -> DataFrame:
        return self.outcomes.read().drop("path", "n_parts")
