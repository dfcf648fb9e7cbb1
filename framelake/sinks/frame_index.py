"""A persistent index of sampled frames, so a library is decoded once and searched many times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions.hashes import average_hash
from framelake.functions.histograms import HISTOGRAM, histogram
from framelake.operators.joins import filter_by_ids, materialize_join_side
from framelake.operators.queries import Queries
from framelake.operators.sampling import extract_sample_features
from framelake.operators.search import best_per_video
from framelake.sinks.tables import AppendOnlyTable, KeyedTable
from framelake.storage.runs import new_run, resolve_output_folder
from framelake.storage.versions import list_committed_versions

_SAMPLES_SCHEMA = f"""
    video_id bigint, ts_us bigint, start_us bigint, n_pixels bigint,
    histogram {HISTOGRAM.simpleString()}, fp array<bigint>, edition int"""


class FrameIndex:
    """Stores the histogram and hash of each sampled frame, without its pixel data.

    Each update appends its samples under a new version (``edition``), which becomes current for
    the given videos. Nothing else is rewritten, so reindexing a video processes only that video.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self._spark = spark
        self._updates = f"{resolve_output_folder(spark, folder)}/updates"
        self._samples = AppendOnlyTable(
            spark, self._updates, "samples", _SAMPLES_SCHEMA
        )
        self._editions = KeyedTable(
            spark,
            self._updates,
            "editions",
            "video_id bigint, edition int",
            ["video_id"],
        )

    def update(self, videos: DataFrame, frames: DataFrame) -> None:
        """Replace the indexed rows for ``videos``, including videos that no longer have samples."""
        version_col = F.lit(len(list_committed_versions(self._updates))).alias(
            "edition"
        )
        samples = extract_sample_features(
            filter_by_ids(frames, videos, "video_id"),
            videos,
            n_pixels=F.expr("bigint(image.width) * image.height"),
            histogram=histogram(),
            fp=average_hash(),
        ).drop("frame_no", "sample_no")
        with new_run(self._spark, self._updates) as run:
            self._samples.append(run, samples.select("*", version_col))
            self._editions.upsert(run, videos.select("video_id", version_col))

    def videos(self) -> DataFrame:
        """Return the ``video_id`` of every indexed video, with or without samples."""
        return self._editions.read().select("video_id")

    def read(self) -> DataFrame:
        """Return the current samples of all indexed videos."""
        samples = self._samples.read()
        if len(list_committed_versions(self._updates)) > 1:
            samples = samples.join(
                materialize_join_side(self._editions.read()), ["video_id", "edition"]
            )
        return samples.drop("edition")

    def search(self, videos: DataFrame, queries: Queries) -> DataFrame:
        """Return the same results as ``search_videos`` without reading any frames."""
        colours = queries.colours("histogram").alias("colours")
        samples = filter_by_ids(
            self.read(), videos.filter("duration_us > 0"), "video_id", exact=True
        )
        return best_per_video(
            samples.select("video_id", "ts_us", colours), videos, queries
        )
