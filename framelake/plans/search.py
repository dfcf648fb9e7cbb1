"""Jobs that search the library's videos and images for matches to query images."""

from pyspark.sql import Column, DataFrame, SparkSession

from framelake.functions import names
from framelake.functions.hashes import average_hash, to_hex
from framelake.functions.histograms import histogram, format_histogram, meets_threshold
from framelake.functions.images import is_valid_image
from framelake.operators import search
from framelake.operators.colour import sum_histograms
from framelake.operators.cutting import export_stills
from framelake.operators.fingerprints import find_unusable_images
from framelake.operators.joins import filter_by_ids
from framelake.operators.nearest import nearest_by_colour, find_similar_videos
from framelake.operators.queries import Queries, load_queries
from framelake.operators.ranges import filter_valid_requests
from framelake.operators.sampling import STEP_US, extract_sample_features
from framelake.operators.slots import SLOT_US
from framelake.sinks.frame_index import FrameIndex
from framelake.sources.library import Library
from framelake.storage.runs import new_run
from framelake.storage.scratch import materialize, materialize_and_count


def _samples(tables: Library, **features: Column) -> DataFrame:
    samples = extract_sample_features(tables["frames"], tables["videos"], **features)
    return samples.select("video_id", "ts_us", *features)


def _queries(tables: Library) -> Queries:
    return load_queries(tables["query_images"])


def search_videos(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    query_images: DataFrame | None = None,
    save_samples: bool = False,
    step_us: int = STEP_US,
    slot_us: int = SLOT_US,
) -> DataFrame:
    """Find the sampled frame in each video that best matches each query image by colour.

    ``query_images`` defaults to the library's table. Writes ``matches``, ``unusable_queries``
    and ``skipped_videos``, and optionally saves samples as ``samples/<video_id>/<ts_us>.png``.
    """
    tables = Library(spark, library)
    videos = tables["videos"]
    frames = tables["frames"]
    query_images = tables["query_images"] if query_images is None else query_images
    with new_run(spark, out) as run:
        run.write_alongside("unusable_queries", find_unusable_images(query_images))
        skipped = videos.filter("(duration_us > 0) IS NOT TRUE")
        run.write_alongside(
            "skipped_videos", skipped.selectExpr("*", "'no_duration' AS reason")
        )
        queries = load_queries(query_images)
        samples = search.prepare_samples_for_scoring(
            frames, videos, queries, step_us, slot_us
        )
        if save_samples:
            samples = materialize(samples)
            to_export = samples.drop("colours")
            file_name = names.still_name(prefix="")
            stills = export_stills(
                to_export, frames, run.path("samples"), ["video_id"], file_name
            )
            run.write_alongside("sample_manifest", stills)
        return run.write("matches", search.best_per_video(samples, videos, queries))


def score_frames(spark: SparkSession, library: str) -> DataFrame:
    """Compute the signed colour similarity of every sampled frame to every query image."""
    tables = Library(spark, library)
    queries = _queries(tables)
    scores = queries.pair(_samples(tables, colours=queries.colours(histogram())))
    return scores.select("query_id", "video_id", "ts_us", "similarity")


def best_per_slot(spark: SparkSession, library: str) -> DataFrame:
    """Return the best-matching sampled frame per time slot for each query image."""
    tables = Library(spark, library)
    queries = _queries(tables)
    videos = tables["videos"]
    samples = search.prepare_samples_for_scoring(tables["frames"], videos, queries)
    return search.best_per_slot(samples, videos, queries)


def best_per_video(spark: SparkSession, library: str) -> DataFrame:
    """Return the time slot containing each video's best match, which identifies its segment."""
    return search.merge_slot_matches(best_per_slot(spark, library))


def top_videos(spark: SparkSession, library: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` videos per query image, each with the timestamp of its best match."""
    tables = Library(spark, library)
    queries = _queries(tables)
    matches = search.best_positive_matches(
        _samples(tables, colours=queries.colours(histogram())), queries
    )
    top_k = search.top_matches(matches, "video_id", k)
    return top_k.select("query_id", "place", "video_id", "ts_us", "similarity")


def find_appearances(
    spark: SparkSession,
    library: str,
    *,
    min_score: float = search.STRONG_MATCH_THRESHOLD,
    gap_us: int = search.APPEARANCE_GAP_US,
) -> DataFrame:
    """Find every time range in which a query image appears, not just the best match."""
    return search.appearances(score_frames(spark, library), min_score, gap_us)


def search_every_frame(spark: SparkSession, library: str) -> DataFrame:
    """Search all frames instead of samples, and flag the matches that sampling misses."""
    tables = Library(spark, library)
    return search.search_every_frame(
        tables["videos"], tables["frames"], _queries(tables)
    )


def search_in_clips(spark: SparkSession, library: str) -> DataFrame:
    """Find the best-matching frame in each requested time range for each query image."""
    tables = Library(spark, library)
    requests = filter_valid_requests(tables["clip_requests"], tables["videos"])
    frames = filter_by_ids(tables["frames"], tables["clip_requests"], "video_id")
    matches = search.search_ranges(requests, frames, _queries(tables))
    return matches.select("query_id", "clip_id", "video_id", "ts_us", "similarity")


def search_videos_by_hash(spark: SparkSession, library: str) -> DataFrame:
    """Find each query image's nearest hash match per video. Also works on grayscale footage."""
    tables = Library(spark, library)
    return search.nearest_by_hash(
        _queries(tables).pair(_samples(tables, fp=average_hash()))
    )


def search_by_colour_and_hash(
    spark: SparkSession, library: str, *, min_score: float = search.SHORTLIST_THRESHOLD
) -> DataFrame:
    """Filter samples by colour, then rerank by hash to distinguish scenes with similar colours."""
    tables = Library(spark, library)
    queries = _queries(tables)
    samples = _samples(tables, colours=queries.colours(histogram()), fp=average_hash())
    return search.nearest_of_shortlist(queries.pair(samples), min_score)


def search_images_by_colour(
    spark: SparkSession, library: str, *, k: int = 20
) -> DataFrame:
    """Return the top ``k`` library images by colour similarity for each query image."""
    tables = Library(spark, library)
    queries = _queries(tables)
    colours = queries.colours(histogram()).alias("colours")
    scores = queries.pair(
        tables["images"].filter(is_valid_image()).select("image_id", colours)
    )
    top_k = search.top_matches(scores, "image_id", k)
    return top_k.select("query_id", "place", "image_id", "similarity")


def build_frame_index(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Upsert sample histograms and hashes into the ``FrameIndex`` at ``out`` and return its rows.

    Previously indexed videos are replaced if they are in this library, and retained otherwise.
    """
    tables = Library(spark, library)
    index = FrameIndex(spark, out)
    index.update(tables["videos"], tables["frames"])
    text_cols = format_histogram().alias("histogram"), to_hex().alias("hash_hex")
    return index.read().select("video_id", "ts_us", "start_us", "n_pixels", *text_cols)


def search_frame_index(
    spark: SparkSession, library: str, *, index: str | None = None
) -> DataFrame:
    """Run the same search as ``search_videos``, decoding only videos that are not yet indexed.

    ``index`` is the path of a ``FrameIndex``; if omitted, all videos are treated as new.
    """
    tables = Library(spark, library)
    videos = tables["videos"]
    frame_index = FrameIndex(spark, index)
    new_videos, n_new = materialize_and_count(
        videos.join(frame_index.videos(), "video_id", "left_anti")
    )
    if n_new:
        frame_index.update(new_videos, tables["frames"])
    return frame_index.search(videos, _queries(tables))


def approx_score_quantiles(spark: SparkSession, library: str) -> DataFrame:
    """Compute approximate score quantiles per query, to help choose a match threshold."""
    return search.score_quantiles(score_frames(spark, library))


def approx_similar_videos(
    spark: SparkSession, library: str, *, k: int = 5
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per video by aggregate colour histogram."""
    samples = _samples(Library(spark, library), histogram=histogram())
    neighbours = find_similar_videos(sum_histograms(samples, ["video_id"]), k)
    return neighbours.select("video_id", "place", "other_id", "similarity")


def approx_search_stills(
    spark: SparkSession,
    library: str,
    *,
    min_score: float = search.STRONG_MATCH_THRESHOLD,
    cells_per_probe: int = 6,
) -> DataFrame:
    """Return each library image's approximate nearest video sample if it meets ``min_score``."""
    tables = Library(spark, library)
    images = (
        tables["images"]
        .filter(is_valid_image())
        .select("image_id", histogram().alias("histogram"))
    )
    matches = nearest_by_colour(
        images, _samples(tables, histogram=histogram()), 1, cells_per_probe
    )
    return matches.filter(meets_threshold(min_score)).drop("place")
