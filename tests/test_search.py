"""Test tie-breaking, score clamping at zero, query blocks, saved samples and the frame index."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from framelake import Library
from framelake.functions.histograms import histogram
from framelake.operators import queries as query_sets
from framelake.operators import sampling, search
from framelake.operators.queries import load_queries
from framelake.plans import search as jobs
from framelake.plans import search_sql, streams, streams_sql, timeline_sql
from framelake.sinks.frame_index import FrameIndex
from framelake.storage.runs import get_latest_run
from tests.support import (
    BLACK,
    BLUE,
    RED,
    MICROS_PER_SECOND,
    WHITE,
    assert_same_rows,
    make_solid_image,
    collect_sorted_rows,
    run_sql,
    table,
    write_library,
)


def test_ties_resolve_to_earliest_frame_and_no_match_returns_time_zero(spark):
    frame_specs = [
        (1, 5, BLUE),
        (1, 70, RED),
        (1, 40, RED),
        (2, 7, BLUE),
        (3, 9, BLACK),
    ]
    frames = [
        (video, sec, sec, sec * MICROS_PER_SECOND, make_solid_image(colour))
        for video, sec, colour in frame_specs
    ]
    videos = table(
        spark, "videos", [(video, "v", 90 * MICROS_PER_SECOND) for video in (1, 2, 3)]
    )
    queries = load_queries(
        table(
            spark,
            "query_images",
            [(1, make_solid_image(RED, 9, 9)), (2, make_solid_image(WHITE))],
        )
    )
    matches_df = search.search_videos(
        videos, table(spark, "frames", frames).repartition(5), queries
    )
    expected_matches = {
        (1, 1): (40 * MICROS_PER_SECOND, 1.0),
        (2, 3): (9 * MICROS_PER_SECOND, 1.0),
    }
    assert collect_sorted_rows(matches_df) == [
        (query, video, *expected_matches.get((query, video), (0, 0.0)))
        for query in (1, 2)
        for video in (1, 2, 3)
    ]


def test_search_supports_string_ids(spark):
    videos = table(spark, "videos", [(0, "v", MICROS_PER_SECOND)]).withColumn(
        "video_id", F.lit("intro")
    )
    frames = table(spark, "frames", [(0, 0, 0, 5, make_solid_image(RED))]).drop(
        "video_id"
    )
    query_images = frames.selectExpr("'logo' AS query_id", "image")
    frames = frames.selectExpr("*", "'intro' AS video_id")
    matches_df = search.search_videos(videos, frames, load_queries(query_images))
    assert collect_sorted_rows(matches_df) == [("logo", "intro", 5, 1.0)]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.best_per_slot, search_sql.BEST_PER_SLOT),
        (jobs.search_by_colour_and_hash, search_sql.NEAREST_OF_SHORTLIST),
        (streams.stream_match_alerts, streams_sql.ALERTS),
        (jobs.search_videos_by_hash, search_sql.NEAREST_BY_HASH),
    ],
    ids=["colour", "colour and hash", "stream", "hash"],
)
def test_multiple_query_blocks_match_reference_sql(
    monkeypatch, spark, awkward, job, statement
):
    monkeypatch.setattr(query_sets, "BLOCK_QUERIES", 2)
    assert_same_rows(job(spark, awkward), run_sql(statement, awkward))


def test_features_are_extracted_only_for_sampled_frames(spark):
    videos = table(spark, "videos", [(1, "v", 9 * MICROS_PER_SECOND)])
    frames = table(
        spark,
        "frames",
        [
            (1, n, n, n * MICROS_PER_SECOND // 4, make_solid_image(RED))
            for n in range(12)
        ],
    )
    image_or_error = F.expr(
        "if(frame_no % 4 = 0, image, raise_error('described a skipped frame'))"
    )
    features_df = sampling.extract_sample_features(
        frames.repartition(2), videos, colours=histogram(image_or_error)
    )
    assert [row.frame_no for row in features_df.orderBy("ts_us").collect()] == [0, 4, 8]


def test_features_are_extracted_for_samples_shifted_by_corrupt_image(spark):
    videos = table(spark, "videos", [(1, "v", 9 * MICROS_PER_SECOND, 1920, 1080)])
    images = [
        make_solid_image(RED) | {"data": b"torn"},
        *(make_solid_image(RED, width) for width in (1, 2, 3)),
    ]
    frames = [
        (1, n, n, n * MICROS_PER_SECOND // 2, image) for n, image in enumerate(images)
    ]
    frames = table(spark, "frames", frames * 2)
    features_df = sampling.extract_sample_features(
        frames, videos, width=F.col("image.width")
    )
    assert collect_sorted_rows(features_df, "ts_us", "width") == [
        (500_000, 1),
        (1_500_000, 3),
    ]


def test_search_quarantines_invalid_input_and_saves_samples(spark, awkward, tmp_path):
    matches_df = jobs.search_videos(spark, awkward, tmp_path, save_samples=True)
    run = get_latest_run(spark, tmp_path)
    assert_same_rows(run.read("matches"), matches_df)
    reasons = [(7, "no_image"), (8, "bad_image"), (9, "bad_image")]
    assert (
        collect_sorted_rows(run.read("unusable_queries"), "query_id", "reason")
        == reasons
    )
    assert collect_sorted_rows(run.read("skipped_videos"), "video_id") == [
        (7,),
        (8,),
        (9,),
    ]
    saved_files = {
        (int(file.parent.name), file.name)
        for file in Path(run.path("samples")).glob("*/*")
    }
    samples = collect_sorted_rows(
        run_sql(timeline_sql.SAMPLED_FRAMES, awkward), "video_id", "ts_us"
    )
    assert saved_files == {(video, f"{ts}.png") for video, ts in samples}


def test_index_supports_search_and_overwrites_only_reindexed_videos(
    spark, awkward, tmp_path
):
    tables = Library(spark, awkward)
    index = FrameIndex(spark, tmp_path)
    index.update(tables["videos"], tables["frames"])
    matches_df = index.search(tables["videos"], load_queries(tables["query_images"]))
    assert_same_rows(matches_df, run_sql(search_sql.BEST_MATCHES, awkward))

    unchanged_rows = collect_sorted_rows(
        index.read().filter("video_id NOT IN (1, 2)"), "video_id", "ts_us"
    )
    updated_frames = table(spark, "frames", [(1, 0, 0, 123, make_solid_image(RED))])
    index.update(tables["videos"].filter("video_id IN (1, 2)"), updated_frames)
    assert collect_sorted_rows(index.read(), "video_id", "ts_us") == sorted(
        [*unchanged_rows, (1, 123)]
    )


def test_search_reuses_partial_index_and_backfills_missing_videos(spark, tmp_path):
    videos = [(video, "v", 9 * MICROS_PER_SECOND) for video in (1, 2)]
    index = FrameIndex(spark, tmp_path / "index")
    indexed_frames = table(spark, "frames", [(1, 0, 0, 7, make_solid_image(RED))])
    index.update(table(spark, "videos", videos[:1]), indexed_frames)
    frames = [(video, 0, 0, 5, make_solid_image(RED)) for video in (1, 2)]
    library = write_library(
        tmp_path,
        videos=videos,
        frames=frames,
        query_images=[(9, make_solid_image(RED))],
    )
    matches_df = jobs.search_frame_index(spark, library, index=tmp_path / "index")
    assert collect_sorted_rows(matches_df) == [(9, 1, 7, 1.0), (9, 2, 5, 1.0)]
    assert collect_sorted_rows(index.videos()) == [(1,), (2,)]
