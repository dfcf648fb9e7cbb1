"""Test that extracted clips and segments round-trip with their source content and settings."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from framelake import Library
from framelake.functions import names
from framelake.operators import cutting as cutters
from framelake.operators import joins
from framelake.operators.file_cutting import sample_files
from framelake.operators.ranges import with_range
from framelake.operators.sampling import sample_frames
from framelake.plans import cutting, cutting_sql, folders, uploads_sql
from framelake.sinks.clips import read_clips
from framelake.sources import video_files
from framelake.sources.uploads import unpack_videos
from framelake.storage import files
from framelake.storage.runs import get_latest_run
from tests.awkward_library import PATHS
from tests.support import (
    BLUE,
    RED,
    MICROS_PER_SECOND,
    assert_same_rows,
    make_solid_image,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    table,
    write_library,
)


@pytest.fixture(scope="module")
def video_folder(spark, awkward, tmp_path_factory) -> str:
    return unpack_videos(
        Library(spark, awkward)["video_files"], tmp_path_factory.mktemp("inbox")
    )


def test_with_path_prevents_path_traversal(spark, tmp_path):
    names_df = table(
        spark, "name string", [(name,) for name in [*PATHS, "", "..", "_x", "a\0b"]]
    )
    for (path,) in collect_sorted_rows(
        names.with_path(names_df, F.col("name"), str(tmp_path), "name"), "path"
    ):
        assert Path(path).resolve().parent.parent == tmp_path
        assert len(Path(path).name.encode()) <= 255


def test_clip_files_are_renamed_only_when_name_is_invalid(spark, tmp_path):
    source_names = [
        "_take.mp4",
        ".mp4",
        "12:30\\.mp4",
        "n" * 200 + ".mp4",
        "é" * 300,
        "a\0b",
    ]
    library = write_library(
        tmp_path / "library",
        videos=[(n, f"/in/{name}") for n, name in enumerate(source_names)],
        frames=[(n, 0, 0, 0, make_solid_image(RED)) for n in range(6)],
        clip_requests=[(n, n, 0, 1) for n in range(6)],
    )
    cutting.extract_clips(spark, library, tmp_path / "out")
    manifest_df = get_latest_run(spark, tmp_path / "out").read("manifest")
    manifest_rows = collect_sorted_rows(
        manifest_df, "clip_id", "file_name", "path", "renamed"
    )
    assert [renamed for *_, renamed in manifest_rows] == [False] * 4 + [True] * 2
    for _, name, path, renamed in manifest_rows:
        assert Path(path).is_file()
        assert (Path(path).name != name) == renamed


def test_long_clip_is_split_into_parts_despite_outlier_audio_timestamp(
    monkeypatch, spark, tmp_path
):
    monkeypatch.setattr(cutters, "PART_LENGTH", 300)
    library = write_library(
        tmp_path / "library",
        videos=[(1, "v")],
        frames=[
            (1, n, 2 * n, n * MICROS_PER_SECOND, make_solid_image(RED))
            for n in range(2999)
        ],
        audio_frames=[(1, 1, 10**15, b"..")],
        clip_requests=[(1, 1, 0, 2**63 - 1)],
    )
    cutting.extract_clips(spark, library, tmp_path / "out")
    manifest_df = get_latest_run(spark, tmp_path / "out").read("manifest")
    assert collect_sorted_rows(manifest_df, "n_frames", "n_audio", "n_parts") == [
        (2999, 1, 10)
    ]


def test_scan_videos_reports_status_for_every_file(spark, tmp_path):
    header = json.dumps(
        {"width": 1, "height": 1, "frame_us": MICROS_PER_SECOND}
    ).encode()
    contents = {
        "no header.bgr": b"abc",
        "empty.header.json": b"",
        "lost.header.json": header,
    }
    for name in ("a.bgr", "_b.bgr", "_2024/.c/12:30.bgr"):
        contents |= {name: b"abc", f"{name}.header.json": header}
    for name, content in contents.items():
        files.write_bytes(f"{tmp_path}/{name}", content)
    status_rows = collect_sorted_rows(
        video_files.scan_videos(spark, tmp_path), "file_path", "status"
    )
    assert {Path(path).stem: status for path, status in status_rows} == {
        **dict.fromkeys(["a", "_b", "12:30"], "ok"),
        **dict.fromkeys(["no header", "empty"], "bad_header"),
        "lost": "no_pictures",
    }


def test_removes_matched_footage_and_writes_readable_output(spark, tmp_path):
    audio_settings = {"audio_channels": 1, "sample_rate": 1}
    header = json.dumps(
        {"width": 1, "height": 1, "frame_us": MICROS_PER_SECOND} | audio_settings
    )
    frame_colours = [BLUE, RED, BLUE, BLUE, RED, BLUE, BLUE, BLUE, RED]
    uploads = [
        (
            1,
            "a.bgr",
            make_timestamp(),
            header,
            bytes(sum(frame_colours, ())),
            bytes(range(18)),
        ),
        (2, "b.bgr", make_timestamp(), header, bytes(RED), None),
    ]
    folder = unpack_videos(table(spark, "video_files", uploads), tmp_path / "in")
    query_images_df = table(spark, "query_images", [(1, make_solid_image(RED))])
    manifest_df = folders.remove_folder_footage(
        spark, folder, tmp_path / "out", query_images=query_images_df
    )
    assert collect_sorted_rows(manifest_df, "n_removed", "n_cuts", "n_frames") == [
        (1, 1, 0),
        (5, 2, 4),
    ]
    output_df = video_files.scan_videos(
        spark, get_latest_run(spark, tmp_path / "out").path("videos")
    )
    rows = collect_sorted_rows(
        video_files.scan_av(output_df).selectExpr("seq", "nvl(image.data, samples)")
    )
    assert [content for _, content in rows[::2]] == [bytes(BLUE)] * 4
    assert [content[0] // 2 for _, content in rows[1::2]] == [0, 5, 6, 7]


def test_clip_file_round_trips_rows_and_settings(spark, tmp_path):
    video = {"video_id": 1, "file_path": "/a/b c.mp4", "width": 4, "sample_rate": 80}
    library = write_library(
        tmp_path / "library",
        videos=[video],
        frames=[
            (1, n, 2 * n, n * MICROS_PER_SECOND, make_solid_image(RED, n + 1))
            for n in range(5)
        ],
        audio_frames=[
            (1, 2 * n + 1, n * MICROS_PER_SECOND, bytes([n, n])) for n in range(5)
        ],
        clip_requests=[
            (8, 1, MICROS_PER_SECOND, 2 * MICROS_PER_SECOND),
            (9, 2, 0, 1),
            (10, 1, 1, 0),
        ],
    )
    cutting.extract_clips(spark, library, tmp_path / "out")
    run = get_latest_run(spark, tmp_path / "out")
    rows = read_clips(run.read("manifest")).orderBy("seq").collect()
    assert [(row.ts_us, row.image and row.image.data, row.samples) for row in rows] == [
        (MICROS_PER_SECOND, make_solid_image(RED, 2)["data"], None),
        (MICROS_PER_SECOND, None, b"\1\1"),
        (2 * MICROS_PER_SECOND, make_solid_image(RED, 3)["data"], None),
    ]
    assert rows[0].path == run.path("clips/8/b c.output.mp4")
    assert json.loads(rows[0].settings).items() >= {("width", 4), ("sample_rate", 80)}
    invalid_requests = collect_sorted_rows(
        run.read("invalid_requests"), "clip_id", "reason"
    )
    assert invalid_requests == [(9, "unknown_video"), (10, "bad_range")]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (cutting.extract_clips, cutting_sql.REQUESTED_CLIPS),
        (cutting.segment_videos, cutting_sql.SILENT_SEGMENTS),
        (cutting.segment_with_audio, cutting_sql.SEGMENTS_WITH_AUDIO),
    ],
    ids=["clips", "segments", "segments with sound"],
)
def test_cutting_jobs_match_sql_when_size_limits_are_exceeded(
    monkeypatch, configured, spark, awkward, job, statement
):
    monkeypatch.setattr(cutters, "PART_LENGTH", 8)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "LISTED_IDS", 1)
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 5):
        assert_same_rows(job(spark, awkward), run_sql(statement, awkward))


def test_segment_folder_writes_readable_videos_without_audio(
    spark, video_folder, tmp_path
):
    manifest_df = folders.segment_folder(spark, video_folder, tmp_path)
    run = get_latest_run(spark, tmp_path)
    segments_df = video_files.scan_videos(spark, run.path("segments"))
    settings_cols = ["width", "frame_us", "file_format", "video_codec", "video_bitrate"]
    sources_df = run.read("catalogue").selectExpr(
        "file_id", *settings_cols, "0 AS audio_channels"
    )
    expected_df = (
        manifest_df.select("file_id", "n_frames")
        .join(sources_df, "file_id")
        .drop("file_id")
    )
    assert_same_rows(segments_df.select(*expected_df.columns), expected_df)
    assert {
        reason for (reason,) in collect_sorted_rows(run.read("unreadable"), "reason")
    } == {
        "bad_header",
        "no_pictures",
    }


def test_decoded_clip_matches_source_rows_in_range(spark, video_folder, tmp_path):
    def collect_payloads(av_df):
        payloads_df = av_df.selectExpr("seq", "kind", "nvl(image.data, samples)")
        return [row[1:] for row in collect_sorted_rows(payloads_df)]

    video_filter = f"frame_us = {MICROS_PER_SECOND} AND sound_size > 0 AND width = 2"
    folders.clip_folder(
        spark,
        video_folder,
        tmp_path,
        start_us=3 * MICROS_PER_SECOND,
        end_us=9 * MICROS_PER_SECOND,
    )
    run = get_latest_run(spark, tmp_path)
    source_range_df = with_range(
        run.read("catalogue").filter(video_filter),
        3 * MICROS_PER_SECOND,
        9 * MICROS_PER_SECOND,
    )
    output_df = video_files.scan_videos(spark, run.path("clips")).filter(video_filter)
    clip_payloads = collect_payloads(video_files.scan_av(output_df))
    assert [kind for kind, _ in clip_payloads] == ["video", "audio"] * 6 + ["video"]
    assert clip_payloads == collect_payloads(video_files.scan_av(source_range_df))


def test_small_read_chunks_yield_all_frames_and_consistent_samples(
    monkeypatch, spark, awkward, video_folder
):
    monkeypatch.setattr(video_files, "STRETCH_BYTES", 40)
    catalogue_df = video_files.scan_videos(spark, video_folder)
    frames_df = video_files.scan_frames(catalogue_df)
    expected = run_sql(uploads_sql.DECODED_FRAMES, awkward)
    actual = frames_df.selectExpr(
        "file_id", "frame_no", "md5(image.data) AS pixels_md5"
    )
    assert_same_rows(actual, expected.select(actual.columns))

    renamed_dfs = (
        df.withColumnRenamed("file_id", "video_id") for df in (frames_df, catalogue_df)
    )
    expected_samples = collect_sorted_rows(
        sample_frames(*renamed_dfs), "video_id", "ts_us"
    )
    assert (
        collect_sorted_rows(sample_files(catalogue_df), "file_id", "ts_us")
        == expected_samples
    )


def test_search_folder_saves_samples_when_requested(
    spark, awkward, video_folder, tmp_path
):
    query_images_df = Library(spark, awkward)["query_images"].filter("query_id = 0")
    matches_df = folders.search_folder(
        spark, video_folder, tmp_path, query_images=query_images_df, save_samples=True
    )
    samples_dir = Path(get_latest_run(spark, tmp_path).path("samples"))
    saved_counts = sorted(
        (int(file_dir.name), len(list(file_dir.glob("*.png"))))
        for file_dir in samples_dir.iterdir()
    )
    assert saved_counts == collect_sorted_rows(matches_df, "file_id", "n_samples")


def test_multiple_ranges_of_one_source_are_written_to_separate_files(
    spark, video_folder, tmp_path
):
    request_rows = [
        (1, 0, -5, 2 * MICROS_PER_SECOND),
        (2, 0, MICROS_PER_SECOND, 2**63 - 1),
        (3, 0, 2, 1),
        (4, 999, 0, 1),
    ]
    request_rows += [(5, 0, 999 * MICROS_PER_SECOND, 2**63 - 1), (6, 9, 0, 1)]
    schema = "clip_id bigint, file_id bigint, start_us bigint, end_us bigint"
    requests_df = table(spark, schema, request_rows * 2)
    clips_df = folders.clip_folder(spark, video_folder, tmp_path, requests=requests_df)
    assert collect_sorted_rows(clips_df, "clip_id", "n_frames") == [(1, 3), (2, 94)]
    assert [
        Path(path).stat().st_size for (path,) in collect_sorted_rows(clips_df, "path")
    ] == [6 * 3, 6 * 94]
    invalid_requests = collect_sorted_rows(
        get_latest_run(spark, tmp_path).read("invalid_requests"), "clip_id", "reason"
    )
    reasons = ["bad_range", "unknown_file", "no_picture_in_range", "unreadable_file"]
    assert invalid_requests == list(enumerate(reasons, 3))

    stills_df = folders.export_folder_frames(
        spark, video_folder, requests=requests_df, closing=False
    )
    assert collect_sorted_rows(
        stills_df.groupBy("clip_id").agg(F.count_distinct("path"))
    ) == [(1, 2), (2, 94)]
