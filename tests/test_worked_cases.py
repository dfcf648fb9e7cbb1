"""Test small libraries against hand-computed results, independently of the SQL statements."""

import hashlib
import json

import numpy as np
import pytest

from framelake.learning import projection
from framelake.plans import cutting, fingerprints, learning, streams, timeline, uploads
from tests.awkward_library import make_scene
from tests.support import (
    BLUE,
    GREEN,
    RED,
    MICROS_PER_SECOND,
    make_solid_image,
    image,
    make_timestamp,
    collect_sorted_rows,
    write_library,
)


def make_frame_rows(
    video_id: int, timed_images: list[tuple[float, dict]]
) -> list[tuple]:
    return [
        (video_id, n, n, int(seconds * MICROS_PER_SECOND), img)
        for n, (seconds, img) in enumerate(timed_images)
    ]


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def test_storyboard_arranges_samples_in_rows_of_six(spark, tmp_path):
    timed_images = [
        (0, make_solid_image(RED)),
        (0.5, make_solid_image(GREEN)),
        *((seconds, make_solid_image(BLUE)) for seconds in range(1, 7)),
    ]
    library = write_library(
        tmp_path,
        videos=[(1, "v", 9 * MICROS_PER_SECOND)],
        frames=make_frame_rows(1, timed_images),
    )
    sheet = np.zeros((80, 96, 3), np.uint8)
    sheet[:16, 16:], sheet[16:32, :16], sheet[:16, :16] = BLUE, BLUE, RED
    assert collect_sorted_rows(cutting.storyboards(spark, library)) == [
        (1, 0, 7, md5(sheet.tobytes()))
    ]


def test_keyframe_matches_mean_colours_of_shot(spark, tmp_path):
    red_green_images = [image([[RED] * (6 - n) + [GREEN] * n]) for n in range(3)]
    timed_images = list(
        enumerate([*red_green_images, make_solid_image(BLUE), make_solid_image(BLUE)])
    )
    library = write_library(tmp_path, frames=make_frame_rows(1, timed_images))
    assert collect_sorted_rows(cutting.shot_keyframes(spark, library)) == [
        (1, 0, MICROS_PER_SECOND, 1.0, md5(red_green_images[1]["data"])),
        (1, 1, 3 * MICROS_PER_SECOND, 1.0, md5(make_solid_image(BLUE)["data"])),
    ]


def test_timeline_audit_counts_missing_frames_gaps_and_empty_slots(spark, tmp_path):
    frames = make_frame_rows(
        1, [(seconds, make_solid_image(RED)) for seconds in (0, 1, 2, 70, 101)]
    )
    frames = [
        *frames[:1],
        *frames[2:],
        *make_frame_rows(3, [(5, make_solid_image(RED))]),
    ]
    videos = [(1, "v", 100 * MICROS_PER_SECOND), (2, "w", 31 * MICROS_PER_SECOND)]
    library = write_library(tmp_path, videos=videos, frames=frames)
    assert collect_sorted_rows(timeline.audit_timelines(spark, library)) == [
        (1, True, 4, 1, 101 * MICROS_PER_SECOND, 68 * MICROS_PER_SECOND, 1, 1),
        (2, True, 0, 0, None, None, 0, 2),
        (3, False, 1, 0, 5 * MICROS_PER_SECOND, None, None, 0),
    ]


def test_still_source_is_earliest_match_in_lowest_video_id(spark, tmp_path):
    still = image(make_scene(1))
    unmatched_still = image(make_scene(2))
    frames = make_frame_rows(5, [(0, still)]) + make_frame_rows(
        4, [(0, make_solid_image(RED)), (3, still), (2, still)]
    )
    images = [(1, still), (2, unmatched_still), (3, make_solid_image(RED))]
    library = write_library(tmp_path, frames=frames, images=images)
    assert collect_sorted_rows(fingerprints.trace_stills(spark, library)) == [
        (1, 3, 2, 4, 2 * MICROS_PER_SECOND)
    ]


def test_catalogue_keeps_latest_readable_upload_per_path(spark, tmp_path):
    header = json.dumps({"width": 1, "height": 1, "frame_us": 10})
    video_files = [
        (1, "a", make_timestamp(5), header, bytes(6)),
        (2, "a", make_timestamp(9), "{", bytes(3)),
        (3, "a", make_timestamp(1), header, bytes(9)),
    ]
    library = write_library(tmp_path, video_files=video_files)
    assert collect_sorted_rows(streams.sync_video_catalog(spark, library)) == [
        ("a", 1, 20, 1, 1, 2)
    ]


def test_matched_sequence_ends_at_blank_frame_and_ties_resolve_to_earliest(
    spark, tmp_path
):
    def make_images(scenes: str) -> list[dict]:
        return [
            make_solid_image(RED, 4, 4) if char == "." else image(make_scene(ord(char)))
            for char in scenes
        ]

    header = json.dumps({"width": 4, "height": 4, "frame_us": 10})
    video_files = [
        (
            n,
            "f",
            make_timestamp(),
            header,
            b"".join(img["data"] for img in make_images(scenes)),
        )
        for n, scenes in enumerate(["zaaabz", "cd.ab", "z.."])
    ]
    scenes_by_video = {7: "aaaaabq", 8: "qcd.abcd", 9: "cd"}
    frames = [
        row
        for video_id, scenes in scenes_by_video.items()
        for row in make_frame_rows(video_id, [*enumerate(make_images(scenes))])
    ]
    library = write_library(tmp_path, video_files=video_files, frames=frames)
    assert collect_sorted_rows(uploads.locate_uploaded_footage(spark, library)) == [
        (0, 4, 10, 40, 7, 2 * MICROS_PER_SECOND, 5 * MICROS_PER_SECOND),
        (1, 2, 0, 10, 8, MICROS_PER_SECOND, 2 * MICROS_PER_SECOND),
        (2, 0, None, None, None, None, None),
    ]


def test_projection_raises_when_it_does_not_converge(monkeypatch, spark, awkward):
    monkeypatch.setattr(projection, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        learning.project_histograms(spark, awkward)
