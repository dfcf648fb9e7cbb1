"""Tests for running jobs from the CLI on tables and on directories of raw files."""

import json

import numpy as np
import pytest

from framelake import cli
from framelake.storage.runs import get_latest_run
from tests.picture_files import encode_png
from tests.support import BLUE, RED, MICROS_PER_SECOND, collect_sorted_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())


def test_job_applies_options_and_publishes_result(spark, awkward, tmp_path, capsys):
    cli.main(
        [
            "time_slots",
            awkward,
            "--slot-us",
            str(60 * MICROS_PER_SECOND),
            "--out",
            str(tmp_path),
        ]
    )
    slots_df = get_latest_run(spark, tmp_path).read("result").filter("video_id = 1")
    assert collect_sorted_rows(slots_df, "end_us") == [
        (60 * MICROS_PER_SECOND,),
        (100 * MICROS_PER_SECOND,),
    ]
    assert get_latest_run(spark, tmp_path).folder in capsys.readouterr().out


def test_search_folder_finds_query_image_in_video(spark, tmp_path, capsys):
    video_dir, image_dir, output_dir = (
        tmp_path / name for name in ("videos", "pictures", "out")
    )
    video_dir.mkdir()
    image_dir.mkdir()
    (video_dir / "my take.bgr").write_bytes(bytes(BLUE * 41 + RED * 3))
    header = {"width": 1, "height": 1, "frame_us": MICROS_PER_SECOND}
    (video_dir / "my take.bgr.header.json").write_text(json.dumps(header))
    (image_dir / "logo.png").write_bytes(encode_png(np.full((2, 2, 3), RED)))
    (image_dir / "notes.png").write_text("no picture")
    cli.main(
        [
            "search_folder",
            str(video_dir),
            "--query-images",
            str(image_dir),
            "--out",
            str(output_dir),
        ]
    )
    matches_df = get_latest_run(spark, output_dir).read("matches")
    assert collect_sorted_rows(matches_df, "ts_us", "similarity", "n_samples") == [
        (41 * MICROS_PER_SECOND, 1.0, 44)
    ]
    invalid_queries_df = get_latest_run(spark, output_dir).read("unusable_queries")
    assert collect_sorted_rows(invalid_queries_df, "file_path") == [
        (str(image_dir / "notes.png"),)
    ]
    assert str(image_dir / "logo.png") in capsys.readouterr().out
