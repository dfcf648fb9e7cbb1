"""Test jobs on compressed source videos, using PyAV if installed and a stub otherwise."""

import importlib.util
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from framelake.plans import originals
from framelake.sources.originals import list_originals, probe_originals, import_pyav
from framelake.storage.runs import get_latest_run
from tests.support import (
    BLACK,
    BLUE,
    MICROS_PER_SECOND,
    make_solid_image,
    collect_sorted_rows,
    table,
)

RATE, SAMPLE_RATE, SECONDS = 2, 8000, 64


@pytest.fixture(scope="module")
def videos(spark, tmp_path_factory):
    """A blue video that is black from 41 s to 43 s, a missing file and a corrupt file."""
    if importlib.util.find_spec("av") is None:
        spark.sparkContext.addPyFile(str(Path(__file__).parent / "stand_ins" / "av.py"))
    av = import_pyav()
    video_dir = tmp_path_factory.mktemp("originals")
    with open(video_dir / "take.mp4", "wb") as file, av.open(
        file, "w", format="mp4"
    ) as container:
        video_stream = container.add_stream("mpeg4", rate=RATE)
        video_stream.width, video_stream.height, video_stream.pix_fmt = (
            32,
            16,
            "yuv420p",
        )
        audio_stream = container.add_stream("aac", rate=SAMPLE_RATE)
        audio_stream.layout = "mono"
        for n in range(SECONDS * RATE):
            colour = BLACK if 41 <= n / RATE < 43 else BLUE
            video_frame = av.VideoFrame.from_ndarray(
                np.full((16, 32, 3), colour, np.uint8), "bgr24"
            )
            video_frame.pts, video_frame.time_base = n, Fraction(1, RATE)
            silence = np.zeros((1, SAMPLE_RATE // RATE), np.float32)
            audio_frame = av.AudioFrame.from_ndarray(
                silence, format="fltp", layout="mono"
            )
            audio_frame.pts, audio_frame.time_base = n * silence.size, Fraction(
                1, SAMPLE_RATE
            )
            audio_frame.sample_rate = SAMPLE_RATE
            container.mux(
                video_stream.encode(video_frame) + audio_stream.encode(audio_frame)
            )
        container.mux(video_stream.encode(None) + audio_stream.encode(None))
    (video_dir / "junk.mp4").write_text("not a video")
    paths = [str(video_dir / name) for name in ("take.mp4", "gone.mp4", "junk.mp4")]
    return table(spark, "video_id bigint, file_path string", enumerate(paths))


def test_search_finds_query_image_and_reports_unreadable_files(spark, videos, tmp_path):
    query_images = table(spark, "query_images", [(7, make_solid_image(BLACK))])
    matches = originals.search_compressed_videos(
        spark, videos, tmp_path, query_images=query_images
    )
    assert collect_sorted_rows(matches, "query_id", "video_id", "ts_us") == [
        (7, 0, 41 * MICROS_PER_SECOND)
    ]
    unreadable = get_latest_run(spark, tmp_path).read("unreadable")
    assert collect_sorted_rows(unreadable, "video_id", "reason") == [
        (1, "missing"),
        (2, "corrupt"),
    ]


def test_segments_drop_audio_and_preserve_video_codec(spark, videos, tmp_path):
    manifest = originals.segment_compressed_videos(spark, videos, tmp_path)
    expected = [("0-take.mp4", 61), ("30000000-take.mp4", 61), ("60000000-take.mp4", 8)]
    assert collect_sorted_rows(manifest, "file_name", "n_frames") == expected
    output_metadata = probe_originals(
        list_originals(spark, get_latest_run(spark, tmp_path).path("segments"))
    )
    assert (
        collect_sorted_rows(output_metadata, "width", "video_codec", "audio_channels")
        == [(32, "mpeg4", 0)] * 3
    )


def test_clips_preserve_audio_and_empty_ranges_produce_no_file(spark, videos, tmp_path):
    ranges = [
        (1, 0, 25 * MICROS_PER_SECOND, 35 * MICROS_PER_SECOND),
        (2, 0, 99 * MICROS_PER_SECOND, 2**63 - 1),
        (3, 1, 0, 1),
    ]
    requests = table(spark, "clip_requests", ranges)
    manifest = originals.extract_compressed_clips(
        spark, videos, tmp_path, requests=requests
    )
    assert collect_sorted_rows(manifest, "file_name", "first_ts_us") == [
        ("take.output.mp4", 25 * MICROS_PER_SECOND)
    ]
    output_metadata = probe_originals(
        list_originals(spark, get_latest_run(spark, tmp_path).path("clips"))
    )
    assert collect_sorted_rows(output_metadata, "audio_channels", "sample_rate") == [
        (1, SAMPLE_RATE)
    ]


def test_frame_export_includes_closing_frame(spark, videos):
    manifest = originals.export_compressed_frames(
        spark, videos, end_us=26 * MICROS_PER_SECOND - 1
    )
    assert collect_sorted_rows(manifest, "ts_us") == [
        (25_000_000,),
        (25_500_000,),
        (26_000_000,),
    ]
