"""Test slots, sampling and ranges on constant-frame-rate videos with hand-computable results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from framelake.operators import ranges, sampling, slots
from tests.support import (
    RED,
    MICROS_PER_SECOND,
    make_solid_image,
    collect_sorted_rows,
    table,
)

PERIODS = {0: 200_000, 1: 350_000}


@pytest.fixture(scope="module")
def videos(spark):
    durations = [(video_id, 500 * period) for video_id, period in PERIODS.items()]
    return table(spark, "video_id bigint, duration_us bigint", durations)


@pytest.fixture(scope="module")
def frames(spark):
    rows = [
        (v, n, n, n * period, make_solid_image(RED))
        for v, period in PERIODS.items()
        for n in range(500)
    ]
    return table(spark, "frames", rows)


def count_rows_per_slot(df) -> list[int]:
    return [n for *_, n in collect_sorted_rows(df.groupBy(*slots.SLOT_KEY).count())]


def test_slots_cover_full_duration_for_any_video_length(spark):
    durations = enumerate(
        [
            None,
            -1,
            0,
            1,
            60 * MICROS_PER_SECOND,
            60 * MICROS_PER_SECOND + 1,
            9000 * 30 * MICROS_PER_SECOND - 1,
        ]
    )
    slots_df = slots.time_slots(
        table(spark, "video_id bigint, duration_us bigint", durations)
    )
    covers_duration = F.expr("sum(end_us - start_us) = max(duration_us)")
    summary_df = slots_df.groupBy("video_id").agg(
        F.count_distinct("start_us"), covers_duration
    )
    assert collect_sorted_rows(summary_df) == [
        (3, 1, True),
        (4, 2, True),
        (5, 3, True),
        (6, 9000, True),
    ]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_sampling_drifts_and_resets_in_each_slot(
    configured, videos, frames, batch_rows
):
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        samples_df = sampling.sample_frames(frames, videos)
        assert count_rows_per_slot(samples_df) == [
            30,
            30,
            30,
            10,
            29,
            29,
            29,
            29,
            29,
            24,
        ]
        drifting_samples = collect_sorted_rows(
            samples_df.filter("video_id = 1"), "ts_us", "sample_no"
        )
    assert drifting_samples[:3] == [(0, 0), (1_050_000, 1), (2_100_000, 2)]
    assert drifting_samples[29] == (30_100_000, 0)


@pytest.mark.parametrize(
    ("closing", "expected"),
    [
        (True, [151, 151, 151, 50, 87, 87, 87, 86, 87, 71]),
        (False, [150, 150, 150, 50, 86, 86, 86, 85, 86, 71]),
    ],
)
def test_adjacent_ranges_overlap_only_on_closing_frame(
    videos, frames, closing, expected
):
    assigned_df = ranges.assign_ranges(frames, slots.time_slots(videos), closing)
    assert count_rows_per_slot(assigned_df) == expected


@pytest.mark.parametrize(
    ("end_us", "closing", "expected"),
    [
        (35 * MICROS_PER_SECOND, True, [51, 29]),
        (34_900_000, True, [51, 29]),
        (35 * MICROS_PER_SECOND, False, [50, 28]),
    ],
)
def test_range_optionally_includes_first_frame_at_or_after_end(
    frames, end_us, closing, expected
):
    selected_df = ranges.select_time_range(
        frames, 25 * MICROS_PER_SECOND, end_us, closing
    )
    assert [
        n for _, n in collect_sorted_rows(selected_df.groupBy("video_id").count())
    ] == expected


def test_range_requires_start_before_end(frames):
    with pytest.raises(ValueError, match="must lie before"):
        ranges.select_time_range(frames, 5, 5)


def test_range_minimum_matches_full_scan_for_long_and_short_ranges(spark):
    rng = np.random.default_rng(0)
    costs = rng.permutation(70_000)
    starts = [0, 32, 1024, 32_767, 69_999, *rng.integers(0, 70_000, 40).tolist()]
    range_rows = [
        (0, start, start + length)
        for start in starts
        for length in (1, 31, 1100, 10**9)
    ]
    costs_df = table(
        spark,
        "video_id bigint, ts_us bigint, cost bigint",
        [(0, ts, cost) for ts, cost in enumerate(costs.tolist())],
    )
    located_ranges = ranges.LocatedRanges(
        costs_df,
        table(spark, "video_id bigint, start_us bigint, end_us bigint", range_rows),
    )
    result_df = located_ranges.best(lambda df: df, [], ["cost"])
    expected = sorted(
        (start, end, costs[start : end + 1].min()) for _, start, end in range_rows
    )
    assert collect_sorted_rows(result_df, "start_us", "end_us", "cost") == expected
