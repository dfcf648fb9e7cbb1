"""Test that block-wise operators match a single window partitioned by key alone."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from framelake.operators import ordered
from tests.support import (
    MICROS_PER_SECOND,
    assert_same_rows,
    collect_sorted_rows,
    table,
)

FULL_KEY_WINDOW = """
    OVER (PARTITION BY key ORDER BY ts_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Generate events before and after time 0, with empty, single-row, sparse and dense blocks."""
    rng = np.random.default_rng(0)
    deltas = rng.choice([1, 2, 7, 25, 100], (3, 400), p=[0.5, 0.2, 0.15, 0.1, 0.05])
    timestamps = (deltas.cumsum(axis=1) - 200) * MICROS_PER_SECOND
    rows = [
        (key, int(ts), int(rng.integers(2)))
        for key in range(3)
        for ts in timestamps[key]
    ]
    return [*rows, (3, 0, 1)]


@pytest.fixture(scope="module")
def rows(spark, events):
    return table(spark, "key int, ts_us bigint, value bigint", events)


def test_preceding_sum_and_max_match_full_window(rows):
    args = "value", ["key"], ["ts_us"], ordered.time_block()
    preceding_sum = ordered.with_preceding_sum(rows, "before", *args)
    assert_same_rows(
        preceding_sum,
        rows.selectExpr("*", f"nvl(sum(value) {FULL_KEY_WINDOW}, 0) AS before"),
    )
    preceding_max = ordered.with_preceding_max(rows, "before", *args)
    assert_same_rows(
        preceding_max, rows.selectExpr("*", f"max(value) {FULL_KEY_WINDOW} AS before")
    )


@pytest.mark.parametrize("offsets", [{"a": -1}, {"a": -2, "b": -1, "c": 1}, {"a": 3}])
def test_lag_and_lead_cross_block_boundaries(rows, offsets):
    full_window = Window.partitionBy("key").orderBy("ts_us")
    expected = {
        name: F.lead("ts_us", offset).over(full_window)
        for name, offset in offsets.items()
    }
    actual = ordered.with_neighbours(rows, "ts_us", ["key"], **offsets)
    assert_same_rows(actual, rows.withColumns(expected))


def test_runs_of_equal_values_merge_across_blocks_only_when_adjacent(rows, events):
    expected = []
    for (key, value), run in groupby(events, key=lambda event: (event[0], event[2])):
        timestamps = [ts for _, ts, _ in run]
        expected.append((key, timestamps[0], timestamps[-1], len(timestamps), value))
    actual = ordered.group_into_runs(
        rows, ["key"], lambda w: F.col("value") == F.lag("value").over(w), ["value"]
    )
    assert collect_sorted_rows(actual) == expected


@pytest.mark.parametrize("gap", [0, 3 * MICROS_PER_SECOND])
def test_merges_intervals_spanning_multiple_blocks(spark, events, gap):
    lengths = np.random.default_rng(1).choice(
        [0, 1, 2, 170], len(events), p=[0.4, 0.3, 0.28, 0.02]
    )
    intervals = [
        (key, ts, ts + int(n) * MICROS_PER_SECOND, 1)
        for (key, ts, _), n in zip(events, lengths)
    ]
    intervals = sorted(intervals + intervals[::9])
    expected = []
    for key, start, end, weight in intervals:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, prev_end, prev_weight = expected.pop()
            end = max(end, prev_end)
            weight = weight + prev_weight
        expected.append((key, start, end, weight))
    intervals_df = table(
        spark, "key int, low bigint, high bigint, weight bigint", intervals
    )
    merged = ordered.merge_intervals(
        intervals_df, ["key"], "low", "high", "weight", gap
    )
    assert collect_sorted_rows(merged) == expected
