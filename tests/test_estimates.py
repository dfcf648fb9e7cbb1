"""Test that approximate jobs stay within their error bounds relative to brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from framelake.operators import joins, nearest
from framelake.operators.nearest import find_similar_videos
from framelake.plans import fingerprints, pictures_sql, search, search_sql
from framelake.plans.shared_sql import FRAME_FEATURE_CTES, TIMELINE_CTES
from tests.support import (
    SAMPLE_HISTOGRAMS_SQL,
    query_dense_histograms,
    collect_sorted_rows,
    run_sql,
    table,
)


def compute_correlations(left: dict, right: dict) -> np.ndarray:
    a, b = (np.array([*side.values()]) for side in (left, right))
    a, b = (
        (m - m.mean(axis=1, keepdims=True)) / m.std(axis=1, keepdims=True)
        for m in (a, b)
    )
    return a @ b.T / 3000


def test_approx_similar_videos_score_close_to_exact_neighbours(spark, mixed_library):
    videos = query_dense_histograms(
        pictures_sql.VIDEO_HISTOGRAMS, mixed_library, "video_id"
    )
    video_index = {video: row for row, (video,) in enumerate(videos)}
    scores = compute_correlations(videos, videos)
    np.fill_diagonal(scores, -2)
    ranked_scores = -np.sort(-scores, axis=1)

    actual = collect_sorted_rows(search.approx_similar_videos(spark, mixed_library))
    assert [row[:2] for row in actual] == [
        (video, n) for video in video_index for n in range(1, 6)
    ]
    assert len({(video, neighbour) for video, _, neighbour, _ in actual}) == len(actual)
    assert actual == sorted(actual, key=lambda row: (row[0], -round(row[3], 9), row[2]))
    exact_scores = [
        scores[video_index[video], video_index[neighbour]]
        for video, _, neighbour, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, abs=1e-9)
    within_tolerance = [
        score >= ranked_scores[video_index[video], rank - 1] - 0.05
        for video, rank, _, score in actual
    ]
    assert np.mean(within_tolerance) >= 0.95


def test_similar_videos_break_ties_by_lowest_id(monkeypatch, spark):
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    rows = [(n, ([5, 9], [1, 2])) for n in range(12)] + [(12, ([5, 700], [1, 1]))]
    schema = (
        "video_id bigint, histogram struct<bins: array<int>, counts: array<bigint>>"
    )
    actual = collect_sorted_rows(
        find_similar_videos(table(spark, schema, rows), k=3), "video_id", "other_id"
    )
    assert actual == [
        (n, other_id) for n in range(13) for other_id in sorted({0, 1, 2, 3} - {n})[:3]
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_CELLS": 4, "CELL_ROWS": 150}], ids=["cells", "parts"]
)
def test_approx_still_search_scores_close_to_best_match(
    monkeypatch, spark, mixed_library, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(nearest, name, value)
    images = query_dense_histograms(pictures_sql.HISTOGRAMS, mixed_library, "image_id")
    samples = query_dense_histograms(
        SAMPLE_HISTOGRAMS_SQL, mixed_library, "video_id", "ts_us"
    )
    sample_index = {sample: column for column, sample in enumerate(samples)}
    scores = {
        image: row
        for (image,), row in zip(images, compute_correlations(images, samples))
    }

    actual = collect_sorted_rows(search.approx_search_stills(spark, mixed_library))
    assert len({row[0] for row in actual}) == len(actual)
    for image, video, ts, score in actual:
        assert (
            0.9
            <= score
            == pytest.approx(scores[image][sample_index[video, ts]], abs=1e-9)
        )
    n_within_tolerance = sum(
        score >= scores[image].max() - 0.02 for image, *_, score in actual
    )
    assert n_within_tolerance >= 0.95 * sum(row.max() >= 0.9 for row in scores.values())


def test_cell_splitting_materializes_one_row_per_probe_and_keeps_all_candidates(
    monkeypatch, spark
):
    row_counts = []
    original_materialize = nearest.materialize

    def materialize_spy(df):
        df = original_materialize(df)
        if "probe_id" in df.columns:
            row_counts.append(df.count())
        return df

    for name, value in {
        "MAX_CELLS": 3,
        "CELL_ROWS": 120,
        "FITTED_PER_CELL": 20,
    }.items():
        monkeypatch.setattr(nearest, name, value)
    monkeypatch.setattr(nearest, "materialize", materialize_spy)
    bin_counts = np.random.default_rng(0).integers(1, 1000, (400, 6)).tolist()
    schema = "id bigint, histogram struct<bins: array<int>, counts: array<bigint>>"
    histograms = table(
        spark, schema, [(n, ([*range(6)], row)) for n, row in enumerate(bin_counts)]
    )
    actual = nearest.nearest_by_colour(
        histograms.withColumnRenamed("id", "probe_id"), histograms, 1, 12
    )
    assert collect_sorted_rows(actual, "probe_id", "id") == [(n, n) for n in range(400)]
    assert len(row_counts) > 1
    assert set(row_counts) == {400}


def test_approx_quantiles_are_observed_scores_within_rank_error(spark, mixed_library):
    scores = defaultdict(list)
    for query, *_, score in collect_sorted_rows(
        run_sql(search_sql.SAMPLE_SCORES, mixed_library)
    ):
        scores[query].append(round(score, 9))
    actual = collect_sorted_rows(search.approx_score_quantiles(spark, mixed_library))
    assert [row[:2] for row in actual] == [
        (q, p) for q in scores for p in (500, 900, 990, 999)
    ]
    for query, permille, n_scores, score in actual:
        ranked = sorted(scores[query])
        score = round(score, 9)
        assert n_scores == len(ranked)
        assert ranked.index(score) <= (permille / 1000 + 0.0005) * n_scores + 1
        assert (
            np.searchsorted(ranked, score, "right")
            >= (permille / 1000 - 0.0005) * n_scores - 1
        )


def test_estimates_distinct_pictures_per_utc_day_and_cumulatively(spark, mixed_library):
    sql = f"""
        WITH RECURSIVE {TIMELINE_CTES}, {FRAME_FEATURE_CTES}
        SELECT make_timestamp(epoch_us(decoded_at))::DATE, list(cells)
        FROM kept JOIN frame_hashes USING (video_id, ts_us) GROUP BY ALL"""
    actual = collect_sorted_rows(
        fingerprints.approx_distinct_pictures(spark, mixed_library)
    )
    seen = set()
    for row, (day, hashes) in zip(
        actual, collect_sorted_rows(run_sql(sql, mixed_library)), strict=True
    ):
        seen.update(hashes)
        assert row[:2] == (day, len(hashes))
        assert row[2:] == pytest.approx((len(set(hashes)), len(seen)), rel=0.05, abs=2)
