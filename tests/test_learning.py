"""Test that models beat their baselines on held-out labels, avoid leakage and can be reloaded."""

from collections import Counter

import numpy as np
import pytest

from framelake import Library
from framelake.functions.histograms import colour_profile, histogram
from framelake.functions.images import is_valid_image
from framelake.learning import moods
from framelake.learning.evidence import build_pair_features
from framelake.learning.projection import ColourProjection
from framelake.learning.scenes import SceneTagger
from framelake.learning.verdicts import BinaryClassifier
from framelake.plans import fingerprints_sql, learning, pictures_sql, timeline_sql
from framelake.storage.runs import get_latest_run
from tests.support import (
    BLUE,
    RED,
    SAMPLE_HISTOGRAMS_SQL,
    assert_same_rows,
    query_dense_histograms,
    make_solid_image,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
    table,
    write_library,
)


def test_pair_matcher_beats_distance_baseline(spark, sample_library, tmp_path):
    scored = learning.learn_pair_matcher(spark, sample_library, tmp_path)
    predictions = dict(collect_sorted_rows(scored, "pair_id", "is_same"))
    similarities = run_sql(
        fingerprints_sql.PAIR_SIMILARITIES, sample_library
    ).drop_null()
    baseline = {
        n: score >= 231 / 256
        for n, score in collect_sorted_rows(similarities, "pair_id", "similarity")
    }
    assert predictions.keys() == baseline.keys()
    labels = {
        r["pair_id"]: r["same_picture"]
        for r in read_table_rows(sample_library, "image_pairs")
    }
    held_out = [n for n in predictions if n % 5 == 0 and labels[n] is not None]
    accuracies = [
        np.mean([y_pred[n] == labels[n] for n in held_out])
        for y_pred in (predictions, baseline)
    ]
    assert accuracies[0] > accuracies[1]

    run = get_latest_run(spark, tmp_path)
    tables = Library(spark, sample_library)
    reported = collect_sorted_rows(run.read("report"), "decider", "accuracy")
    assert reported == [*zip(("model", "rule"), accuracies)]
    swapped = tables["image_pairs"].selectExpr(
        "pair_id", "left_id right_id", "right_id left_id"
    )
    rescored = BinaryClassifier.load(run.path("model")).judge(
        build_pair_features(swapped, tables["images"]), "is_same"
    )
    assert_same_rows(rescored.select(*scored.columns), scored)


def test_cut_detector_beats_colour_baseline(spark, sample_library, tmp_path):
    scored = collect_sorted_rows(
        learning.learn_cut_detector(spark, sample_library, tmp_path)
    )
    shots = run_sql(timeline_sql.SHOTS, sample_library)
    assert len(scored) == sum(
        n - (shot == 0) for shot, n in collect_sorted_rows(shots, "shot_no", "n_frames")
    )
    shot_starts = set(collect_sorted_rows(shots, "video_id", "first_ts_us"))
    predictions = {
        (video, n): (is_cut, (video, ts) in shot_starts)
        for video, n, ts, _, is_cut in scored
    }
    labels = [
        tuple(row.values())[1:] for row in read_table_rows(sample_library, "cut_labels")
    ]
    y_true, *y_preds = np.transpose(
        [
            (label, *predictions[video, n])
            for video, n, label in labels
            if n % 5 == 0 and label is not None and (video, n) in predictions
        ]
    )
    f1_scores = [
        2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())
        for y_pred in y_preds
    ]
    assert f1_scores[0] > f1_scores[1]
    report = get_latest_run(spark, tmp_path).read("report")
    assert collect_sorted_rows(report, "decider", "f1") == [
        *zip(("model", "rule"), f1_scores)
    ]


def test_scene_tagger_halves_error_rate_of_majority_class_baseline(
    spark, mixed_library, tmp_path
):
    tagged = learning.learn_scene_tags(spark, mixed_library, tmp_path)
    labelled = [row for row in collect_sorted_rows(tagged) if row[1] is not None]
    train_label_counts = Counter(label for n, label, _ in labelled if n % 5)
    assert (
        {"sea", "ÉtÉ\t"} <= train_label_counts.keys() >= {tag for *_, tag in labelled}
    )
    held_out = [(label, tag) for n, label, tag in labelled if n % 5 == 0]
    [(majority_label, _)] = train_label_counts.most_common(1)
    assert 2 * sum(a != b for a, b in held_out) <= sum(
        a != majority_label for a, _ in held_out
    )

    images = Library(spark, mixed_library)["images"].filter(is_valid_image())
    tagger = SceneTagger.load(get_latest_run(spark, tmp_path).path("model"))
    retagged = tagger.tag(
        images.select("image_id", colour_profile(histogram()).alias("profile"))
    )
    assert_same_rows(retagged, tagged.drop("label"))


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    library = write_library(
        tmp_path,
        images=[(5, make_solid_image(RED), "sea"), (6, make_solid_image(BLUE), " ")],
        image_pairs=[(10, 5, 5, True), (11, 5, 6, None)],
        frames=[
            (1, n, n, n, make_solid_image(colour))
            for n, colour in enumerate([RED, BLUE, BLUE], start=4)
        ],
        cut_labels=[(1, 1, 5, True), (2, 1, 4, True)],
    )
    assert collect_sorted_rows(learning.learn_pair_matcher(spark, library)) == [
        (10, 0, False),
        (11, 0, False),
    ]
    assert collect_sorted_rows(
        learning.learn_cut_detector(spark, library), "probability"
    ) == [(0,), (0,)]
    assert collect_sorted_rows(learning.learn_scene_tags(spark, library)) == [
        (5, "sea", None),
        (6, None, None),
    ]


@pytest.mark.parametrize("verdict", [True, False])
def test_classifier_trained_on_single_class_predicts_that_class(spark, verdict):
    df = table(
        spark, "features array<double>, verdict boolean", [([1.0, 2.0], verdict)] * 2
    )
    scored = BinaryClassifier.fit(df, "verdict").judge(df, "call")
    assert (
        collect_sorted_rows(scored, "probability", "call")
        == [(float(verdict), verdict)] * 2
    )


def test_samples_are_assigned_to_nearest_centroid(spark, mixed_library, tmp_path):
    counts = query_dense_histograms(
        SAMPLE_HISTOGRAMS_SQL, mixed_library, "video_id", "ts_us"
    )
    pooled = (
        np.reshape([*counts.values()], (-1, 10, 5, 6, 10))
        .sum(axis=(2, 4))
        .reshape(-1, 60)
    )
    profiles = pooled / pooled.sum(axis=1, keepdims=True)
    actual = collect_sorted_rows(
        learning.cluster_samples_by_colour(spark, mixed_library, tmp_path)
    )
    assert [row[:2] for row in actual] == [*counts]

    clusters = np.array([row[2] for row in actual])
    assert set(clusters) == set(range(8))
    centroids = np.array([profiles[clusters == n].mean(axis=0) for n in range(8)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[3] for row in actual] == pytest.approx(
        distances[range(len(actual)), clusters]
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    saved_centroids = moods.centres_from_table(
        get_latest_run(spark, tmp_path).read("centres")
    )
    assert saved_centroids == pytest.approx(centroids)


@pytest.mark.parametrize("n_profiles", [1, 8])
def test_no_cluster_is_empty_when_one_profile_dominates(spark, n_profiles):
    profiles = [[1 - 0.1**n, 0.1**n] + [0.0] * 58 for n in range(n_profiles)]
    df = table(spark, "profile array<double>", zip(profiles + profiles[:1] * 500))
    assignments, centroids = moods.fit_clusters(df)
    assert (
        len(centroids)
        == assignments.select("cluster_no").distinct().count()
        == n_profiles
    )


def test_projection_retains_near_optimal_variance(spark, mixed_library, tmp_path):
    counts = np.array(
        [
            *query_dense_histograms(
                pictures_sql.HISTOGRAMS, mixed_library, "image_id"
            ).values()
        ]
    )
    normalized = counts / counts.sum(axis=1, keepdims=True)
    centred = normalized - normalized.mean(axis=0)
    actual = collect_sorted_rows(
        learning.project_histograms(spark, mixed_library, tmp_path)
    )
    coordinates = np.reshape([row[2] for row in actual], (len(counts), 8))

    projection = ColourProjection.from_table(
        get_latest_run(spark, tmp_path).read("projection")
    )
    assert projection.directions @ projection.directions.T == pytest.approx(np.eye(8))
    assert coordinates == pytest.approx(centred @ projection.directions.T)
    assert (np.diff(coordinates.var(axis=0)) <= 0).all()
    max_sum_of_squares = (np.linalg.svd(centred, compute_uv=False)[:8] ** 2).sum()
    assert (coordinates**2).sum() >= 0.99 * max_sum_of_squares


def test_clustering_limits_partition_size(monkeypatch, spark):
    monkeypatch.setattr(moods, "TASK_PROFILES", 50)
    profile_expr = (
        "transform(sequence(0, 59), entry -> double(entry = id % 8)) AS profile"
    )
    assignments, _ = moods.fit_clusters(
        spark.range(600, numPartitions=1).selectExpr("id", profile_expr)
    )
    actual = collect_sorted_rows(
        assignments.selectExpr("spark_partition_id()", "id % 8", "cluster_no")
    )
    assert len(actual) == 600
    assert max(Counter(partition_id for partition_id, *_ in actual).values()) <= 50
    assert len({row[1:] for row in actual}) == len({row[2] for row in actual}) == 8
