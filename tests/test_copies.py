"""Test hash-based duplicate detection against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from framelake.operators import hash_clusters, image_copies, video_copies
from framelake.operators.close_hashes import close_pairs, exact_bands, sample_lsh_bands
from framelake.operators.hash_sets import find_shared_members
from framelake.plans import copies, fingerprints_sql
from tests.awkward_library import make_scene
from tests.support import (
    hamming_distance,
    image,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
    read_table_rows,
    table,
    words,
)

HASH_SCHEMA = "id bigint, fp array<bigint>"


def hash_with_flipped_bits(bits: np.ndarray, positions) -> list[int]:
    return words(bits ^ np.isin(np.arange(256), positions))


def reference_greedy_selection(images: list[tuple]) -> list[tuple]:
    selected, results = {}, []
    for _, image_id, fp in sorted(images):
        distances = (
            (other_id, hamming_distance(fp, selected[other_id]))
            for other_id in selected
        )
        canonical_id, distance = next(
            (pair for pair in distances if pair[1] <= 12), (image_id, 0)
        )
        if canonical_id == image_id:
            selected[image_id] = fp
        results.append((image_id, canonical_id == image_id, canonical_id, distance))
    return sorted(results)


def compute_library_hashes(library: str) -> dict[int, list[int]]:
    hash_rows = collect_sorted_rows(run_sql(fingerprints_sql.IMAGE_HASHES, library))
    return {
        n: np.frombuffer(bytes.fromhex(hex_hash), "<i8").tolist()
        for n, hex_hash in hash_rows
    }


@pytest.fixture(scope="module")
def crowded_images() -> list[tuple]:
    """(preference, id, hash) rows: a dense cluster with outliers, a camera pan and random hashes."""
    rng = np.random.default_rng(0)
    base_bits, *unrelated = rng.random((60, 256)) < 0.5
    flip_counts = rng.choice([1, 2, 3, 9, 14], 500, p=[0.3, 0.3, 0.3, 0.05, 0.05])
    hashes = [
        hash_with_flipped_bits(base_bits, rng.choice(256, n)) for n in flip_counts
    ]
    hashes += [
        hash_with_flipped_bits(base_bits, range(8 * step)) for step in range(20)
    ] + list(map(words, unrelated))
    return [(int(rng.integers(3)), n, fp) for n, fp in enumerate(hashes + hashes[:30])]


@pytest.mark.parametrize(("n_hashes", "n_parts"), [(100, 13), (10**9, 14)])
def test_exact_bands_find_pairs_with_worst_case_bit_flips(spark, n_hashes, n_parts):
    bits = np.random.default_rng(0).random(256) < 0.5
    one_bit_per_part = range(256 - n_parts, 256)
    bit_flips = [[], one_bit_per_part[:13], *combinations(one_bit_per_part, 12)]
    hashes = table(
        spark,
        HASH_SCHEMA,
        [
            (n, hash_with_flipped_bits(bits, positions))
            for n, positions in enumerate(bit_flips)
        ],
    )
    actual = close_pairs(
        hashes, None, 12, lambda max_distance, _: exact_bands(max_distance, n_hashes)
    )
    assert collect_sorted_rows(actual.filter("left_id = 0")) == [
        (0, n, 12) for n in range(2, len(bit_flips))
    ]


@pytest.mark.parametrize(
    ("band_cells", "gap"), [(23, 25), (30, 25), (19, 35), (19, 60)]
)
def test_lsh_bands_have_high_recall_at_max_distance(spark, band_cells, gap):
    rng = np.random.default_rng(0)
    originals = rng.random((300, 256)) < 0.5
    edited = [
        hash_with_flipped_bits(bits, rng.choice(256, gap, replace=False))
        for bits in originals
    ]
    hashes = table(spark, HASH_SCHEMA, enumerate([*map(words, originals), *edited]))
    actual = collect_sorted_rows(
        close_pairs(hashes, None, gap, lambda *_: sample_lsh_bands(gap, band_cells))
    )
    assert set(actual) <= {(n, n + 300, gap) for n in range(300)}
    assert len(actual) >= 294


def test_dense_cluster_pairs_are_unique_and_not_shuffled(
    configured, spark, crowded_images
):
    id_by_hash = {tuple(fp): n for _, n, fp in crowded_images[:200]}
    pairs = combinations(sorted((n, fp) for fp, n in id_by_hash.items()), 2)
    with configured("spark.sql.adaptive.enabled", False):
        actual = close_pairs(
            table(spark, HASH_SCHEMA, [(n, fp) for fp, n in id_by_hash.items()]),
            None,
            12,
        )
        assert count_shuffled_rows(actual, "distance") == 0
    expected = [
        (a, b, distance)
        for (a, x), (b, y) in pairs
        if (distance := hamming_distance(x, y)) <= 12
    ]
    assert collect_sorted_rows(actual) == expected


def test_dense_cluster_grouping_matches_brute_force(spark, crowded_images):
    group_by_id = {n: {n} for _, n, _ in crowded_images}
    for (_, a, left), (_, b, right) in combinations(crowded_images, 2):
        if group_by_id[a] is not group_by_id[b] and hamming_distance(left, right) <= 12:
            merged = group_by_id[a] | group_by_id[b]
            group_by_id.update(dict.fromkeys(merged, merged))
    images = table(
        spark, "preference int, image_id bigint, fp array<bigint>", crowded_images
    )
    expected = [(n, min(members), len(members)) for n, members in group_by_id.items()]
    assert collect_sorted_rows(image_copies.group_duplicates(images)) == expected


def test_dense_cluster_deduplication_is_exact_and_generates_few_pairs(
    monkeypatch, spark, crowded_images
):
    pair_dfs = []

    def close_pairs_spy(*args):
        pair_dfs.append(close_pairs(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(hash_clusters, "close_pairs", close_pairs_spy)
    images = table(
        spark, "preference int, image_id bigint, fp array<bigint>", crowded_images
    )
    actual = image_copies.deduplicate_images(images, ["preference"])
    assert collect_sorted_rows(actual) == reference_greedy_selection(crowded_images)
    assert sum(pairs.count() for pairs in pair_dfs) < 10 * len(crowded_images)


def test_deduplication_keeps_largest_image(spark, mixed_library):
    image_by_id = {
        row["image_id"]: row["image"]
        for row in read_table_rows(mixed_library, "images")
    }
    images = [
        (-image_by_id[n]["width"] * image_by_id[n]["height"], n, fp)
        for n, fp in compute_library_hashes(mixed_library).items()
    ]
    assert collect_sorted_rows(
        copies.pick_distinct_images(spark, mixed_library)
    ) == reference_greedy_selection(images)


def test_approx_near_duplicates_have_high_recall_and_no_false_positives(
    spark, mixed_library
):
    min_id_by_hash = {
        tuple(fp): n
        for n, fp in reversed(compute_library_hashes(mixed_library).items())
    }
    pairs = combinations(sorted((n, fp) for fp, n in min_id_by_hash.items()), 2)
    true_pairs = {
        (a, b, distance)
        for (a, x), (b, y) in pairs
        if (distance := hamming_distance(x, y)) <= 25
    }
    actual = collect_sorted_rows(copies.approx_near_duplicates(spark, mixed_library))
    assert set(actual) <= true_pairs
    assert len(actual) == len(set(actual)) >= 0.95 * len(true_pairs)


@pytest.mark.parametrize("min_overlap", [0.3, 0.5, 1.0])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, min_overlap):
    rng = np.random.default_rng(0)
    sets = [set(rng.integers(0, 14, rng.integers(1, 12)).tolist()) for _ in range(80)]
    rows = [(n, [member], 0) for n, members in enumerate(sets) for member in members]
    shared = find_shared_members(
        table(spark, f"{HASH_SCHEMA}, value bigint", rows), min_overlap
    )
    actual = set(
        collect_sorted_rows(shared.groupBy("left_id", "right_id").agg(F.count("*")))
    )
    expected = {
        (a, b, len(x & y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) / len(x | y) >= min_overlap
    }
    assert expected and expected <= actual


def test_stock_footage_shared_by_all_videos_produces_no_pairs(spark):
    rows = [
        (n, [member], 0)
        for n in range(1, 60)
        for member in (0, 1, 2, 100 * n, 100 * n + 1)
    ]
    assert find_shared_members(
        table(spark, f"{HASH_SCHEMA}, value bigint", rows), 0.5
    ).isEmpty()


def test_identical_videos_share_matches_and_ties_prefer_negative_offset(spark):
    scenes_by_video = {1: [1, 2], 2: [2, 1], 3: [1, 2], 4: [1, 2]}
    rows = [
        (v, n, n, n, image(make_scene(s)))
        for v, scenes in scenes_by_video.items()
        for n, s in enumerate(scenes)
    ]
    actual = video_copies.align_duplicates(table(spark, "frames", rows))
    assert collect_sorted_rows(actual) == [
        (a, b, -1, 1, 2) if 2 in (a, b) else (a, b, 0, 2, 2)
        for a, b in combinations(scenes_by_video, 2)
    ]
