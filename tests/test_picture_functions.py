"""Known-value and property tests for the image, histogram and hash functions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from framelake.functions import hashes, images, pixels
from framelake.functions.histograms import colour_profile, colour_score, histogram
from framelake.operators.colour import explode_bin_weights
from tests.awkward_library import INVALID_IMAGES
from tests.support import (
    BLACK,
    BLUE,
    GREEN,
    RED,
    WHITE,
    make_solid_image,
    image,
    table,
    words,
)

_SHAPES = st.tuples(
    st.just(2), st.integers(1, 20), st.integers(1, 20), st.sampled_from([1, 3, 4])
)


def evaluate(spark, column, input_images) -> list:
    rows = (
        table(spark, "images", enumerate(input_images))
        .select("image_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def test_hsv_values_and_bins_of_known_colours(spark):
    cases = {
        RED: ((0, 255, 255), 59),
        (0, 0, 128): ((0, 255, 128), 59),
        GREEN: ((60, 255, 255), 1019),
        BLUE: ((120, 255, 255), 2039),
        (50, 100, 200): ((10, 191, 200), 164),
        (1, 0, 255): ((0, 255, 255), 59),
        (10, 0, 255): ((179, 255, 255), 2999),
        (10, 0, 255, 0): ((179, 255, 255), 2999),
        BLACK: ((0, 0, 0), 0),
        WHITE: ((0, 0, 255), 0),
        77: ((0, 0, 77), 0),
    }
    features = F.struct(images.hsv_planes(), histogram())
    actual = evaluate(
        spark, features, [make_solid_image(colour, 1, 1) for colour in cases]
    )
    assert [(tuple(b"".join(hsv)), hist.bins[0]) for hsv, hist in actual] == [
        *cases.values()
    ]


def test_grayscale_uses_linear_light_and_preserves_gray_input(spark):
    cases = {
        WHITE: 255,
        (128, 128, 128): 55,
        RED: 57,
        GREEN: 183,
        BLUE: 15,
        128: 128,
        (*RED, 0): 0,
    }
    actual = evaluate(
        spark, images.grayscale(), [make_solid_image(colour, 1, 1) for colour in cases]
    )
    assert [level for (level,) in actual] == [*cases.values()]


def test_invalid_images_are_detected_and_return_null_features(spark):
    features = F.struct(
        images.is_valid_image(), histogram(), hashes.average_hash(), images.thumbnail()
    )
    assert set(evaluate(spark, features, INVALID_IMAGES)) == {(False, None, None, None)}


@settings(deadline=None)
@given(arrays(np.uint8, _SHAPES), st.integers(1, 17), st.integers(1, 17))
def test_resize_matches_upsampling_then_averaging(stack, width, height):
    n, rows, columns, _ = stack.shape
    upsampled = (
        pixels.composite_over_black(stack)
        .astype(int)
        .repeat(height, 1)
        .repeat(width, 2)
    )
    sums = upsampled.reshape(n, height, rows, width, columns, -1).sum(axis=(2, 4))
    expected = (2 * sums + rows * columns) // (2 * rows * columns)
    assert (pixels.resize(stack, width, height) == expected).all()


@pytest.mark.parametrize("side", [255, 257, 1201])
def test_resize_rounds_down_just_below_half(side):
    levels = 254 + (np.arange(side * side) < side * side // 2)
    stack = levels.astype(np.uint8).reshape(1, side, side, 1)
    assert pixels.resize(stack, 1, 1).ravel().tolist() == [254] * 3


def test_histogram_ignores_pixel_order_and_scales_with_image_size(spark):
    tile = np.random.default_rng(0).integers(0, 256, (9, 7, 3))
    pixel_arrays = [tile, tile[::-1, ::-1], np.tile(tile, (50, 60, 1))]
    original, flipped, tiled = evaluate(spark, histogram(), map(image, pixel_arrays))
    assert original == flipped
    assert sum(original.counts) == 63
    assert (tiled.bins, tiled.counts) == (
        original.bins,
        [3000 * n for n in original.counts],
    )


def test_custom_bin_counts_and_colour_profile(spark):
    features = F.struct(histogram("image", 3, 2), colour_profile(histogram()))
    [(coarse_hist, profile)] = evaluate(
        spark, features, [image([[RED, BLUE, BLUE, WHITE]])]
    )
    assert (coarse_hist.bins, coarse_hist.counts) == ([0, 1, 5], [1, 1, 2])
    fractions = {index: fraction for index, fraction in enumerate(profile) if fraction}
    assert fractions == {0: 0.25, 5: 0.25, 41: 0.5}
    with pytest.raises(ValueError, match="hue bins"):
        histogram("image", 181, 1)


def test_colour_scores_of_known_histograms(spark):
    red = ([59], [4])
    uniform = (list(range(3000)), [7] * 3000)
    histograms = [
        ([59, 2039], [3, 1]),
        ([59, 2039], [5, 5]),
        ([2039], [1]),
        ([59], [10**13]),
        uniform,
    ]
    schema = "n int, a struct<bins: array<int>, counts: array<bigint>>"
    df = table(spark, schema, enumerate([*histograms, None]))
    df = df.withColumn("b", F.struct(*map(F.lit, red)).cast(df.schema["a"].dataType))
    scores = sorted(
        df.select("n", colour_score("a", "b"), colour_score("b", "a")).collect()
    )
    expected = [0.948672757, 0.706988881, -1 / 2999, 1.0, 1.0, None]
    assert [row[1] for row in scores] == pytest.approx(expected, abs=1e-9)
    assert [row[1] for row in scores] == [row[2] for row in scores]


def test_bin_weights_are_min_max_scaled_even_without_empty_bins(spark):
    schema = "id int, histogram struct<bins: array<int>, counts: array<bigint>>"
    rows = [
        (0, ([0, 1, 2], [2, 4, 6])),
        (1, ([0, 1, 2], [5, 5, 5])),
        (2, ([0, 2], [2, 4])),
    ]
    weights_df = explode_bin_weights(table(spark, schema, rows), ["id"], n_bins=3)
    assert [row.weight for row in sorted(weights_df.collect())] == [
        0,
        0.5,
        1,
        0,
        0,
        0,
        0.5,
        1,
    ]


def test_average_hash_of_known_images(spark):
    y, x = np.mgrid[:16, :16]
    cases = {
        "ff" * 32: x * 0 + 77,
        "ff00" * 16: (x < 8) * 255,
        "00ff" * 16: (x >= 8) * 255,
        "ff" * 16 + "00" * 16: (y < 8) * 255,
        "01" + "00" * 31: (x + y == 0) * 255,
        "00" * 7 + "80" + "00" * 24: (16 * y + x == 63) * 255,
    }
    images_df = table(spark, "images", enumerate(map(image, cases.values())))
    hashes_df = images_df.withColumn("fp", hashes.average_hash()).select(
        "image_id", hashes.to_hex()
    )
    assert [hash_hex for _, hash_hex in sorted(hashes_df.collect())] == [*cases]


def test_hash_encodings_round_trip(spark):
    grids = [
        *(np.random.default_rng(0).random((30, 16, 16)) < 0.5),
        np.zeros((16, 16), bool),
    ]
    encoded_df = table(
        spark, "n int, fp array<bigint>", enumerate(map(words, grids))
    ).select(
        "n",
        hashes.to_text().alias("text"),
        hashes.to_grid().alias("grid"),
        hashes.from_text(hashes.to_text()).alias("via_text"),
        hashes.from_packed(hashes.to_packed()).alias("via_bytes"),
        hashes.mirror_hash().alias("mirror"),
    )
    for row in encoded_df.collect():
        bits = grids[row.n]
        assert row.text == "".join(map(str, bits.astype(int).ravel()))
        assert row.grid == "".join(
            "".join(map(str, line)) + "\n" for line in bits.astype(int)
        )
        assert row.via_text == row.via_bytes == words(bits)
        assert row.mirror == words(bits[:, ::-1])
