"""Exact integer pixel arithmetic on stacks of images with the same shape.

A stack is a ``uint8`` array of shape (images, height, width, channels).
"""

from functools import cache, lru_cache

import numpy as np

HUE_LEVELS = 180
SATURATION_LEVELS = 256

# Linear-light luminance weights for blue, green and red, scaled by 10,000.
LUMINANCE_SHARES = (606, 7169, 2225)


def _fixed_point_ratio(
    numerator: np.ndarray, scale: int, denominator: np.ndarray
) -> np.ndarray:
    """Compute ``numerator * scale / denominator`` using a 12-bit reciprocal, as in 8-bit HSV."""
    reciprocal = np.rint(scale * 4096 / np.maximum(denominator, 1)).astype(np.int64)
    return (numerator * reciprocal + 2048) >> 12


@cache
def _hue_table() -> np.ndarray:
    """Build a hue lookup table. Hue depends only on R - G and B - G, each indexed from -256."""
    red, blue = np.mgrid[-256:256, -256:256]
    c_max = np.maximum(np.maximum(red, blue), 0)
    chroma = c_max - np.minimum(np.minimum(red, blue), 0)
    numer = np.select(
        [c_max == red, c_max == 0], [-blue, blue - red + 2 * chroma], red + 4 * chroma
    )
    return (_fixed_point_ratio(numer, HUE_LEVELS // 6, chroma) % HUE_LEVELS).astype(
        np.uint8
    )


@cache
def _saturation_table() -> np.ndarray:
    """Build a saturation lookup table indexed by the maximum and minimum channel values."""
    c_max, c_min = np.mgrid[:256, :256]
    return _fixed_point_ratio(np.maximum(c_max - c_min, 0), 255, c_max).astype(np.uint8)


def hsv(stack: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert each pixel to 8-bit hue, saturation and value, dropping alpha."""
    channels = (0, 0, 0) if stack.shape[-1] == 1 else (0, 1, 2)
    blue, green, red = (stack[..., channel].astype(np.int32) for channel in channels)
    c_max = np.maximum(np.maximum(blue, green), red)
    c_min = np.minimum(np.minimum(blue, green), red)
    green -= 256
    hue = _hue_table().take((red - green) * 512 + (blue - green))
    return hue, _saturation_table().take(c_max * 256 + c_min), c_max


def pack_colours(stack: np.ndarray) -> np.ndarray:
    """Pack each pixel as ``blue + 256 * green + 65536 * red`` and return a flat array."""
    channels = stack.shape[-1]
    if channels == 1:
        return stack.ravel() * np.uint32(0x010101)
    # Reading four bytes per pixel and masking off the last is much faster than three strided reads.
    padded = np.append(stack, np.uint8(0))
    return (
        np.ndarray(stack.size // channels, "<u4", padded, strides=channels) & 0xFFFFFF
    )


def composite_over_black(stack: np.ndarray) -> np.ndarray:
    """Alpha-composite images over black. Images without alpha are returned unchanged."""
    if stack.shape[3] < 4:
        return stack
    return ((stack[..., :3].astype(np.uint16) * stack[..., 3:] + 127) // 255).astype(
        np.uint8
    )


@lru_cache(maxsize=64)
def _area_weights(source: int, target: int, channels: int, dtype: type) -> np.ndarray:
    """Compute the overlap of target pixels (rows) with source pixels (columns) along one axis."""
    dst_start = np.arange(target)[:, None] * source
    src_start = np.arange(source) * target
    overlap = np.minimum(dst_start + source, src_start + target) - np.maximum(
        dst_start, src_start
    )
    return np.kron(np.maximum(overlap, 0), np.eye(channels)).astype(dtype)


def resize(stack: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize images by area averaging, rounding half up, and return them as BGR."""
    stack = composite_over_black(stack)
    n_images, rows, columns, channels = stack.shape
    area = rows * columns
    # The sums are integers. Below 2**16 summed pixels, float32 stores and divides them exactly.
    y_dtype, x_dtype = (
        np.float32 if n_pixels < 2**16 else np.float64 for n_pixels in (rows, area)
    )
    # Concatenate the images horizontally so each axis needs one matrix product for the whole stack.
    hstacked = stack.swapaxes(0, 1).astype(y_dtype, order="C").reshape(rows, -1)
    y_sums = (_area_weights(rows, height, 1, y_dtype) @ hstacked).reshape(
        -1, columns * channels
    )
    sums = y_sums @ _area_weights(columns, width, channels, x_dtype).T
    sums += area // 2
    sums /= area
    means = (
        sums.astype(np.uint8).reshape(height, n_images, width, channels).swapaxes(0, 1)
    )
    return np.broadcast_to(means, (n_images, height, width, 3))


@cache
def _gray_table() -> np.ndarray:
    """Build a lookup table from 24-bit colour code to gray level, cached per worker process."""
    srgb = np.arange(256) / 255
    linear = np.where(srgb <= 0.04045, srgb / 12.92, ((srgb + 0.055) / 1.055) ** 2.4)
    blues, greens, reds = np.outer(LUMINANCE_SHARES, np.rint(65535 * linear)).astype(
        np.int32
    )
    divisor = sum(LUMINANCE_SHARES) * 65535 // 255
    green_blue_sums = np.add.outer(greens, blues).ravel() + divisor // 2
    table = np.empty((len(reds), len(green_blue_sums)), np.uint8)
    for levels, red in zip(table, reds):
        levels[:] = (green_blue_sums + red) // divisor
    return table.ravel()


def to_grayscale(stack: np.ndarray) -> np.ndarray:
    """Convert to linear-light grayscale, one flat row per image. Gray input is only flattened."""
    levels = (
        stack
        if stack.shape[3] == 1
        else _gray_table().take(pack_colours(composite_over_black(stack)))
    )
    return levels.reshape(len(stack), -1)


def threshold_at_mean(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean gray level, rounded half up, and a mask of pixels at or above it."""
    n_pixels = levels.shape[1]
    means = (2 * levels.sum(axis=1, dtype=np.int64) + n_pixels) // (2 * n_pixels)
    return means, levels >= means.astype(np.uint8)[:, None]
