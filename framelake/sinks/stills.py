"""Write images as PNG files."""

import hashlib
import struct
import zlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame

from framelake.functions.arrow import with_computed_fields
from framelake.storage import files

# The PNG file signature and the PNG colour type for each channel count.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_COLOUR_TYPES = {1: 0, 3: 2, 4: 6}
_CHANNELS = {colour_type: channels for channels, colour_type in _COLOUR_TYPES.items()}

# Swaps blue and red to convert between the library's BGR order and PNG's RGB, in either direction.
_BGR_TO_RGB_ORDER = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}

_NUM_REMOTE_WRITERS = 8


def write_stills(stills: DataFrame) -> DataFrame:
    """Write each row's ``image``, which must be valid, to its ``path`` without a shuffle.

    Return the rows with ``image`` replaced by metadata read back from the written file:
    ``width``, ``height``, ``nchannels`` and ``pixels_md5``. Every evaluation of the result
    writes the files, so materialize it. Writes are idempotent.
    """
    result_schema = "width int, height int, nchannels int, pixels_md5 string"
    return with_computed_fields(
        stills,
        _write_png,
        ["path", "image"],
        result_schema,
        ["image"],
        _map_concurrently_if_remote,
    )


def _map_concurrently_if_remote(
    write: Callable, paths: list[str], images: list[dict]
) -> Iterable:
    """Write the images, concurrently on remote storage, where small writes are latency-bound."""
    if not paths or not files.is_remote(paths[0]):
        return map(write, paths, images)
    with ThreadPoolExecutor(_NUM_REMOTE_WRITERS) as pool:
        return list(pool.map(write, paths, images))


def _write_png(path: str, image: dict) -> tuple:
    pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    files.write_bytes(path, _encode_png(pixels))
    stored_pixels = _decode(files.read_bytes(path))
    height, width, channels = stored_pixels.shape
    return width, height, channels, hashlib.md5(stored_pixels.tobytes()).hexdigest()


def _png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _encode_png(pixels: np.ndarray) -> bytes:
    """Encode an 8-bit PNG with unfiltered scanlines in a single IDAT chunk."""
    height, width, channels = pixels.shape
    scanlines = np.zeros((height, 1 + width * channels), np.uint8)
    scanlines[:, 1:] = pixels[..., _BGR_TO_RGB_ORDER[channels]].reshape(height, -1)
    header = struct.pack(">IIBB3x", width, height, 8, _COLOUR_TYPES[channels])
    data = zlib.compress(scanlines, zlib.Z_BEST_SPEED)
    return (
        PNG_SIGNATURE
        + _png_chunk(b"IHDR", header)
        + _png_chunk(b"IDAT", data)
        + _png_chunk(b"IEND", b"")
    )


def _decode(content: bytes) -> np.ndarray:
    """Decode a PNG produced by ``_encode_png``. Other files are decoded by Spark's image source."""
    width, height, _, colour_type = struct.unpack_from(
        ">IIBB", content, content.index(b"IHDR") + 4
    )
    channels = _CHANNELS[colour_type]
    scanlines = np.frombuffer(
        zlib.decompress(content[content.index(b"IDAT", 33) + 4 :]), np.uint8
    )
    pixels = scanlines.reshape(height, -1)[:, 1:].reshape(height, width, channels)
    return pixels[..., _BGR_TO_RGB_ORDER[channels]]
