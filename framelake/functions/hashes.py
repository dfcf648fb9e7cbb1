"""Compute, encode and compare 256-bit average hashes of images.

A hash is an array of four longs. Cell ``i = 16 * row + column`` of the thumbnail is bit
``i % 64`` of word ``i // 64``, so the words are the packed bytes read as little-endian integers.
Only ``average_hash`` reads pixels; everything else uses Spark's built-in functions.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from framelake.functions import pixels
from framelake.functions.arrow import matrix_to_list_array
from framelake.functions.columns import column_of
from framelake.functions.images import map_images

HASH_SIZE = 16
N_CELLS = HASH_SIZE * HASH_SIZE
N_BYTES = N_CELLS // 8
WORD_BITS = 64
N_WORDS = N_CELLS // WORD_BITS

# Maximum Hamming distances at which two images count as light edits (similarity above 0.95)
# or heavy edits (above 0.9) of each other.
LIGHT_EDIT_DISTANCE = 12
HEAVY_EDIT_DISTANCE = 25


def average_hash(image: Column | str = "image") -> Column:
    """Hash an image, setting a bit for each 16x16 grayscale thumbnail cell at or above the mean."""

    def compute(stack):
        _, bits = pixels.threshold_at_mean(
            pixels.to_grayscale(pixels.resize(stack, HASH_SIZE, HASH_SIZE))
        )
        return matrix_to_list_array(_pack_bits(bits))

    return map_images(image, compute, ArrayType(LongType()))


def cells_to_hash_words(cell_indices: Iterable[int]) -> list[int]:
    """Return the words of a hash with only the given cells set to 1."""
    return _pack_bits(np.isin(np.arange(N_CELLS), list(cell_indices))).tolist()


def hash_literal(words: Iterable[int]) -> str:
    """Format a hash as a SQL array literal."""
    return f"array({', '.join(f'{word:d}L' for word in words)})"


def is_blank(fingerprint: Column | str = "fp") -> Column:
    """Check whether all bits are set, as they are for any solid-colour image."""
    return column_of(fingerprint) == F.expr(f"array_repeat(-1L, {N_WORDS})")


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Count the bits that differ between two hashes."""
    first, *rest = (
        F.bit_count(a.bitwiseXOR(b))
        for a, b in zip(_hash_words(left), _hash_words(right))
    )
    return sum(rest, first)


def hash_similarity(distance: Column | str = "distance") -> Column:
    """Convert a Hamming distance to the fraction of matching bits, from 0 to 1."""
    return (N_CELLS - column_of(distance)) / N_CELLS


def mirror_hash(fingerprint: Column | str = "fp") -> Column:
    """Return the hash of the horizontally flipped image."""
    lines = F.split(to_grid(fingerprint), "\n")
    return from_text(F.array_join(F.transform(lines, F.reverse), ""))


def to_hex(fingerprint: Column | str = "fp") -> Column:
    """Encode a hash's packed bytes as 64 lowercase hex digits."""
    return _swap_byte_order(
        F.format_string("%016x" * N_WORDS, *_hash_words(fingerprint))
    )


def to_packed(fingerprint: Column | str = "fp") -> Column:
    """Pack a hash into 32 bytes; cell ``i`` is bit ``i % 8`` (LSB first) of byte ``i // 8``."""
    return F.unhex(to_hex(fingerprint))


def to_text(fingerprint: Column | str = "fp") -> Column:
    """Encode a hash as a string of 256 ``0`` or ``1`` characters, one per cell."""
    return F.concat(
        *(F.reverse(F.lpad(F.bin(w), WORD_BITS, "0")) for w in _hash_words(fingerprint))
    )


def to_grid(fingerprint: Column | str = "fp") -> Column:
    """Format a hash's bit string as 16 newline-terminated lines."""
    return F.regexp_replace(to_text(fingerprint), f"(.{{{HASH_SIZE}}})", "$1\n")


def from_text(text: Column | str) -> Column:
    """Parse a hash from a string of exactly 256 ``0`` or ``1`` characters."""
    starts = range(1, N_CELLS, WORD_BITS)
    return F.array(
        *(
            _parse_signed_long(F.reverse(F.substring(text, pos, WORD_BITS)), 2)
            for pos in starts
        )
    )


def from_packed(packed: Column | str) -> Column:
    """Decode a hash from exactly 32 packed bytes."""
    digits = _swap_byte_order(F.hex(packed))
    return F.array(
        *(
            _parse_signed_long(F.substring(digits, pos, 16), 16)
            for pos in range(1, 2 * N_BYTES, 16)
        )
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<i8")


def _hash_words(fingerprint: Column | str) -> list[Column]:
    words = column_of(fingerprint)
    return [words[index] for index in range(N_WORDS)]


def _parse_signed_long(digits: Column, base: int) -> Column:
    # A negative target base makes ``conv`` treat the most significant bit as the sign bit.
    return F.conv(digits, base, -10).cast("bigint")


def _swap_byte_order(hex_words: Column) -> Column:
    return F.regexp_replace(hex_words, "(..)" * 8, "$8$7$6$5$4$3$2$1")
