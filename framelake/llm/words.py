"""Vectorized tokenization of texts into 64-bit word hashes.

Operators treat equal hashes as equal words. Two distinct words collide with probability 2**-64.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from framelake.llm.batches import lengths_to_offsets

_SPACE = 0x20
_LONG_WORD = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TABLE = _build_translation_table(range(0x09, 0x0E))
PUNCTUATION_FOLDING_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def tokenize(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> TokenizedTexts:
    """Split each full text into hashed words. A null text produces no words."""
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    buffer = b" ".join([*encoded_texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(buffer, np.uint8) != _SPACE
    word_bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = word_bounds[::2].copy()
    sizes = word_bounds[1::2] - word_bounds[::2]
    text_bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded_texts])
    )
    return TokenizedTexts(_hash_words(buffer, starts, sizes), sizes, text_bounds)


def _hash_words(buffer: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks, falling back to a loop for the rare long words."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    hashes = sizes.astype(np.uint64) * GOLDEN_GAMMA
    pending = slice(None)
    for offset in range(0, _LONG_WORD, 8):
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = np.flatnonzero(sizes > offset + 8)
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            buffer[starts[index] : starts[index] + sizes[index]]
        )
    return hashes


def hash_skipgrams(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Combine the word hashes at ``offsets`` from each position, zero-padding past the end."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined ^= combined >> 29
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return mix64(combined)
