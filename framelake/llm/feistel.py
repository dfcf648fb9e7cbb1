"""A keyed permutation of ``range(size)`` that any task can evaluate without a lookup table.

A Feistel network permutes the integers below the next power of four. Out-of-range results are
permuted again until they are in range (cycle walking; Black and Rogaway, 2002).
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from framelake.llm.words import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation for shuffling. Not cryptographically secure.

    Different keys produce unrelated orderings.
    """

    size: int
    key: str

    def slots(self, indices: np.ndarray) -> np.ndarray:
        """Map original indices to their permuted positions."""
        return self._walk(indices, range(_ROUNDS))

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(positions, range(_ROUNDS)[::-1])

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the permutation covers only 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        low_mask = (1 << half_bits) - 1
        round_keys = [
            np.uint64(xxhash.xxh3_64_intdigest(self.key.encode(), n)) for n in rounds
        ]
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & low_mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & low_mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
