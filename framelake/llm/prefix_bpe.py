"""Byte-pair encoding by dynamic programming over prefixes, for use inside a task.

A token sequence is the encoding of its bytes exactly if every two neighbours are, on their own,
the encoding of theirs. So each prefix has one valid last token: the one that ends there and can
follow the last token of the prefix before it (van Antwerpen and Neubeck, 2024; Berglund and van
der Merwe, "Formalizing BPE tokenization", 2023). The *table* of these last tokens never changes
when bytes are appended, and walking it backwards from any prefix gives that prefix's encoding.
"""

import base64
from collections.abc import Callable, Sequence
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framelake.functions.arrow import get_binary_buffer
from framelake.llm.batches import as_lists, lengths_to_offsets
from framelake.llm.words import GOLDEN_GAMMA

# Pieces advance together for this many bytes; the few longer ones then go on one by one.
_LOCKSTEP_BYTES = 24
_MEMO_BITS = 20


class _MemoizedFunction:
    """A function of non-negative integers that remembers recent results, singly or for arrays."""

    def __init__(self, compute: Callable[[int], int]):
        self.one = lru_cache(maxsize=1 << 16)(compute)
        self._slots = np.full((1 << _MEMO_BITS, 2), -1)

    def many(self, keys: np.ndarray) -> np.ndarray:
        places = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _MEMO_BITS).view(np.int64)
        found = self._slots.take(places, axis=0)
        missing = np.flatnonzero(found[:, 0] != keys)
        if len(missing):
            distinct, which = np.unique(keys[missing], return_inverse=True)
            found[missing] = np.column_stack(
                [distinct, [*map(self.one, distinct.tolist())]]
            )[which]
            self._slots[places[missing]] = found[missing]
        return found[:, 1]


class PrefixEncoder:
    """The tables for one vocabulary, given as the content of a ``.tiktoken`` rank file.

    The vocabulary must hold all 256 bytes, and each longer token must arise from merging two
    tokens of lower rank, as it does in any trained byte-level vocabulary.
    """

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._n_ids = max(self.tokens) + 1
        self._sizes = np.array(
            [len(self.tokens.get(rank, b"")) for rank in range(self._n_ids)]
        )

        # A state is the longest suffix read so far that opens a token. The tokens that end there
        # are its longest one and then always the next shorter one.
        self._openings = sorted(
            {t[:end] for t in self.ranks for end in range(len(t) + 1)}
        )
        self._states = {opening: state for state, opening in enumerate(self._openings)}
        self._longest = np.array(
            [self._longest_ending(opening) for opening in self._openings]
        )
        self._shorter = np.array(
            [
                self._longest_ending(self.tokens.get(rank, b"")[1:])
                for rank in range(self._n_ids)
            ]
        )
        self._halves = lru_cache(maxsize=None)(self._last_merge)
        self._steps = _MemoizedFunction(lambda key: self._step(*divmod(key, 256)))
        self._verdicts = _MemoizedFunction(
            lambda key: self._can_follow(*divmod(key, self._n_ids))
        )

    def table(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """The last token of every prefix of ``piece``, going on from ``known`` first entries."""
        table, state = list(known), 0
        for at, byte in enumerate(piece):
            state = self._steps.one(state * 256 + byte)
            if at >= len(known):
                token = self._longest.item(state)
                while (before := at - len(self.tokens[token])) >= 0:
                    if self._verdicts.one(table[before] * self._n_ids + token):
                        break
                    token = self._shorter.item(token)
                table.append(token)
        return table

    def walk_back(self, table: Sequence[int]) -> list[int]:
        """The encoding of all the bytes that ``table`` covers."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, pieces: pa.Array) -> pa.Array:
        """The ids of many non-empty pieces: ``table`` and ``walk_back`` on all of them at once."""
        bounds = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        tables = self._tables(
            np.frombuffer(get_binary_buffer(pieces), np.uint8), bounds
        )
        ends_token = np.zeros(len(tables), bool)
        starts, places = bounds[:-1], bounds[1:] - 1
        while len(places):
            ends_token[places] = True
            places = places - self._sizes[tables[places]]
            starts, places = starts[places >= starts], places[places >= starts]
        return as_lists(
            tables[ends_token].astype(np.int32), lengths_to_offsets(ends_token)[bounds]
        )

    def _tables(self, content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The tables of pieces that lie back to back, likewise back to back."""
        tables = np.zeros(len(content), np.int64)
        starts, ends = bounds[:-1], bounds[1:]
        states = np.zeros(len(starts), np.int64)
        for at in range(_LOCKSTEP_BYTES):
            places = starts + at
            states = self._steps.many(states * 256 + content[places])
            tokens = self._longest[states]
            while len(places):
                tables[places] = tokens
                inner = np.flatnonzero(self._sizes[tokens] <= at)
                places, tokens = places[inner], tokens[inner]
                before = tables[places - self._sizes[tokens]]
                refused = np.flatnonzero(
                    self._verdicts.many(before * self._n_ids + tokens) == 0
                )
                places = places[refused]
                tokens = self._shorter[tokens[refused]]
            longer = np.flatnonzero(ends - starts > at + 1)
            starts = starts[longer]
            ends = ends[longer]
            states = states[longer]
        for start, end in zip(starts, ends):
            known = tables[start : start + _LOCKSTEP_BYTES].tolist()
            tables[start:end] = self.table(content[start:end].tobytes(), known)
        return tables

    def _longest_ending(self, content: bytes) -> int:
        while content and content not in self.ranks:
            content = content[1:]
        return self.ranks.get(content, -1)

    def _step(self, state: int, byte: int) -> int:
        suffix = self._openings[state] + bytes([byte])
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix]

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token``; None for a single byte."""
        parts = [bytes([byte]) for byte in self.tokens[token]]
        while len(parts) > 2:
            merges = enumerate(zip(parts, parts[1:]))
            rank, at = min(
                (self.ranks.get(left + right, inf), at) for at, (left, right) in merges
            )
            if rank > token:
                raise ValueError(
                    f"token {token} does not arise from tokens of lower rank"
                )
            parts[at : at + 2] = [self.tokens[rank]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _can_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first: none across the seam may have come before."""
        halves, undone = self._halves, inf
        while self.ranks.get(self.tokens[left] + self.tokens[right], inf) >= undone:
            if halves(left) and (not halves(right) or left > right):
                undone, left = left, halves(left)[1]
            elif halves(right):
                # Of two merges of equal rank the left one, here the one across the seam, is first.
                undone, right = right + 1, halves(right)[0]
            else:
                return True
        return False


@lru_cache(maxsize=1)
def prefix_encoder(rank_file: bytes) -> PrefixEncoder:
    """The encoder that the tasks of one process share."""
    return PrefixEncoder(rank_file)
