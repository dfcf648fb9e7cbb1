"""A suffix tree of the n-gram contexts in a corpus.

A token's context of depth ``d`` is the ``d`` preceding symbols; the parent context drops the oldest
one. A boundary symbol precedes and ends each text, and contexts never extend past it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.arrow import column_to_numpy
from framelake.llm.batches import split_batches
from framelake.llm.words import GOLDEN_GAMMA, mix64, tokenize
from framelake.storage.scratch import materialize

# Counting benefits from large batches, because a batch emits each distinct item only once.
COUNT_BATCH_BYTES = 6 << 20

ROOT = 0
_BOUNDARY = np.uint64(1)


def texts_to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols and each text's length (its words plus one boundary)."""
    words = tokenize(texts)
    return np.insert(words.hashes, words.bounds[1:], _BOUNDARY), words.counts + 1


def build_ngrams(symbols: np.ndarray, max_depth: int) -> np.ndarray:
    """Return one n-gram per token: its symbol, then the preceding symbols, most recent first."""
    reversed_symbols = np.append(symbols[::-1], np.full(max_depth, _BOUNDARY))
    return np.lib.stride_tricks.sliding_window_view(reversed_symbols, max_depth + 1)[
        ::-1
    ]


def take_ngrams(ngrams: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select rows of ``build_ngrams`` output. Copying each as one value is several times faster."""
    return ngrams.view(f"V{ngrams.itemsize * ngrams.shape[1]}")[:, 0][
        indices, None
    ].view(ngrams.dtype)


def extend_context_keys(keys: np.ndarray, oldest_symbols: np.ndarray) -> np.ndarray:
    """Return the hashes of the contexts extended by one earlier symbol."""
    return mix64(keys.view(np.uint64) * GOLDEN_GAMMA + oldest_symbols).view(np.int64)


def context_keys(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield every token's context hash at each depth from 1, or 0 where the text is too short."""
    keys = np.zeros(len(ngrams), np.int64)
    in_bounds = np.ones(len(ngrams), bool)
    for oldest_symbols in ngrams.T[1:]:
        keys = extend_context_keys(keys, oldest_symbols) * in_bounds
        yield keys
        in_bounds &= oldest_symbols != _BOUNDARY


@dataclass(frozen=True)
class ContextTree:
    """Suffix tree storing the hash, parent, depth and token count of each state (context)."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the state for each context hash, or -1 if it is not in the tree."""
        return self._index.get_indexer(keys)

    def descend(
        self, ngrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield active token indices, context hashes and states (or -1) at each depth from 1."""
        token_indices = np.arange(len(ngrams))
        keys = np.zeros(1, np.int64)
        for column in ngrams.T[1:]:
            oldest_symbols = (
                column[token_indices] if len(token_indices) < len(ngrams) else column
            )
            keys = extend_context_keys(keys, oldest_symbols)
            states = self.find(keys)
            yield token_indices, keys, states
            active = np.flatnonzero((states > ROOT) & (oldest_symbols != _BOUNDARY))
            token_indices = token_indices[active]
            keys = keys[active]

    def longest_states(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the state of the longest matching context for each token."""
        states = np.full(len(ngrams), ROOT, np.int32)
        for token_indices, _, level_states in self.descend(ngrams):
            matched = np.flatnonzero(level_states > ROOT)
            states[token_indices[matched]] = level_states[matched]
        return states

    def extended(self, *columns: np.ndarray) -> "ContextTree":
        """Return a copy with new states appended, given as keys, parents, depths and totals."""
        existing_columns = self.keys, self.parents, self.depths, self.totals
        return ContextTree(*map(np.append, existing_columns, columns))

    def grown(
        self, ngrams: np.ndarray, counts: np.ndarray, min_count: int
    ) -> tuple["ContextTree", np.ndarray]:
        """Return the tree extended with contexts meeting ``min_count``, and each n-gram's state."""
        tree = self
        states = np.full(len(ngrams), ROOT, np.int32)
        active = np.arange(len(ngrams))
        for depth, keys in enumerate(context_keys(ngrams), 1):
            codes, unique_keys = pd.factorize(keys[active])
            totals = np.bincount(codes, counts[active]).astype(np.int64)
            parents = np.empty(len(unique_keys), np.int32)
            parents[codes] = states[active]
            level_states = self.find(unique_keys)
            new = np.flatnonzero((level_states < 0) & (totals >= min_count))
            level_states[new] = len(tree) + np.arange(len(new))
            tree = tree.extended(
                unique_keys[new], parents[new], np.full(len(new), depth), totals[new]
            )
            level_states = level_states[codes]
            active = active[level_states > ROOT]
            states[active] = level_states[level_states > ROOT]
        return tree, states


def find_frequent_contexts(
    texts_df: DataFrame, max_depth: int, min_support: float, min_count: int
) -> ContextTree:
    """Find the exact set of contexts that meet both ``min_support`` and ``min_count``.

    Support is the fraction of tokens that a context precedes. The first pass skips a context in
    batches where its support is below ``min_support / 2``. This undercounts its overall support by
    at most that much, so every frequent context becomes a candidate, with no more than
    ``2 / min_support`` candidates per depth. The second pass counts the candidates exactly.
    """
    find_candidates = partial(_find_candidates, max_depth, min_support / 2)
    counts_df = texts_df.mapInArrow(
        find_candidates, "key bigint, parent bigint, depth bigint, n bigint"
    )
    counts_df = materialize(
        counts_df.groupBy("key", "parent", "depth").agg(F.sum("n").alias("n"))
    )
    n_tokens = counts_df.where("depth = 0").agg(F.sum("n")).first()[0] or 0
    candidates = counts_df.where(
        (F.col("depth") > 0) & (F.col("n") >= min_support / 2 * n_tokens)
    )
    candidates = candidates.toArrow().sort_by(
        [("depth", "ascending"), ("key", "ascending")]
    )

    candidate_keys = texts_df.sparkSession.sparkContext.broadcast(
        column_to_numpy(candidates, "key")
    )
    counts = sum_partition_vectors(
        texts_df, partial(_count_candidates, candidate_keys, max_depth), len(candidates)
    )
    is_frequent = counts >= max(min_support * n_tokens, min_count)
    keys, parents, depths = (
        np.append(0, column_to_numpy(candidates, name)[is_frequent])
        for name in ("key", "parent", "depth")
    )
    totals = np.append(n_tokens, counts[is_frequent]).astype(np.int64)
    return ContextTree(keys, pd.Index(keys).get_indexer(parents), depths, totals)


def sum_partition_vectors(df: DataFrame, compute_vectors, size: int) -> np.ndarray:
    """Sum, in Spark, the length-``size`` vectors that ``compute_vectors`` yields per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute_vectors(batches), np.zeros(size))
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "place bigint, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(
        column_to_numpy(sums, "place"), column_to_numpy(sums, "value"), size
    )


def _find_candidates(max_depth: int, share: float, batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, COUNT_BATCH_BYTES):
        symbols, _ = texts_to_symbols(batch["text"])
        yield pa.record_batch(
            {"key": [0], "parent": [0], "depth": [0], "n": [len(symbols)]}
        )
        parents = np.zeros(len(symbols), np.int64)
        for depth, keys in enumerate(context_keys(build_ngrams(symbols, max_depth)), 1):
            unique_keys, counts = np.unique(keys, return_counts=True)
            is_frequent = (counts > share * len(keys)) & (unique_keys != 0)
            candidate_parents = np.empty(is_frequent.sum() + 1, np.int64)
            candidate_parents[pd.Index(unique_keys[is_frequent]).get_indexer(keys)] = (
                parents
            )
            depths = np.full(is_frequent.sum(), depth)
            columns = [
                unique_keys[is_frequent],
                candidate_parents[:-1],
                depths,
                counts[is_frequent],
            ]
            yield pa.record_batch(columns, ["key", "parent", "depth", "n"])
            parents = keys


def _count_candidates(
    wanted: Broadcast, max_depth: int, batches
) -> Iterator[np.ndarray]:
    for batch in split_batches(batches, COUNT_BATCH_BYTES):
        index = pd.Index(wanted.value)
        for keys in context_keys(
            build_ngrams(texts_to_symbols(batch["text"])[0], max_depth)
        ):
            yield np.bincount(index.get_indexer(keys) + 1, minlength=len(index) + 1)[1:]
