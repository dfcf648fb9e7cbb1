"""A word-level language model: a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree grows with the corpus, so it is partitioned into *shards*, and tokens are shuffled to them
as packed payloads. Only the few *hot* contexts, which would overload a shard, are broadcast to
every task; these include the root. A token is routed to the shard of its shortest non-hot context,
which holds that context's entire subtree and counts. The choice of hot contexts affects only where
counts are stored, never the scores.

The tokens of a hot context are spread across shards, so its counts are aggregated in *hot shards*,
partitioned by next symbol. Each shard receives the global counts for the symbols it has seen in
that context, and forwards any other token to the hot shard for its symbol.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm.batches import run_offsets, split_batches
from framelake.llm.contexts import (
    COUNT_BATCH_BYTES,
    ROOT,
    ContextTree,
    find_frequent_contexts,
    build_ngrams,
    sum_partition_vectors,
    texts_to_symbols,
    take_ngrams,
)
from framelake.llm.parcels import (
    PAYLOAD_SCHEMA,
    Arrays,
    map_shards,
    map_to_rows,
    pack,
    iter_rows,
    split,
    unpack,
)
from framelake.llm.words import mix64
from framelake.session import ship_package
from framelake.storage import files
from framelake.storage.scratch import materialize, new_scratch_path

_DRAFT_SCHEMA = f"{PAYLOAD_SCHEMA}, n_tokens bigint"
_HOT_SUMS_SCHEMA = f"{PAYLOAD_SCHEMA}, returned boolean"
_SHARD_SCHEMA = f"{_DRAFT_SCHEMA}, n_considered bigint, n_kept bigint, gains array<double>, needed array<int>"
_MESSAGE_SCHEMA = f"{PAYLOAD_SCHEMA}, size int, is_request boolean, slice bigint, doc_ids array<bigint>"
_SUM_DTYPES = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "base_score": float,
    "score": float,
}
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_MAX_TEXTS_PER_SLICE = 1 << 15

# A shard's payload holds its local contexts (numbered after the hot states), its distinct next
# symbols, and its count entries, sorted by symbol index ("places") and state.
_CONTEXT_COLUMNS = "keys", "parents", "depths", "totals"
_SHARD_COLUMNS = *_CONTEXT_COLUMNS, "symbols", "places", "states", "counts"

# A context is hot if its token count reaches these fractions of both a full shard and the corpus.
# This only affects load balancing, so it is estimated from a sample of the texts.
_HOT_IN_SHARD = 0.1
_HOT_IN_CORPUS = 2e-5
_SAMPLED = 1 / 16

# N-grams are larger than their source text, so they are shuffled in waves, and each wave's shuffle
# files are released before the next starts.
_TRAINING_WAVES, _SCORING_WAVES = 2, 4
_ENTRIES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SuffixTreeOptions:
    """Pruning and smoothing options for the model.

    Every context of up to ``max_depth`` symbols that occurs at least ``min_count`` times is a
    candidate, regardless of corpus size. It is kept, along with its suffixes, if the
    Kullback-Leibler divergence of its next-symbol distribution from its parent's is at least
    ``min_divergence`` nats. The estimate uses leave-one-out counts, since sparse counts would
    otherwise always appear to diverge.

    Smoothing subtracts ``discount`` from each count and assigns that mass, plus ``strength``, to
    the parent's distribution. The root uses add-one smoothing, with one count for unknown words.
    """

    max_depth: int = 3
    min_count: int = 4
    min_divergence: float = 0.01
    discount: float = 0.9
    strength: float = 20.0
    shard_tokens: int = 3_000_000


@dataclass(frozen=True)
class SuffixTree:
    """Broadcast model state. ``n_followers`` counts each hot state's distinct next symbols."""

    options: SuffixTreeOptions
    hot: ContextTree
    n_shards: int
    n_followers: np.ndarray | None = None
    kept: np.ndarray | None = None

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.hot.totals[ROOT])


@dataclass(frozen=True)
class SuffixModel:
    """A trained model: the hot contexts, the sharded subtrees, and the hot contexts' counts."""

    tree: SuffixTree
    shards: DataFrame
    hot_shards: DataFrame

    def count_contexts(self) -> tuple[int, int]:
        """Return the number of contexts before and after pruning, both including the root."""
        sums = self.shards.selectExpr(
            "nvl(sum(n_considered), 0)", "nvl(sum(n_kept), 0)"
        ).first()
        return len(self.tree.hot) + sums[0], int(self.tree.kept.sum()) + sums[1]


def train_suffix_model(
    docs: DataFrame, options: SuffixTreeOptions = SuffixTreeOptions()
) -> SuffixModel:
    """Train on the full ``text`` of every row, including duplicates. Other columns are ignored.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text
    is treated as empty. If there are no rows, the model assigns probability 1 to every token.
    """
    spark = ship_package(docs.sparkSession)
    texts = docs.select("text")
    shared = spark.sparkContext.broadcast(_plan_tree(texts, options))
    # Draft (unpruned) shards are larger than the final model, so delete them right after pruning.
    with files.fresh_folder(
        new_scratch_path(spark, "tree"), "drafts", keep=False
    ) as folder:
        drafts = _run_in_waves(
            partial(_build_draft_wave, shared, folder, texts), _TRAINING_WAVES
        )
        return _build_pruned_model(shared, folder, drafts)


def _build_pruned_model(
    shared: Broadcast, folder: str, drafts: DataFrame
) -> SuffixModel:
    """Aggregate hot counts and prune the draft shards, whose payloads are stored in ``folder``."""
    tree = shared.value
    broadcast = drafts.sparkSession.sparkContext.broadcast
    partial_counts = map_to_rows(
        drafts, partial(_send_hot_counts, shared, folder), PAYLOAD_SCHEMA
    )
    hot_sums = materialize(
        map_shards(partial_counts, partial(_sum_hot_counts, shared), _HOT_SUMS_SCHEMA)
    )
    hot_shards = hot_sums.where("NOT returned").drop("returned")
    state_stats = sum_partition_vectors(
        hot_shards, partial(_count_state_totals, len(tree.hot)), 2 * len(tree.hot)
    )
    totals, n_followers = state_stats.astype(np.int64).reshape(2, -1)
    hot = replace(tree.hot, totals=totals)
    tree = replace(tree, hot=hot, n_followers=n_followers)

    shard_inputs = drafts.unionByName(
        hot_sums.where("returned"), allowMissingColumns=True
    )
    prune = partial(_prune_shard, broadcast(tree), folder)
    shards = materialize(map_shards(shard_inputs, prune, _SHARD_SCHEMA, ["returned"]))
    gains, needed = (
        sum_partition_vectors(shards.select(name), _iter_vectors, len(hot))
        for name in ("gains", "needed")
    )
    keep_mask = _with_suffixes(
        hot, (gains >= tree.options.min_divergence * hot.totals) | (needed > 0)
    )
    return SuffixModel(
        replace(tree, kept=keep_mask), shards.drop("gains", "needed"), hot_shards
    )


def score_texts(docs: DataFrame, model: SuffixModel) -> DataFrame:
    """Compute each full ``text``'s log10 probability, using each token's longest retained context.

    Returns one row per input row, even for null or duplicate ids, with ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``base_score`` (the unigram score) and ``score``. Null
    text is treated as empty and has only the end token. Other columns are ignored.
    """
    shared = ship_package(docs.sparkSession).sparkContext.broadcast(model.tree)
    texts = docs.selectExpr("bigint(doc_id) doc_id", "text")
    messages = _run_in_waves(partial(_score_wave, shared, model, texts), _SCORING_WAVES)

    shard_inputs = model.hot_shards.unionByName(
        messages.where("is_request"), allowMissingColumns=True
    )
    hot_replies = map_shards(
        shard_inputs,
        partial(_serve_requests, shared, _score_hot_requests),
        _MESSAGE_SCHEMA,
        ["is_request"],
    )
    replies = (
        messages.where("NOT is_request")
        .union(hot_replies)
        .select("slice", "doc_ids", "parcel")
    )
    return replies.groupBy("slice").applyInArrow(_aggregate_replies, _SCORES_SCHEMA)


def _plan_tree(texts: DataFrame, options: SuffixTreeOptions) -> SuffixTree:
    """Choose the hot contexts and the shard count. The returned totals cover only the sample."""
    min_hot_count = max(
        int(_SAMPLED * _HOT_IN_SHARD * options.shard_tokens), options.min_count
    )
    hot = find_frequent_contexts(
        texts.sample(_SAMPLED, 0), options.max_depth, _HOT_IN_CORPUS, min_hot_count
    )
    n_shards = int(-(-hot.totals[ROOT] // (_SAMPLED * options.shard_tokens)))
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return SuffixTree(options, hot, max(n_shards, _TRAINING_WAVES * n_cores))


def _run_in_waves(wave: Callable[[int], DataFrame], n_waves: int) -> DataFrame:
    return reduce(
        DataFrame.union, (materialize(wave(wave_id)) for wave_id in range(n_waves))
    )


def _build_draft_wave(
    shared: Broadcast, folder: str, texts: DataFrame, wave: int
) -> DataFrame:
    """Build this wave's subset of the draft shards from all texts."""
    ngram_counts = map_to_rows(
        texts, partial(_count_slices, shared, wave), PAYLOAD_SCHEMA
    )
    partition_expr = f"shard div {_TRAINING_WAVES}"
    return map_shards(
        ngram_counts,
        partial(_build_draft_shard, shared, folder),
        _DRAFT_SCHEMA,
        place=partition_expr,
    )


def _score_wave(
    shared: Broadcast, model: SuffixModel, texts: DataFrame, wave: int
) -> DataFrame:
    """Score this wave's subset of the texts against all shards."""
    tree = model.tree
    texts = texts.where(f"pmod(hash(doc_id, text), {_SCORING_WAVES}) = {wave}")
    # Sort so that a retried task produces the same slices as the original attempt.
    texts = texts.sortWithinPartitions("doc_id", "text")
    requests = map_to_rows(
        texts, partial(_build_requests, shared, wave), _MESSAGE_SCHEMA
    )

    # Replicate shards skewed by a very frequent n-gram, and salt their requests by slice.
    n_copies_sql = (
        f"int(n_tokens div {2 * tree.n_tokens // tree.n_shards + 1}L) + 1 AS n_copies"
    )
    shards = model.shards.selectExpr("shard", "parcel", n_copies_sql)
    replicas = shards.withColumn("copy", F.expr("explode(sequence(0L, n_copies - 1))"))
    skewed_shards = F.broadcast(
        shards.select("shard", "n_copies").where("n_copies > 1")
    )
    requests = requests.join(skewed_shards, "shard", "left").withColumn(
        "copy", F.expr("pmod(xxhash64(slice), nvl(n_copies, 1))")
    )
    shard_inputs = replicas.unionByName(requests, allowMissingColumns=True)
    handler = partial(_serve_requests, shared, _score_requests)
    return map_shards(
        shard_inputs, handler, _MESSAGE_SCHEMA, ["copy", "slice"], "shard + copy"
    )


def _route_to_shards(
    tree: SuffixTree, ngrams: np.ndarray, wave: int | None = None
) -> tuple[np.ndarray, ...]:
    """Return each token's shard, and a sort order by shard and symbol that groups equal n-grams.

    Tokens whose contexts are all hot are distributed by symbol. If a training ``wave`` is given,
    the sort order includes only the tokens of that wave's shards.
    """
    routing_keys = ngrams[:, 0].view(np.int64).copy()
    for token_indices, keys, states in tree.hot.descend(ngrams):
        token_indices = (
            token_indices if len(token_indices) < len(ngrams) else slice(None)
        )
        routing_keys[token_indices] = keys + ngrams[token_indices, 0].view(np.int64) * (
            states > ROOT
        )
    shard_ids = (routing_keys.view(np.uint64) >> 32) * tree.n_shards >> 32
    digests = ngrams[:, 0] >> 46 << 46
    for depth, column in enumerate(ngrams.T[1:]):
        digests ^= column >> 18 + depth
    if wave is None:
        row_indices = np.arange(len(ngrams))
    else:
        row_indices = np.flatnonzero(
            shard_ids.astype(np.uint32) % _TRAINING_WAVES == wave
        )
    # Pack row indices into the low bits so a plain sort gives the order, faster than argsort.
    shard_bits = tree.n_shards.bit_length()
    row_bits = len(ngrams).bit_length()
    sort_keys = (
        (shard_ids[row_indices] << 64 - shard_bits | digests[row_indices] >> shard_bits)
        >> row_bits
        << row_bits
    )
    sort_keys |= row_indices.view(np.uint64)
    sort_keys.sort()
    return shard_ids, sort_keys.view(np.int64) & (1 << row_bits) - 1


def _count_slices(shared: Broadcast, wave: int, batches) -> Iterator[list[dict]]:
    for batch in split_batches(batches, COUNT_BATCH_BYTES):
        ngrams = build_ngrams(
            texts_to_symbols(batch["text"])[0], shared.value.options.max_depth
        )
        shard_ids, order = _route_to_shards(shared.value, ngrams, wave)
        ngrams = take_ngrams(ngrams, order)
        offsets = run_offsets(*ngrams.T)
        run_starts = offsets[:-1]
        counts = np.diff(offsets).astype(np.int32)
        yield split(
            "shard",
            shard_ids[order[run_starts]],
            grams=ngrams.take(run_starts, 0),
            counts=counts,
        )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray, sort_kind: str
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind=sort_kind)
    run_starts = run_offsets(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(
        counts[order], run_starts, dtype=np.int64
    )


def _build_entries(keys: np.ndarray, counts: np.ndarray, n_states: int) -> Arrays:
    symbol_indices, states = np.divmod(keys, n_states)
    return {
        "places": symbol_indices.astype(np.int32),
        "states": states.astype(np.int32),
        "counts": counts,
    }


def _build_draft_shard(
    shared: Broadcast, folder: str, number: int, rows: Iterator[dict]
) -> Iterator[list[dict]]:
    """Find a shard's local contexts and count each n-gram in its state and all suffix states."""
    tree, payload = shared.value, unpack(rows)
    ngrams = payload.pop("grams").reshape(-1, tree.options.max_depth + 1)
    counts = payload["counts"]
    contexts, states = tree.hot.grown(ngrams, counts, tree.options.min_count)
    symbol_indices, symbols = pd.factorize(ngrams[:, 0], sort=True)
    n_states = len(contexts)
    n_tokens = int(counts.sum())
    del ngrams

    keys, counts = _sum_by_key(symbol_indices * n_states + states, counts, "quicksort")
    for depth in range(contexts.depths.max(), 0, -1):
        states = keys % n_states
        at_depth = np.flatnonzero(contexts.depths[states] == depth)
        parent_keys = (
            keys[at_depth] - states[at_depth] + contexts.parents[states[at_depth]]
        )
        keys = np.append(keys, parent_keys)
        counts = np.append(counts, counts[at_depth])
        keys, counts = _sum_by_key(keys, counts, "stable")
    local_contexts = {
        name: getattr(contexts, name)[len(tree.hot) :] for name in _CONTEXT_COLUMNS
    }
    packed = pack(
        **local_contexts, symbols=symbols, **_build_entries(keys, counts, n_states)
    )
    files.write_bytes(f"{folder}/{number}", packed)
    yield [{"shard": number, "n_tokens": n_tokens}]


def _read_draft(folder: str, number: int) -> Arrays:
    return unpack([{"parcel": files.read_bytes(f"{folder}/{number}")}])


def _route_to_hot_shards(
    tree: SuffixTree, symbols: np.ndarray, **arrays: np.ndarray
) -> list[dict]:
    return split("shard", mix64(symbols) % tree.n_shards, symbols=symbols, **arrays)


def _send_hot_counts(shared: Broadcast, folder: str, batches) -> Iterator[list[dict]]:
    for row in iter_rows(batches):
        draft = _read_draft(folder, row["shard"])
        hot_entries = np.flatnonzero(draft["states"] < len(shared.value.hot)).astype(
            np.int32
        )
        yield _route_to_hot_shards(
            shared.value,
            draft["symbols"][draft["places"][hot_entries]],
            states=draft["states"][hot_entries],
            counts=draft["counts"][hot_entries],
            entries=hot_entries,
            senders=np.full(len(hot_entries), row["shard"], np.int32),
        )


def _sum_hot_counts(
    shared: Broadcast, number: int, rows: Iterator[dict]
) -> Iterator[list[dict]]:
    """Build a hot shard and send each source shard the global counts for its entries."""
    partial_counts = unpack(rows)
    n_states = len(shared.value.hot)
    symbol_indices, symbols = pd.factorize(partial_counts["symbols"], sort=True)
    keys, inverse = np.unique(
        symbol_indices * n_states + partial_counts["states"], return_inverse=True
    )
    counts = np.bincount(inverse, partial_counts["counts"]).astype(np.int64)
    packed = pack(symbols=symbols, **_build_entries(keys, counts, n_states))
    yield [{"shard": number, "parcel": packed, "returned": False}]
    replies = split(
        "shard",
        partial_counts["senders"],
        entries=partial_counts["entries"],
        counts=counts[inverse],
    )
    yield [row | {"returned": True} for row in replies]


def _count_state_totals(
    n_states: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each hot shard's per-state token totals followed by distinct next-symbol counts."""
    for row in iter_rows(batches):
        shard = unpack([row])
        totals = np.bincount(shard["states"], shard["counts"], n_states)
        yield np.append(totals, np.bincount(shard["states"], minlength=n_states))


class _Shard:
    """A lookup index over one shard's contexts and counts. Missing arrays default to empty."""

    def __init__(self, tree: SuffixTree, arrays: Arrays):
        columns = (arrays.get(name, np.empty(0, np.int64)) for name in _SHARD_COLUMNS)
        *local_contexts, symbols, self.places, self.states, counts = columns
        self.tree = tree
        self.contexts = tree.hot.extended(*local_contexts)
        self.symbols = symbols.view(np.uint64)
        self._n_followers = np.bincount(self.states, minlength=len(self.contexts))
        self._n_followers[: len(tree.hot)] = tree.n_followers
        self._index = pd.Index(self.symbols)
        keys = self.places.astype(np.int64) * len(self.contexts) + self.states
        # A maximum-value sentinel keeps every binary search result in bounds.
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._counts = np.append(counts, 0)
        self._overall = np.append(counts[self.states == ROOT], 0)

    def count(self, symbol_indices: np.ndarray, states: np.ndarray | int) -> np.ndarray:
        """Return the corpus count of each (symbol, state) pair, or 0 if absent from this shard."""
        keys = symbol_indices.astype(np.int64) * len(self.contexts) + states
        positions = np.searchsorted(self._keys, keys)
        return self._counts[positions] * (self._keys[positions] == keys)

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's index in the shard (-1 if absent) and its unigram count."""
        symbol_indices = self._index.get_indexer(symbols)
        return symbol_indices, self._overall[symbol_indices]

    def probabilities(
        self,
        symbol_indices: np.ndarray,
        unigram_counts: np.ndarray,
        states: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return the smoothed P(symbol | state), holding out ``left_out`` occurrences of each."""
        contexts = self.contexts
        n_followers = self._n_followers
        probs = (unigram_counts - left_out + 1) / (
            self.tree.n_tokens - left_out + n_followers[ROOT] + 1
        )
        non_root = np.flatnonzero(states != ROOT)
        if len(non_root):
            symbol_indices = symbol_indices[non_root]
            states = states[non_root]
            parent_probs = self.probabilities(
                symbol_indices,
                unigram_counts[non_root],
                contexts.parents[states],
                left_out,
            )
            probs[non_root] = self._smoothed(
                self.count(symbol_indices, states), states, parent_probs, left_out
            )
        return probs

    def _smoothed(
        self,
        counts: np.ndarray,
        states: np.ndarray,
        parent_probs: np.ndarray,
        left_out: int,
    ) -> np.ndarray:
        options = self.tree.options
        counts = counts - left_out
        n_distinct = self._n_followers[states] - left_out * (counts == 0)
        mass = np.maximum(counts - options.discount, 0)
        mass += (options.strength + options.discount * n_distinct) * parent_probs
        return mass / (self.contexts.totals[states] - left_out + options.strength)

    def gains(self, local_counts: np.ndarray) -> np.ndarray:
        """Return each state's log-likelihood gain over its parent on local tokens, in nats."""
        gains = np.zeros(len(self.contexts))
        for start in range(0, len(self.states), _ENTRIES_PER_BATCH):
            entry_indices = start + np.flatnonzero(
                self.states[start : start + _ENTRIES_PER_BATCH] != ROOT
            )
            symbol_indices = self.places[entry_indices]
            states = self.states[entry_indices]
            parents = self.contexts.parents[states]
            parent_probs = self.probabilities(
                symbol_indices, self._overall[symbol_indices], parents, left_out=1
            )
            probs = self._smoothed(
                self._counts[entry_indices], states, parent_probs, left_out=1
            )
            gains += np.bincount(
                states,
                local_counts[entry_indices] * np.log(probs / parent_probs),
                len(gains),
            )
        return gains

    def hot_suffixes(self, states: np.ndarray) -> np.ndarray:
        """Return each state's longest hot suffix that was not pruned."""
        states = states.copy()
        keep_mask = np.append(self.tree.kept, False)
        pending = np.arange(len(states))
        while len(pending := pending[~keep_mask.take(states[pending], mode="clip")]):
            states[pending] = self.contexts.parents[states[pending]]
        return states


def _with_suffixes(contexts: ContextTree, keep_mask: np.ndarray) -> np.ndarray:
    for _ in range(contexts.depths.max()):
        keep_mask[contexts.parents[keep_mask]] = True
    keep_mask[ROOT] = True
    return keep_mask


def _prune_shard(
    shared: Broadcast, folder: str, number: int, rows: Iterator[dict]
) -> Iterator[list[dict]]:
    """Apply the global hot counts to a draft shard and prune its low-divergence contexts.

    The first row is the draft's metadata. Hot states are pruned globally, so each shard reports
    its partial ``gains`` and which hot states are ``needed`` as suffixes of its retained contexts.
    """
    metadata, tree = next(rows), shared.value
    draft = _read_draft(folder, number)
    hot_sums = unpack(rows)
    n_hot = len(tree.hot)
    counts = draft["counts"].copy()
    counts[hot_sums["entries"]] = hot_sums["counts"]
    shard = _Shard(tree, draft | {"counts": counts})
    gains = shard.gains(draft["counts"])
    is_divergent = gains >= tree.options.min_divergence * shard.contexts.totals
    is_divergent[:n_hot] = False
    keep_mask = _with_suffixes(shard.contexts, is_divergent)
    stats = {
        "n_considered": len(keep_mask) - n_hot,
        "n_kept": int(keep_mask[n_hot:].sum()),
        "gains": gains[:n_hot],
        "needed": keep_mask[:n_hot].astype(np.int32),
    }

    keep_mask[:n_hot] = True
    new_state_ids = np.cumsum(keep_mask, dtype=np.int32) - 1
    entry_mask = keep_mask[shard.states]
    local_contexts = {name: draft[name][keep_mask[n_hot:]] for name in _CONTEXT_COLUMNS}
    local_contexts["parents"] = new_state_ids[local_contexts["parents"]]
    entries = {
        "places": shard.places,
        "states": new_state_ids[shard.states],
        "counts": counts,
    }
    packed = pack(
        **local_contexts,
        symbols=shard.symbols,
        **{name: values[entry_mask] for name, values in entries.items()},
    )
    yield [
        stats | {"shard": number, "parcel": packed, "n_tokens": metadata["n_tokens"]}
    ]


def _iter_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (vector.values.to_numpy() for batch in batches for vector in batch[0])


def _build_requests(shared: Broadcast, wave: int, batches) -> Iterator[list[dict]]:
    first_slice_id = (TaskContext.get().partitionId() * _SCORING_WAVES + wave) << 32
    for slice_id, batch in enumerate(
        split_batches(batches, COUNT_BATCH_BYTES, _MAX_TEXTS_PER_SLICE), first_slice_id
    ):
        symbols, lengths = texts_to_symbols(batch["text"])
        ngrams = build_ngrams(symbols, shared.value.options.max_depth)
        shard_ids, order = _route_to_shards(shared.value, ngrams)
        text_indices = np.repeat(np.arange(len(batch), dtype=np.int16), lengths)
        rows = split(
            "shard",
            shard_ids[order],
            grams=take_ngrams(ngrams, order),
            texts=text_indices[order],
        )
        # Attach the slice's document ids to its first payload only.
        rows[0]["doc_ids"] = batch["doc_id"].to_pylist()
        yield [row | {"is_request": True, "slice": slice_id} for row in rows]


def _serve_requests(
    shared: Broadcast, answer: Callable, _number: int, rows: Iterator[dict]
) -> Iterator[list[dict]]:
    """Process a shard's requests in batches. The shard's row comes first, unless it has no data."""
    shard = _Shard(shared.value, {})
    pending = []
    n_tokens = 0
    for row in rows:
        if not row["is_request"]:
            shard = _Shard(shared.value, unpack([row]))
            continue
        pending.append(row)
        n_tokens += row["size"]
        if n_tokens > _ENTRIES_PER_BATCH:
            yield answer(shard, pending)
            pending, n_tokens = [], 0
    if pending:
        yield answer(shard, pending)


def _score_requests(shard: _Shard, requests: list[dict]) -> list[dict]:
    """Score tokens, forwarding those whose symbol never follows their hot state in this shard.

    Such a symbol is also unseen in the token's longer contexts, which only scale its probability
    in the hot state. That backoff weight is scored here, and the hot shard scores the rest.
    """
    tokens = unpack(requests)
    slice_ids = np.repeat(
        [row["slice"] for row in requests], [row["size"] for row in requests]
    )
    ngrams = tokens["grams"].reshape(len(slice_ids), -1)
    states = shard.contexts.longest_states(ngrams)
    hot_states = shard.hot_suffixes(states)
    states = np.where(states < len(shard.tree.hot), hot_states, states)
    symbol_indices, unigram_counts = shard.find(ngrams[:, 0])
    terms = _compute_score_terms(shard, symbol_indices, unigram_counts, states)

    is_seen = unigram_counts > 0
    non_root = np.flatnonzero(hot_states != ROOT)
    is_seen[non_root] = shard.count(symbol_indices[non_root], hot_states[non_root]) > 0
    unseen = np.flatnonzero(~is_seen)
    for name, term in _compute_score_terms(
        shard, symbol_indices[unseen], unigram_counts[unseen], hot_states[unseen]
    ).items():
        terms[name][unseen] -= term
    hot_requests = _route_to_hot_shards(
        shard.tree,
        ngrams[unseen, 0],
        states=hot_states[unseen],
        slices=slice_ids[unseen],
        texts=tokens["texts"][unseen],
    )
    doc_ids = {row["slice"]: row["doc_ids"] for row in requests}
    replies = _build_replies(slice_ids, tokens["texts"], terms)
    return [
        *(row | {"doc_ids": doc_ids[row["slice"]]} for row in replies),
        *(row | {"is_request": True} for row in hot_requests),
    ]


def _score_hot_requests(shard: _Shard, requests: list[dict]) -> list[dict]:
    tokens = unpack(requests)
    terms = _compute_score_terms(
        shard, *shard.find(tokens["symbols"]), tokens["states"]
    )
    return _build_replies(tokens["slices"], tokens["texts"], terms)


def _compute_score_terms(
    shard: _Shard,
    symbol_indices: np.ndarray,
    unigram_counts: np.ndarray,
    states: np.ndarray,
) -> Arrays:
    return {
        "n_tokens": np.ones(len(symbol_indices)),
        "n_known": np.sign(unigram_counts),
        "base_score": np.log10(
            shard.probabilities(
                symbol_indices, unigram_counts, np.full(len(symbol_indices), ROOT)
            )
        ),
        "score": np.log10(shard.probabilities(symbol_indices, unigram_counts, states)),
    }


def _build_replies(
    slice_ids: np.ndarray, texts: np.ndarray, terms: Arrays
) -> list[dict]:
    """Build one reply per slice with each text's partial sums of the score terms."""
    slice_codes, unique_slice_ids = pd.factorize(slice_ids)
    group_codes, group_keys = pd.factorize(
        slice_codes * _MAX_TEXTS_PER_SLICE + texts, sort=True
    )
    partial_sums = {
        name: np.bincount(group_codes, terms[name]).astype(dtype)
        for name, dtype in _SUM_DTYPES.items()
    }
    slice_codes, texts = np.divmod(group_keys, _MAX_TEXTS_PER_SLICE)
    rows = split(
        "slice",
        unique_slice_ids[slice_codes],
        texts=texts.astype(np.int16),
        **partial_sums,
    )
    return [row | {"is_request": False} for row in rows]


def _aggregate_replies(replies: pa.Table) -> pa.Table:
    partial_sums = unpack(replies.select(["parcel"]).to_pylist())
    scores = {"doc_id": pc.list_flatten(replies["doc_ids"])}
    for name, dtype in _SUM_DTYPES.items():
        scores[name] = np.bincount(partial_sums["texts"], partial_sums[name]).astype(
            dtype
        )
    return pa.table(scores)
