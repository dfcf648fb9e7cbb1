"""Detect benchmark contamination in training documents using spaced seeds.

A seed hashes only the words selected by a mask, so it tolerates changes to the words in between
(Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined to benchmark item seeds, and
each hit is verified against its surrounding context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.arrow import binary_rows, get_binary_buffer, column_to_numpy
from framelake.llm.batches import apply_batched_udf, split_batches, sanitize_text
from framelake.llm.words import PUNCTUATION_FOLDING_TABLE, hash_skipgrams, tokenize
from framelake.operators.joins import tiled_join
from framelake.session import ship_package
from framelake.storage.scratch import materialize, materialize_and_count

# Cap the Bloom filter of benchmark seeds at 2**23 64-bit words (64 MB).
_MAX_FILTER_BITS = 23
# Offsets of the 6-bit seed fields that select which bits to set within a filter word.
_BIT_FIELDS = (40, 46, 52, 58)

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
_SEED_SCHEMA = "seed bigint, around binary, n_words bigint"


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed overlap detection.

    An overlap is a span of ``window`` words in which at least ``min_matches`` match a benchmark
    item. Items shorter than ``min_matches`` words must match in full, and items shorter than
    ``min_item_words`` are ignored. The default masks produce no false negatives: for any 3
    substitutions in 13 words, at least one mask selects only unchanged words.
    """

    masks: tuple[str, ...] = (
        "1101111",
        "11110011",
        "1100101011",
        "11010000111",
        "110010001011",
    )
    window: int = 13
    min_matches: int = 10
    min_item_words: int = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find the items (``item_id``, ``text``) that overlap each document (``doc_id``, ``text``).

    Matching ignores case and punctuation. Returns one row per input row with ``doc_id``,
    ``contaminated``, the sorted ``item_ids`` and ``best_matches``, the highest number of matching
    words in a verified window. Other columns are ignored. Null and empty texts never match, on
    either side. Rows with the same id, including null, get the same result. An item with a null id
    still flags a document but is omitted from ``item_ids``.
    """
    spark = ship_package(docs.sparkSession)
    item_seeds = materialize(_extract_seeds(benchmark, "item_id", method, None))
    # Items built from the same template have identical contexts, so verify each context only once.
    required_matches = F.least("n_words", F.lit(method.min_matches))
    seed_index, n_entries = materialize_and_count(
        item_seeds.filter(F.col("n_words") >= method.min_item_words)
        .groupBy(
            "seed",
            F.col("around").alias("item_around"),
            required_matches.alias("needed"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    seed_filter = spark.sparkContext.broadcast(
        _build_bloom_filter(seed_index, n_entries)
    )
    hits = materialize(
        _extract_seeds(docs, "doc_id", method, seed_filter).drop("n_words").distinct()
    )

    match_count = apply_batched_udf(
        partial(_max_window_matches, method.window), "int", "around", "item_around"
    )
    scored_hits = tiled_join(hits, seed_index, ["seed"]).withColumn(
        "matches", match_count
    )
    overlaps = (
        scored_hits.filter("matches >= needed")
        .select(F.struct("doc_id").alias("key"), "matches", F.explode_outer("item_ids"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("col")).alias("item_ids"),
            F.max("matches").alias("best"),
        )
    )
    joined = docs.select(F.struct("doc_id").alias("key")).join(
        materialize(overlaps), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("best", F.lit(0)).alias("best_matches"),
    )


def _build_bloom_filter(seed_index: DataFrame, n_entries: int) -> np.ndarray:
    """Build a Bloom filter of the seeds to prune nearly all of the corpus before the shuffle."""
    n_words = 1 << min(n_entries.bit_length() + 3, _MAX_FILTER_BITS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    nonzero_words = seed_index.groupBy(F.expr(f"seed & {n_words - 1} AS word")).agg(
        F.expr(f"bit_or({bitmask_sql}) AS bits")
    )
    table = nonzero_words.toArrow()
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[column_to_numpy(table, "word")] = column_to_numpy(table, "bits")
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    filter_words = bloom_filter[(seeds & (len(bloom_filter) - 1)).view(np.int64)]
    indices = np.flatnonzero(filter_words)
    for shift in _BIT_FIELDS:
        indices = indices[
            (filter_words[indices] >> (seeds[indices] >> shift & 63) & 1) == 1
        ]
    return indices


def _extract_seeds(
    df: DataFrame, key: str, method: SpacedSeeds, seed_filter: Broadcast | None
) -> DataFrame:
    texts = df.select(key, sanitize_text("text").alias("text"))
    schema = f"{key} {texts.schema[key].dataType.simpleString()}, {_SEED_SCHEMA}"
    return texts.mapInArrow(
        partial(_extract_seed_batches, key, method, seed_filter), schema
    )


def _extract_seed_batches(
    key: str,
    method: SpacedSeeds,
    seed_filter: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of seeds, each with the zero-padded word hashes of all windows covering it."""
    left_context = method.window - min(map(len, method.masks))
    context_offsets = np.arange(-left_context, method.window)
    for batch in split_batches(batches):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(batch["text"]), _NON_ASCII_PUNCTUATION, " "
        )
        words = tokenize(normalized, PUNCTUATION_FOLDING_TABLE)
        word_rows = words.owners
        word_hashes = (words.hashes >> 32).astype(np.uint32) | 1
        for mask_idx, mask in enumerate(method.masks):
            offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
            seeds = hash_skipgrams(words.hashes, offsets) + np.uint64(mask_idx)
            positions = (
                _probe_bloom_filter(seeds, seed_filter.value)
                if seed_filter
                else np.arange(len(seeds))
            )
            positions = positions[
                positions + len(mask) <= words.bounds[word_rows[positions] + 1]
            ]
            if not len(positions):
                continue
            rows = word_rows[positions]
            context_idx = positions[:, None] + context_offsets
            in_bounds = (context_idx >= words.bounds[rows, None]) & (
                context_idx < words.bounds[rows + 1, None]
            )
            context = word_hashes.take(context_idx, mode="clip") * in_bounds
            yield pa.record_batch(
                {
                    key: batch[key].take(rows),
                    "seed": seeds[positions].view(np.int64),
                    "around": binary_rows(context.view(np.uint8)),
                    "n_words": words.counts[rows],
                }
            )


def _max_window_matches(
    window: int, around: pa.Array, item_around: pa.Array
) -> pa.Array:
    """Return the maximum number of matching words in any window of two aligned contexts."""
    doc_hashes, item_hashes = (
        np.frombuffer(get_binary_buffer(contexts), np.uint32).reshape(len(contexts), -1)
        for contexts in (around, item_around)
    )
    is_match = (doc_hashes == item_hashes) & (doc_hashes != 0)
    return pa.array(
        sliding_window_view(is_match, window, axis=1).sum(axis=2).max(axis=1),
        pa.int32(),
    )
