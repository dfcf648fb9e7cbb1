"""Similarity joins on Hamming distance, using locality-sensitive hashing to avoid a cross join.

A *band* is a set of cells, and only hashes that match on an entire band are compared. Wider bands
produce fewer false positives, but more of them are needed to find every pair.
"""

import math
import random
from collections.abc import Callable, Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.columns import optimization_barrier
from framelake.functions.hashes import (
    N_CELLS,
    N_WORDS,
    hamming_distance,
    hash_literal,
    cells_to_hash_words,
)
from framelake.operators.joins import tiled_join

Bands = Sequence[Sequence[int]]

# At or above this many hashes, comparing within narrow bands costs more than shuffling more bands.
LARGE_HASH_COUNT = 10_000_000

# The allowed false negative rate of sampled bands for a pair at the maximum distance.
MISS_RATE = 0.005
# Cells per sampled band. The cost is lowest at roughly log2 of the number of hashes.
BAND_CELLS = 23
_MAX_PERMUTATIONS = 64


def exact_bands(max_distance: int, n_hashes: int) -> Bands:
    """Return bands guaranteed to find every pair within ``max_distance``.

    The cells are split into ``max_distance`` plus one or two blocks, so at least one or two blocks
    must match exactly, and each combination of that many blocks forms a band. Neighbouring cells
    are correlated, as in a bright sky, so each block takes its cells from across the image.
    """
    n_matching = 1 if n_hashes < LARGE_HASH_COUNT else 2
    n_blocks = max_distance + n_matching
    blocks = [range(block, N_CELLS, n_blocks) for block in range(n_blocks)]
    return [
        list(chain(*band_blocks)) for band_blocks in combinations(blocks, n_matching)
    ]


def sample_lsh_bands(
    max_distance: int, band_cells: int = BAND_CELLS, miss_rate: float = MISS_RATE
) -> Bands:
    """Sample wide bands from random permutations, for distances where exact bands are too narrow.

    A permutation of the cells misses a pair that differs in all of its bands. Enough permutations
    are drawn to keep the false negative rate within ``miss_rate``. If that takes too many, fall
    back to the cheaper exact bands. Whether a pair is missed does not depend on any other hash.
    """
    n_bands = N_CELLS // band_cells
    n_miss_outcomes = sum(
        (-1) ** n_matching
        * math.comb(n_bands, n_matching)
        * math.prod(
            max(N_CELLS * (1 - n_matching / n_bands) - n, 0)
            for n in range(max_distance)
        )
        for n_matching in range(n_bands + 1)
    )
    miss_prob = max(n_miss_outcomes / math.perm(N_CELLS, max_distance), miss_rate)
    if miss_prob**_MAX_PERMUTATIONS > miss_rate:
        return exact_bands(max_distance, 0)
    rng = random.Random(0)
    n_permutations = math.ceil(math.log(miss_rate, miss_prob))
    permutations = [rng.sample(range(N_CELLS), N_CELLS) for _ in range(n_permutations)]
    return [cells[band::n_bands] for cells in permutations for band in range(n_bands)]


def _band_masks_sql(bands: Bands) -> str:
    return f"array({', '.join(hash_literal(cells_to_hash_words(cells)) for cells in bands)})"


def assign_lsh_buckets(hashes: DataFrame, bands: Bands) -> DataFrame:
    """Explode each ``id`` and ``fp`` by ``band``, hashing the band's cells into a ``bucket``."""
    masked_words_sql = ", ".join(
        f"fp[{word}] & mask[{word}]" for word in range(N_WORDS)
    )
    per_band = hashes.selectExpr(
        "id", "fp", f"posexplode({_band_masks_sql(bands)}) AS (band, mask)"
    )
    return per_band.selectExpr(
        "id", "fp", "band", f"xxhash64(band, {masked_words_sql}) AS bucket"
    )


def find_bucket_edges(
    left: DataFrame, right: DataFrame | None, max_distance: int
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``distance`` of matching pairs, once per shared bucket.

    If ``right`` is None, self-join ``left`` and put the lower id on the left. The distance filter
    is part of the join condition, so pairs beyond ``max_distance`` are never materialized.
    """
    return _join_within_distance(left, right, max_distance).select(
        "left_id", "right_id", "distance"
    )


def _join_within_distance(
    left: DataFrame, right: DataFrame | None, max_distance: int
) -> DataFrame:
    sides = {"left": left, "right": left if right is None else right}
    prefixed_sides = (
        df.selectExpr(
            "bucket", *(f"{name} AS {side}_{name}" for name in ("id", "fp", "band"))
        )
        for side, df in sides.items()
    )
    candidates = tiled_join(*prefixed_sides, ["bucket"])
    if right is None:
        candidates = candidates.filter("left_id < right_id")
    distance = hamming_distance("left_fp", "right_fp").alias("distance")
    return candidates.select("*", distance).filter(f"distance <= {max_distance}")


def close_pairs(
    left: DataFrame,
    right: DataFrame | None,
    max_distance: int,
    choose_bands: Callable[[int, int], Bands] = exact_bands,
) -> DataFrame:
    """Return distinct hash pairs within ``max_distance``, self-joining if ``right`` is None.

    Both inputs are materialized tables of ``id`` and ``fp`` with one row per distinct hash. A pair
    is emitted only for its first matching band, so deduplication needs no shuffle.
    """
    n_hashes = min(side.count() for side in (left, right) if side is not None)
    bands = choose_bands(max_distance, n_hashes)
    right = None if right is None else assign_lsh_buckets(right, bands)
    band_match_sql = " AND ".join(
        f"(left_fp[{n}] ^ right_fp[{n}]) & mask[{n}] = 0" for n in range(N_WORDS)
    )
    matches_earlier_band = F.expr(
        f"exists(slice({_band_masks_sql(bands)}, 1, left_band), mask -> {band_match_sql})"
    )
    pairs = _join_within_distance(assign_lsh_buckets(left, bands), right, max_distance)
    distinct_pairs = pairs.withColumn(
        "met_before", optimization_barrier(matches_earlier_band)
    ).filter("NOT met_before")
    return distinct_pairs.select("left_id", "right_id", "distance")
