"""Approximate nearest neighbour search by colour score between two large tables.

Candidates are clustered into cells with spherical k-means. Each probe is scored exactly against
all candidates in the few cells with the nearest centroids. The number of cells grows with the
square root of the candidate count, up to what can be broadcast. Oversized cells are split into
subcells whose centroids stay in a DataFrame, so the work per probe is bounded at any scale.

Centroids are fitted on a random sample of ``FITTED_PER_CELL`` candidates per cell. Every
candidate is then assigned to a cell.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from framelake.functions.arrow import (
    matrix_to_list_array,
    column_to_numpy,
    vectorized_udf,
)
from framelake.functions.histograms import N_BINS, Histograms, quantize_score
from framelake.operators.colour import explode_bin_counts
from framelake.operators.joins import TILE_KEY, broadcast_if_small, tile
from framelake.operators.ordered import top_k_per_key
from framelake.storage.scratch import materialize, materialize_and_count

# Limits the collected and broadcast centroids to about 50 MB.
MAX_CELLS = 4096
# Cells above CELL_ROWS are split into at most _MAX_PARTS subcells of about CELL_ROWS / 4 rows.
CELL_ROWS, _MAX_PARTS = 4096, 1000
FITTED_PER_CELL = 128
_REFINEMENT_ITERATIONS = 2
# At this scale a whole cell fits in one tile, so a probe is shuffled only once per cell.
_TILE_SCALE = 4
# Rows per side scored at a time. All subcell centroids of a cell fit in one chunk.
_CHUNK_SIZE = 1024


def nearest_by_colour(
    probes: DataFrame, candidates: DataFrame, k: int, cells_per_probe: int
) -> DataFrame:
    """Return each probe's approximate top ``k`` candidates, with ``similarity`` and rank ``place``.

    Both inputs have a ``histogram`` and key columns, whose names must differ between the two. Ties
    are broken by lowest id. A probe gets ``k`` rows if ``cells_per_probe`` is at least ``k``
    and there are that many candidates.
    """
    probe_key, candidate_key = (
        side.drop("histogram").columns for side in (probes, candidates)
    )
    # Candidates with the same colour proportions tie for every probe, so only the k lowest
    # ids among them can ever be selected.
    proportions = F.expr("transform(histogram.counts, n -> n / histogram.counts[0])")
    proportion_hashes = [
        F.xxhash64(F.lit(salt), "histogram.bins", proportions) for salt in "ab"
    ]
    # Prefix the key with the first bins to co-locate similar colours, so scoring uses fewer bins.
    pruned = top_k_per_key(
        candidates,
        [F.slice("histogram.bins", 1, 4), *proportion_hashes],
        candidate_key,
        k,
    )
    members, training_sample = _assign_cells(pruned.drop("place"), candidate_key)
    probes = materialize(
        probes.withColumn("cells", _nearest_cells(training_sample, cells_per_probe))
    )
    finalized, max_size = [], math.inf
    while True:
        oversized_cells = materialize(
            members.groupBy("cell").count().filter(f"count > {CELL_ROWS}")
        )
        prev_max_size, (max_size,) = (
            max_size,
            oversized_cells.agg(F.max("count")).first(),
        )
        # Candidates that tie on every centroid cannot be split; tiling bounds their group size.
        if max_size in (None, prev_max_size):
            members = reduce(DataFrame.unionByName, finalized, members)
            return _top_k_in_cells(_explode_probe_cells(probes), members, k)
        oversized_cells = broadcast_if_small(oversized_cells)
        centroids = _sample_subcell_centres(members, oversized_cells, candidate_key)
        finalized.append(members.join(oversized_cells, "cell", "left_anti"))
        reassigned = _top_k_in_tiles(
            members.join(oversized_cells, "cell", "left_semi"),
            centroids,
            1,
            "histogram",
        )
        members = materialize(
            reassigned.selectExpr(*candidate_key, "histogram", "part AS cell")
        )
        probes = _assign_probe_subcells(
            probes, oversized_cells, centroids, cells_per_probe
        )


def _explode_probe_cells(probes: DataFrame) -> DataFrame:
    return probes.withColumn("cell", F.explode("cells")).drop("cells")


def _uniform_hash(*key: str) -> Column:
    return F.xxhash64(*key) / 2.0**64 + 0.5


def _sample_subcell_centres(
    members: DataFrame, oversized_cells: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sample random members of each oversized cell as its subcell centroids."""
    sample_hash = _uniform_hash("cell", *key)
    # Prefilter so that only about ten times the final sample size is shuffled.
    prefiltered = members.filter(sample_hash < 40 / CELL_ROWS).join(
        oversized_cells, "cell"
    )
    sampled = top_k_per_key(prefiltered, ["cell"], [sample_hash], _MAX_PARTS)
    sampled = sampled.filter(f"place <= 4 * count / {CELL_ROWS}")
    return materialize(
        sampled.selectExpr("cell", "histogram", "xxhash64(cell, place) AS part")
    )


def _assign_probe_subcells(
    probes: DataFrame, oversized_cells: DataFrame, centroids: DataFrame, n: int
) -> DataFrame:
    """Replace the oversized cells in each probe's ``cells`` with their ``n`` nearest subcells."""
    probe_key = F.struct(*probes.drop("histogram", "cells").columns).alias("_probe")
    to_reassign = _explode_probe_cells(probes).join(
        oversized_cells, "cell", "left_semi"
    )
    subcells = _top_k_in_cells(to_reassign, centroids, n).select(probe_key, "part")
    unchanged = (
        _explode_probe_cells(probes)
        .join(oversized_cells, "cell", "left_anti")
        .select(probe_key, "cell")
    )
    cells = (
        unchanged.union(subcells)
        .groupBy("_probe")
        .agg(F.collect_set("cell").alias("cells"))
    )
    return materialize(
        probes.drop("cells").select("*", probe_key).join(cells, "_probe").drop("_probe")
    )


def _top_k_in_cells(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each probe's top ``k`` candidates among those that share a ``cell`` with it."""
    probe_key, candidate_key = (
        side.drop("histogram", "cell").columns for side in (probes, candidates)
    )
    matches = _top_k_in_tiles(probes, candidates, k)
    return top_k_per_key(
        matches, probe_key, [quantize_score().desc(), *candidate_key], k
    )


def _top_k_in_tiles(
    probes: DataFrame, candidates: DataFrame, k: int, *carried: str
) -> DataFrame:
    """Return each probe's top ``k`` matches per chunk of its cell, keeping ``carried`` columns."""
    probe_key, candidate_key = (
        side.drop("histogram", "cell").columns for side in (probes, candidates)
    )

    def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _top_k_pairs(
                probe_chunk, candidate_chunk, [*probe_key, *carried], candidate_key, k
            )
            for probe_chunk in _split_into_chunks(left)
            for candidate_chunk in _split_into_chunks(right)
        )

    # Re-alias the columns to avoid ambiguous references when both sides share a source table.
    probe_groups, candidate_groups = (
        side.toDF(*side.columns).groupBy("cell", *TILE_KEY)
        for side in tile(probes, candidates, ["cell"], _TILE_SCALE)
    )
    fields = [
        *probes.select(*probe_key, *carried).schema,
        *candidates.select(candidate_key).schema,
    ]
    schema = StructType(fields).add("similarity", DoubleType())
    return probe_groups.cogroup(candidate_groups).applyInArrow(score_tile, schema)


def _split_into_chunks(data: pa.Table | pa.Array) -> list:
    return [
        data.slice(offset, _CHUNK_SIZE)
        for offset in range(0, max(len(data), 1), _CHUNK_SIZE)
    ]


def _assign_cells(
    candidates: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates, materialized with their ``cell``, and the k-means training sample."""
    candidates, n_candidates = materialize_and_count(candidates)
    n_cells = min(MAX_CELLS, 2 * math.isqrt(n_candidates))
    sample_hash = _uniform_hash(*key)
    is_sampled = sample_hash * n_candidates < FITTED_PER_CELL * n_cells
    seeds = (
        candidates.filter(sample_hash * n_candidates < 2 * n_cells)
        .orderBy(sample_hash)
        .limit(n_cells)
    )
    training_sample = seeds.withColumn("cell", F.xxhash64("histogram"))
    for _ in range(_REFINEMENT_ITERATIONS):
        cell = F.explode(_nearest_cells(training_sample, 1))
        training_sample = candidates.filter(is_sampled).withColumn("cell", cell)
    members = materialize(candidates.withColumn("cell", cell))
    return members, members.filter(is_sampled)


def _nearest_cells(members: DataFrame, n: int) -> Column:
    """Return the ``n`` cells of ``members`` whose centroids are nearest to a row's histogram."""
    l2_norm = (
        "sqrt(aggregate(histogram.counts, 0D, (total, n) -> total + double(n) * n))"
    )
    bin_weights = (
        explode_bin_counts(
            members.withColumn("length", F.expr(l2_norm)), ["cell", "length"]
        )
        .groupBy("cell", "bin")
        .agg(F.expr("float(sum(n / length)) AS weight"))
        .toArrow()
    )
    cells, row_indices = np.unique(
        column_to_numpy(bin_weights, "cell"), return_inverse=True
    )
    centroids = np.zeros((len(cells), N_BINS), np.float32)
    centroids[row_indices, column_to_numpy(bin_weights, "bin")] = column_to_numpy(
        bin_weights, "weight"
    )
    centroids -= centroids.mean(axis=1, keepdims=True)
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    broadcast_centroids = members.sparkSession.sparkContext.broadcast(
        np.asfortranarray(centroids)
    )

    def find_nearest(histograms: pa.Array) -> pa.Array:
        top_indices = [
            _top_n_indices(Histograms(chunk).dot(broadcast_centroids.value), n)
            for chunk in _split_into_chunks(histograms)
        ]
        return matrix_to_list_array(cells[np.vstack(top_indices)])

    return vectorized_udf(find_nearest, ArrayType(LongType()))("histogram")


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's top ``n`` scores, breaking ties by lowest index."""
    remaining = scores.round(9)
    indices = np.empty((len(scores), min(n, scores.shape[1])), np.intp)
    for rank in range(indices.shape[1]):
        indices[:, rank] = remaining.argmax(axis=1)
        remaining[np.arange(len(scores)), indices[:, rank]] = -np.inf
    return indices


def _top_k_pairs(
    probes: pa.Table,
    candidates: pa.Table,
    probe_key: Sequence[str],
    candidate_key: Sequence[str],
    k: int,
) -> pa.Table:
    candidates = candidates.sort_by([(name, "ascending") for name in candidate_key])
    scores = Histograms(probes["histogram"]).scores_against(
        Histograms(candidates["histogram"])
    )
    top_indices = _top_n_indices(scores, k)
    probe_indices = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
    candidate_indices = top_indices.ravel()
    return pa.table(
        {name: probes[name].take(probe_indices) for name in probe_key}
        | {name: candidates[name].take(candidate_indices) for name in candidate_key}
        | {"similarity": scores[probe_indices, candidate_indices]}
    )


def find_similar_videos(
    signatures: DataFrame, k: int = 5, cells_per_probe: int = 16
) -> DataFrame:
    """Find ``k`` other videos with similar colours for each video's summed ``histogram``."""
    signatures = materialize(signatures)
    candidates = signatures.withColumnRenamed("video_id", "other_id")
    matches = nearest_by_colour(
        signatures, candidates, k + 1, max(cells_per_probe, k + 1)
    )
    return top_k_per_key(
        matches.filter("video_id != other_id"), ["video_id"], ["place"], k
    )
