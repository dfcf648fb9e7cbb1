"""Approximate nearest neighbours by cosine similarity, using multi-probe p-stable LSH.

Each hash quantizes a Gaussian projection of the unit vector into slots (Datar et al., 2004), and
several hashes form a table's bucket key. A query probes its own bucket and then the buckets across
its nearest slot boundaries, most likely first (Lv et al., 2007). Candidates from all tables are
ranked by exact cosine similarity.

Buckets that differ only in their last hashes form a *cell*. A query is shuffled once per cell,
along with the list of buckets it probes there. Oversized cells are split into tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm.batches import as_lists, as_struct, apply_batched_udf, run_offsets
from framelake.operators.joins import TILE_KEY, tile
from framelake.operators.ordered import top_k_per_key
from framelake.session import ship_package
from framelake.storage.scratch import materialize, materialize_and_count

_PROBE_COUNTS = (4, 16, 64, 256)
_MIN_HASHES = 4

# A bucket key has one byte for each of its last slots; the higher bits identify its cell.
_INNER_HASHES = 3
_INNER_BITS = 24
_MIDDLE_SLOTS = 0x808080
_CELLS_SCHEMA = "array<struct<cell: bigint, buckets: array<int>>>"

# Matrix-product scores within this tolerance may change order when they are recomputed.
_ROUNDING_TOLERANCE = 1e-9
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MultiProbe:
    """Parameters of the multi-probe LSH index.

    The number of hashes per table is derived from the row count and ``bucket_rows``. The number of
    probes per table is the smallest that reaches ``recall`` against an exact search over all rows,
    measured on a sample of at most ``tuning_queries`` queries.
    """

    n_tables: int = 12
    slot_width: float = 3.0
    bucket_rows: int = 256
    recall: float = 0.97
    tuning_queries: int = 200
    seed: int = 0

    def n_hashes(self, n_rows: int) -> int:
        """Return the hash count at which a row collides with about ``bucket_rows`` unrelated rows."""
        ratio = self.slot_width / math.sqrt(2)
        correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
        collision_prob = math.erf(ratio / math.sqrt(2)) - correction
        required_hashes = math.log(self.bucket_rows / max(n_rows, 1), collision_prob)
        return max(math.ceil(required_hashes), _MIN_HASHES)


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 5, method: MultiProbe = MultiProbe()
) -> DataFrame:
    """Find the approximate ``k`` nearest rows for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in double precision. Ties
    go to the smaller id. Rows with the query's own id or a different dimension are not candidates.
    Null ids are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite value. Duplicate ids count once, with their best score. A query whose buckets hold
    fewer than ``k`` rows falls back to exact search.
    """
    queries, (rows, n_rows) = materialize(
        _filter_valid_vectors(queries)
    ), _select_candidates(rows, k)
    n_hashes, n_probes = _tune_index(queries, rows, n_rows, k, method)

    def assign_buckets(vectors: DataFrame, n_buckets: int) -> DataFrame:
        cells = apply_batched_udf(
            partial(_buckets_by_cell, method, n_hashes, n_buckets),
            _CELLS_SCHEMA,
            "vector",
        )
        with_cells = materialize(vectors.withColumn("cells", cells))
        return with_cells.select("id", "vector", F.inline("cells"))

    results = materialize(
        _top_k_in_buckets(assign_buckets(queries, n_probes), assign_buckets(rows, 1), k)
    )
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete, n_incomplete = materialize_and_count(
        queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if not n_incomplete:
        return results
    return results.join(complete_ids, "query_id", "left_semi").unionByName(
        _exact_top_k(incomplete, rows, k)
    )


def exact_neighbours(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """Run a blockwise brute-force search, for measuring the recall of ``nearest_neighbours``."""
    return _exact_top_k(
        materialize(_filter_valid_vectors(queries)), _select_candidates(rows, k)[0], k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    all_finite = "forall(vector, x -> nvl(abs(x) < double('inf'), false))"
    vectors = rows.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return vectors.filter(
        f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )


def _select_candidates(rows: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Return candidate rows and their count, keeping the ``k + 1`` smallest ids per vector."""
    candidates = top_k_per_key(
        _filter_valid_vectors(rows).distinct(), ["vector"], ["id"], k + 1
    )
    return materialize_and_count(candidates.drop("place"))


def _tune_index(
    queries: DataFrame, rows: DataFrame, n_rows: int, k: int, method: MultiProbe
) -> tuple[int, int]:
    """Choose hashes and probes per table, using fewer hashes if no probe count meets the recall."""
    sample = materialize(
        queries.orderBy(F.xxhash64("id", "vector")).limit(method.tuning_queries)
    )
    ground_truth = materialize(_exact_top_k(sample, rows, k))
    pairs = (
        rows.join(F.broadcast(ground_truth), rows["id"] == ground_truth["vec_id"])
        .join(F.broadcast(sample.toDF("query_id", "query")), "query_id")
        .filter("size(query) = size(vector)")
        .select("query", "vector")
        .toArrow()
    )
    query_vectors, row_vectors = (column.combine_chunks() for column in pairs.columns)
    for n_hashes in range(method.n_hashes(n_rows), 0, -1):
        if not len(pairs):
            return n_hashes, 1
        row_buckets = probe_sequences(method, n_hashes, 1, row_vectors)
        for n_probes in _PROBE_COUNTS:
            hits = (
                probe_sequences(method, n_hashes, n_probes, query_vectors)
                == row_buckets
            ).any(axis=1)
            meets_recall = (
                np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= method.recall
            )
            if meets_recall.any():
                return n_hashes, int(meets_recall.argmax()) + 1
    return 0, 1


def probe_sequences(
    method: MultiProbe, n_hashes: int, n_probes: int, vectors: pa.Array
) -> np.ndarray:
    """Return the most likely bucket keys per vector and table, starting with the vector's own."""
    n_probes = min(n_probes, 3**n_hashes)
    keys = np.empty((len(vectors), method.n_tables, n_probes), np.int64)
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for chunk in np.array_split(
            indices, -(-keys[0].size * len(indices) // _VALUES_PER_BATCH)
        ):
            unit_vectors = _normalize(_to_scaled_matrix(vectors.take(chunk)))
            keys[chunk] = _probe(method, n_hashes, n_probes, unit_vectors)
    return keys


def _buckets_by_cell(
    method: MultiProbe, n_hashes: int, n_probes: int, vectors: pa.Array
) -> pa.Array:
    keys = np.sort(
        probe_sequences(method, n_hashes, n_probes, vectors).reshape(len(vectors), -1)
    )
    cells, buckets = np.divmod(keys.ravel(), 1 << _INNER_BITS)
    vector_idx = np.arange(keys.size) // keys.shape[1]
    offsets = run_offsets(vector_idx, cells)
    probes = as_struct(
        cell=cells[offsets[:-1]], buckets=as_lists(buckets.astype(np.int32), offsets)
    )
    return as_lists(probes, run_offsets(vector_idx[offsets[:-1]]))


def _probe(
    method: MultiProbe, n_hashes: int, n_probes: int, unit_vectors: np.ndarray
) -> np.ndarray:
    """Generate probe keys by beam search over perturbations, one hash at a time.

    Moving one slot down or up costs the squared distance to that boundary. Costs are additive, so
    keeping the ``n_probes`` cheapest after each hash gives exactly the cheapest overall.
    """
    rng = np.random.default_rng([method.seed, unit_vectors.shape[1]])
    costs = np.zeros((len(unit_vectors), method.n_tables, 1))
    table_salts = rng.integers(1 << 63, size=(method.n_tables, 1)) << _INNER_BITS
    keys = np.broadcast_to(table_salts + _MIDDLE_SLOTS, costs.shape)
    strides = rng.integers(1 << 63, size=n_hashes) << _INNER_BITS
    strides[-_INNER_HASHES:] = 256 ** np.arange(min(n_hashes, _INNER_HASHES))
    for stride in strides:
        directions = rng.standard_normal((unit_vectors.shape[1], method.n_tables))
        projections = unit_vectors @ directions / method.slot_width + rng.random(
            method.n_tables
        )
        slots, fractions = np.divmod(projections[:, :, None], 1)
        keys = keys + slots.astype(np.int64) * stride
        keys = np.concatenate([keys, keys - stride, keys + stride], axis=2)
        costs = np.concatenate(
            [costs, costs + fractions**2, costs + (1 - fractions) ** 2], axis=2
        )
        cheapest = np.argsort(costs, axis=2, kind="stable")[:, :, :n_probes]
        keys, costs = (
            np.take_along_axis(values, cheapest, 2) for values in (keys, costs)
        )
    return keys


def _exact_top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    single_bucket = "*", "size(vector) AS cell", "array(0) AS buckets"
    return _top_k_in_buckets(
        queries.selectExpr(*single_bucket), rows.selectExpr(*single_bucket), k
    )


def _top_k_in_buckets(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Rank each query's candidates. Tiles are scored as matrices to avoid one row per pair."""
    ship_package(rows.sparkSession)
    join_keys = ["cell", *TILE_KEY]
    query_tiles, row_tiles = (
        side.groupBy(*join_keys).agg(
            F.collect_list(F.struct("id", "vector", "buckets")).alias(name)
        )
        for side, name in zip(tile(queries, rows, ["cell"]), ("queries", "rows"))
    )
    tiles = query_tiles.join(row_tiles.hint("merge"), join_keys).select(
        "queries", "rows"
    )
    scored = tiles.mapInArrow(
        partial(_score_tiles, k), "query_id long, vec_id long, score double"
    )
    deduplicated = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_k_per_key(deduplicated, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaled by powers of two so squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _score_tiles(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _score_tile(k, queries.values, rows.values)
            for queries, rows in zip(*batch.columns)
        ]
        if results:
            top_k = _top_k_per_query(k, *map(np.concatenate, zip(*results)))
            yield pa.record_batch(top_k, ["query_id", "vec_id", "score"])


def _score_tile(k: int, queries: pa.Array, rows: pa.Array) -> list[np.ndarray]:
    """Shortlist by matrix product, then rescore pairwise for consistent rounding across tiles."""
    query_ids, row_ids = (side.field("id").to_numpy() for side in (queries, rows))
    left, right = (_to_scaled_matrix(side.field("vector")) for side in (queries, rows))
    norm_products = np.outer(_norms(left), _norms(right))
    is_candidate = _probe_mask(queries.field("buckets"), rows.field("buckets")) & (
        query_ids[:, None] != row_ids
    )
    approx_scores = np.where(is_candidate, left @ right.T / norm_products, -np.inf)
    shortlist_size = min(k + len(row_ids) - len(set(row_ids.tolist())), len(row_ids))
    cutoff = np.partition(approx_scores, -shortlist_size, axis=1)[
        :, -shortlist_size, None
    ]
    query_idx, row_idx = np.nonzero(
        is_candidate & (approx_scores >= cutoff - _ROUNDING_TOLERANCE)
    )
    n_chunks = len(query_idx) * left.shape[1] // _VALUES_PER_BATCH + 1
    chunks = np.array_split(np.arange(len(query_idx)), n_chunks)
    dot_products = np.concatenate(
        [(left[query_idx[c]] * right[row_idx[c]]).sum(axis=1) for c in chunks]
    )
    scores = dot_products / norm_products[query_idx, row_idx]
    return _top_k_per_query(k, query_ids[query_idx], row_ids[row_idx], scores)


def _probe_mask(probes: pa.Array, row_buckets: pa.Array) -> np.ndarray:
    """Return a query-by-row mask for a cell, true where the query probes the row's bucket."""
    buckets, codes = np.unique(
        np.append(row_buckets.flatten(), probes.flatten()), return_inverse=True
    )
    mask = np.zeros((len(probes), len(buckets)), bool)
    mask[
        np.repeat(np.arange(len(probes)), probes.value_lengths()),
        codes[len(row_buckets) :],
    ] = True
    return mask[:, codes[: len(row_buckets)]]


def _top_k_per_query(
    k: int, query_ids: np.ndarray, row_ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    order = np.lexsort((-scores, row_ids, query_ids))
    is_duplicate = (query_ids[order[1:]] == query_ids[order[:-1]]) & (
        row_ids[order[1:]] == row_ids[order[:-1]]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return [column[order[ranks < k]] for column in (query_ids, row_ids, scores)]
