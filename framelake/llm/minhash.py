"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

C-MinHash (Li and Li, 2021) needs two permutations instead of one per coordinate: the first
permutes a set's elements, and coordinate ``k`` is the minimum of the second, shifted by ``k``.

Candidate pairs are never materialized as rows. Each bucket is merged into the *neighbourhood* of
its most connected member, and each neighbourhood is split into bounded *tiles*. A task verifies a
tile on the full shingle sets and emits only enough edges to preserve its connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.arrow import matrix_to_list_array
from framelake.llm.batches import (
    as_lists,
    as_struct,
    lengths_to_offsets,
    apply_batched_udf,
    run_offsets,
)
from framelake.llm.words import mix64, hash_skipgrams, tokenize
from framelake.operators.graph import connected_components
from framelake.operators.joins import skew_lookup_join, bloom_prefilter
from framelake.operators.ordered import first_per_key
from framelake.storage.scratch import materialize

# Shingle hashes are reduced modulo this size for signatures; verification uses the full hashes.
_UNIVERSE_SIZE = 1 << 22
_SHINGLES_PER_BATCH = 512
_CELLS_PER_BATCH = 1 << 21

# One side of a tile holds about this many shingles or this many documents, whichever is less.
TILE_SHINGLES, TILE_DOCUMENTS = 500_000, 1024

_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>"
_EDGES_SCHEMA = "array<struct<left_id: bigint, right_id: bigint>>"


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability about ``(1 - s**band_size)**n_bands``:
    with the defaults, 2e-6 at 0.75 and 5e-9 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_size: int = 5
    seed: int = 0


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components by shingle similarity.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words than
    the shingle width produces a single shingle containing all of them.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the component) and ``kept`` (whether that is the row's own id); other columns are
    ignored. A null or blank text has no shingles and matches nothing. Rows with duplicate ids are
    compared by their own text, and ``component_id`` is null only if all ids in the component are.
    """
    return find_near_duplicates_with_hash(docs, method).drop("text_hash")


def find_near_duplicates_with_hash(
    docs: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Like ``find_near_duplicates``, plus ``text_hash`` (``xxhash64``) to disambiguate ids."""
    sketch = apply_batched_udf(
        partial(_compute_sketches, method), _SKETCH_SCHEMA, "text"
    ).alias("sketch")
    texts = docs.selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS source", "text"
    )
    sketches = materialize(texts.select("source", sketch).select("source", "sketch.*"))

    # Deduplicate identical shingle sets into one node, so exact copies add no comparison cost.
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("source.doc_id").alias("first_id"),
            F.count("*").alias("n_copies"),
            F.first("source").alias("source"),
            F.first("bands").alias("bands"),
        )
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    components = _find_verified_components(_build_neighbourhoods(nodes), texts, method)

    grouped = nodes.drop("bands", "source").join(components, "node", "left")
    grouped = grouped.filter("component IS NOT NULL OR n_copies > 1")
    grouped = materialize(
        grouped.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = materialize(
        grouped.groupBy("component").agg(F.min("first_id").alias("leader"))
    )
    lookup = materialize(
        grouped.join(min_ids, "component").select("digest", "n_copies", "leader")
    )
    return (
        skew_lookup_join(sketches.drop("bands"), lookup, "digest", "n_copies", "left")
        .selectExpr(
            "source.*", "n_shingles", "nvl(leader, source.doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return one row per node and distinct bucket ``pivot``, with the node's tile ``load``.

    A bucket's pivot is the member with the most bucket collisions. The buckets of a cluster of
    near duplicates therefore share a pivot, which avoids shuffling its texts once per band.
    """
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(banded.groupBy("bucket").count().filter("count > 1"))
    n_collisions = F.sum("count").over(Window.partitionBy("node")).alias("n_mates")
    collisions = materialize(
        banded.join(shared_buckets, "bucket").select("bucket", "node", n_collisions)
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(F.struct("n_mates", "node"))["node"].alias("pivot")
    )
    by_node = collisions.join(materialize(pivots), "bucket").groupBy("node")
    members = by_node.agg(F.collect_set("pivot").alias("pivots")).join(nodes, "node")
    load_expr = f"greatest(n_shingles, {TILE_SHINGLES // TILE_DOCUMENTS}) AS load"
    return materialize(
        members.selectExpr(
            "node", "source", "n_shingles", load_expr, "explode(pivots) AS pivot"
        )
    )


def _find_verified_components(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return each matched ``node``'s ``component``, as if all neighbours were verified pairwise.

    A neighbourhood too large for one tile takes two passes. The first hash-partitions it and
    replicates the pivot to every partition, which connects most nodes. The second compares only
    the pairs that could still merge components.
    """
    member_keys = members.select("source", "node")
    node_texts = first_per_key(
        bloom_prefilter(texts, member_keys, ["source"]), ["source"], ["source"]
    )
    node_texts = materialize(
        node_texts.join(member_keys.dropDuplicates(["source"]), "source").drop("source")
    )

    tile_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum("load") / TILE_SHINGLES).alias("n_circles")
    )
    hot_pivots = materialize(tile_counts.filter("n_circles > 1"))
    pivot_tiles = (
        members.join(hot_pivots, "pivot", "left")
        .fillna(1, "n_circles")
        .selectExpr(
            "node",
            "pivot",
            """explode(if(node = pivot, sequence(0L, n_circles - 1),
                      array(pmod(xxhash64(node), n_circles)))) AS tile""",
        )
    )
    components = _find_components(_verify(pivot_tiles, node_texts, method))
    if hot_pivots.isEmpty():
        return components

    hot_members = members.join(hot_pivots, "pivot", "left_semi").join(
        components, "node", "left"
    )
    hot_members = materialize(
        hot_members.withColumn("component", F.coalesce("component", "node"))
    )
    tiles = _build_cross_component_tiles(
        _filter_linkable_members(hot_members, node_texts, method)
    )
    return _find_components(_verify(tiles, node_texts, method).union(components))


def _find_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges).withColumnRenamed("id", "node"))


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly match one.

    The smaller set of a matching pair must meet a stricter bound; members that do are flagged
    ``strong``. This prunes documents that share only a template, without pairwise comparison.
    """
    shingles = apply_batched_udf(
        partial(_shingle_lists, method.shingle_words), "array<bigint>", "text"
    )
    nodes = (
        members.select("node", "component").dropDuplicates(["node"]).join(texts, "node")
    )
    postings = materialize(nodes.select("node", "component", shingles.alias("shingle")))
    postings = postings.withColumn("shingle", F.explode("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_uses"),
        (F.min("component") < F.max("component")).alias("spans"),
    )
    shared = skew_lookup_join(
        postings, materialize(shingle_stats.filter("spans")), "shingle", "n_uses"
    )
    threshold = method.min_percent
    return materialize(
        members.join(shared.groupBy("node").count(), "node")
        .filter(f"100 * count >= {threshold} * n_shingles")
        .withColumn(
            "strong",
            F.expr(f"{100 + threshold} * count >= {2 * threshold} * n_shingles"),
        )
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each ``strong`` member with all its neighbours in other components.

    Pairs within a neighbourhood's largest component can be skipped, which leaves two grids: strong
    members outside it against all members, and strong members inside it against those outside.
    """
    component_loads = members.groupBy("pivot", "component").agg(
        F.expr("sum(load) AS load"), F.expr("sum(if(strong, load, 0)) AS strong_load")
    )
    pivot_loads = component_loads.groupBy("pivot").agg(
        F.expr("sum(load) AS load"),
        F.expr("sum(strong_load) AS strong_load"),
        F.expr("max(struct(load, strong_load, component)) AS inside"),
    )
    axis_loads = {
        "n_all": "load",
        "n_outside": "load - inside.load",
        "n_strong_outside": "strong_load - inside.strong_load",
        "n_strong_inside": "inside.strong_load",
    }
    axis_sizes = (
        f"ceil(({load}) / {TILE_SHINGLES}) AS {name}"
        for name, load in axis_loads.items()
    )
    grids = pivot_loads.selectExpr("pivot", "inside.component AS largest", *axis_sizes)
    axes_expr = """stack(4,
        0, true,  strong AND component != largest, n_strong_outside, n_all,
        0, false, true,                            n_all,            n_strong_outside,
        1, true,  strong AND component = largest,  n_strong_inside,  n_outside,
        1, false, component != largest,            n_outside,        n_strong_inside
    ) AS (grid, is_row, applies, n_own, n_other)"""
    return (
        members.join(materialize(grids), "pivot")
        .selectExpr("node", "pivot", axes_expr)
        .filter("applies AND n_other > 0")
        .withColumn("own", F.pmod(F.xxhash64("node"), "n_own"))
        .withColumn("other", F.expr("explode(sequence(0L, n_other - 1))"))
        .selectExpr(
            "node",
            "pivot",
            "if(is_row, array(grid, own, other), array(grid, other, own)) AS tile",
        )
    )


def _verify(places: DataFrame, texts: DataFrame, method: MinHash) -> DataFrame:
    """Return spanning edges for each ``pivot`` and ``tile``, using exact Jaccard similarity."""
    tiles = places.join(texts, "node").groupBy("pivot", "tile")
    tiles = tiles.agg(F.collect_list(F.struct("node", "text")).alias("members"))
    edges = apply_batched_udf(
        partial(_link_tiles, method), _EDGES_SCHEMA, "members"
    ).alias("links")
    # Materialize so that no task needs a second Python worker for the next step.
    return materialize(
        tiles.select(edges).select(F.inline("links")).filter("left_id != right_id")
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = tokenize(texts)
    shingles = hash_skipgrams(words.hashes, range(width))
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            yield hash_skipgrams(words.hashes[start:end], range(width))[:1]


@lru_cache(maxsize=1)
def _permutations(seed: int, n_shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second, indexed by position and shift."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(np.arange(_UNIVERSE_SIZE, dtype=np.int32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.append(second, second[: n_shifts - 1]), n_shifts
    )


def signature(shingles: np.ndarray, method: MinHash) -> np.ndarray:
    """Compute a set's C-MinHash signature. All shifts of one element are contiguous in memory."""
    permutation, shifted = _permutations(method.seed, method.n_bands * method.band_size)
    positions = permutation[shingles % _UNIVERSE_SIZE]
    minima = np.full(shifted.shape[1], _UNIVERSE_SIZE, np.int32)
    for start in range(0, len(positions), _SHINGLES_PER_BATCH):
        np.minimum(
            minima,
            shifted[positions[start : start + _SHINGLES_PER_BATCH]].min(0),
            out=minima,
        )
    return minima


def _compute_sketches(method: MinHash, texts: pa.Array) -> pa.Array:
    sets = list(shingle_sets(texts, method.shingle_words))
    signatures = np.array([signature(shingles, method) for shingles in sets], np.uint64)
    bands = mix64(np.arange(1, method.n_bands + 1, dtype=np.uint64))
    for coordinates in np.hsplit(signatures, method.band_size):
        bands = mix64(bands ^ coordinates)
    return as_struct(
        n_shingles=np.array([len(shingles) for shingles in sets]),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        ),
        bands=matrix_to_list_array(bands.view(np.int64)),
    )


def _shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    sets = [shingles.view(np.int64) for shingles in shingle_sets(texts, width)]
    return pa.array(sets, pa.list_(pa.int64()))


def _link_tiles(method: MinHash, tiles: pa.Array) -> pa.Array:
    """Link each tile member to the first member of its connected component in that tile."""
    nodes, texts = tiles.flatten().flatten()
    sets = shingle_sets(texts, method.shingle_words)
    lengths = tiles.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    roots = [
        start + _first_connected(list(islice(sets, length)), method.min_percent)
        for start, length in zip(offsets, lengths)
    ]
    return as_lists(
        as_struct(left_id=nodes.take(np.concatenate(roots)), right_id=nodes), offsets
    )


def _first_connected(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    sizes = np.array([len(shingles) for shingles in sets])
    thresholds = min_percent * np.add.outer(sizes, sizes)
    adjacency = (100 + min_percent) * _overlaps(sets, sizes) >= thresholds
    adjacency |= adjacency.T
    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _overlaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return a matrix with the pairwise intersection sizes above its diagonal.

    Frequent shingles are counted with a matrix product, and rare ones pair by pair.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    doc_freqs = np.diff(run_offsets(shingles))
    is_frequent = doc_freqs > max(len(sets) // 32, 1)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)

    columns = np.repeat(np.arange(is_frequent.sum()), doc_freqs[is_frequent])
    rows = set_ids[np.repeat(is_frequent, doc_freqs)]
    batch_size = _CELLS_PER_BATCH // len(sets)
    for start in range(0, is_frequent.sum(), batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    is_rare = np.repeat(~is_frequent & (doc_freqs > 1), doc_freqs)
    shingles = shingles[is_rare]
    set_ids = set_ids[is_rare]
    for lag in range(1, doc_freqs[~is_frequent].max(initial=1)):
        matches = np.flatnonzero(shingles[lag:] == shingles[:-lag])
        np.add.at(overlaps, (set_ids[matches], set_ids[matches + lag]), 1)
    return overlaps
