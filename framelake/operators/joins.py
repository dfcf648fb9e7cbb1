"""Join and filtering strategies that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from framelake.operators.ordered import first_per_key
from framelake.storage.scratch import materialize

BROADCAST_BYTES = 64 << 20
LISTED_IDS = 10_000

# Maximum Bloom filter size in 64-bit words. With 10 million keys, the false positive rate is 1%.
SIEVE_WORDS = 1 << 21

# Number of most frequent keys to broadcast in a lookup join. Every other key accounts for less
# than 1 / HEAVY_KEYS of the rows.
HEAVY_KEYS = 20_000

# Target maximum number of rows per key, from each side of a join, in a single task.
TILE_ROWS = 1024
TILE_KEY = ("left_tile", "right_tile")

_ROW_BYTES = "octet_length(to_json(struct(*)))"
# Payload fetches also prefilter on blocks of this many consecutive row numbers, which lets a
# Bloom filter cover far more rows.
_RUN_LENGTH = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized join side if it fits ``BROADCAST_BYTES``.

    Adaptive query execution can make the same choice, but only after it has started shuffling the
    scan on the other side, and not at all if later stages could reuse that shuffle, even when it
    is skewed.
    """
    (size_bytes,) = df.selectExpr(f"nvl(sum({_ROW_BYTES}), 0)").first()
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize a join side and broadcast it if it is small enough."""
    return broadcast_if_small(materialize(df))


def bloom_prefilter(
    df: DataFrame, build_side: DataFrame, key: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Filter ``df``, without shuffling it, to the rows whose key may be in ``build_side``.

    Uses a blocked Bloom filter, broadcast as a table of at most ``SIEVE_WORDS`` rows regardless of
    the number of keys. There are no false negatives, but false positives are possible, so follow
    it with an exact join. ``key`` holds SQL expressions whose types must match on both sides.
    With ``left_anti``, returns the rows that would otherwise be dropped.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod(shiftright({key_hash}, 24), {SIEVE_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_filter = build_side.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0"),
        how,
    )


def skew_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a materialized lookup table with one narrow row per key.

    ``count_col`` is the lookup column with each key's row count in ``df``. The most frequent keys
    use a broadcast join, so only the evenly distributed remainder is shuffled.
    """
    hot_lookup = F.broadcast(lookup.orderBy(F.desc(count_col), key).limit(HEAVY_KEYS))
    remainder = df.join(hot_lookup, key, "left_anti").join(lookup, key, how)
    return df.join(hot_lookup, key).unionByName(remainder)


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores.

    The explicit partition count stops adaptive query execution from coalescing partitions by size.
    """
    return df.repartition(get_parallelism(df.sparkSession), *key)


def tile(
    left: DataFrame, right: DataFrame, key: Sequence[str], scale: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of a many-to-many join into tiles of ``scale * TILE_ROWS`` rows per side.

    Both sides gain the ``TILE_KEY`` columns and are repartitioned by key and tile. A left and a
    right row with equal keys share exactly one tile. Each side is evaluated twice, so pass
    materialized inputs.
    """
    tagged_keys = left.select(*key, F.lit(True).alias("on_left")).union(
        right.select(*key, F.lit(False))
    )
    tile_counts = tagged_keys.groupBy(*key).agg(
        F.expr(f"ceil(count_if(on_left) / {scale * TILE_ROWS}) AS left_tiles"),
        F.expr(f"ceil(count_if(NOT on_left) / {scale * TILE_ROWS}) AS right_tiles"),
    )
    hot_keys = materialize_join_side(
        tile_counts.filter("greatest(left_tiles, right_tiles) > 1")
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            F.greatest(f"{tile_col}s", F.lit(1)) for tile_col in (salt_col, replica_col)
        )
        tiled = df.join(hot_keys, list(key), "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), n_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
        )
        return repartition_across_cores(tiled, *key, *TILE_KEY)

    return assign_tiles(left, *TILE_KEY), assign_tiles(right, *reversed(TILE_KEY))


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run an inner equi-join, splitting hot keys into tiles to limit task size (see ``tile``).

    The output can be much larger than the input, so the join is never broadcast or coalesced
    based on input size.
    """
    if has_hot_key(key, left, right):
        (left, right), key = tile(left, right, key), [*key, *TILE_KEY]
    else:
        left = repartition_across_cores(left, *key)
        right = repartition_across_cores(right, *key)
    return left.join(right.hint("merge"), list(key)).drop(*TILE_KEY)


def has_hot_key(key: Sequence[str], *tables: DataFrame) -> bool:
    """Check whether any key exceeds ``TILE_ROWS`` rows across ``tables``. Reads only key columns."""
    keys = reduce(DataFrame.union, (table.select(*key) for table in tables))
    return not keys.groupBy(*key).count().filter(f"count > {TILE_ROWS}").isEmpty()


def deduplicate_hot_keys(
    df: DataFrame, counts: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep only the first row of each key whose ``count`` exceeds ``TILE_ROWS``.

    Other rows pass through without a shuffle, apart from Bloom filter false positives.
    """
    hot_keys = materialize(counts.filter(f"count > {TILE_ROWS}"))
    if hot_keys.isEmpty():
        return df
    deduplicated = first_per_key(bloom_prefilter(df, hot_keys, key), key, order)
    return bloom_prefilter(df, hot_keys, key, "left_anti").unionByName(deduplicated)


def filter_by_ids(
    df: DataFrame, ids: DataFrame, column: str, exact: bool = False
) -> DataFrame:
    """Return the rows whose ``column`` value is in ``ids``.

    Unless ``exact`` is set, ``df`` is not shuffled and a few false positives may remain. Integer
    ids are pushed down to the Parquet scan as an IN list or a range predicate, so it can skip
    non-matching row groups and pages.
    """
    ids = ids.select(F.col(column).cast(df.schema[column].dataType)).dropna()
    if isinstance(ids.schema[column].dataType, IntegralType):
        id_values = ids.distinct().limit(LISTED_IDS + 1).toArrow()[column].to_pylist()
        if len(id_values) <= LISTED_IDS:
            return df.filter(
                f"{column} IN ({', '.join(f'{n:d}L' for n in id_values) or 'NULL'})"
            )
        df = df.filter(
            F.col(column).between(*ids.agg(F.min(column), F.max(column)).first())
        )
    df = bloom_prefilter(df, ids, [column])
    return (
        df.join(materialize_join_side(ids.distinct()), column, "left_semi")
        if exact
        else df
    )


def fetch_payload_columns(
    selected: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join the large payload columns of ``source`` onto materialized rows selected without them.

    The last key column must be a row number, and source rows with equal keys must be duplicates.
    If ``selected`` is too large to broadcast, the source is Bloom-filtered first, so few unmatched
    rows are shuffled. A few duplicates may remain, because the sink's own shuffle removes them at
    no extra cost. The source is deduplicated and the join tiled only if either side has a hot key.
    """
    row_sizes = selected.selectExpr(*key, f"{_ROW_BYTES} AS size").union(
        source.selectExpr(*key, "0")
    )
    key_stats = row_sizes.groupBy(*key).agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    size_bytes, max_rows_per_key = key_stats.selectExpr(
        "nvl(sum(size), 0)", "nvl(max(n), 0)"
    ).first()
    join_side = F.broadcast(selected)
    if size_bytes > BROADCAST_BYTES:
        block_key = [*key[:-1], f"{key[-1]} div {_RUN_LENGTH}"]
        join_side = selected
        source = bloom_prefilter(
            bloom_prefilter(source, selected, block_key), selected, key
        )
    if max_rows_per_key <= TILE_ROWS:
        return source.join(join_side, list(key))
    deduplicated = first_per_key(bloom_prefilter(source, selected, key), key, key)
    return tiled_join(materialize(deduplicated), selected, key)
