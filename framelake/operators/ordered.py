"""Order-dependent operations for skewed keys that are too large for one window partition.

One recording can hold a third of all frames, so nothing here runs a window over a whole key.
Rows are windowed within a *block*, an id that is non-decreasing in sort order, such as a
30-second time bucket. Only a few rows per block go into a second window over the key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_US = 30_000_000


def time_block(time_col: str = "ts_us") -> Column:
    """Return the block id of a media timestamp."""
    return F.expr(f"{time_col} div {BLOCK_US}")


def top_k_per_key(
    df: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", rank).filter(f"place <= {k}")


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_k_per_key(df, key, order, 1).drop("place")


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], sum_col: str
) -> DataFrame:
    """Return the last row per key by ``order``, with ``sum_col`` summed over all the key's rows."""
    latest = F.max(F.struct(*order, *df.drop(key, sum_col, *order).columns)).alias(
        "latest"
    )
    aggregated = df.groupBy(key).agg(latest, F.sum(sum_col).alias(sum_col))
    return aggregated.select(key, "latest.*", sum_col)


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: str,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the sum of ``value`` over the key's preceding rows. ``df`` must be materialized."""
    aggregated = _aggregate_preceding(df, F.sum, value, key, order, block)
    return aggregated.selectExpr(
        *df.columns, f"nvl(_near, 0) + nvl(_far, 0) AS {output_col}"
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: str,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the max ``value`` over the key's preceding rows, if any. ``df`` must be materialized."""
    aggregated = _aggregate_preceding(df, F.max, value, key, order, block)
    return aggregated.selectExpr(*df.columns, f"greatest(_near, _far) AS {output_col}")


def _aggregate_preceding(df, agg_func, value, key, order, block) -> DataFrame:
    """Aggregate the block's preceding rows into ``_near`` and preceding blocks into ``_far``."""
    preceding = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*key, "_block").orderBy(*order).rowsBetween(*preceding)
    )
    key_window = Window.partitionBy(*key).orderBy("_block").rowsBetween(*preceding)
    df = df.withColumn("_block", block)
    block_totals = df.groupBy(*key, "_block").agg(agg_func(value).alias("_total"))
    preceding_totals = block_totals.select(
        *key, "_block", agg_func("_total").over(key_window).alias("_far")
    )
    return df.withColumn("_near", agg_func(value).over(block_window)).join(
        preceding_totals, [*key, "_block"]
    )


def with_neighbours(
    df: DataFrame, value: str, key: Sequence[str], **offsets: int
) -> DataFrame:
    """Add a lag or lead of ``value`` in ``ts_us`` order per named offset, e.g. ``before=-1``.

    ``value`` must not be null; the result is null beyond the key's first or last row. Rows near a
    block boundary fall back to a second window that contains only the key's boundary rows.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    block_window = Window.partitionBy(*key, time_block()).orderBy("ts_us")
    is_interior = F.lag("ts_us", max_offset).over(block_window) < F.lead(
        "ts_us", max_offset
    ).over(block_window)
    in_block_cols = {
        name: F.lead(value, offset).over(block_window)
        for name, offset in offsets.items()
    }
    scope_window = Window.partitionBy(*key, "_scope").orderBy("ts_us")
    cross_block_cols = {
        name: F.coalesce(name, F.lead(value, offset).over(scope_window))
        for name, offset in offsets.items()
    }
    scoped = df.withColumns(
        {**in_block_cols, "_scope": F.when(is_interior, time_block())}
    )
    return scoped.withColumns(cross_block_cols).drop("_scope")


def group_into_runs(
    df: DataFrame,
    key: Sequence[str],
    continues_run: Callable[[WindowSpec], Column],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Group consecutive rows, in ``ts_us`` order, into runs (gaps and islands).

    A run has ``first_ts_us``, ``last_ts_us``, ``n_rows`` and the maximum of each of ``max_cols``.
    Every row starts as its own run. Given an ordered window, ``continues_run`` returns whether a
    run extends the previous one. Runs are merged within blocks first; after that only a block's
    first run can still merge with the last run of the previous block.
    """

    def merge_runs(runs: DataFrame, can_merge: Column) -> DataFrame:
        window = Window.partitionBy(*key, "_scope").orderBy("first_ts_us")
        flagged = runs.withColumn(
            "_opens", F.when(can_merge & continues_run(window), 0).otherwise(1)
        )
        numbered = flagged.withColumn("_run", F.sum("_opens").over(window))
        return numbered.groupBy(*key, "_scope", "_run").agg(
            F.min("first_ts_us").alias("first_ts_us"),
            F.max("last_ts_us").alias("last_ts_us"),
            F.sum("n_rows").alias("n_rows"),
            *(F.max(name).alias(name) for name in max_cols),
        )

    single_row_runs = df.withColumn("_scope", time_block()).selectExpr(
        *key,
        *max_cols,
        "_scope",
        "ts_us AS first_ts_us",
        "ts_us AS last_ts_us",
        "1L AS n_rows",
    )
    last_run = F.max("_run").over(Window.partitionBy(*key, "_scope"))
    is_interior = F.col("_run").between(2, last_run - 1)
    block_runs = merge_runs(single_row_runs, F.lit(True)).withColumn(
        "_scope", F.when(is_interior, F.col("_scope"))
    )
    return merge_runs(block_runs, F.col("_run") == 1).drop("_scope", "_run")


def merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    weight_col: str,
    max_gap: int = 0,
) -> DataFrame:
    """Merge a key's intervals that overlap or are within ``max_gap``, summing ``weight_col``.

    The input must be materialized and have at most a few intervals per key and start.
    """
    block = time_block(start_col)
    with_max_end = with_preceding_max(
        intervals, "_reach", end_col, key, [start_col], block
    )
    starts_interval = f"_reach IS NULL OR {start_col} > try_add(_reach, {max_gap})"
    block_window = Window.partitionBy(*key, "_block").orderBy(start_col)
    merged_start = F.max(F.expr(f"if({starts_interval}, {start_col}, NULL)")).over(
        block_window
    )
    aggregations = F.max(end_col).alias(end_col), F.sum(weight_col).alias(weight_col)
    partial_intervals = (
        with_max_end.withColumn("_block", block)
        .withColumn("_opened_at", merged_start)
        .groupBy(*key, "_block", "_opened_at")
        .agg(*aggregations)
    )
    # A partial interval with a null start extends the last interval started in an earlier block.
    last_start = F.max("_opened_at").over(Window.partitionBy(*key, "_block"))
    scope = F.when(F.col("_opened_at") < last_start, F.col("_block"))
    scope_window = Window.partitionBy(*key, "_scope").orderBy("_block", "_opened_at")
    return (
        partial_intervals.withColumn("_scope", scope)
        .withColumn(start_col, F.max("_opened_at").over(scope_window))
        .groupBy(*key, start_col)
        .agg(*aggregations)
    )
