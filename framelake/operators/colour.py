"""Histograms in long format: one row per key and non-empty bin, with the pixel count ``n``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.histograms import N_BINS

_EXPLODE_BINS_SQL = "inline(arrays_zip(histogram.bins, histogram.counts)) AS (bin, n)"


def explode_bin_counts(histograms: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode the ``histogram`` column into one row per non-empty bin."""
    return histograms.selectExpr(*key_cols, _EXPLODE_BINS_SQL)


def explode_bin_weights(
    histograms: DataFrame, key_cols: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Explode histograms with a ``weight`` min-max scaled over all bins, including empty ones."""
    with_min_max = histograms.selectExpr(
        "*",
        f"if(size(histogram.counts) < {n_bins}, 0, array_min(histogram.counts)) AS low",
        "array_max(histogram.counts) AS high",
    )
    return explode_bin_counts(with_min_max, [*key_cols, "low", "high"]).selectExpr(
        *key_cols, "bin", "n", "if(high = low, 0D, (n - low) / (high - low)) AS weight"
    )


def sum_bin_counts(histograms: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum pixel counts by key and bin."""
    return (
        explode_bin_counts(histograms, key_cols)
        .groupBy(*key_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )


def compute_bin_shares(histograms: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum pixel counts by key and bin, and add each bin's ``share`` of the key's total."""
    total = F.sum("n").over(Window.partitionBy(*key_cols))
    return sum_bin_counts(histograms, key_cols).withColumn("share", F.col("n") / total)


def sum_histograms(histograms: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate histograms into one ``histogram`` per key, with at most one entry per bin."""
    entries = F.sort_array(F.collect_list(F.struct("bin", "n"))).alias("entries")
    histogram_sql = "struct(entries.bin AS bins, entries.n AS counts) AS histogram"
    return (
        sum_bin_counts(histograms, key_cols)
        .groupBy(*key_cols)
        .agg(entries)
        .selectExpr(*key_cols, histogram_sql)
    )
