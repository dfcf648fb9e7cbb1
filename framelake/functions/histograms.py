"""Hue-saturation histograms and the colour score used to compare them.

A histogram is a sparse struct of its non-empty ``bins``, in ascending order, and their pixel
``counts``. The colour score of two histograms is their Pearson correlation over all bins, including
empty ones, or 1 if either is constant. It is scale-invariant, so counts need no normalization.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from framelake.functions import pixels
from framelake.functions.arrow import (
    matrix_to_list_array,
    vectorized_udf,
    scatter_with_nulls,
)
from framelake.functions.columns import column_of
from framelake.functions.images import STACK_PIXELS, map_images

HUE_BINS = 50
SATURATION_BINS = 60
N_BINS = HUE_BINS * SATURATION_BINS

PROFILE_SHAPE = (10, 6)
PROFILE_SIZE = PROFILE_SHAPE[0] * PROFILE_SHAPE[1]

# Rank and threshold scores at nine decimal places so floating-point error does not affect results.
_SCORE_SCALE = 10**9

# Above this many vectors, a blockwise dense matrix product is faster than the sparse one.
_FEW_VECTORS = 16
_BLOCK_ROWS = 256

HISTOGRAM = (
    StructType()
    .add("bins", ArrayType(IntegerType()))
    .add("counts", ArrayType(LongType()))
)


class Histograms:
    """A batch of histograms stored as a sparse matrix, with one row per non-null histogram."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, n_bins: int = N_BINS):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        bins, counts = column.drop_null().flatten()
        self.n_bins = n_bins
        self.lengths = bins.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bins = bins.flatten().to_numpy().astype(np.intp)
        self.counts = counts.flatten().to_numpy().astype(np.float64)
        self.totals = self.row_sums(self.counts)
        self.spreads = n_bins * self.row_sums(self.counts**2) - self.totals**2

    def __len__(self) -> int:
        return len(self.lengths)

    def entry_rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries``, which has one value per stored count, by row."""
        return np.add.reduceat(entries, self.starts)

    def dense(self) -> np.ndarray:
        """Return the counts as a dense matrix, with zeros for empty bins."""
        matrix = np.zeros((len(self), self.n_bins))
        matrix[self.entry_rows(), self.bins] = self.counts
        return matrix

    def dot(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of every histogram (rows) with every dense vector (columns)."""
        products = np.empty((len(self), len(vectors)))
        if len(vectors) <= _FEW_VECTORS:
            for column, vector in enumerate(vectors):
                products[:, column] = self.row_sums(
                    self.counts * vector.take(self.bins)
                )
        else:
            transposed = np.ascontiguousarray(vectors.T)
            for rows, bins, counts in self.blocks():
                products[rows] = (
                    counts.astype(vectors.dtype, copy=False) @ transposed[bins]
                )
        return products

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, non-empty bins, dense counts for those bins) for each block of rows."""
        entry_rows = self.entry_rows()
        for start in range(0, len(self), _BLOCK_ROWS):
            stop = min(start + _BLOCK_ROWS, len(self))
            entries = slice(*np.searchsorted(entry_rows, [start, stop]))
            bin_mask = np.bincount(self.bins[entries], minlength=self.n_bins) > 0
            counts = np.zeros((stop - start, bin_mask.sum()))
            columns = (np.cumsum(bin_mask) - 1)[self.bins[entries]]
            counts[entry_rows[entries] - start, columns] = self.counts[entries]
            yield slice(start, stop), np.flatnonzero(bin_mask), counts

    def scores_against(self, other: "Histograms") -> np.ndarray:
        """Compute pairwise colour scores between this batch (rows) and ``other`` (columns)."""
        covariances = self.n_bins * self.dot(other.dense()) - np.outer(
            self.totals, other.totals
        )
        return _correlation(covariances, np.outer(self.spreads, other.spreads))

    def scores_by_row(self, other: "Histograms") -> np.ndarray:
        """Compute the colour score of each histogram against the same row of ``other``."""
        keys, other_keys = (
            side.entry_rows() * self.n_bins + side.bins for side in (self, other)
        )
        pos = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
        products = self.row_sums(
            self.counts * other.counts[pos] * (other_keys[pos] == keys)
        )
        covariances = self.n_bins * products - self.totals * other.totals
        return _correlation(covariances, self.spreads * other.spreads)


def _correlation(covariances: np.ndarray, var_products: np.ndarray) -> np.ndarray:
    scores = np.ones_like(covariances)
    np.divide(
        covariances,
        np.sqrt(np.maximum(var_products, 0)),
        out=scores,
        where=var_products > 0,
    )
    return scores.clip(-1, 1)


@lru_cache(maxsize=2)
def _bin_table(hue_bins: int, saturation_bins: int) -> np.ndarray:
    """Build a lookup table from 24-bit colour code to bin, cached per worker process."""
    hues = np.arange(pixels.HUE_LEVELS)
    saturations = np.arange(pixels.SATURATION_LEVELS)
    hue_offsets = hues * hue_bins // len(hues) * saturation_bins
    saturation_offsets = saturations * saturation_bins // len(saturations)
    table = np.empty((256, 256, 256), np.uint16)
    colours = np.empty((256, 256, 3), np.uint8)
    colours[..., 1], colours[..., 0] = np.mgrid[:256, :256]
    for red in range(256):
        colours[..., 2] = red
        hue, saturation, _ = pixels.hsv(colours)
        table[red] = hue_offsets.take(hue) + saturation_offsets.take(saturation)
    return table.ravel()


def _count_bins_small(stack: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return offsets, bins and counts for small images by run-length encoding their sorted bins."""
    bins = (
        table.take(pixels.pack_colours(stack)).astype(np.int32).reshape(len(stack), -1)
    )
    bins.sort(axis=1)
    n_pixels, bins = bins.shape[1], bins.ravel()
    is_run_start = np.ones(len(bins) + 1, bool)
    np.not_equal(bins[1:], bins[:-1], out=is_run_start[1:-1])
    is_run_start[::n_pixels] = True
    run_boundaries = np.flatnonzero(is_run_start)
    offsets = np.searchsorted(run_boundaries, np.arange(len(stack) + 1) * n_pixels)
    return offsets, bins.take(run_boundaries[:-1]), np.diff(run_boundaries)


def _count_bins_large(stack: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return offsets, bins and counts for a single large image, processed in chunks of rows."""
    (image,) = stack
    counts = np.zeros(pixels.HUE_LEVELS * pixels.SATURATION_LEVELS, np.int64)
    step = max(1, STACK_PIXELS // image.shape[1])
    for start in range(0, len(image), step):
        chunk_counts = np.bincount(
            table.take(pixels.pack_colours(image[start : start + step]))
        )
        counts[: len(chunk_counts)] += chunk_counts
    bins = np.flatnonzero(counts)
    return np.array([0, len(bins)]), bins.astype(np.int32), counts[bins]


def histogram(
    image: Column | str = "image",
    hue_bins: int = HUE_BINS,
    saturation_bins: int = SATURATION_BINS,
) -> Column:
    """Count an image's pixels by hue and saturation, ignoring brightness and alpha."""
    if not (
        0 < hue_bins <= pixels.HUE_LEVELS
        and 0 < saturation_bins <= pixels.SATURATION_LEVELS
    ):
        raise ValueError("there must be 1 to 180 hue bins and 1 to 256 saturation bins")

    def compute(stack):
        count_bins = _count_bins_large if len(stack) == 1 else _count_bins_small
        offsets, *fields = count_bins(stack, _bin_table(hue_bins, saturation_bins))
        lists = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), field)
            for field in fields
        ]
        return pa.StructArray.from_arrays(lists, HISTOGRAM.names)

    return map_images(image, compute, HISTOGRAM)


def colour_score(
    left: Column | str, right: Column | str, n_bins: int = N_BINS
) -> Column:
    """Return the colour score (-1 to 1) of two histogram columns, or null if either is null."""

    def correlate(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
        valid_mask = np.logical_and(left_array.is_valid(), right_array.is_valid())
        lhs, rhs = (
            Histograms(arr.filter(valid_mask), n_bins)
            for arr in (left_array, right_array)
        )
        return scatter_with_nulls(pa.array(lhs.scores_by_row(rhs)), valid_mask)

    return vectorized_udf(correlate, DoubleType())(left, right)


def colour_scores(column: Column | str, references: Histograms) -> Column:
    """Return an array of each histogram's colour scores against a small set of references."""

    def correlate(histograms: pa.Array) -> pa.Array:
        scores = Histograms(histograms, references.n_bins).scores_against(references)
        return scatter_with_nulls(
            matrix_to_list_array(scores), np.asarray(histograms.is_valid())
        )

    return vectorized_udf(correlate, ArrayType(DoubleType()))(column)


def colour_profile(column: Column | str = "histogram") -> Column:
    """Pool a non-null histogram into 10 hue by 6 saturation bins, normalized to sum to 1."""
    hue, saturation = np.divmod(np.arange(N_BINS), SATURATION_BINS)
    n_hues, n_sats = PROFILE_SHAPE
    profile_bins = (
        hue * n_hues // HUE_BINS * n_sats + saturation * n_sats // SATURATION_BINS
    )

    def pool(histograms: pa.Array) -> pa.Array:
        batch = Histograms(histograms)
        counts = np.zeros((len(batch), PROFILE_SIZE))
        np.add.at(counts, (batch.entry_rows(), profile_bins[batch.bins]), batch.counts)
        return matrix_to_list_array(counts / batch.totals[:, None])

    return vectorized_udf(pool, ArrayType(DoubleType()))(column)


def quantize_score(score: Column | str = "similarity") -> Column:
    """Scale a score by 10**9 and round it to an integer for ranking."""
    return F.floor(column_of(score) * _SCORE_SCALE + 0.5)


def meets_threshold(limit: float, score: Column | str = "similarity") -> Column:
    """Check whether a score is at least ``limit``, compared at nine decimal places."""
    return quantize_score(score) >= round(limit * _SCORE_SCALE)


def format_histogram(column: Column | str = "histogram") -> Column:
    """Format a histogram as ``bin:count`` pairs, such as ``0:12,59:180``."""
    hist = column_of(column)
    entries = F.zip_with(
        hist["bins"], hist["counts"], lambda b, n: F.concat_ws(":", b, n)
    )
    return F.array_join(entries, ",")
