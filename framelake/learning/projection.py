"""PCA of histograms, used as a compact colour index.

Spark ML's PCA would build and decompose the full 3000 by 3000 covariance matrix on one machine.
Subspace iteration (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011) instead
multiplies the covariance by a thin basis, which takes one scan and one small aggregation per pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from framelake.functions.arrow import (
    matrix_to_list_array,
    column_to_numpy,
    vectorized_udf,
)
from framelake.functions.histograms import N_BINS, Histograms

N_COMPONENTS = 8

# Extra basis vectors that help the leading components converge in a few passes.
_N_OVERSAMPLES = 40
_MAX_PASSES = 200
# Stop iterating once a pass increases the explained variance by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.003


@dataclass(frozen=True)
class ColourProjection:
    """PCA model: mean bin frequencies and orthonormal components (rows) by decreasing variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_components: int = N_COMPONENTS) -> Self:
        """Fit the projection on the ``histogram`` column of a materialized DataFrame."""
        product = np.random.default_rng(0).normal(
            size=(N_BINS, n_components + _N_OVERSAMPLES)
        )
        explained_var = 0.0
        for _ in range(_MAX_PASSES):
            basis, _ = np.linalg.qr(product)
            mean, product = _mean_and_covariance_product(df, basis)
            variances, rotation = np.linalg.eigh(basis.T @ product)
            previous_var = explained_var
            explained_var = variances[-n_components:].sum()
            if explained_var - previous_var <= _CONVERGENCE_TOLERANCE * abs(
                explained_var
            ):
                return cls(mean, (basis @ rotation).T[::-1][:n_components].copy())
        raise ArithmeticError(f"the directions did not settle in {_MAX_PASSES} passes")

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load a projection from the output of ``to_table``."""
        bins = df.toArrow().sort_by("bin")
        return cls(
            column_to_numpy(bins, "mean"),
            np.array(bins["directions"].to_pylist()).T.copy(),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per bin, with its mean frequency and its weight in each component."""
        columns = np.arange(N_BINS), self.mean, matrix_to_list_array(self.directions.T)
        return spark.createDataFrame(
            pa.table(list(columns), ["bin", "mean", "directions"])
        )

    def coordinates(self, column: Column | str = "histogram") -> Column:
        """Project a histogram onto the principal components, returning an array of coordinates."""

        def project(batch: pa.Array) -> pa.Array:
            histograms = Histograms(batch)
            projected = histograms.dot(self.directions) / histograms.totals[:, None]
            return matrix_to_list_array(projected - self.directions @ self.mean)

        return vectorized_udf(project, ArrayType(DoubleType()))(column)


def _mean_and_covariance_product(
    df: DataFrame, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the normalized histograms and their covariance matrix times ``basis``."""
    names = ["share", *(f"along_{i}" for i in range(basis.shape[1]))]
    schema = ", ".join(["bin bigint", *(f"{name} double" for name in names)])
    partial_sums = df.select("histogram").mapInArrow(
        partial(_partition_sums, basis, names), schema
    )
    bin_sums = partial_sums.groupBy("bin").sum(*names).toArrow()
    sums = np.zeros((N_BINS, len(names)))
    sums[column_to_numpy(bin_sums, "bin")] = np.column_stack(bin_sums.columns[1:])
    # Each normalized histogram sums to 1, so the grand total equals the row count.
    sums /= max(round(sums[:, 0].sum()), 1)
    mean = sums[:, 0]
    return mean, sums[:, 1:] - np.outer(mean, mean @ basis)


def _partition_sums(
    basis: np.ndarray, names: list[str], batches
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((N_BINS, len(names)))
    for batch in batches:
        histograms = Histograms(batch["histogram"])
        for rows, bins, counts in histograms.blocks():
            frequencies = counts / histograms.totals[rows, None]
            sums[bins, 0] += frequencies.sum(axis=0)
            sums[bins, 1:] += frequencies.T @ (frequencies @ basis[bins])
    nonzero_bins = np.flatnonzero(sums[:, 0])
    yield pa.record_batch([nonzero_bins, *sums[nonzero_bins].T], ["bin", *names])
