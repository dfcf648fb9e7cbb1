"""Helpers for running NumPy code on a partition in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from framelake.functions.columns import column_of
from framelake.session import ship_package

# Intermediate arrays are roughly 20 times the size of the input text.
SLICE_BYTES, SLICE_ROWS = 2 << 20, 10_000

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def split_batches(
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[Rows]:
    """Halve batches until each fits both limits or is a single row. Empty batches are dropped."""
    for batch in batches:
        if len(batch) > max_rows or len(batch) > 1 and batch.nbytes > max_bytes:
            mid = len(batch) // 2
            yield from split_batches(
                [batch.slice(0, mid), batch.slice(mid)], max_bytes, max_rows
            )
        elif len(batch):
            yield batch


def apply_batched_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF in size-limited batches; ``return_type`` is a DDL string.

    The UDF is marked non-deterministic only to stop Catalyst from re-evaluating it in every filter
    and projection that uses the result.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            yield func(*batch.flatten())

    ship_package(SparkSession.active())
    args_struct = F.struct(
        *(column_of(column).alias(f"_{i}") for i, column in enumerate(columns))
    )
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(args_struct)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column_of(text), F.lit("")))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` offsets of each run of consecutive equal rows."""
    return pairwise(run_offsets(*columns).tolist())


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binaries(data: pa.Buffer | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at byte ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_struct(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
