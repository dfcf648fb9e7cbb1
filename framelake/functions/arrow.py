"""Conversions between Arrow columns and NumPy arrays inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


def vectorized_udf(
    function: Callable[..., pa.Array], result: DataType
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a column function that is evaluated once per row.

    Catalyst copies a deterministic call into every filter and join key that uses its result,
    which would decode the same pixels again; marking the call non-deterministic prevents that.
    """
    return F.arrow_udf(function, result).asNondeterministic()


def with_computed_fields(
    rows: DataFrame,
    visit: Callable[..., tuple],
    arguments: Sequence[str],
    fields: str,
    drop: Sequence[str] = (),
    map_rows: Callable[..., Iterable] = map,
) -> DataFrame:
    """Call ``visit`` with each row's ``arguments`` and append what it returns as ``fields`` (DDL).

    This is for work that is one call per row by nature, such as writing or probing a file. Unlike
    a UDF it is never pruned or repeated by the optimizer, so ``visit`` may have side effects.
    """
    added = DataType.fromDDL(f"struct<{fields}>")
    added_type = to_arrow_type(added)

    def visit_rows(batches):
        for batch in batches:
            results = list(
                map_rows(visit, *(batch[name].to_pylist() for name in arguments))
            )
            carried = batch.drop_columns(list(drop))
            yield pa.record_batch(
                carried.columns + pa.array(results, added_type).flatten(),
                carried.schema.names + added_type.names,
            )

    return rows.mapInArrow(visit_rows, StructType([*rows.drop(*drop).schema, *added]))


def get_binary_buffer(values: pa.Array) -> pa.Buffer:
    """The values of a binary column without nulls, back to back and not copied."""
    if not len(values):
        return pa.py_buffer(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if values.type == pa.large_binary() else np.int32
    )
    return content[offsets[values.offset] : offsets[values.offset + len(values)]]


def binary_rows(stack: np.ndarray) -> pa.Array:
    """One binary value for each entry along the first axis of a byte array."""
    rows = np.ascontiguousarray(stack, np.uint8).reshape(len(stack), -1)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)]
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def scatter_with_nulls(values: pa.Array, present: np.ndarray) -> pa.Array:
    """Put the values, in order, into the rows that are ``present``, and null into the others."""
    return values.take(pa.array(np.cumsum(present) - 1, mask=~present))


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """A column without nulls as a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def chunk_batches(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Gather a task's batches into tables, each closed as soon as it has more than ``rows``."""
    held, n_held = [], 0
    for batch in batches:
        held.append(batch)
        n_held += len(batch)
        if n_held > rows:
            yield pa.Table.from_batches(held)
            held, n_held = [], 0
    if n_held:
        yield pa.Table.from_batches(held)
