"""Shuffle named NumPy arrays between tasks as compressed payloads in a binary ``parcel`` column."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from framelake.llm.batches import as_lists, iter_runs, split_batches
from framelake.operators.joins import get_parallelism

PAYLOAD_SCHEMA = "shard int, parcel binary"

Arrays = dict[str, np.ndarray]

# Arrays shorter than this are not worth downcasting.
_DOWNCAST_THRESHOLD = 4096


def _encode_array(array: np.ndarray) -> tuple[np.ndarray, str]:
    """Downcast non-negative integers, delta-encoding if sorted; return the values and encoding."""
    if array.dtype.kind != "i" or len(array) < _DOWNCAST_THRESHOLD or array.min() < 0:
        return array, f"={array.dtype.str}"
    is_sorted = (array[1:] >= array[:-1]).all()
    values = np.diff(array, prepend=array.dtype.type(0)) if is_sorted else array
    encoding = f"{'+' if is_sorted else '='}{array.dtype.str}"
    return values.astype(np.min_scalar_type(values.max())), encoding


def _decode_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    values = batch[name].values.to_numpy()
    encoding = batch.schema.metadata[name.encode()].decode()
    values = values.astype(encoding[1:], copy=False)
    return values.cumsum(dtype=values.dtype) if encoding[0] == "+" else values


def pack(**arrays: np.ndarray) -> bytes:
    """Serialize arrays into one payload. Lengths may differ; matrices are flattened row-major."""
    columns, encodings = {}, {}
    for name, array in arrays.items():
        values, encodings[name] = _encode_array(array.ravel())
        columns[name] = as_lists(values, [0, len(values)])
    batch = pa.record_batch(columns, metadata=encodings)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(rows: Iterable[dict]) -> Arrays:
    """Deserialize the ``parcel`` column of one or more rows, concatenating arrays by name."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    pool = pa.system_memory_pool()
    batches = [
        pa.ipc.open_stream(
            row["parcel"], options=options, memory_pool=pool
        ).read_next_batch()
        for row in rows
    ]
    return {
        name: np.concatenate([_decode_array(batch, name) for batch in batches])
        for name in batches[0].column_names
    }


def split(key: str, targets: np.ndarray, **arrays: np.ndarray) -> list[dict]:
    """Partition arrays into one row per distinct target, with ``key``, ``size`` and ``parcel``."""
    if (targets[1:] < targets[:-1]).any():
        order = np.argsort(targets, kind="stable")
        targets, arrays = targets[order], {
            name: array[order] for name, array in arrays.items()
        }
    return [
        {
            key: int(targets[start]),
            "size": end - start,
            "parcel": pack(
                **{name: array[start:end] for name, array in arrays.items()}
            ),
        }
        for start, end in iter_runs(targets)
    ]


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over a task's rows as dictionaries."""
    return (row for batch in split_batches(batches) for row in batch.to_pylist())


def map_to_rows(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches; it must yield lists of row dictionaries."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema) for rows in func(batches)
        )

    return df.mapInArrow(map_partition, schema)


def map_shards(
    payloads: DataFrame,
    func: Callable,
    schema: str,
    order_by: Sequence[str] = (),
    place: str = "shard",
) -> DataFrame:
    """Apply ``func`` to each shard's id and rows, with the rows sorted by ``order_by``.

    Shards are assigned to partitions round-robin, because hash partitioning would put several of
    these few large keys in the same partition.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for shard, group in groupby(iter_rows(batches), itemgetter("shard")):
            yield from func(shard, group)

    n_partitions = get_parallelism(payloads.sparkSession)
    partitioned = payloads.repartitionById(
        n_partitions, F.expr(f"int(({place}) % {n_partitions})")
    )
    return map_to_rows(
        partitioned.sortWithinPartitions("shard", *order_by), map_partition, schema
    )
