"""Streaming deduplication of narrow rows that avoids task skew from hot keys."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BooleanType

from framelake.functions.arrow import vectorized_udf


def deduplicate_within_batches(
    stream: DataFrame,
    key: Sequence[str],
    rank: str | None = None,
    **extra_columns: Column
) -> DataFrame:
    """Deduplicate each Arrow batch by key, keeping the row with the lowest ``rank``.

    Spark's stateful operators shuffle every row, so this first reduces a hot key to one row per
    batch. ``extra_columns`` are added in the same pass, so each task needs only one Python worker.
    """
    column_names = [*key, rank] if rank else list(key)

    def is_first(*columns: pa.Array) -> pa.Array:
        batch = pa.table(
            [*columns, np.arange(len(columns[0]))], [*column_names, "_row"]
        )
        groups = (batch.sort_by(rank) if rank else batch).group_by(
            list(key), use_threads=False
        )
        mask = np.zeros(len(batch), bool)
        mask[groups.aggregate([("_row", "first")])["_row_first"].to_numpy()] = True
        return pa.array(mask)

    is_first_col = vectorized_udf(is_first, BooleanType())(*column_names)
    return (
        stream.withColumns(extra_columns | {"_first": is_first_col})
        .filter("_first")
        .drop("_first")
    )


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], **extra_columns: Column
) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive, and add ``extra_columns``."""
    return deduplicate_within_batches(stream, key, **extra_columns).dropDuplicates(
        list(key)
    )
