"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from framelake.plans.shared_sql import FRAME_FEATURE_CTES, TIMELINE_CTES
from framelake.schemas import TABLE_SCHEMAS

MICROS_PER_SECOND = 1_000_000
RED = (0, 0, 255)
GREEN = (0, 255, 0)
BLUE = (255, 0, 0)
BLACK, WHITE = (0, 0, 0), (255, 255, 255)

SAMPLE_HISTOGRAMS_SQL = f"""
    WITH RECURSIVE {TIMELINE_CTES}, {FRAME_FEATURE_CTES}
    FROM samples JOIN frame_bins USING (video_id, ts_us)"""


def make_timestamp(minutes: float = 0) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=float(minutes))


def image(pixels) -> dict:
    """Build an image struct from rows of grayscale, BGR or BGRA pixels."""
    pixels = np.atleast_3d(np.asarray(pixels, np.uint8))
    height, width, channels = pixels.shape
    return {
        "height": height,
        "width": width,
        "nchannels": channels,
        "data": pixels.tobytes(),
    }


def make_solid_image(colour, width: int = 4, height: int = 3) -> dict:
    return image([[colour] * width] * height)


def words(cells) -> list[int]:
    """Pack the 256 bits of a hash into signed 64-bit words."""
    return (
        np.packbits(np.asarray(cells, bool).ravel(), bitorder="little")
        .view("<i8")
        .tolist()
    )


def hamming_distance(left: list[int], right: list[int]) -> int:
    return sum(((a ^ b) % 2**64).bit_count() for a, b in zip(left, right))


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(
        DataType.fromDDL(f"struct<{TABLE_SCHEMAS.get(schema, schema)}>")
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null.

    ``schema`` is either a library table name or a DDL string.
    """
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_library(folder: Path, **tables) -> str:
    """Write the library tables as Parquet, leaving unspecified ones empty, and return the path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(library_path: str, name: str) -> list[dict]:
    return pq.read_table(f"{library_path}/{name}.parquet").to_pylist()


def run_sql(query: str, library_path: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{library_path}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, rounding floats in the sort key to keep the order stable."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in (result.select(columns) if columns else result).columns
    ]

    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(zip(*values), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, abs_tol=1e-12) if both_floats else a == b, (
                actual_row,
                expected_row,
            )
    assert len(actual_rows) == len(expected_rows)


def query_dense_histograms(
    query: str, library_path: str, *key_columns: str
) -> dict[tuple, np.ndarray]:
    """Run a query of sparse bin counts and return a 3000-bin histogram per key, in key order."""
    histograms = defaultdict(lambda: np.zeros(3000))
    for *key, bin_index, count in collect_sorted_rows(
        run_sql(query, library_path), *key_columns, "bin", "n"
    ):
        histograms[tuple(key)][bin_index] = count
    return histograms


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count rows in shuffles that include ``column``. Requires a non-AQE plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
