"""Compare every row of a table with every query image.

The comparison has two steps, to keep any shuffle between them small. ``colours`` reduces a
histogram to what scoring needs later; ``pair`` repeats each row per query and finishes scoring::

    queries = load_queries(query_images)
    df = images.select("image_id", queries.colours(histogram()).alias("colours"))
    queries.pair(df)  # image_id, query_id, similarity

Scores always come from one matrix product per block of queries. A single block is scored in the
first step, as its scores are smaller than a histogram; multiple blocks are scored in the second.
"""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from framelake.functions.arrow import matrix_to_list_array
from framelake.functions.columns import column_of
from framelake.functions.hashes import average_hash, hamming_distance, hash_literal
from framelake.functions.histograms import (
    HISTOGRAM,
    Histograms,
    colour_scores,
    histogram,
)
from framelake.functions.images import is_valid_image
from framelake.operators.joins import materialize_join_side
from framelake.storage import files
from framelake.storage.scratch import materialize_and_count, new_scratch_path

# Queries per block, which amounts to at most 13 MB of histograms.
BLOCK_QUERIES = 256


class Queries(ABC):
    """A set of valid query images."""

    # Data type of the column returned by ``colours``.
    colours_type: DataType

    @abstractmethod
    def colours(self, histograms: Column | str) -> Column:
        """Return the column needed for colour scoring, which must be aliased as ``colours``."""

    @abstractmethod
    def digest(self) -> str:
        """Return an order-independent digest of the query ids and images."""

    def pair(self, df: DataFrame) -> DataFrame:
        """Cross join the rows with every ``query_id``.

        A ``colours`` column is replaced by the colour score, ``similarity``, and an ``fp`` column
        by the Hamming ``distance``.
        """
        paired = self._repeat(df)
        if "colours" in df.columns:
            paired = paired.withColumn("similarity", F.expr("colours[query_no]"))
        if "fp" in df.columns:
            paired = paired.withColumn("distance", hamming_distance("fp", "query_fp"))
        return paired.drop("colours", "fp", "query_no", "query_fp")

    @abstractmethod
    def _repeat(self, df: DataFrame) -> DataFrame:
        """Repeat rows per ``query_id``, adding ``query_fp`` and ``colours`` index ``query_no``."""


class _InMemoryQueries(Queries):
    """A query set small enough to be serialized with the tasks."""

    colours_type = ArrayType(DoubleType())

    def __init__(self, queries: pa.Table, id_type: DataType):
        self._queries = queries = queries.sort_by("query_id")
        self._histograms = Histograms(queries["query_histogram"])
        self._ids = F.lit(queries["query_id"].to_pylist()).cast(ArrayType(id_type))
        hash_literals = ", ".join(map(hash_literal, queries["query_fp"].to_pylist()))
        self._hashes = F.expr(f"CAST(array({hash_literals}) AS array<array<bigint>>)")

    def colours(self, histograms: Column | str) -> Column:
        return colour_scores(histograms, self._histograms)

    def digest(self) -> str:
        return hashlib.sha256(repr(self._queries.to_pylist()).encode()).hexdigest()

    def _repeat(self, df: DataFrame) -> DataFrame:
        exploded = df.select("*", F.posexplode(self._ids).alias("query_no", "query_id"))
        return exploded.withColumn("query_fp", self._hashes[F.col("query_no")])


class _StoredQueries(Queries):
    """Query blocks in shared storage. Tasks read one at a time, so scoring needs no shuffle."""

    colours_type = HISTOGRAM

    def __init__(self, queries: DataFrame):
        self._queries, n_queries = materialize_and_count(queries)
        self._n_blocks = -(-n_queries // BLOCK_QUERIES)
        self._folder = folder = new_scratch_path(queries.sparkSession, "queries")

        def write_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("query_id")
            with files.create(f"{folder}/{block['_block'][0]}") as file:
                with pa.ipc.new_stream(file, block.schema) as stream:
                    stream.write_table(block)
            query_indices = pa.array(range(len(block)), pa.int32())
            return block.drop_columns("query_histogram").append_column(
                "query_no", query_indices
            )

        block_id = F.expr(f"int(pmod(xxhash64(query_id), {self._n_blocks}))")
        bucketed = self._queries.withColumn("_block", block_id)
        schema = StructType([*bucketed.drop("query_histogram").schema]).add(
            "query_no", "integer"
        )
        self._places = materialize_join_side(
            bucketed.groupBy("_block").applyInArrow(write_block, schema)
        )

    def colours(self, histograms: Column | str) -> Column:
        return column_of(histograms)

    def digest(self) -> str:
        return self._queries.selectExpr(
            "string(sum(CAST(xxhash64(*) AS decimal(38))))"
        ).first()[0]

    def _repeat(self, df: DataFrame) -> DataFrame:
        if "colours" in df.columns:
            schema = StructType([*df.drop("colours").schema])
            schema.add("_block", "integer").add(
                "colours", _InMemoryQueries.colours_type
            )
            df = df.mapInArrow(
                partial(_score_blocks, self._folder, self._n_blocks), schema
            )
        else:
            df = df.selectExpr(
                "*", f"explode(sequence(0, {self._n_blocks - 1})) AS _block"
            )
        return df.join(self._places, "_block").drop("_block")


def _score_blocks(folder: str, n_blocks: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        histograms = Histograms(batch["colours"])
        passthrough = batch.drop_columns("colours")
        for block_id in range(n_blocks):
            block = pa.ipc.open_stream(
                files.read_bytes(f"{folder}/{block_id}")
            ).read_all()
            scores = histograms.scores_against(Histograms(block["query_histogram"]))
            new_columns = [
                pa.repeat(pa.scalar(block_id, pa.int32()), len(batch)),
                matrix_to_list_array(scores),
            ]
            names = [*passthrough.schema.names, "_block", "colours"]
            yield pa.record_batch(passthrough.columns + new_columns, names)


def load_queries(query_images: DataFrame) -> Queries:
    """Build a query set from the valid images in a table of ``query_id`` and ``image``."""
    queries = query_images.filter(is_valid_image()).select(
        "query_id",
        histogram().alias("query_histogram"),
        average_hash().alias("query_fp"),
    )
    head = queries.limit(BLOCK_QUERIES + 1).toArrow()
    if len(head) > BLOCK_QUERIES:
        return _StoredQueries(queries)
    return _InMemoryQueries(head, queries.schema["query_id"].dataType)
