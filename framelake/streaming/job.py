"""Shared support for streaming jobs: file sources and exactly-once micro-batch processing."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from framelake.session import prepare
from framelake.sinks.tables import AppendOnlyTable, KeyedTable
from framelake.storage import files
from framelake.storage.runs import OpenRun, numbered_run, resolve_output_folder
from framelake.storage.versions import list_committed_versions, write_once

BACKFILL_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder, regardless of file age."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for jobs that commit each micro-batch as a numbered run in the output folder.

    Spark's checkpoint determines a batch's contents, and the run's commit marker records whether it
    was applied. Restarting on the same folder therefore resumes without data loss or duplicates.
    Jobs set no watermark, because rows must be processed however late they arrive.
    """

    # Number of bootstrap runs that the job writes before its first batch.
    initial_runs = 0
    # In ``update`` mode, a batch contains the groups that changed in an aggregating ``transform``.
    output_mode = "append"

    def __init__(self, spark: SparkSession, out: str | None):
        self.spark = prepare(spark)
        self.folder = resolve_output_folder(spark, out)
        # Batches accumulate instead of superseding each other, so store them apart from regular runs.
        self.batches = f"{self.folder}/batches"

    def pin(self, name: str, digest: str) -> None:
        """Record the digest of an input that stored results depend on, and raise if it has changed."""
        path = f"{self.folder}/_pinned/{name}"
        if not files.exists(path):
            files.write_bytes(path, digest.encode())
        if files.read_bytes(path).decode() != digest:
            raise ValueError(
                f"{self.folder} was begun with other {name}; start in a new folder"
            )

    def appended_table(self, name: str, schema: str) -> AppendOnlyTable:
        """Declare an append-only table for this job."""
        return AppendOnlyTable(self.spark, self.batches, name, schema)

    def keyed_table(self, name: str, schema: str, *key_cols: str) -> KeyedTable:
        """Declare a table for this job with one current row per key."""
        return KeyedTable(self.spark, self.batches, name, schema, key_cols)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply transformations within the streaming query, where Spark's state store is available."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        """Write a transformed batch's output. A stateful batch must be evaluated exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` options (default: ``availableNow``)."""
        writer = self.transform(stream).writeStream.foreachBatch(self.process)
        writer = writer.outputMode(self.output_mode).trigger(
            **(trigger or {"availableNow": True})
        )
        return writer.option("checkpointLocation", f"{self.folder}/_checkpoint").start()

    def backfill(
        self, table_path: str, schema: str, n_batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Process a static Parquet table in about ``n_batches`` batches, and return the result."""
        reader = self.spark.read.schema(schema)
        df = reader.parquet(table_path)
        if len(df.inputFiles()) < n_batches:
            # Batches consume whole files, so first copy the table into more, smaller files.
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / n_batches)
            )
            table_path = write_once(f"{self.folder}/_backlog", writer.parquet)
        files_per_batch = math.ceil(
            len(reader.parquet(table_path).inputFiles()) / n_batches
        )
        self.start(
            read_parquet_stream(self.spark, table_path, schema, files_per_batch)
        ).awaitTermination()
        return self.result()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a transformed batch, unless an earlier attempt already committed it."""
        run_number = self.initial_runs + batch_id
        if run_number in list_committed_versions(self.batches):
            # The output is already committed, but the batch must still run to advance the state store.
            batch.write.format("noop").mode("append").save()
        else:
            with numbered_run(self.spark, self.batches, run_number) as run:
                self.apply(batch, run)
