"""Batch job output: tables and media files that are published together.

Each run writes its own version folder. Readers use ``get_latest_run``, so a new run atomically
replaces the previous one, and a failed run removes its own folder. Superseded folders are listed
for the storage retention policy rather than deleted, since readers may still be using them.
"""

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from framelake.storage import files
from framelake.storage.scratch import new_scratch_path
from framelake.storage.versions import (
    list_committed_versions,
    new_version,
    list_outdated_versions,
)

_log = logging.getLogger(__name__)


class Run:
    """A folder of named tables and media files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of the table or media folder ``name``."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` from this run."""
        return self.spark.read.parquet(self.path(name))


class OpenRun(Run):
    """A run that is still being written."""

    def __init__(self, spark: SparkSession, folder: str, pool: ThreadPoolExecutor):
        super().__init__(spark, folder)
        self._pool = pool
        self._side_writes = []

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back, so downstream steps do not recompute it."""
        df.write.parquet(self.path(name), partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def write_alongside(self, name: str, df: DataFrame) -> None:
        """Asynchronously write a table that the job does not read back, such as rejected rows."""
        write_fn = inheritable_thread_target(self.spark)(df.write.parquet)
        self._side_writes.append(self._pool.submit(write_fn, self.path(name)))

    def wait(self) -> None:
        """Wait for the asynchronous writes, and raise if any of them failed."""
        for future in self._side_writes:
            future.result()


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return the qualified path of ``out``, or a new scratch path if ``out`` is None."""
    return (
        new_scratch_path(spark, "output")
        if out is None
        else files.qualify_path(spark, out)
    )


@contextmanager
def numbered_run(spark: SparkSession, root: str, number: int) -> Iterator[OpenRun]:
    """Open run ``number`` under ``root`` and publish it if the block succeeds."""
    with new_version(root, number) as folder, ThreadPoolExecutor() as pool:
        run = OpenRun(spark, folder, pool)
        yield run
        run.wait()


@contextmanager
def new_run(spark: SparkSession, out: str | None) -> Iterator[OpenRun]:
    """Open a run that supersedes the earlier runs in ``out`` if the block succeeds."""
    root = resolve_output_folder(spark, out)
    with numbered_run(
        spark, root, max(list_committed_versions(root), default=-1) + 1
    ) as run:
        yield run
    _log.info("Published %s", run.folder)


def get_latest_run(spark: SparkSession, out: str) -> Run:
    """Return the latest committed run in a job's output folder."""
    versions = list_committed_versions(files.qualify_path(spark, out))
    if not versions:
        raise FileNotFoundError(f"no finished run in {out}")
    return Run(spark, versions[max(versions)])


def list_superseded_runs(spark: SparkSession, out: str) -> list[str]:
    """List the folders of committed or aborted runs that the latest run supersedes."""
    return list_outdated_versions(files.qualify_path(spark, out))
