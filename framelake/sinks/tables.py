"""Parquet tables that are updated incrementally in batches.

Each batch is one numbered run (see ``storage.runs``) that holds its changes to all of a job's
tables. The changes are therefore committed atomically and exactly once, even if it is replayed.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.operators.joins import filter_by_ids
from framelake.operators.ordered import first_per_key
from framelake.storage import files
from framelake.storage.runs import OpenRun
from framelake.storage.versions import list_committed_versions

# Batches between full snapshots of a keyed table. Bounds the number of runs merged on read.
SNAPSHOT_EVERY = 32


def _read_runs(
    spark: SparkSession, schema: str, runs: Sequence[str], name: str
) -> DataFrame:
    folders = [f"{run}/{name}" for run in runs]
    with ThreadPoolExecutor() as pool:
        folders = list(compress(folders, pool.map(files.exists, folders)))
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


class AppendOnlyTable:
    """A table of the rows appended by all committed batches."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        self._spark = spark
        self._root = root
        self._name = name
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        runs = list(list_committed_versions(self._root).values())
        return _read_runs(self._spark, self._schema, runs, self._name)

    def append(self, run: OpenRun, df: DataFrame) -> None:
        """Append the rows of ``df`` as part of ``run``."""
        run.write_alongside(self._name, df)


class KeyedTable:
    """A merge-on-read table with one current row per key. Each batch writes only changed rows.

    Files are sorted by a hash of the first key column, so looking up a batch's keys can skip most
    of the stored data.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, schema: str, key: Sequence[str]
    ):
        self._spark = spark
        self._root = root
        self._name = name
        self._key = list(key)
        self._schema = f"{schema}, _version int, _removed boolean, _lookup bigint"
        self._lookup = F.xxhash64(key[0]).alias("_lookup")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to match ``only`` on the first key column."""
        runs = list(list_committed_versions(self._root).values())
        runs = runs[(len(runs) - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY :]
        row_versions = _read_runs(self._spark, self._schema, runs, self._name)
        if runs and only is not None:
            row_versions = filter_by_ids(
                row_versions, only.select(self._lookup), "_lookup", exact=True
            )
        return self._current(row_versions).drop("_version", "_removed", "_lookup")

    def upsert(
        self, run: OpenRun, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``. Every batch must call this once."""
        version = len(list_committed_versions(self._root))
        changes = df.selectExpr("*", f"{version} AS _version", "false AS _removed")
        if removed is not None:
            tombstones = removed.selectExpr(
                *self._key, f"{version} AS _version", "true AS _removed"
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if version and version % SNAPSHOT_EVERY == 0:
            existing_rows = self.read().selectExpr(
                "*", f"{version - 1} AS _version", "false AS _removed"
            )
            changes = self._current(changes.unionByName(existing_rows))
        hashed_changes = changes.select("*", self._lookup)
        run.write_alongside(self._name, hashed_changes.sortWithinPartitions("_lookup"))

    def merge(
        self, run: OpenRun, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``df`` with the current rows for its keys, apply ``combine`` and upsert."""
        self.upsert(run, combine(df.unionByName(self.read(only=df))))

    def _current(self, row_versions: DataFrame) -> DataFrame:
        latest = first_per_key(
            row_versions, self._key, [F.desc("_version"), "_removed"]
        )
        return latest.filter("NOT _removed")
