"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing here lives on an executor, so losing one never loses a finished step.
"""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="framelake-", ignore_cleanup_errors=True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _get_local_temp_folder().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint folder, without creating it."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage and avoid recomputation on reuse.

    Upstream shuffle files are cleaned up immediately instead of at a later garbage collection.
    """
    conf = rows.sparkSession.conf
    _get_checkpoint_root(rows.sparkSession)
    # A query captures the session's shuffle cleanup mode when it is created.
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df_with_cleanup = rows.select("*")
        finally:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
            if previous_value is not None:
                conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return df_with_cleanup.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    rows = materialize(rows)
    return rows, rows.count()
