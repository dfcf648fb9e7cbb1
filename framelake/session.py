"""Spark session setup: default configs for image tables and package distribution to executors."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from framelake.storage import files
from framelake.storage.scratch import new_scratch_path

# Applied only to configs that are not already set on the session.
DEFAULTS = {
    # Pixel data compresses about 20x, so file-based size estimates understate memory usage.
    # Leave broadcast decisions to adaptive query execution (AQE), which uses runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even 1 MB of compressed images is enough work to be worth parallelizing.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single frame can be megabytes, so Parquet must not buffer hundreds or thousands of rows.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "parquet.page.size.row.check.min": "4",
    # Python workers allocate arrays many times larger than the input batch of pixel data.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming queries retain keys indefinitely, so state must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These configs can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_ARCHIVE_NAME = "framelake.zip"


def build_session(
    master: str | None = None, settings: dict | None = None, for_pixels: bool = True
) -> SparkSession:
    """Get or create a session, applying ``DEFAULTS`` if ``for_pixels``. ``master`` is optional."""
    builder = SparkSession.builder.appName("framelake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    if for_pixels:
        for key, value in _missing_defaults(spark).items():
            spark.conf.set(key, value)
    return ship_package(spark)


def prepare(spark: SparkSession) -> SparkSession:
    """Return a session configured for image tables, without changing the input session's config.

    If any ``DEFAULTS`` are unset, return a cloned session that adds them to the input session's
    settings.
    """
    missing = _missing_defaults(ship_package(spark))
    return (
        _clone_session(spark, frozenset((spark.conf.getAll | missing).items()))
        if missing
        else spark
    )


def _missing_defaults(spark: SparkSession) -> dict[str, str]:
    sc, defaults = spark.sparkContext, dict(DEFAULTS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    new_session = spark.newSession()
    for key, value in settings - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def ship_package(spark: SparkSession) -> SparkSession:
    """Make this package importable on the executors without changing any config."""
    sc = spark.sparkContext
    if not any(file.endswith(f"/{_ARCHIVE_NAME}") for file in sc.listFiles):
        archive_path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        files.write_bytes(archive_path, _build_package_archive())
        sc.addPyFile(archive_path)
    return spark


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
