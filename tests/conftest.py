import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from framelake import build_session
from tests import awkward_library
from tests.support import read_table_rows, write_library

# Test inputs are tiny, so tune the JVM for startup time rather than peak throughput.
_JVM_OPTIONS = """-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m
    -XX:+UseParallelGC -XX:+UseTransparentHugePages"""


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS.split()),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_library() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample libraries")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_library(
        tmp_path_factory.mktemp("awkward"), **awkward_library.make_tables()
    )


@pytest.fixture(scope="session")
def mixed_library(spark, sample_library, tmp_path_factory) -> str:
    """Write a library of the edge-case rows followed by the sample rows with their IDs offset."""

    def offset_ids(row):
        return {
            k: v + 1000 if k.endswith("_id") and v is not None else v
            for k, v in row.items()
        }

    tables = {
        name: [*rows, *map(offset_ids, read_table_rows(sample_library, name))]
        for name, rows in awkward_library.make_tables().items()
    }
    return write_library(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides a Spark session setting."""

    @contextmanager
    def override_conf(name, value):
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)

    return override_conf
