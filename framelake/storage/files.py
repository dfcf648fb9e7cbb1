"""Uniform file access on the driver and executors for local, HDFS and cloud paths.

Paths follow Spark's format: an optional ``scheme://authority`` followed by a plain,
unescaped path.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.S
)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so that Spark and every task resolve it to the same location."""
    path = os.fspath(path).rstrip("/")
    if _URI_PATTERN.match(path):
        return path
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"{path!r} is relative; give an absolute path on {default_fs}")
    return default_fs.rstrip("/") + path


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    uri = _URI_PATTERN.match(path)
    scheme, authority, uri_path = uri.groups("") if uri else ("file", "", path)
    filesystem, root = _get_filesystem(scheme, authority)
    return filesystem, root + uri_path


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``path`` on success.

    Each attempt uses its own hidden file, so retried and speculative tasks cannot corrupt the output.
    """
    filesystem, target_path = _resolve_path(path)
    folder = posixpath.dirname(target_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    try:
        stream = filesystem.open_output_stream(temp_path, compression=None)
    except FileNotFoundError:
        filesystem.create_dir(folder)
        stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, target_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_bytes(path: str, content: bytes) -> None:
    """Write ``content`` to ``path`` without exposing a partial file; see ``create``."""
    with create(path) as stream:
        stream.write(content)


@contextmanager
def fresh_folder(parent: str, prefix: str, keep: bool = True) -> Iterator[str]:
    """Yield an unused folder path. Delete the folder if the block fails or ``keep`` is false.

    This is the only place where the library deletes folders, so existing data is never affected.
    """
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex[:8]}"
    if exists(folder):
        raise FileExistsError(folder)
    succeeded = False
    try:
        yield folder
        succeeded = True
    finally:
        if not (succeeded and keep):
            filesystem, fs_path = _resolve_path(folder)
            with suppress(OSError):
                filesystem.delete_dir(fs_path)


def open_input(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    """Read a whole file."""
    with open_input(path) as stream:
        return stream.read()


def exists(path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def get_file_size(path: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.get_file_info(fs_path).size


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List a folder's direct children, including hidden ones."""
    filesystem, fs_path = _resolve_path(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path))


def is_remote(path: str) -> bool:
    """Return whether ``path`` is on a remote filesystem."""
    return not isinstance(_resolve_path(path)[0], fs.LocalFileSystem)


def list_visible_names(folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    filesystem, fs_path = _resolve_path(folder)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if not entry.base_name.startswith(".")
    )
