"""Numbered version folders that become visible to readers only once committed.

A version is written to a new folder and committed by creating an empty marker file. A failed write
removes its folder, and a killed process leaves an uncommitted folder that readers ignore. Existing
data is never deleted or overwritten, and the protocol does not need atomic folder renames, which
object stores lack. It assumes a single writer at a time.
"""

import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from framelake.storage import files

_VERSION_NAME_PATTERN = re.compile(r"\d{10}-[0-9a-f]{8}")


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])


def list_committed_versions(root: str) -> dict[int, str]:
    """Map each committed version number to its folder, in ascending order."""
    return {
        _parse_version_number(name): f"{root}/{name}"
        for name in files.list_visible_names(f"{root}/_committed")
    }


def list_outdated_versions(root: str) -> list[str]:
    """List the version folders, committed or not, that predate the latest committed version."""
    committed = list_committed_versions(root)
    latest = max(committed, default=-1)
    version_names = [
        name
        for name in files.list_visible_names(root)
        if _VERSION_NAME_PATTERN.fullmatch(name)
    ]
    folders = [
        f"{root}/{name}"
        for name in version_names
        if _parse_version_number(name) <= latest
    ]
    return [folder for folder in folders if folder != committed[latest]]


@contextmanager
def new_version(root: str, number: int) -> Iterator[str]:
    """Yield a new folder path and commit it as version ``number`` if the block succeeds."""
    with files.fresh_folder(root, f"{number:010d}") as folder:
        yield folder
    files.write_bytes(f"{root}/_committed/{posixpath.basename(folder)}", b"")


def write_once(root: str, write_fn: Callable[[str], object]) -> str:
    """Write version 0 with ``write_fn`` unless already committed, and return its folder."""
    if not list_committed_versions(root):
        with new_version(root, 0) as folder:
            write_fn(folder)
    return list_committed_versions(root)[0]
