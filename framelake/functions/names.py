"""Output file names for jobs, derived from the source ``file_path``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.columns import column_of

# Maximum file name length on common file systems.
_MAX_NAME_BYTES = 255


def _base_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def segment_name() -> Column:
    """``30000000-take.mp4`` for the segment of ``take.mp4`` whose ``start_us`` is 30 s."""
    return F.concat_ws("-", "start_us", _base_name())


def clip_name() -> Column:
    """``take.output.mp4`` for ``take.mp4``, and ``take.output`` for ``take``."""
    extension = F.regexp_extract(_base_name(), r"\.[^.]*\z", 0)
    stem = F.left(_base_name(), F.length(_base_name()) - F.length(extension))
    return F.concat(stem, F.lit(".output"), extension)


def still_name(prefix: str = "video-frame-") -> Column:
    """Build a frame's file name from ``ts_us``, e.g. ``video-frame-25000000.png`` at 25 s."""
    return F.concat(F.lit(prefix), "ts_us", F.lit(".png"))


def sanitize_file_name(
    name: Column | str, folder: str, suffix_bytes: int = 0
) -> Column:
    """Sanitize a name into a single path component that is valid on the folder's file system.

    Valid names are unchanged, and illegal characters become ``~``. A name that is too long after
    reserving ``suffix_bytes`` for sidecar files has its middle replaced by a hash of the full name.
    """
    name = column_of(name).cast("string")
    illegal_chars = (
        r"[\x00/:]" if folder.startswith(("hdfs:", "viewfs:")) else r"[\x00/]"
    )
    safe = F.regexp_replace(name, rf"{illegal_chars}|\A(?=\.{{0,2}}\z)", "~")
    truncated = F.concat_ws(
        "~", F.substring(safe, 1, 32), F.md5(name), F.substring(safe, -16, 16)
    )
    return F.when(
        F.octet_length(safe) + suffix_bytes > _MAX_NAME_BYTES, truncated
    ).otherwise(safe)


def with_path(
    df: DataFrame,
    name: Column,
    folder: str,
    *subfolder_cols: str,
    suffix_bytes: int = 0,
) -> DataFrame:
    """Add ``file_name`` and its ``path`` under ``folder``, nested by ``subfolder_cols`` values.

    Each component is sanitized to prevent path traversal. ``renamed`` flags files whose name was
    changed by sanitization.
    """
    safe_name = sanitize_file_name("file_name", folder, suffix_bytes)
    path = F.concat_ws(
        "/",
        F.lit(folder),
        *(sanitize_file_name(col, folder) for col in subfolder_cols),
        safe_name,
    )
    named_df = df.withColumn("file_name", name)
    return named_df.withColumns(
        {"path": path, "renamed": safe_name != F.col("file_name")}
    )
