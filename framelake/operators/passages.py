"""Find the longest passage (run of frames) that each uploaded video shares with the library.

Stock footage recurs in many videos and a still scene repeats one hash, so matching frames are
never joined pairwise. Instead, each *window* of consecutive frames gets a fingerprint of its
hashes, ``name``, and windows of twice the length are fingerprinted from their halves (prefix
doubling; Karp, Miller and Rosenberg, 1972). Only fingerprints found on both sides are kept. A
passage is then built from the longest window down, following the binary digits of its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.hashes import average_hash, is_blank
from framelake.operators.frames import VIDEO_KEY, deduplicate_frames
from framelake.operators.joins import materialize_join_side
from framelake.operators.ordered import first_per_key, time_block, with_preceding_sum
from framelake.storage.scratch import materialize

_OWNER_KEY = ["uploaded", "owner"]


def find_longest_passages(
    uploaded_frames: DataFrame, library_frames: DataFrame
) -> DataFrame:
    """Return each file's longest run of hashes, if any, found in the deduplicated library frames.

    ``uploaded_frames`` holds the decoded files. Blank hashes never match. Ties are broken by
    earliest start in the file, then lowest ``video_id``, then earliest start in that video.
    """
    levels = [
        _filter_shared_windows(
            _build_single_frame_windows(uploaded_frames, library_frames)
        )
    ]
    while not (
        doubled := _filter_shared_windows(_extend_windows(levels[-1], levels[-1]))
    ).isEmpty():
        levels.append(doubled)

    longest = levels.pop()
    for windows in reversed(levels):
        longest = _longest_windows_per_file(
            longest.union(_extend_windows(longest, windows)).union(windows)
        )

    file_matches = first_per_key(
        longest.filter("uploaded"), ["owner"], ["start"]
    ).selectExpr(
        "name",
        "owner file_id",
        "length n_frames",
        "first_us file_first_us",
        "last_us file_last_us",
    )
    library_matches = first_per_key(
        longest.filter("NOT uploaded"), ["name"], ["owner", "start"]
    ).selectExpr(
        "name",
        "owner AS video_id",
        "first_us AS video_first_us",
        "last_us AS video_last_us",
    )
    return file_matches.join(library_matches, "name").drop("name")


def _name(*cols: str) -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(salt), *cols).alias(salt) for salt in "ab")
    ).alias("name")


def _build_single_frame_windows(
    uploaded_frames: DataFrame, library_frames: DataFrame
) -> DataFrame:
    deduplicated = materialize(
        deduplicate_frames(library_frames, fp=average_hash(), one=F.lit(1))
    )
    numbered = with_preceding_sum(
        deduplicated, "start", "one", VIDEO_KEY, ["ts_us"], time_block()
    )
    library_hashes = numbered.selectExpr(
        "false AS uploaded", "video_id AS owner", "start", "ts_us", "fp"
    )
    file_hashes = uploaded_frames.select(
        F.lit(True), "file_id", "frame_no", "ts_us", average_hash()
    )
    extent_cols = (
        F.expr(field)
        for field in ("1L AS length", "ts_us AS first_us", "ts_us AS last_us")
    )
    return (
        library_hashes.union(file_hashes)
        .filter(~is_blank())
        .select(*_OWNER_KEY, "start", *extent_cols, _name("fp"))
    )


def _extend_windows(windows: DataFrame, next_windows: DataFrame) -> DataFrame:
    """Concatenate each window with the one in ``next_windows`` that starts where it ends."""
    next_windows = next_windows.selectExpr(
        *_OWNER_KEY, "start AS end", "length AS more", "last_us", "name AS sequel"
    )
    with_end = windows.drop("last_us").withColumn("end", F.expr("start + length"))
    extent_cols = F.expr("length + more AS length"), "first_us", "last_us"
    joined = with_end.join(next_windows, [*_OWNER_KEY, "end"])
    return joined.select(*_OWNER_KEY, "start", *extent_cols, _name("name", "sequel"))


def _filter_shared_windows(windows: DataFrame) -> DataFrame:
    windows = materialize(windows)
    fingerprints = windows.groupBy("name").agg(
        (F.min("uploaded") < F.max("uploaded")).alias("shared")
    )
    shared = windows.join(
        materialize_join_side(fingerprints.filter("shared")), "name", "left_semi"
    )
    # The library has a few large partitions and the uploads many small ones. Without a rebalance, a
    # join converted to a broadcast coalesces adjacent partitions by count, merging the large ones.
    return materialize(
        shared.select(windows.columns).hint("rebalance", "owner", "start")
    )


def _longest_windows_per_file(windows: DataFrame) -> DataFrame:
    """Return each file's longest shared windows, along with the matching library windows."""
    windows = _filter_shared_windows(windows)
    file_windows = windows.filter("uploaded")
    max_lengths = file_windows.groupBy("owner").agg(F.max("length").alias("length"))
    file_windows = file_windows.join(max_lengths, ["owner", "length"], "left_semi")
    library_windows = windows.filter("NOT uploaded").join(
        file_windows.select("name").distinct(), "name"
    )
    return materialize(
        file_windows.unionByName(library_windows).select(windows.columns)
    )
