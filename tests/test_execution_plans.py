"""Test the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from framelake import Library
from framelake.functions.hashes import is_blank
from framelake.operators import cutting, passages, ranges, search
from framelake.operators import frames as frame_rules
from framelake.operators.queries import load_queries
from framelake.operators.stored_hashes import accepted_records
from framelake.plans import fingerprints, pictures, timeline
from framelake.plans import search as search_jobs
from framelake.storage.scratch import materialize
from tests.support import (
    RED,
    make_solid_image,
    explain_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
)


def find_plan_nodes(df, operator: str) -> list[str]:
    """Return the explain output for each plan node that matches the given operator."""
    return re.findall(
        rf"^\(\d+\) {operator}\b.*?(?=\n\n)", explain_plan(df), re.M | re.S
    )


def test_search_extracts_features_without_shuffling_pixels(spark, awkward):
    tables = Library(spark, awkward)
    queries = load_queries(tables["query_images"])
    matches = search.search_videos(tables["videos"], tables["frames"], queries)
    [scan] = [
        scan for scan in find_plan_nodes(matches, "Scan") if "frames.parquet" in scan
    ]
    assert "origin" not in scan
    assert len(find_plan_nodes(matches, "ArrowEvalPython")) == 1
    assert not any(
        "image#" in shuffle for shuffle in find_plan_nodes(matches, "Exchange")
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition", explain_plan(matches))


def test_sampling_stays_in_the_jvm_and_shuffles_no_pixels(spark, awkward):
    samples = timeline.sample_frames(spark, awkward)
    assert not re.search("Python|Arrow", explain_plan(samples))
    assert not any(
        "image#" in shuffle for shuffle in find_plan_nodes(samples, "Exchange")
    )


def test_segmenting_shuffles_pixels_once_even_with_many_null_timestamps(
    spark, awkward, tmp_path
):
    tables = Library(spark, awkward)
    null_ts_frames = table(
        spark,
        "frames",
        [(1, 1000 + n, 0, None, make_solid_image(RED)) for n in range(2000)],
    )
    videos = tables["videos"]
    audio = tables["audio_frames"]
    frames = tables["frames"].union(null_ts_frames)
    for manifest in (
        cutting.segment_videos(videos, frames, str(tmp_path)),
        cutting.segment_with_audio(videos, frames, audio, str(tmp_path)),
    ):
        assert (
            sum(
                "image#" in shuffle for shuffle in find_plan_nodes(manifest, "Exchange")
            )
            == 1
        )


def test_time_range_pushes_down_filters_and_prunes_columns(spark, awkward):
    range_scan, closing_frame_scan = find_plan_nodes(
        timeline.time_range(spark, awkward), "Scan parquet"
    )
    assert "GreaterThanOrEqual(ts_us,25000000)" in range_scan
    assert "LessThan(ts_us,35000000)" in range_scan
    assert "In(ts_us" in closing_frame_scan
    assert not re.search("decoded_at|origin", range_scan + closing_frame_scan)


def test_validation_shuffles_pixels_only_for_duplicate_frames(
    monkeypatch, configured, spark
):
    monkeypatch.setattr(frame_rules, "materialize", lambda df: df)
    rows = [(1, n, n, n if n % 3 else None, make_solid_image(RED)) for n in range(300)]
    with configured("spark.sql.adaptive.enabled", False):
        classified = frame_rules.classify_frames(
            table(spark, "frames", rows + rows[:4])
        )
        assert (
            4
            <= count_shuffled_rows(classified, "first")
            + count_shuffled_rows(classified, "image")
            <= 24
        )


def test_windows_are_never_partitioned_by_video_id_alone(spark, awkward):
    windows = find_plan_nodes(timeline.static_stretches(spark, awkward), "Window")
    assert windows
    assert not any(re.search(r"\], \[video_id#\d+L\]", window) for window in windows)


@pytest.mark.parametrize(
    "job", [fingerprints.audit_fingerprints, fingerprints.compare_fingerprints]
)
def test_stored_hashes_never_leave_the_jvm(spark, awkward, job):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", explain_plan(job(spark, awkward))
    )


@pytest.mark.parametrize(
    "job", [pictures.video_histograms, search_jobs.find_appearances]
)
def test_samples_are_never_shuffled_by_video_id_alone(spark, awkward, job):
    shuffles = find_plan_nodes(job(spark, awkward), "Exchange")
    shuffles = [node for node in shuffles if re.search("ts_us#|frame_no#", node)]
    assert shuffles
    assert not any(
        re.search(r"hashpartitioning\(video_id#\d+L, \d+\)", node) for node in shuffles
    )


def test_filtering_imported_hashes_does_not_reparse_them(spark, awkward):
    accepted = accepted_records(Library(spark, awkward)["stored_hashes"])
    assert (
        explain_plan(accepted.filter(~is_blank())).count("regexp_replace(hash_text")
        == 1
    )


def test_many_small_upload_partitions_do_not_skew_library_rows(spark):
    def make_windows(uploaded: bool, n_rows: int, n_partitions: int):
        columns = f"{uploaded} AS uploaded", "id div 100 AS owner", "id % 100 AS start"
        hash_expr = "struct(xxhash64(id % 100) AS a) AS name"
        return spark.range(n_rows, numPartitions=n_partitions).selectExpr(
            *columns, hash_expr
        )

    shared = passages._filter_shared_windows(
        make_windows(False, 200_000, 4).union(make_windows(True, 100, 40))
    )
    partition_sizes = [
        n
        for (n,) in collect_sorted_rows(
            shared.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 200_100
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_clip_range_join_uses_chunks_instead_of_individual_rows(monkeypatch, spark):
    input_counts = []
    original_assign_ranges = ranges.assign_ranges

    def assign_ranges_spy(df, *args):
        input_counts.append(df.count())
        return original_assign_ranges(df, *args)

    monkeypatch.setattr(ranges, "assign_ranges", assign_ranges_spy)
    frames = spark.range(1000).selectExpr(
        "1L video_id", "id * 40000 ts_us", "id frame_no", "id seq"
    )
    interleaved = materialize(
        ranges.interleave(frames, table(spark, "audio_frames", []))
    )
    requests = table(spark, "clip_requests", [(1, 1, 7_900_000, 15_970_000)])
    for include_closing, last_row_no in ((True, 400), (False, 399)):
        clip_rows = ranges.assign_interleaved(interleaved, requests, include_closing)
        assert collect_sorted_rows(clip_rows, "row_no") == [
            (n,) for n in range(198, last_row_no + 1)
        ]
    assert input_counts == [5, 5]
