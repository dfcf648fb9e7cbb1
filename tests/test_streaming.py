"""Streams take late and repeated rows, and resume after a stop at any point of a batch."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType

from framelake import Library, schemas
from framelake.functions.arrow import vectorized_udf
from framelake.operators.queries import load_queries
from framelake.plans import streams, streams_sql
from framelake.storage.runs import OpenRun, list_superseded_runs
from framelake.storage.versions import list_committed_versions
from framelake.streaming.frames import (
    AppearanceLog,
    FrameIngest,
    MatchAlerts,
    IncrementalSearch,
)
from framelake.streaming.hashes import FingerprintIndex
from framelake.streaming.job import StreamJob, read_parquet_stream
from framelake.streaming.repeats import deduplicate_within_batches
from tests.support import (
    BLUE,
    RED,
    MICROS_PER_SECOND,
    assert_same_rows,
    make_solid_image,
    make_timestamp,
    explain_plan,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Lets rows land in a table's folder, runs a job until it has caught up, gives its result."""

    def run(job: StreamJob, name: str, rows: list) -> list[tuple]:
        folder = str(tmp_path / name)
        table(spark, name, rows).write.mode("append").parquet(folder)
        job.start(
            read_parquet_stream(spark, folder, schemas.TABLE_SCHEMAS[name])
        ).awaitTermination()
        return collect_sorted_rows(job.result())

    return run


@pytest.fixture(scope="module")
def red_query(spark):
    return load_queries(table(spark, "query_images", [(9, make_solid_image(RED))]))


def make_frame_row(frame_no: int, seconds: float, colour) -> tuple:
    return (
        1,
        frame_no,
        frame_no,
        int(seconds * MICROS_PER_SECOND),
        make_solid_image(colour),
        make_timestamp(),
    )


def test_thinning_keeps_the_lowest_rank_of_every_key_and_little_else(spark, configured):
    rows = spark.range(600, numPartitions=1).selectExpr(
        "id % 3 AS key", "abs(id - 150) AS rank"
    )
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        found = collect_sorted_rows(deduplicate_within_batches(rows, ["key"], "rank"))
    assert len(found) == 3 * 6
    assert found[::6] == [(0, 0), (1, 1), (2, 1)]


def find_python_plan_nodes(job: StreamJob, name: str, library: str) -> list[str]:
    """The steps of a job's stream over a table that each occupy a Python worker."""
    plan = explain_plan(job.transform(Library(job.spark, library)[name]))
    return re.findall(r"^\(\d+\) (\w*(?:Python|Arrow|Pandas)\w*)", plan, re.M)


def test_pixels_reach_python_in_small_batches(spark):
    def batch_bytes(data: pa.Array) -> pa.Array:
        return pa.repeat(data.nbytes, len(data))

    rows = spark.range(200, numPartitions=1).selectExpr(
        "binary(rpad(id, 100000, 'x')) AS data"
    )
    assert (
        max(
            collect_sorted_rows(
                rows.select(vectorized_udf(batch_bytes, LongType())("data"))
            )
        )[0]
        < 5 << 20
    )


def test_a_running_search_sends_only_pixels_through_python(
    spark, awkward, tmp_path, red_query
):
    job = IncrementalSearch(
        spark, tmp_path, Library(spark, awkward)["videos"], red_query
    )
    assert find_python_plan_nodes(job, "frames", awkward) == ["ArrowEvalPython"]


def test_a_late_frame_with_a_lower_number_takes_over_its_time(
    spark, tmp_path, deliver, red_query
):
    videos = table(spark, "videos", [(1, "v", 30 * MICROS_PER_SECOND)])
    job = IncrementalSearch(spark, tmp_path / "out", videos, red_query)
    assert deliver(job, "frames", [make_frame_row(5, 1, BLUE)]) == [(9, 1, 0, 0.0, 1)]
    assert deliver(
        job, "frames", [make_frame_row(4, 1, RED), make_frame_row(6, 1, BLUE)]
    ) == [(9, 1, MICROS_PER_SECOND, 1.0, 1)]


def test_a_late_frame_withdraws_the_best_match(spark, tmp_path, deliver, red_query):
    videos = table(spark, "videos", [(1, "v", 30 * MICROS_PER_SECOND)])
    job = IncrementalSearch(spark, tmp_path / "out", videos, red_query)
    assert deliver(job, "frames", [make_frame_row(1, 1.5, RED)]) == [
        (9, 1, 1_500_000, 1.0, 1)
    ]
    assert deliver(
        job, "frames", [make_frame_row(0, 1, BLUE), make_frame_row(1, 1.5, RED)]
    ) == [(9, 1, 0, 0.0, 1)]


def test_a_search_resumes_with_reordered_queries_but_not_with_others(
    spark, tmp_path, deliver
):
    def job(*queries):
        videos = table(spark, "videos", [(1, "v", 30 * MICROS_PER_SECOND)])
        pictures = load_queries(table(spark, "query_images", queries))
        return IncrementalSearch(spark, tmp_path / "out", videos, pictures)

    red = (1, make_solid_image(RED))
    blue = (2, make_solid_image(BLUE))
    outside_the_catalogue = [
        make_frame_row(7, 40, RED),
        (2, *make_frame_row(0, 1, RED)[1:]),
    ]
    deliver(
        job(red, blue), "frames", [make_frame_row(0, 1, RED), *outside_the_catalogue]
    )
    resumed = deliver(job(blue, red), "frames", [make_frame_row(1, 3, BLUE)])
    assert resumed == [
        (1, 1, MICROS_PER_SECOND, 1.0, 2),
        (2, 1, 3 * MICROS_PER_SECOND, 1.0, 2),
    ]
    state = spark.read.load(f"{tmp_path}/out/_checkpoint", "statestore")
    assert collect_sorted_rows(state.select("key.*")) == [(1, 0)]
    with pytest.raises(ValueError, match="other queries"):
        job(red, (2, make_solid_image(RED)))


def test_a_late_frame_joins_two_appearances(spark, tmp_path, deliver, red_query):
    job = AppearanceLog(spark, tmp_path / "out", red_query)
    assert (
        len(
            deliver(
                job, "frames", [make_frame_row(0, 27, RED), make_frame_row(2, 33, RED)]
            )
        )
        == 2
    )
    joined = deliver(
        job, "frames", [make_frame_row(1, 30, RED), make_frame_row(2, 33, RED)]
    )
    assert joined == [(9, 1, 27 * MICROS_PER_SECOND, 33 * MICROS_PER_SECOND, 3)]


@pytest.mark.parametrize("job_type", [AppearanceLog, MatchAlerts])
def test_watching_takes_one_python_worker_per_task(
    spark, awkward, tmp_path, red_query, job_type
):
    job = job_type(spark, tmp_path, red_query)
    assert find_python_plan_nodes(job, "frames", awkward) == ["ArrowEvalPython"]


def test_frames_are_stored_or_rejected_once(spark, tmp_path, deliver):
    job = FrameIngest(spark, tmp_path / "out")
    deliver(job, "frames", [make_frame_row(0, 0, RED)])
    deliver(
        job,
        "frames",
        [
            make_frame_row(0, 0, RED),
            make_frame_row(1, -1, RED),
            make_frame_row(1, -1, RED),
        ],
    )
    assert collect_sorted_rows(job.stored.read().select("frame_no", "image.data")) == [
        (0, make_solid_image(RED)["data"])
    ]
    assert collect_sorted_rows(job.rejected.read(), "frame_no", "reason") == [
        (1, "bad_time")
    ]


def test_ingesting_sends_no_frame_through_python(monkeypatch, spark, tmp_path, deliver):
    plans, write = [], OpenRun.write

    def watched(run, name, rows, **options):
        plans.append(explain_plan(rows))
        return write(run, name, rows, **options)

    monkeypatch.setattr(OpenRun, "write", watched)
    job = FrameIngest(spark, tmp_path / "out")
    deliver(job, "frames", [make_frame_row(0, 0, RED)] * 2)
    [storing] = plans
    assert not re.search(
        "Python|Arrow|Pandas", storing + explain_plan(job.transform(job.stored.read()))
    )


def test_an_older_put_that_comes_late_does_not_undo_a_delete(spark, tmp_path, deliver):
    job = FingerprintIndex(
        spark, tmp_path / "out", table(spark, "images", [(1, make_solid_image(RED))])
    )
    assert deliver(job, "image_changes", [(1, 1, "delete", make_timestamp(5))]) == []
    invalid = [(3, 1, "put", make_timestamp(6)), (4, 1, None, make_timestamp(7))]
    assert (
        deliver(
            job,
            "image_changes",
            [(2, 1, "put", make_timestamp(4), make_solid_image(RED)), *invalid],
        )
        == []
    )
    reasons = collect_sorted_rows(job.rejected.read(), "change_id", "reason")
    assert reasons == [(3, "no_image"), (4, "unknown_kind")]


def test_refreshing_the_index_takes_one_python_worker_per_task(
    spark, awkward, tmp_path
):
    job = FingerprintIndex(spark, tmp_path, table(spark, "images", []))
    assert find_python_plan_nodes(job, "image_changes", awkward) == ["ArrowEvalPython"]


SQL_BY_RESUMED_JOB = {
    streams.stream_ingest_frames: streams_sql.HOURLY_FRAME_COUNTS,
    streams.stream_search_videos: streams_sql.RUNNING_MATCHES,
    streams.stream_match_alerts: streams_sql.ALERTS,
    streams.stream_appearances: streams_sql.APPEARANCE_LOG,
    streams.stream_clip_requests: streams_sql.REQUEST_OUTCOMES,
    streams.stream_segment_files: streams_sql.SEGMENTED_UPLOADS,
    streams.sync_video_catalog: streams_sql.CURRENT_UPLOADS,
    streams.stream_hash_upserts: streams_sql.CURRENT_ASSET_HASHES,
    streams.refresh_fingerprint_index: streams_sql.REFRESHED_INDEX,
    streams.stream_image_uploads: None,
}


def test_every_stopped_stream_resumes_without_loss_or_repeat(
    monkeypatch, configured, spark, awkward, tmp_path
):
    stops = {}
    wait = OpenRun.wait
    process = StreamJob.process

    def stop_if_due(step: str, batches: str) -> None:
        if stops.get(batches) == (step, len(list_committed_versions(batches))):
            del stops[batches]
            raise RuntimeError("stopped")

    def written(run):
        wait(run)
        stop_if_due("written", str(Path(run.folder).parent))

    def committed(job, *arguments):
        process(job, *arguments)
        stop_if_due("committed", job.batches)

    def stop_and_resume(backfill):
        out = tmp_path / backfill.__name__
        batches = f"{out}/batches"
        # First the second batch is written but not committed, then committed without Spark knowing.
        for step, n_committed in (("written", 1), ("committed", 2)):
            stops[batches] = step, n_committed
            with pytest.raises(StreamingQueryException, match="stopped"):
                backfill(spark, awkward, out)
            finished = list_committed_versions(batches)
            assert len(finished) == len(list(Path(batches).glob("0*"))) == n_committed
        statement = SQL_BY_RESUMED_JOB[backfill]
        expected = (
            run_sql(statement, awkward) if statement else backfill(spark, awkward)
        )
        assert_same_rows(backfill(spark, awkward, out), expected)
        assert finished.items() < list_committed_versions(batches).items()
        assert list_superseded_runs(spark, out) == []

    monkeypatch.setattr(OpenRun, "wait", written)
    monkeypatch.setattr(StreamJob, "process", committed)
    with configured("spark.sql.shuffle.partitions", 2), ThreadPoolExecutor(5) as pool:
        list(pool.map(stop_and_resume, SQL_BY_RESUMED_JOB))
