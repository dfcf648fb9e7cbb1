"""Test that outputs are written atomically and tables reflect their committed batches."""

from types import SimpleNamespace

import pytest

from framelake import Library
from framelake.operators.stored_hashes import accepted_records
from framelake.plans import cutting, fingerprints, search, streams, timeline
from framelake.session import DEFAULTS
from framelake.sinks import tables
from framelake.storage import files
from framelake.storage.runs import (
    OpenRun,
    get_latest_run,
    new_run,
    list_superseded_runs,
)
from framelake.storage.scratch import new_scratch_path
from tests.support import collect_sorted_rows, table


class SimulatedFailure(Exception):
    pass


def test_file_writes_are_atomic(tmp_path):
    path = f"file:{tmp_path}/new folder/100%.gz"
    files.write_bytes(path, b"first")
    with pytest.raises(SimulatedFailure), files.create(path) as stream:
        stream.write(b"sec")
        raise SimulatedFailure
    assert [file.read_bytes() for file in (tmp_path / "new folder").iterdir()] == [
        b"first"
    ]


def test_run_supersedes_previous_run_only_on_success(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, tmp_path)
    with new_run(spark, tmp_path) as first_run:
        first_run.write("old", spark.range(1))
    with pytest.raises(SimulatedFailure), new_run(spark, tmp_path) as aborted_run:
        aborted_run.write("half", spark.range(2))
        raise SimulatedFailure
    with pytest.raises(Exception, match="side table"), new_run(
        spark, tmp_path
    ) as failed_run:
        failed_run.write_alongside(
            "rejects",
            spark.range(0, 1, 1, 1).selectExpr("int(raise_error('side table'))"),
        )
    assert get_latest_run(spark, tmp_path).folder == first_run.folder

    with new_run(spark, tmp_path) as second_run:
        second_run.write("new", spark.range(3))
    assert files.list_visible_names(get_latest_run(spark, tmp_path).folder) == ["new"]
    assert list_superseded_runs(spark, tmp_path) == [first_run.folder]
    assert not files.exists(aborted_run.folder)
    assert not files.exists(failed_run.folder)


def test_restart_after_failure_leaves_only_files_listed_in_manifest(
    monkeypatch, spark, awkward, tmp_path
):
    def raise_failure(run):
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(OpenRun, "wait", raise_failure)
        cutting.segment_videos(spark, awkward, tmp_path)
    cutting.segment_videos(spark, awkward, tmp_path)
    segment_paths = sorted((str(path),) for path in tmp_path.glob("*/segments/*/*"))
    assert segment_paths == collect_sorted_rows(
        get_latest_run(spark, tmp_path).read("manifest"), "path"
    )


@pytest.mark.parametrize("job", [search.search_videos, streams.stream_hash_upserts])
def test_job_does_not_modify_caller_session_config(spark, awkward, job):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", 2)
    original_conf = caller_session.conf.getAll
    result_df = job(caller_session, awkward)
    assert not result_df.isEmpty()
    assert caller_session.conf.getAll == original_conf
    assert (
        result_df.sparkSession.conf.getAll.items() >= (original_conf | DEFAULTS).items()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    monkeypatch, spark, tmp_path
):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 3)
    schema = "key int, value int"
    keyed_table, expected = (
        tables.KeyedTable(spark, str(tmp_path), "t", schema, ["key"]),
        {},
    )
    assert keyed_table.read().isEmpty()
    for batch_id, (upsert_keys, delete_keys) in enumerate(
        [([1, 2, 3], []), ([2], [1, 2]), ([], [3])] * 2
    ):
        rows = [(key, batch_id) for key in [*upsert_keys, 10 + batch_id]]
        with new_run(spark, tmp_path) as run:
            keyed_table.upsert(
                run,
                table(spark, schema, rows),
                table(spark, "key int", zip(delete_keys)),
            )
        expected = {k: v for k, v in expected.items() if k not in delete_keys} | dict(
            rows
        )
        assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())
    assert collect_sorted_rows(
        keyed_table.read(only=table(spark, "key int", [(2,), (3,)]))
    ) == [(2, 4)]


def test_validation_writes_each_frame_once_partitioned_by_verdict(
    spark, awkward, tmp_path
):
    validation_df = timeline.validate_frames(spark, awkward, tmp_path)
    run = get_latest_run(spark, tmp_path)
    frames = Library(spark, awkward)["frames"]
    valid_df, quarantined_df = (
        run.read(f"frames/verdict={name}") for name in ("kept", "quarantined")
    )
    assert valid_df.count() == validation_df.filter("status = 'kept'").count()
    statuses = {status for (status,) in collect_sorted_rows(quarantined_df, "status")}
    assert statuses == {"bad_time", "no_image", "bad_image", "same_time"}
    assert frames.subtract(
        valid_df.union(quarantined_df).select(*frames.columns)
    ).isEmpty()


def test_every_exported_encoding_imports_as_the_same_hash(spark, awkward, tmp_path):
    fingerprints.import_fingerprints(spark, awkward, tmp_path / "in")
    import_run = get_latest_run(spark, tmp_path / "in")
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(import_run.read("rejected"), "reason")
    }
    assert reasons == {"missing", "wrong_length", "bad_symbol"}

    exported_df = fingerprints.export_fingerprints(spark, awkward)
    for text_expr in ("hash_text", "hash_grid", "string(NULL)"):
        records_df = exported_df.selectExpr(
            "hash_id",
            "CAST(NULL AS array<tinyint>) hash_bits",
            f"{text_expr} hash_text",
            "hash_packed",
        )
        reimported = collect_sorted_rows(accepted_records(records_df), "hash_id", "fp")
        assert reimported == collect_sorted_rows(
            import_run.read("accepted"), "hash_id", "fp"
        )
