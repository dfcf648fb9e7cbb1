"""Test join correctness with skewed keys and inputs too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from framelake.operators import joins
from tests.support import (
    assert_same_rows,
    explain_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)


@pytest.fixture
def sides(spark):
    left = spark.range(90).selectExpr("if(id < 60, 0, id) AS key", "id AS a")
    right = spark.range(120).selectExpr(
        "if(id < 40, 0, if(id < 80, 1, id)) AS key", "id AS b"
    )
    return left, right


def test_tiled_join_splits_hot_key_and_preserves_all_pairs(monkeypatch, sides):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    for side in joins.tile(*sides, ["key"]):
        assert (
            side.groupBy("key", *joins.TILE_KEY).count().agg(F.max("count")).first()[0]
            <= 20
        )
    assert_same_rows(joins.tiled_join(*sides, ["key"]), sides[0].join(sides[1], "key"))


def test_join_side_is_broadcast_only_below_threshold(monkeypatch, sides):
    left, right = sides
    assert "BroadcastHashJoin" in explain_plan(
        left.join(joins.materialize_join_side(right), "key")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert "Broadcast" not in explain_plan(
        left.join(joins.materialize_join_side(right), "key")
    )


def test_payload_fetch_deduplicates_hot_source_keys(monkeypatch, sides):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    requested = sides[0]
    source = sides[1].selectExpr("key", "-key AS payload")
    actual = joins.fetch_payload_columns(requested, source, ["key"])
    assert_same_rows(actual, source.distinct().join(requested, "key"))


@pytest.mark.parametrize("listed_ids", [1, 100])
def test_id_filter_is_pushed_down_regardless_of_id_count(
    monkeypatch, spark, tmp_path, listed_ids
):
    monkeypatch.setattr(joins, "LISTED_IDS", listed_ids)
    spark.range(9).write.parquet(path := str(tmp_path / "rows"))
    df = spark.read.parquet(path)
    ids = spark.range(3).selectExpr("int(nullif(3 * id, 0)) id")
    assert collect_sorted_rows(actual := joins.filter_by_ids(df, ids, "id")) == [
        (3,),
        (6,),
    ]
    assert re.search(r"In\(id, \[3,6]|LessThanOrEqual\(id,6", explain_plan(actual))
    assert joins.filter_by_ids(df, ids.limit(0), "id").isEmpty()


def test_saturated_bloom_filter_has_false_positives_but_no_false_negatives(
    monkeypatch, spark
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 16)
    monkeypatch.setattr(joins, "LISTED_IDS", 1)
    df = spark.range(2000)
    ids = spark.range(0, 2000, 10)
    passed, dropped = (
        collect_sorted_rows(joins.bloom_prefilter(df, ids, ["id"], how))
        for how in ("semi", "anti")
    )
    assert set(collect_sorted_rows(ids)) < set(passed)
    assert sorted(passed + dropped) == collect_sorted_rows(df)
    assert_same_rows(joins.filter_by_ids(df, ids, "id", exact=True), ids)


def test_only_requested_rows_are_shuffled_above_broadcast_threshold(
    monkeypatch, configured, spark
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    source = spark.range(50_000).selectExpr(
        "id % 7 video_id", "id frame_no", "rand() pixels"
    )
    requested = source.drop("pixels").filter("frame_no % 500 = 0")
    with configured("spark.sql.adaptive.enabled", False):
        assert (
            count_shuffled_rows(
                joins.fetch_payload_columns(requested, source, requested.columns),
                "pixels",
            )
            == 100
        )


def test_skew_lookup_join_does_not_shuffle_hot_keys(monkeypatch, configured, sides):
    monkeypatch.setattr(joins, "HEAVY_KEYS", 2)
    df = sides[1].withColumn("payload", F.rand(0))
    counts = df.filter("b < 110").groupBy("key").count()
    with configured("spark.sql.adaptive.enabled", False):
        actual = joins.skew_lookup_join(df, counts, "key", "count", "left")
        assert count_shuffled_rows(actual, "payload") == 40
        assert_same_rows(actual, df.join(counts, "key", "left"))
