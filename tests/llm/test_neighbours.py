"""Tests for multi-probe nearest-neighbour search against brute-force cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from framelake.llm import jobs
from framelake.llm.neighbours import (
    MultiProbe,
    exact_neighbours,
    nearest_neighbours,
    probe_sequences,
)
from framelake.operators import joins
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, read_table_rows, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def rank_by_cosine_similarity(vectors: dict, query_id: int) -> dict[int, float]:
    """Return each candidate's cosine similarity to the query, in descending order."""
    normalized = {n: np.float32(v).astype(float) for n, v in vectors.items()}
    normalized = {
        n: v / np.linalg.norm(v)
        for n, v in normalized.items()
        if len(v) == len(vectors[query_id])
    }
    scores = {
        n: float(v @ normalized[query_id])
        for n, v in normalized.items()
        if n != query_id
    }
    return dict(sorted(scores.items(), key=lambda pair: (-round(pair[1], 12), pair[0])))


def recall(results: list[tuple], vectors: dict, query_ids) -> float:
    n_hits = 0
    for query_id in query_ids:
        expected, rows = rank_by_cosine_similarity(vectors, query_id), [
            row for row in results if row[0] == query_id
        ]
        assert [row[1] for row in rows] == [1, 2, 3, 4, 5]
        assert [row[3] for row in rows] == pytest.approx(
            [expected[row[2]] for row in rows], abs=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row[3], row[2]))
        n_hits += len({row[2] for row in rows} & set(list(expected)[:5]))
    return n_hits / (5 * len(query_ids))


def test_search_has_high_recall_on_sample_embeddings(spark, sample_library):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_library, "embeddings")
    }
    results = collect_sorted_rows(jobs.search_embeddings(spark, sample_library))
    assert recall(results, vectors, [n for n in vectors if n % 50 == 0]) >= 0.9


def test_recall_holds_beyond_tuning_sample_with_tiled_skewed_bucket(monkeypatch, spark):
    monkeypatch.setattr(joins, "TILE_ROWS", 100)
    points = np.random.default_rng(0).normal(size=(1500, 32))
    points[:500] = points[0] + 0.05 * points[:500]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, VECTOR_SCHEMA, vectors.items())
    config = MultiProbe(bucket_rows=20, tuning_queries=60)
    results = collect_sorted_rows(
        nearest_neighbours(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, config)
    )
    assert recall(results, vectors, range(0, 1500, 10)) >= 0.9


@pytest.mark.parametrize("search", [nearest_neighbours, exact_neighbours])
def test_handles_ties_few_candidates_and_invalid_vectors(spark, search):
    valid_vectors = {n: [1.0, 2.0] for n in range(20, 0, -1)}
    valid_vectors |= {
        30: [1.0, 0.0, 0.0],
        31: [-1.0, 0.0, 0.0],
        32: [0.0, 1e30, 0.0],
        40: [3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=-9),
        (None, [1.0, 2.0]),
        (2, [1.0, 2.0]),
    ]
    rows = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    expected = [
        (query_id, rank, neighbour_id)
        for query_id in sorted(valid_vectors)
        for rank, neighbour_id in enumerate(
            list(rank_by_cosine_similarity(valid_vectors, query_id))[:5], 1
        )
    ]
    assert (
        collect_sorted_rows(search(rows, rows), "query_id", "rank", "vec_id")
        == expected
    )


def test_empty_input_returns_no_neighbours(spark):
    assert nearest_neighbours(*[table(spark, VECTOR_SCHEMA, [])] * 2).isEmpty()


def test_probe_sequences_are_ordered_by_hit_rate_and_prefix_stable():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 16))
    perturbed = points + rng.normal(0, 0.6, points.shape)
    queries = pa.array(points.tolist())
    neighbours = pa.array(perturbed.tolist())
    probes = probe_sequences(MultiProbe(), 5, 3**5, queries)
    assert all(len(set(sequence)) == 3**5 for sequence in probes[0])
    assert (probes[..., :20] == probe_sequences(MultiProbe(), 5, 20, queries)).all()
    hit_rates = (probes == probe_sequences(MultiProbe(), 5, 1, neighbours)).mean(
        axis=(0, 1)
    )
    assert hit_rates[0] > hit_rates[1] > hit_rates[3] > hit_rates[10] > hit_rates[200]
