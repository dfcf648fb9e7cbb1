"""Tests for MinHash near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from framelake.llm import jobs, jobs_sql, minhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_tokenize,
    prose,
    replace_words,
    run_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    words = [reference_tokenize(text) for _, text in rows]
    shingles = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1)) if w} for w in words
    ]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], len(s), min_id, min_id == row[0])
        for row, s, min_id in zip(rows, shingles, component_ids)
    ]


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record the number of texts that each pass sends to tiles for verification."""
    counts, original_verify = [], minhash._verify

    def verify_spy(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_verify(assignments_df, *args)

    monkeypatch.setattr(minhash, "_verify", verify_spy)
    return counts


def test_groups_match_brute_force_for_chains_skew_and_edge_cases(
    monkeypatch, spark, texts_sent
):
    monkeypatch.setattr(minhash, "TILE_DOCUMENTS", 20)
    rng = random.Random(0)
    base_words, template, chain_words = (prose(rng, n, 10**6) for n in (120, 100, 400))
    texts = [
        replace_words(base_words, rng.sample(range(120), 2), n) for n in range(150)
    ] + [base_words]
    # At 0.71 similarity these skew the buckets; only those with their own near-duplicate are linked.
    texts += [
        template + [f"own{n % 140}x{m}" for m in range(20 - n // 140)]
        for n in range(150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    for n in range(20):
        words = [f"edge{n}x{m}" for m in range(44)]
        texts += [words, words[: 33 + n % 2]]
    rng.shuffle(texts)
    rows = list(
        enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-5)
    )
    long_text = " ".join(prose(rng, 30_000))
    rows += [rows[0], (None, rows[1][1]), (None, "no id"), (9999, long_text)]

    actual = collect_sorted_rows(
        minhash.find_near_duplicates(make_documents(spark, rows))
    )
    assert sorted(actual, key=str) == sorted(brute_force_groups(rows), key=str)
    assert len(texts_sent) == 2
    assert sum(texts_sent) < 8 * len(rows)


def test_finds_edges_between_clusters_in_skewed_bucket(monkeypatch, spark):
    monkeypatch.setattr(minhash, "TILE_DOCUMENTS", 4)
    rng = random.Random(1)
    template = prose(rng, 150, 10**6)
    chain_words = prose(rng, 900, 10**6)
    starts = [start for start in range(0, 800, 20) if start % 180]
    rows = [(n, " ".join(template + chain_words[n : n + 60])) for n in starts]
    groups_df = minhash.find_near_duplicates(
        make_documents(spark, rows), minhash.MinHash(band_size=1)
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(rows)


def test_sample_corpus_groups_match_reference_sql(spark, small_corpus):
    expected = run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, small_corpus)
    assert_same_rows(jobs.group_near_duplicates(spark, small_corpus), expected)


def test_empty_input_returns_no_groups(spark):
    assert minhash.find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_signature_is_minimum_per_circular_shift():
    config = minhash.MinHash()
    first_perm, shifted = minhash._permutations(config.seed, 240)
    second_perm, size = shifted[:, 0], len(first_perm)
    assert np.bincount(first_perm).max() == np.bincount(second_perm).max() == 1
    shingles = np.array([5, 2**63 + 9, first_perm.argmax()], np.uint64)
    expected = [
        second_perm[(first_perm[shingles % size] + shift) % size].min()
        for shift in range(240)
    ]
    assert minhash.signature(shingles, config).tolist() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    elements = np.random.default_rng(0).integers(2**63, size=(50, 800), dtype=np.uint64)
    config = minhash.MinHash()
    pairs = [
        [minhash.signature(subset, config) for subset in (e[:700], e[100:])]
        for e in elements
    ]
    assert np.mean([left == right for left, right in pairs]) == pytest.approx(
        0.75, abs=0.02
    )
