"""Tests for the sharded suffix tree model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from framelake.llm import contexts, jobs, jobs_sql, parcels
from framelake.llm.suffix_model import (
    SuffixTreeOptions,
    score_texts,
    train_suffix_model,
)
from framelake.storage import files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_tokenize,
    prose,
    run_sql,
)
from tests.support import collect_sorted_rows, read_table_rows

COLUMNS = "doc_id", "n_tokens", "n_known", "base_score", "score"


class ReferenceSuffixTree:
    def __init__(self, texts, options: SuffixTreeOptions):
        self.options = options
        self.followers = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        min_count = options.min_count
        self.frequent = [
            c for c, total in self.totals.items() if c and total >= min_count
        ]
        informative = [
            c for c in self.frequent if self.divergence(c) >= options.min_divergence
        ]
        self.kept = {(), *(c[start:] for c in informative for start in range(len(c)))}

    def events(self, text):
        tokens = [None, *reference_tokenize(text), None]
        depth = self.options.max_depth
        return [
            (tuple(tokens[max(n - depth, 0) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def chance(self, context, token, n_held_out=0):
        counts = self.followers[context]
        total = self.totals[context] - n_held_out
        options = self.options
        count = counts[token] - n_held_out
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        backoff_weight = options.strength + options.discount * (
            len(counts) - n_held_out * (count == 0)
        )
        backoff_mass = backoff_weight * self.chance(context[1:], token, n_held_out)
        return (max(count - options.discount, 0) + backoff_mass) / (
            total + options.strength
        )

    def divergence(self, context):
        log_ratios = (
            n
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, n in self.followers[context].items()
        )
        return sum(log_ratios) / self.totals[context]

    def describe(self, text):
        def find_longest_context(history):
            return next(
                history[n:] for n in range(len(history) + 1) if history[n:] in self.kept
            )

        events = self.events(text)
        return (
            len(events),
            sum(token in self.followers[()] for _, token in events),
            sum(math.log10(self.chance((), token)) for _, token in events),
            sum(
                math.log10(self.chance(find_longest_context(history), token))
                for history, token in events
            ),
        )


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=1e-10)


@pytest.mark.parametrize("shard_tokens", [1000, 3_000_000])
def test_scores_match_reference_tree(spark, configured, shard_tokens):
    rng = random.Random(0)
    phrases = ["a b c x", "d b c y", "e c z", "Hot pair " * 6]

    def generate_text():
        return " ".join(f"{word} {rng.choice(phrases)}" for word in prose(rng, 12))

    train_texts = [*(generate_text() for _ in range(300)), *EDGE_CASE_TEXTS]
    options = SuffixTreeOptions(shard_tokens=shard_tokens)
    reference = ReferenceSuffixTree(train_texts, options)
    eval_texts = [*train_texts[-40:], *(generate_text() for _ in range(40))]
    rows = [(None, generate_text()), *enumerate(eval_texts), (99, "a"), (99, "a")]
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 40):
        model = train_suffix_model(
            make_documents(spark, enumerate(train_texts)), options
        )
        actual = collect_sorted_rows(
            score_texts(make_documents(spark, rows), model), *COLUMNS
        )

    assert {len(context) for context in reference.kept} == {0, 1, 2, 3}
    n_candidates, n_retained = model.count_contexts()
    assert n_candidates - 1 == len(reference.frequent) > len(reference.kept)
    assert n_retained == len(reference.kept)
    assert_close(actual, [(n, *reference.describe(text)) for n, text in rows])
    for context in sorted(reference.kept, key=str)[::10]:
        probabilities = (
            reference.chance(context, token)
            for token in [*reference.followers[()], b"unknown"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_retains_informative_context_despite_low_relative_frequency(spark):
    train_texts = [*["filler " * 4000] * 100, *["open sesame"] * 4]
    eval_texts = [
        "open sesame",
        "open filler",
        "filler filler filler sesame",
        "unknown",
    ]
    reference = ReferenceSuffixTree(train_texts, SuffixTreeOptions())
    model = train_suffix_model(make_documents(spark, enumerate(train_texts)))
    actual = collect_sorted_rows(
        score_texts(make_documents(spark, enumerate(eval_texts)), model), *COLUMNS
    )
    assert (b"open",) in reference.kept
    assert_close(
        actual, [(n, *reference.describe(text)) for n, text in enumerate(eval_texts)]
    )


def test_count_is_exact_for_context_rare_in_most_batches(spark, configured):
    texts = [
        " ".join(prose(random.Random(n), 300, 10**9)) + " seldom" for n in range(20)
    ]
    texts[0] += " seldom" * 119
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        tree = contexts.find_frequent_contexts(
            make_documents(spark, enumerate(texts)), 1, 0.02, 1
        )
    counts = Counter(
        word for text in texts for word in [*reference_tokenize(text), None]
    )
    min_count = 0.02 * counts.total()
    assert sorted(tree.totals[1:]) == sorted(
        n for n in counts.values() if n >= min_count
    )
    assert 139 in tree.totals


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_library):
    ids = [row["doc_id"] for row in read_table_rows(sample_library, "documents")]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 7 == 2 for n in ids]}
    )
    expected = run_sql(jobs_sql.BASE_SCORES, sample_library, folds=folds)
    actual = jobs.score_language(spark, sample_library).toArrow()
    assert_close(
        collect_sorted_rows(actual, *expected.column_names),
        collect_sorted_rows(expected),
    )
    scores = collect_sorted_rows(actual, "held_out", "base_score", "score")
    gains = [score - base_score for held_out, base_score, score in scores if held_out]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)
    assert sum(gains) > 0


def test_training_and_scoring_handle_empty_input(spark):
    model = train_suffix_model(make_documents(spark, []))
    assert collect_sorted_rows(
        score_texts(make_documents(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_texts(make_documents(spark, []), model).isEmpty()


def test_pack_compresses_sorted_integers_and_round_trips_arrays():
    rng = np.random.default_rng(0)
    arrays = {
        "places": rng.integers(0, 2, 100_000).cumsum(dtype=np.int32),
        "counts": rng.integers(0, 70_000, 5000),
        "totals": np.arange(5000) << 50,
        "keys": rng.integers(-(2**63), 2**63 - 1, 5000),
        "scores": rng.random(5000),
        "none": np.empty(0, np.int16),
    }
    assert len(parcels.pack(places=arrays["places"])) < 30_000
    unpacked = parcels.unpack([{"parcel": parcels.pack(**arrays)}] * 2)
    for name, array in arrays.items():
        np.testing.assert_array_equal(unpacked[name], np.tile(array, 2), strict=True)


def test_intermediate_files_are_deleted_before_scoring(monkeypatch, spark):
    files_by_folder = {}
    original_fresh_folder = files.fresh_folder

    @contextmanager
    def fresh_folder_spy(*args, **options):
        with original_fresh_folder(*args, **options) as folder:
            yield folder
            files_by_folder[folder] = files.list_visible_names(folder)

    monkeypatch.setattr(files, "fresh_folder", fresh_folder_spy)
    docs = make_documents(spark, [(1, "a b a b")])
    model = train_suffix_model(docs)
    [(folder, intermediate_files)] = files_by_folder.items()
    assert intermediate_files
    assert not files.exists(folder)
    assert collect_sorted_rows(score_texts(docs, model), "n_tokens", "n_known") == [
        (5, 5)
    ]
