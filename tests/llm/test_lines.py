"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
import re

import pytest

from framelake.llm import jobs, jobs_sql, lines
from framelake.llm.lines import LineSimilarity, remove_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    replace_words,
    run_sql,
)
from tests.support import assert_same_rows, explain_plan, collect_sorted_rows


def brute_force_deduplicate(texts: list[str | None], min_percent: int) -> list[tuple]:
    seen, results = [], []
    for text in texts:
        retained_lines = []
        all_lines = (text or "").split("\n")
        for line in all_lines:
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if not words or all(
                100 * len(words & prev) < min_percent * len(words | prev)
                for prev in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        results.append(
            (text and "\n".join(retained_lines), len(all_lines) - len(retained_lines))
        )
    return results


def make_lines_near_threshold(rng: random.Random) -> list[str]:
    word_lists = [prose(rng, rng.randint(1, 9), 12) for _ in range(250)]
    for group_id, size in enumerate(
        [5, 9, 10, 18, 45, 58, 63, 64, 70, 126, 130, 300] * 3
    ):
        words = [f"u{n}" for n in rng.sample(range(2000), size)]
        for variant in range(8):
            n_dropped = rng.randint(0, size // 4)
            n_replaced = rng.randint(0, size // 6)
            word_lists.append(
                replace_words(
                    words[n_dropped:], range(n_replaced), f"{group_id}v{variant}"
                )
            )
    rng.shuffle(word_lists)
    return [rng.choice([" ", " ", "\t", "  "]).join(words) for words in word_lists]


@pytest.mark.parametrize(
    "method", [LineSimilarity(80, 12), LineSimilarity(55, 3)], ids=str
)
def test_removes_only_near_duplicates_of_earlier_lines(spark, method):
    input_lines = make_lines_near_threshold(random.Random(method.min_percent))
    texts = [
        "\n".join(input_lines[start : start + 7])
        for start in range(0, len(input_lines), 7)
    ]
    long_line = " ".join(map(str, range(20_000)))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b\r\n\n \nb  a\n",
        long_line,
        f"x {long_line}",
    ]
    rows = [(None, texts[0]), *enumerate(texts[1:], start=-3)]
    results = brute_force_deduplicate(texts, method.min_percent)
    expected = [(doc_id, *result) for (doc_id, _), result in zip(rows, results)]

    actual = remove_repeated_lines(
        make_documents(spark, rows + rows[-3:]), method
    ).toArrow()
    assert actual.column_names == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_removed_lines",
    ]
    actual = collect_sorted_rows(actual, "doc_id", "text", "n_removed_lines")
    assert sorted(actual, key=str) == sorted(expected + expected[-3:], key=str)


def test_deduplicates_large_cluster_without_udfs_or_pair_explosion(monkeypatch, spark):
    plans = []
    row_counts = []
    materialize = lines.materialize

    def materialize_spy(df):
        plans.append(explain_plan(df))
        row_counts.append((materialized := materialize(df)).count())
        return materialized

    monkeypatch.setattr(lines, "materialize", materialize_spy)
    words = [f"u{n}" for n in range(30)]
    rows = [(n, " ".join(replace_words(words, [n % 30], n))) for n in range(1500)]
    actual = remove_repeated_lines(make_documents(spark, rows), LineSimilarity(80, 12))
    assert collect_sorted_rows(actual.where("n_removed_lines = 0"), "doc_id") == [(0,)]
    assert max(row_counts) < 10 * len(rows)
    plans.append(explain_plan(actual))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_sample_corpus_deduplication_matches_reference_sql(spark, small_corpus):
    expected = run_sql(jobs_sql.TEXTS_WITHOUT_REPEATED_LINES, small_corpus)
    assert_same_rows(jobs.deduplicate_lines(spark, small_corpus), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(
        make_documents(spark, []), LineSimilarity(80, 3)
    ).isEmpty()
