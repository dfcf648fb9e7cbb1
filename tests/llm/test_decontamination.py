"""Tests for spaced-seed matching against brute-force alignment. Benchmark items are synthetic."""

import random
import re
from itertools import combinations

from framelake.llm import jobs
from framelake.llm.decontamination import SpacedSeeds, find_contamination
from framelake.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    replace_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows, table

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps(doc: list[str], item: list[str]) -> bool:
    if len(item) < 8 or len(set(doc) & set(item)) < 3:
        return False
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + n < len(doc) and doc[offset + n] == w
            for n, w in enumerate(item)
        ]
        if sum(matches) >= 8:
            if any(
                sum(matches[n : n + 13]) >= min(10, len(item)) for n in range(len(item))
            ):
                return True
    return False


def test_default_masks_tolerate_any_three_substitutions():
    seeds = SpacedSeeds()
    patterns = [mask.replace("0", ".") for mask in seeds.masks]
    for positions in combinations(
        range(seeds.window), seeds.window - seeds.min_matches
    ):
        alignment = "".join("0" if n in positions else "1" for n in range(seeds.window))
        assert any(re.search(pattern, alignment) for pattern in patterns)
    assert min(map(len, seeds.masks)) <= seeds.min_item_words


def test_detected_overlaps_match_brute_force(monkeypatch, spark):
    monkeypatch.setattr(joins, "TILE_ROWS", 8)
    rng = random.Random(0)
    items = [prose(rng, n) for n in (7, 8, 9, 11, 13, 20, 30, 40)]
    texts = []
    for n in range(320):
        item = items[n % 8][rng.choice([0, 0, 3]) :]
        positions = rng.sample(range(len(item)), rng.randint(0, len(item) // 2))
        padding = [prose(rng, rng.choice([0, 2, 20])) for _ in range(2)]
        separator = rng.choice([" ", ", ", "\n", " — "])
        text = separator.join(
            [*padding[0], *replace_words(item, positions, n), *padding[1]]
        )
        texts.append(text.upper() if n % 3 else text)
    texts += [
        *EDGE_CASE_TEXTS,
        *map(" ".join, [items[4][:7], items[4][7:], ["pad"] * 9000 + items[5]]),
    ]
    rows = [(None, " ".join(items[6])), *enumerate(texts), (len(texts) - 1, texts[-1])]
    benchmark = list(
        enumerate([*map(" ".join, items), " ".join(items[5]), *EDGE_CASE_TEXTS[:5]])
    )

    duplicated_items = with_conflicting_columns(
        table(spark, ITEM_SCHEMA, benchmark * 2)
    )
    actual = find_contamination(make_documents(spark, rows), duplicated_items)
    expected = [
        (
            doc_id,
            [
                n
                for n, item in benchmark
                if overlaps(tokenize_words(text), tokenize_words(item))
            ],
        )
        for doc_id, text in rows
    ]
    assert 60 < sum(bool(ids) for _, ids in expected) < 260
    expected = [(doc_id, bool(ids), ids) for doc_id, ids in expected]
    assert collect_sorted_rows(actual, "doc_id", "contaminated", "item_ids") == expected


def test_flags_sample_documents_containing_benchmark_items(spark, sample_library):
    items = [
        " ".join(tokenize_words(row["text"]))
        for row in read_table_rows(sample_library, "benchmark")
    ]
    docs = read_table_rows(sample_library, "documents")
    texts = {row["doc_id"]: " ".join(tokenize_words(row["text"])) for row in docs}
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    actual = jobs.flag_contamination(spark, sample_library)
    assert collect_sorted_rows(actual, "doc_id", "contaminated") == expected


def test_handles_empty_inputs_and_null_item_id(spark):
    text = "one two three four five six seven eight"
    docs = make_documents(spark, [(1, text)])
    benchmark = table(spark, ITEM_SCHEMA, [(None, text)])
    assert collect_sorted_rows(find_contamination(docs, benchmark)) == [
        (1, True, [], 8)
    ]
    assert collect_sorted_rows(find_contamination(docs, benchmark.limit(0))) == [
        (1, False, [], 0)
    ]
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
