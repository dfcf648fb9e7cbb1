"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import random

import numpy as np
import pytest

from framelake.llm import jobs
from framelake.llm.quality import CoTraining, quality_scores, train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_tokenize,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def collect_scores(docs, model, view="combined", metadata=None) -> list[tuple]:
    return collect_sorted_rows(
        docs.select("doc_id", quality_scores(model, metadata)[view])
    )


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_library):
    docs, labels = (
        jobs.table(spark, sample_library, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    scores_by_id = dict(collect_scores(docs, model))
    held_out = collect_sorted_rows(labels.filter("doc_id % 3 = 0"), "doc_id", "quality")
    errors = np.array(
        [abs(scores_by_id[doc_id] - quality) for doc_id, quality in held_out]
    )
    assert np.mean(errors < 0.5) >= 0.97
    assert np.mean(errors**2) < 0.03
    assert min(model.n_pseudo_labels.values()) > 0


def test_content_view_learns_unlabelled_noise_type_from_metadata_pseudo_labels(spark):
    rng = random.Random(0)

    def generate_text(category):
        suffix = {"good": "", "loud": "!!", "piped": "|"}[category]
        return " ".join(word + suffix for word in prose(rng, 60))

    categories = ["good", "loud"] * 200 + ["good", "piped"] * 150
    rows = [
        (n, generate_text(c), "en", "press" if c == "good" else "farm")
        for n, c in enumerate(categories)
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    labels = table(
        spark,
        LABEL_SCHEMA,
        [(n, int(c == "good")) for n, c in enumerate(categories[:400])],
    )
    metadata = [docs["source"]]

    def evaluate_accuracy(rounds):
        model = train_quality_model(
            docs, labels, CoTraining(rounds=rounds, per_round=30), metadata
        )
        unlabelled_scores = collect_scores(docs, model, "content", metadata)[400:]
        return np.mean(
            [
                (score > 0.5) == (categories[n] == "good")
                for n, score in unlabelled_scores
            ]
        )

    assert evaluate_accuracy(0) < 0.6
    assert evaluate_accuracy(2) > 0.98


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 1), (3, 0), (4, None), (None, 1), (0, 1), (77, 0), (5, 7)]],
    ids=len,
)
def test_without_valid_labels_rejects_only_texts_with_no_tokens(spark, labels):
    rows = [
        (n, text, None, None, [None, -5][n % 2])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    model = train_quality_model(docs, table(spark, LABEL_SCHEMA, labels))
    assert collect_scores(docs, model) == sorted(
        (n, 0.5 * bool(reference_tokenize(t))) for n, t, *_ in rows
    )


def test_all_positive_labels_keep_all_documents(spark):
    rows = [(n, " ".join(prose(random.Random(n), 30))) for n in range(20)] + [
        (None, "no id")
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    model = train_quality_model(
        docs, table(spark, LABEL_SCHEMA, [(n, 1) for n in range(12)])
    )
    assert [score > 0.5 for _, score in collect_scores(docs, model)] == [True] * len(
        rows
    )


def test_empty_input_returns_no_scores(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [])
    assert (
        collect_scores(
            docs, train_quality_model(docs, table(spark, LABEL_SCHEMA, [(1, 1)]))
        )
        == []
    )
