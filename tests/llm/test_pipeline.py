"""End-to-end pipeline test on a synthetic corpus with one injected case per stage."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_removes_injected_cases_and_keeps_clean_documents(
    spark, merge_encode, tmp_path
):
    rng = random.Random(0)

    def generate_words(n):
        lengths = (rng.randint(3, 8) for _ in range(n))
        return ["".join(rng.choices("abcdefghijklm", k=length)) for length in lengths]

    def wrap_lines(words, width):
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    benchmark_words = generate_words(20)
    clean_docs = [generate_words(100) for _ in range(80)]
    clean_texts = dict(enumerate(wrap_lines(words, 20) for words in clean_docs))
    low_quality_texts = {
        n: "!!! ".join(generate_words(40)).upper() for n in range(100, 140)
    }
    unique_lines = wrap_lines(generate_words(80), 20)
    injected_texts = {
        200: f"{' '.join(replace_words(clean_docs[0][:20], [3], 0))}\n{unique_lines}",
        201: clean_texts[1],
        202: wrap_lines(replace_words(clean_docs[2], [50], 0), 33),
        203: wrap_lines(
            generate_words(41)
            + replace_words(benchmark_words, [5, 12], 0)
            + generate_words(39),
            20,
        ),
        204: None,
        205: "",
    }
    rows = [
        (n, t, "en", "web", len(t or ""))
        for n, t in (clean_texts | low_quality_texts | injected_texts).items()
    ]
    labels = [
        (n, int(n in clean_texts)) for n in [*clean_texts, *low_quality_texts] if n % 4
    ]
    corpus = {
        "documents": with_conflicting_columns(
            table(spark, DOCUMENT_SCHEMA, [*rows, rows[5]])
        ),
        "labels": table(spark, "doc_id bigint, quality int", labels),
        "benchmark": table(
            spark, "item_id bigint, text string", [(1, " ".join(benchmark_words))]
        ),
    }
    for name, df in corpus.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [
        (n, len(t), merge_encode(t), True)
        for n, t in (clean_texts | {200: unique_lines}).items()
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_chars", "token_ids", "restores")
        == expected
    )
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
