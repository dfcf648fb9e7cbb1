"""Tests for each cleaning stage in isolation, on synthetic rows that upstream stages would drop."""

import pytest
from pyspark.sql import functions as F

from framelake.llm import stages
from tests.llm.corpus import with_conflicting_columns
from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXTRA_COLUMNS = (
    "n_removed_lines kept text_hash component_id contaminated novel _2 a.b".split()
)

BENCHMARK_TEXT = " ".join(f"item{n}" for n in range(20))
LONG_TEXT = " ".join(f"long{n}" for n in range(30_000))

BLANK_TEXT_ROWS = [(1, None), (2, None), (3, ""), (4, " \n ")]
NULL_ID_ROWS = [(None, "nobody wrote this"), (None, "another unsigned note")]
DUPLICATE_ID_ROWS = [(5, "first of two texts"), (5, "quite different words")]
REPEATED = (6, "stored twice")
TIED = (7, "stored twice")
LEAK = (8, f"{BENCHMARK_TEXT} and more")
EDGE_CASE_ROWS = [
    *BLANK_TEXT_ROWS,
    *NULL_ID_ROWS,
    *DUPLICATE_ID_ROWS,
    REPEATED,
    REPEATED,
    TIED,
    LEAK,
    (9, LONG_TEXT),
]


def make_edge_case_documents(spark, rows):
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows).repartition(3))
    return docs.select("*", *(F.lit("extra").alias(name) for name in EXTRA_COLUMNS))


def keep_good(docs):
    return stages.filter_by_quality(
        docs, table(docs.sparkSession, "doc_id bigint, quality int", [])
    )


def keep_uncontaminated(docs):
    benchmark_df = table(
        docs.sparkSession,
        "item_id bigint, text string",
        [(1, BENCHMARK_TEXT), (None, None)],
    )
    return stages.drop_contaminated(docs, benchmark_df)


DROPPED_ROWS_BY_STAGE = {
    keep_good: BLANK_TEXT_ROWS,
    stages.keep_first_lines: [TIED],
    stages.keep_one_of_each_group: [REPEATED, TIED],
    keep_uncontaminated: [LEAK],
}


@pytest.mark.parametrize("step", DROPPED_ROWS_BY_STAGE)
def test_stage_drops_expected_rows_and_preserves_columns(spark, step):
    docs = make_edge_case_documents(spark, EDGE_CASE_ROWS)
    retained_rows = list(EDGE_CASE_ROWS)
    for row in DROPPED_ROWS_BY_STAGE[step]:
        retained_rows.remove(row)
    result_df = step(docs)
    assert result_df.dtypes == docs.dtypes
    passthrough_values = (None,) * 3 + ("extra",) * (len(docs.columns) - 5)
    expected = [row + passthrough_values for row in retained_rows]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("step", DROPPED_ROWS_BY_STAGE)
def test_empty_input_returns_no_rows_and_preserves_schema(spark, step):
    docs = make_edge_case_documents(spark, [])
    result_df = step(docs)
    assert (result_df.dtypes, result_df.collect()) == (docs.dtypes, [])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=len)
def test_tokenizes_every_row(spark, tokenizer, merge_encode, rows):
    docs = make_edge_case_documents(spark, rows).withColumn("token_ids", F.lit("extra"))
    tokenized_df = stages.with_token_ids(docs, tokenizer)
    actual = tokenized_df.select(
        "doc_id", "token_ids", "n_tokens", "restores"
    ).collect()
    expected = [
        (n, merge_encode(text), len(merge_encode(text)), True) for n, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
