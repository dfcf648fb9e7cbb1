"""Synthetic test texts and reference implementations for validating the operators."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Été été ÉTÉ 海辺 😀 a\0b \x1c",
    "x" * 70_000,
    "<|endoftext|> it's  they'll\n\n  'S 1234567 ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row line word words size rank score bucket node path paths host shard slot s
    count place position state block digest seed ids n_tokens id vector label content""".split()


def prose(rng: random.Random, n_words: int, vocab_size: int = 3000) -> list[str]:
    """Generate random words with a heavily skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def replace_words(words: list[str], positions, tag) -> list[str]:
    return [f"new{tag}x{n}" if n in positions else word for n, word in enumerate(words)]


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) pairs, adding conflicting columns."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def run_sql(query: str, corpus_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        for name, arrow_table in tables.items():
            conn.register(name, arrow_table)
        return conn.sql(query).to_arrow_table()
