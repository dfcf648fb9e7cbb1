"""Cleaning pipeline stages. Each returns the retained documents with all their columns.

Every stage processes texts of any length without truncation, returns empty output for empty input,
and passes extra columns through unchanged, regardless of their names and values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm.batches import sanitize_text
from framelake.llm.bpe import Tokenizer
from framelake.llm.decontamination import find_contamination
from framelake.llm.lines import remove_repeated_lines
from framelake.llm.minhash import find_near_duplicates_with_hash
from framelake.llm.quality import quality_scores, train_quality_model
from framelake.operators.joins import materialize_join_side

MIN_QUALITY = 0.5


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Drop the documents that the co-trained classifier scores below ``min_quality``.

    Texts that are null or have no words are dropped. Null metadata forms its own category, and
    duplicate rows are kept or dropped together. With no usable labels, all other texts score 0.5
    and pass the default threshold.
    """
    return docs.filter(
        quality_scores(train_quality_model(docs, labels))["combined"] >= min_quality
    )


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines, update ``n_chars``, and drop documents that lose all their words.

    The first occurrence of a line is kept, ordered by id (nulls first) and then position. Texts
    that are null or have no words pass through unchanged. Duplicate rows receive the same edits.
    """
    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    is_unchanged = F.col(temp_col) == 0
    deduped = remove_repeated_lines(docs, tally=temp_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduped = deduped.withColumn("n_chars", n_chars)
    return deduped.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(temp_col)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Texts that are null or have no words belong to no group and are kept. Rows with a shared or null
    id are each evaluated on their own text; rows with the same id and text are deduplicated.
    """
    decisions = (
        find_near_duplicates_with_hash(docs)
        .groupBy(F.col("doc_id").alias("id"), "text_hash", "kept")
        .count()
    )
    duplicate_keys = materialize_join_side(
        decisions.filter("NOT kept OR count > 1").drop("count")
    )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        same_text = F.xxhash64(docs["text"]) == keys["text_hash"]
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["id"]) & same_text, how)

    deduped = join_docs(duplicate_keys.filter("kept"), "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return join_docs(duplicate_keys, "left_anti").union(deduped)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that contain a benchmark passage.

    Null and empty texts are kept, and an empty benchmark drops nothing. Rows with the same id,
    including null, are kept or dropped together.
    """
    contaminated = find_contamination(docs, benchmark).filter("contaminated")
    contaminated = materialize_join_side(contaminated.selectExpr("doc_id AS id"))
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["id"]), "left_anti"
    )


def with_token_ids(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``restores``.

    All rows are kept, including duplicates, and null text is encoded as empty. The three new
    columns overwrite any existing columns with the same names.
    """
    round_trip = F.col("token_ids")
    new_columns = {
        "token_ids": round_trip["ids"],
        "n_tokens": F.size(round_trip["ids"]).cast("long"),
        "restores": round_trip["decoded"] == sanitize_text("text").cast("binary"),
    }
    encoded = docs.withColumn("token_ids", tokenizer.round_trip("text"))
    return encoded.withColumns(new_columns).drop("text")
