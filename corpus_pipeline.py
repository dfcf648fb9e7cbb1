"""Text pipeline from raw documents to token ids: quality filtering, line and document
deduplication, benchmark decontamination and byte-level BPE tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage reads the full text, preserves
extra columns and accepts an empty DataFrame. See ``framelake.llm.stages`` for details.
"""

from pyspark.sql import DataFrame, SparkSession

from framelake.llm import stages
from framelake.llm.bpe import Tokenizer
from framelake.llm.jobs import table
from framelake.storage.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts rejected by the co-trained quality classifier, including null or wordless ones."""
    return stages.filter_by_quality(docs, table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines. Texts that are null or have no words are kept."""
    return stages.keep_first_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id per near-duplicate group and drop duplicate rows."""
    return stages.keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return stages.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, treating null as empty, and verify the round trip."""
    return stages.with_token_ids(docs, Tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        scratch_path = new_scratch_path(spark, name)
        stage_df.write.parquet(scratch_path)
        docs = spark.read.schema(stage_df.schema).parquet(scratch_path)
    return docs
