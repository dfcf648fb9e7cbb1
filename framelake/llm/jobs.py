"""Jobs that run each operator on a corpus, a directory of tables named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions.columns import optimization_barrier
from framelake.llm import chat
from framelake.llm.bpe import Tokenizer
from framelake.llm.decontamination import find_contamination
from framelake.llm.extraction import extract_main_text
from framelake.llm.lines import remove_repeated_lines
from framelake.llm.minhash import find_near_duplicates
from framelake.llm.neighbours import nearest_neighbours
from framelake.llm.quality import quality_scores, train_quality_model
from framelake.llm.shards import read_shards, write_shards
from framelake.llm.stages import MIN_QUALITY
from framelake.llm.suffix_model import score_texts, train_suffix_model


def table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def group_near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicates(table(spark, corpus, "documents"))


def token_round_trip(
    spark: SparkSession, corpus: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for external validation."""
    round_trip = Tokenizer(rank_file).round_trip("text", packed=True)
    docs = table(spark, corpus, "documents").select("doc_id", round_trip.alias("coded"))
    return docs.selectExpr(
        "doc_id",
        "length(coded.ids) div 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def deduplicate_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        table(spark, corpus, "documents").select("doc_id", "text")
    )


def extract_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, corpus, "pages"))


def search_embeddings(
    spark: SparkSession, corpus: str, query_step: int = 50
) -> DataFrame:
    """Find five nearest neighbours for each embedding whose id is a multiple of ``query_step``."""
    embeddings = table(spark, corpus, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_step == 0), embeddings, k=5
    )


def classify_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Return combined, content and metadata quality probabilities and a keep flag per document."""
    docs = table(spark, corpus, "documents")
    model = train_quality_model(docs, table(spark, corpus, "labels"))
    return docs.select("doc_id", quality_scores(model).alias("scores")).selectExpr(
        "doc_id",
        "scores.combined AS quality_score",
        f"scores.combined >= {MIN_QUALITY} AS keep",
        "scores.content AS content_score",
        "scores.metadata AS metadata_score",
    )


def write_training_shards(
    spark: SparkSession,
    corpus: str,
    out: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards, then read back one row per sequence."""
    run = write_shards(table(spark, corpus, "documents"), Tokenizer(rank_file), out)
    return read_shards(run).withColumn("ids_sha256", F.sha2("ids", 256)).drop("ids")


def score_language(spark: SparkSession, corpus: str) -> DataFrame:
    """Train a suffix tree model with a one-seventh holdout, then score every document."""
    docs = table(spark, corpus, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = train_suffix_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def flag_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching items."""
    return find_contamination(
        table(spark, corpus, "documents"), table(spark, corpus, "benchmark")
    )


def format_conversations(spark: SparkSession, corpus: str) -> DataFrame:
    """Format each conversation as a training example with a loss mask and a validity flag."""
    return chat.assemble_examples(
        chat.format_turns(table(spark, corpus, "conversations"))
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return digests of their turns and loss masks."""
    examples = chat.assemble_examples(chat.format_turns(turns))
    parsed = F.struct(
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("segments")).alias("trained"),
    )
    serialized_turns_sql = (
        r"transform(read.turns, t -> concat(t.role, '\n', t.text, '\n'))"
    )
    return examples.withColumn("read", optimization_barrier(parsed)).selectExpr(
        "conv_id",
        "bigint(size(read.turns)) AS n_turns",
        f"sha2(array_join({serialized_turns_sql}, ''), 256) AS turns_sha256",
        "bigint(length(read.trained)) AS loss_chars",
        "sha2(read.trained, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "valid",
        "complete",
    )
