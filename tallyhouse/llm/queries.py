"""Named corpus queries. Each applies one operator to the tables in an input directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding, label).
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.embedding_dedup import find_embedding_duplicates
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps, split_lines
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pretokens import get_tokenizer_path
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.runtime import Workspace, configure_spark
from tallyhouse.llm.token_counts import build_token_counter
from tallyhouse.llm.token_shards import read_token_shards, write_token_shards
from tallyhouse.llm.toxicity import ToxicityModel

# Minimum classifier score for a document to be predicted as label 1.
DECISION_THRESHOLD = 0.7
# Training sequence length, in tokens.
CONTEXT_TOKENS = 2048
TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return configure_spark(spark).read.parquet(f"{folder}/{name}.parquet")


def read_sql_definition(name: str) -> str:
    """Read the named query's DuckDB SQL from the file next to this module."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find each embedding's same-label matches (cosine >= 0.98) and its connected component."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(docs, read_toxicity_labels(spark, folder))
    return _build_predictions(docs, model.score(), _is_toxicity_holdout())


def read_toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the toxicity training labels, excluding the holdout set."""
    return _read_training_labels(spark, folder, "toxic", _is_toxicity_holdout())


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    location = Workspace(spark).new_path("shards")
    docs = read_table(spark, folder, "documents")
    write_token_shards(docs, location, get_tokenizer_path(TRAINING_TOKENIZER), end_id=0)
    return read_token_shards(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long lines shared by 5+ documents; return line counts and the remaining text's hash."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length=40, min_documents=5)
    ).select(
        "doc.doc_id",
        F.size(split_lines(F.col("doc.text"))).cast("long").alias("n_lines"),
        "n_dropped",
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log10 probabilities with unigram and trigram models trained on 80% of documents."""
    scores = score_documents(read_table(spark, folder, "documents"), ~_in_fold(1, of=5))
    return scores.select(
        "doc_id",
        (~F.col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each chunk."""
    return pack_documents(
        build_packing_input(read_table(spark, folder, "documents")), CONTEXT_TOKENS
    )


def build_packing_input(docs: DataFrame) -> DataFrame:
    """Count each document's tokens, including the end token, and cluster exact duplicates."""
    count_tokens = build_token_counter(docs, get_tokenizer_path(TRAINING_TOKENIZER))
    length_with_end_token = count_tokens("text") + 1
    return docs.select(
        "doc_id",
        length_with_end_token.alias("n_tokens"),
        "source",
        F.xxhash64("text").alias("cluster"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window_words=13, percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop("n_rows")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = QualityModel.fit(
        docs, _read_training_labels(spark, folder, "quality", held_out)
    )
    return _build_predictions(docs, model.score(), held_out)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length."""
    docs = read_table(spark, folder, "documents")
    count_tokens = build_token_counter(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _read_training_labels(
    spark: SparkSession, folder: str, label: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels").where(~held_out)
    return labels.select("doc_id", F.col(label).alias("label"))


def _build_predictions(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
