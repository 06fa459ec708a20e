"""One function per job over the text tables, each taking a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope.llm import (
    byte_bpe,
    clusters,
    decontaminate,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_counts,
    top_k,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the lines that repeat an earlier line of any document exactly or nearly."""
    return line_dedup.repeated_lines(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that its text is of good quality."""
    return quality.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of benchmark items, and in how many items."""
    return decontaminate.benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by exact inner product."""
    return top_k.best_matches(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(spark, table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the calibrated probability that its text is toxic."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates: three-word shingles with a similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its token count and digests of its token ids and of the text they decode to."""
    encoded = byte_bpe.encode_and_decode(spark, table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data and credentials in its text."""
    return personal_data.personal_data(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document, its place in a sequence of 1,024 tokens, and a checksum of its tokens."""
    pieces = packing.packed(spark, table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its cluster after three rounds of k-means with 16 centroids."""
    return clusters.clustered(table(spark, data_dir, "embeddings"))
