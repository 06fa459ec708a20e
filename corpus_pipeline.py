"""Turns raw documents into tokens for training: filter, cut repeats, drop copies and test passages, encode.

Each stage takes (spark, docs, data_dir), with docs as the stage before left them, and returns a DataFrame. All but the
last keep the columns of the documents table. The first adds row_id, which names each row whatever its doc_id: documents
may come without an id, and several may share one.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope.llm.byte_bpe import encode_and_decode
from wagescope.llm.decontaminate import benchmark_overlap
from wagescope.llm.jobs import table, tokenizer_file
from wagescope.llm.line_dedup import without_repeated_lines
from wagescope.llm.near_duplicates import near_duplicates
from wagescope.llm.quality import good_texts
from wagescope.llm.stored import shared_folder


def with_row_ids(docs: DataFrame) -> DataFrame:
    """`docs` with a different row_id in each row, rising with doc_id; it is fixed only once the rows are written."""
    placed = docs.withColumn("row_id", F.monotonically_increasing_id())
    return placed.orderBy("doc_id", "row_id").withColumn("row_id", F.monotonically_increasing_id())


def by_row(docs: DataFrame) -> DataFrame:
    """The texts under their row_id, for operators that tell documents apart by doc_id."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def without_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """`docs` without the rows that an operator found in `by_row(docs)`."""
    return docs.join(found.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with a row_id each."""
    return good_texts(with_row_ids(docs), docs, table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; n_chars is counted anew."""
    cut = without_repeated_lines(docs, key="row_id")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return without_rows(docs, near_duplicates(by_row(docs)).where("NOT kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without_rows(docs, benchmark_overlap(by_row(docs), table(spark, data_dir, "benchmark")).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, token_ids, and digests that show that the ids decode to the text."""
    encoded = encode_and_decode(spark, docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "token_ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("quality_filter", keep_good_texts),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_copies),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's output is written as Parquet and read by the next."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
