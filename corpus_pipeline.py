"""From raw documents to training tokens, in stages that each write a Parquet table.

``run(spark, data_dir)`` applies ``STAGES`` to the table ``documents``.  A
stage takes the rows that its predecessor kept and returns rows of the same
columns, but for the last, which returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm import bpe, chat, jobs, mixing, ngram_join, quality, secret_scan
from stopwise.session import scratch_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the classifier, learned from the labelled ones, does not reject."""
    scored = quality.score(docs, jobs.quality_model(spark, data_dir), name="_chance_of_good")
    return scored.where(F.col("_chance_of_good") >= jobs.KEPT_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    rows = secret_scan.redact_secrets(docs)
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share, in training order."""
    return mixing.training_documents(docs, jobs.SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they stand for."""
    ranks = chat.ranks_in(None, "byte_bpe_multi_50k")
    coded = bpe.encode_and_decode(docs, ranks)
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
