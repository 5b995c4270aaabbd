"""The operators applied to a folder of tables: each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm import bpe, centroids, chat, fingerprints, language_model, mixing, ngram_join, page_text, quality, search, secret_scan, substring_dedup, turn_repair
from stopwise.session import settle

#: Weights that sources get in turn, in order of their names.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: Least quality score of a document that is kept.
KEPT_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def held_out(parts: int) -> Column:
    """One document in ``parts``, by a checksum of its id, is kept out of training; so is one without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(True))


def quality_model(spark: SparkSession, data_dir: str) -> quality.Model:
    """The classifier learned from the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    docs = table(spark, data_dir, "documents").select("doc_id", "text").where(~held_out(5))
    return quality.train(docs.join(labels, "doc_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by component."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"), width=3, percent=90)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints follow an edit of the last third of each document, and tell it from the next one."""
    return fingerprints.edited_comparison(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.SHAPES)],
        F.sha2(secret_scan.written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training run of one and a half times the corpus, in training order."""
    mixed = mixing.mix(table(spark, data_dir, "documents"), SOURCE_WEIGHTS, share=1.5, most_passes=2.0)
    return mixing.training_order(mixed).select("doc_id", "size", "source_size", "target", "taken", "source", "position")


def read_back_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format ``turns`` for training and describe each conversation as read back from its tokens."""
    ranks = chat.ranks_in(tokenizer_dir, "byte_bpe_50k")
    return chat.read_back(chat.format_turns(turns, ranks), ranks)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document would be labelled good, and whether it is kept (from 0.3 on)."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, data_dir)).select("doc_id", "score")
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of each document, with digests of its token ids and of the text decoded from them."""
    ranks = chat.ranks_in(tokenizer_dir, "byte_bpe_multi_50k")
    coded = bpe.encode_and_decode(table(spark, data_dir, "documents"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under word and byte models of the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    scored = language_model.score(docs, docs.where(~held_out(10)))
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier in the corpus."""
    cut = substring_dedup.remove_repeats(table(spark, data_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five documents that best match each one whose id is divisible by 50."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return search.top_k(docs, docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"), k=5)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster among eight, with distances, inertia and a digest of the centroid."""
    found = centroids.cluster(table(spark, data_dir, "embeddings"), k=8, rounds=10)
    inertia = found.rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.rows.agg(F.coalesce(F.sum("distance"), F.lit(0).cast("long"))).first()[0]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    digest = F.element_at(F.array(*map(F.lit, digests)), F.col("cluster") + 1) if digests else F.lit("")
    return found.rows.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), digest.alias("centroid_sha256")
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns, for each row of ``conversations(conv_id)``.

    Conversations without turns have no faults and an empty repair.
    """
    plans = settle(turn_repair.plan_repairs(turns))
    repaired = turn_repair.digests(turn_repair.apply_repairs(turns, plans))
    found = plans.join(repaired, plans["conv_id"].eqNullSafe(repaired["conv_id"]), "left").drop(repaired["conv_id"])
    found = found.withColumnRenamed("conv_id", "_conv")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.join(found, conversations["conv_id"].eqNullSafe(found["_conv"]), "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page, with its length."""
    pages = page_text.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
