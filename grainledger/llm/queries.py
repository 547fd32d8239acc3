"""The corpus operators applied to whole tables: jobs of (spark, root) over ``root/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainledger.llm import (
    chat, common_lines, filter_audit, language, license_scan, mixing, near_duplicates, packing, quality, repeats, resampling, sharding,
    vector_search)

SHARDS = tuple(f"shard-{i:04d}" for i in range(256))
QUERY_SHARE = 20  # every row whose id is divisible by this is a query


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of every document."""
    return sharding.assign_shards(table(spark, root, "documents").select("doc_id"), ["doc_id"], SHARDS)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mixing.mix_sources(table(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict per document, learned from the documents labelled as good."""
    documents = table(spark, root, "documents")
    trusted = table(spark, root, "labels").filter("quality = 1")
    return quality.apply_rules(documents, quality.fit(documents, trusted))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur twice."""
    return repeats.remove_repeats(table(spark, root, "documents")).drop("text")


def format_chats(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of the logged conversations, without snapshots of longer ones."""
    return chat.format_conversations(table(spark, root, "conversations"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours, by integer inner product, of every twentieth embedding."""
    rows = table(spark, root, "embeddings").select("vec_id", "embedding").filter(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("v"))
    return vector_search.top_k(whole, whole.filter(F.col("vec_id") % QUERY_SHARE == 0))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to: three-word shingles, 85 % similarity."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), words_each=3, percent=85)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into training sequences."""
    return packing.pack_documents(table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(documents.filter(~held_out))
    return language.identify(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more share."""
    kept = common_lines.drop_common_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source of the documents, in every order of the filters."""
    return filter_audit.audit(table(spark, root, "documents"), table(spark, root, "labels"))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twentieth of all documents that resembles the benchmark's texts most, drawn by importance, with the scores of all others."""
    drawn = resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
