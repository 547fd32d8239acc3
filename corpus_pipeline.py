"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where docs are the documents that the stage before kept and root is the folder of all tables, and returns
documents with the same columns; the last returns packed pieces. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainledger.llm import language, mixing, near_duplicates, packing, repeats
from grainledger.llm.common import Workspace


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the labelled languages. Those without text, without a letter or far from every language go."""
    return language.accepted_documents(docs, language.fit(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id. Documents without words stay."""
    return near_duplicates.one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 200 bytes that occur twice."""
    return repeats.documents_without_repeats(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents in ``root``. A stage's output is deleted once the next one is written; the last stays."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    work = Workspace(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.table(stage(spark, docs, root), str(number))
        if number:
            work.drop(str(number - 1))
    return docs
