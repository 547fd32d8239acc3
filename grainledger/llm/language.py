"""Language identification by nearest centroid.

A text becomes a vector of hashed byte n-grams, weighted by TF-IDF and scaled to length 1. Each language has a few centroids,
found by clustering its training vectors. A text gets the language of the centroid with the highest cosine; one that
is far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainledger.llm.common import stored

FEATURES = 4096
PER_LANGUAGE = 500  # training texts per language
CENTROIDS = 3
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
# Every ASCII character other than a letter separates words.
SPACED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed byte 2-gram and 3-gram occurs in the lower-cased letters of ``text``."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(SPACED).split()) + b" "
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    triples = pairs[:-1] * np.uint32(257) + codes[2:]
    hashed = np.concatenate((pairs, triples)) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(hashed, minlength=FEATURES).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Centroids with their languages, the weight of each feature, and the least cosine at which a text is accepted."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is accepted."""
        if text is None or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ unit(np.sqrt(ngram_counts(text)) * self.weights)
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] >= self.least[best])


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids; each new one starts at the vector that is farthest from those before."""
    centroids = unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack((centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]))
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = unit(np.vstack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i]
                                    for i in range(len(centroids))]))
    return centroids


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), using up to ``per_language`` (at most 1,000) texts of each language,
    chosen by a hash of doc_id. Rows without text or lang are left out; without any row, every text is unknown.

    Each language's sample is clustered by a task of its own; only feature counts and centroids come to the driver.
    """
    usable = labelled.filter("text is not null and lang is not null")
    most = min(per_language, 1000)
    # About twice the wanted texts of each language pass by their hash; only they are ranked.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    drawn = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).join(F.broadcast(sizes), "lang").filter(
        F.pmod("hash", F.lit(2**20)) * F.col("texts") < 2 * most * 2**20)
    by_hash = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = drawn.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= most)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, languages = (batch.column(i).to_pylist() for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(languages, pa.string()),
                 pa.array([ngram_counts(t).tobytes() for t in texts], pa.binary())], ["doc_id", "lang", "counts"])

    sample = stored(usable.select("doc_id", "text", "lang").join(
        F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").mapInArrow(vectors, "doc_id long, lang string, counts binary"))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(FEATURES + 1, np.int64)  # the last number counts the texts themselves
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                texts[:-1] += np.frombuffer(counts, np.float32) > 0
                texts[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(texts)], ["feature", "texts"])

    texts = np.zeros(FEATURES + 1)
    for row in sample.select("counts").mapInArrow(present, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect():
        texts[row[0]] = row[1]
    if not texts[-1]:
        return LanguageModel([UNKNOWN], np.zeros((1, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.ones(1))
    weights = np.log((1 + texts[-1]) / (1 + texts[:-1])).astype(np.float32) + np.float32(0.1)

    def centers(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "counts"])
        own = unit(np.sqrt(np.vstack([np.frombuffer(counts, np.float32) for counts in rows["counts"]])) * weights)
        group = cluster(own, centroids)
        # A quarter of the outermost training texts' cosine: only what resembles no language falls below.
        least = 0.25 * float(np.quantile((own @ group.T).max(axis=1), 0.01))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "number": range(len(group)), "least": least,
                             "centroid": [c.astype(np.float32).tobytes() for c in group]})

    found = sample.groupBy("lang").applyInPandas(centers, "lang string, number int, least double, centroid binary").collect()
    found.sort(key=lambda r: (r["lang"], r["number"]))
    return LanguageModel([r["lang"] for r in found], np.vstack([np.frombuffer(r["centroid"], np.float32) for r in found]), weights,
                         np.array([r["least"] for r in found]))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and accepted for every row of ``documents`` (doc_id, text).

    Null texts and texts without a letter are ``und`` with score 0, not accepted. Whole texts count, however long.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def accepted_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text the model accepts."""
    place = documents.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.predict(text.as_py())[2] for text in batch.column(place)], pa.bool_()))

    return documents.mapInArrow(choose, documents.schema)
