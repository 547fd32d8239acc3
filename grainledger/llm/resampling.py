"""Importance resampling towards a target distribution.

Runs of one to three words are hashed into buckets. How much commoner a bucket is in the target texts than in the corpus gives its gain, and
a document's weight is the sum of the gains of its runs. Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement in proportion to their importance.

The draw needs exact ranks. They come from parallel sorting by regular sampling: every partition sorts its own scores and reports each
``step``-th of them; these samples split all scores into ranges of about ``step`` rows; the rows of a range meet and are sorted; and the counts
of the ranges before it give their ranks. Only ranges that the draw reaches are exchanged.
"""

from __future__ import annotations

import hashlib
import math
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainledger.session import run_dir

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
PIECE = 1 << 20  # bytes of a text that are cut into words at once, to bound the memory for very long texts
LEAST_STEP = 4_096
MOST_SAMPLES = 65_536  # the samples that come to the driver, whatever the size of the corpus

# Words consist of digits, letters and all characters beyond ASCII; everything else separates them.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b) in string.digits + string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32
                   for b in range(256))


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Piece by piece, the number of words and the buckets of all runs of one to three words that end in the piece."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    start, before = 0, []
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        new = data[start:end].split()
        words = before + new
        joined = [b" " + word for word in words]
        pairs = list(map(crc32, joined[1:], map(crc32, words)))
        triples = list(map(crc32, joined[2:], pairs))
        hashes = chain(map(crc32, new), pairs[max(len(before) - 1, 0):], triples[max(len(before) - 2, 0):])
        yield len(new), np.fromiter(hashes, np.int64) % BUCKETS
        start, before = end, words[-2:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in feature_buckets(text.as_py()):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner each bucket is in the target; one is added to every count."""
    whole, aimed = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * aimed))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, fixed for a document and seed."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(documents: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row of ``documents`` (doc_id, text). A null text has no words; a row without doc_id
    has no score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = features = weight = 0
                for n, buckets in feature_buckets(text.as_py()):
                    words, features, weight = words + n, features + len(buckets), weight + int(gains[buckets].sum())
                rows.append((words, features, weight, None if doc_id is None else weight + noise(doc_id, seed)))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def regular_samples(rows: DataFrame, step: int) -> list[tuple[int, int]]:
    """Each ``step``-th (negative score, doc_id) of every sorted partition, sorted."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(range((-seen - 1) % step, batch.num_rows, step), pa.int64()))
            seen += batch.num_rows

    order = rows.select((-F.col("score")).alias("place"), "doc_id")
    return sorted(map(tuple, order.sortWithinPartitions("place", "doc_id").mapInArrow(pick, order.schema).collect()))


def with_ranks(scored: DataFrame, takes_part: Column, percent: int = PERCENT, least_step: int = LEAST_STEP) -> DataFrame:
    """``scored`` with the column ``rank``: 1, 2, 3... for the highest scores, ``percent`` of the rows that take part; null for all others.

    Ties go to the smaller doc_id. ``scored`` (doc_id, score and any others) is read several times, so it should be a stored table.
    """
    entered = F.coalesce(takes_part & F.col("score").isNotNull() & F.col("doc_id").isNotNull(), F.lit(False))
    rows = scored.where(entered)
    total = rows.count()
    drawn = total * percent // 100
    splitters = regular_samples(rows, max(least_step, -(-total // MOST_SAMPLES)))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip((-score if score is not None else 0 for score in batch.column("score").to_pylist()), batch.column("doc_id").to_pylist())
            found = [bisect_left(splitters, place) if enters else None for enters, place in zip(batch.column("entered").to_pylist(), places)]
            yield batch.append_column("range", pa.array(found, pa.int64()))

    placed = scored.withColumn("entered", entered)
    placed = placed.mapInArrow(ranges, f"{', '.join(f'`{n}` {t}' for n, t in placed.dtypes)}, range long")
    sizes = {r[0]: r[1] for r in placed.where("entered").groupBy("range").count().collect()}  # at most one row per splitter and one
    before = [0, *accumulate(sizes.get(i, 0) for i in range(len(splitters) + 1))]
    reached = bisect_left(before, drawn)  # ranges from this one on hold no drawn row
    starts = scored.sparkSession.createDataFrame(list(enumerate(before[:reached])), "range long, before long")
    in_range = Window.partitionBy("range").orderBy(F.desc("score"), "doc_id")
    position = F.col("before") + F.row_number().over(in_range)
    ranked = placed.where(F.col("range") < reached).join(F.broadcast(starts), "range").withColumn("rank", position)
    ranked = ranked.select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(placed.where(F.col("range").isNull() | (F.col("range") >= reached)).select(
        *scored.columns, F.lit(None).cast("long").alias("rank")))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the ``documents`` (doc_id, text) with at least ``least_words`` words so that they resemble the ``target`` texts (text).

    Returns doc_id, n_words, n_features, weight, score and rank for every row; rows that aren't drawn have no rank. Null and empty texts have
    no features and weight 0. Rows with equal doc_id and text have equal scores and neighbouring ranks. Other columns are ignored. The scores are
    written to the shared checkpoint folder.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    spark = documents.sparkSession
    scored = score_documents(documents, gains, seed)
    path = f"{run_dir(spark, 'resampling')}/scores"
    scored.write.parquet(path)
    return with_ranks(spark.read.schema(scored.schema).parquet(path), F.col("n_words") >= least_words, percent)
