"""Quality rules: plain counts and a log-likelihood ratio of hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over them are learned, one from trusted
documents and one from the whole corpus. A document's score is the log-likelihood ratio of the two, divided by its
number of n-grams; every document is held against the same threshold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainledger.llm.common import Workspace

BUCKETS = 65_536
SMOOTHING = 0.02  # the weight of the corpus in the trusted distribution
LOW_SHARE = 0.05  # of the trusted documents, which may be labelled wrongly without moving the threshold far
LEAST_WORDS = 50
JOIN_PARTS = 4
SYMBOLS = b"#*$%&|<>"


def ngram_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every word and of every pair of neighbouring words."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = (hashes[:-1] * np.uint32(2654435761)) ^ (hashes[1:] * np.uint32(40503) + np.uint32(1))
    pairs ^= pairs >> np.uint32(15)
    return np.concatenate((hashes, pairs * np.uint32(2246822519))) >> np.uint32(16)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    codes = ids[:-2] * len(number) + ids[1:-1]
    if len(number) > 2_000_000:  # three numbers no longer fit in 64 bits
        codes = np.unique(codes, return_inverse=True)[1]
    codes = codes * len(number) + ids[2:]
    ordered = np.sort(codes)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return 0
    spot = np.minimum(np.searchsorted(again, codes), len(again) - 1)
    starts = np.flatnonzero(again[spot] == codes)
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[starts + i] = True
    return int(inside.sum())


def base_counts(text: str | None) -> tuple[list[bytes], tuple[int, int, int, int, int]]:
    """The words, and n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    # In UTF-8 every code point has one byte that is not a continuation byte.
    letters = np.frombuffer(b"".join(words), np.uint8)
    return words, (len(words), int(np.count_nonzero((letters & 0xC0) != 0x80)), len(data) - len(data.translate(None, SYMBOLS)),
                   len(lines) - len(set(lines)), repeated_words(words))


def base_fails(counts: tuple[int, int, int, int, int]) -> bool:
    """Whether a text is too short, or over half of its words are in repeated windows."""
    return counts[0] < LEAST_WORDS or 100 * counts[4] > 50 * counts[0]


@dataclass
class QualityModel:
    """The log ratio of each n-gram bucket and the least score of a document that is kept."""

    log_ratio: np.ndarray
    least_score: float

    def score(self, words: list[bytes]) -> float:
        """Mean log ratio of trusted to corpus probability; 0 without words."""
        return float(self.log_ratio[ngram_buckets(words)].mean()) if words else 0.0


def ngram_counts(documents: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in the texts of ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).drop_null():
                totals += np.bincount(ngram_buckets(text.as_py().encode("utf-8", "surrogatepass").split()), minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "times"])

    counts = np.zeros(BUCKETS)
    for row in documents.select("text").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(
            F.sum("times").alias("times")).collect():  # at most BUCKETS rows
        counts[row["bucket"]] = row["times"]
    return counts


def scores_without_own(documents: DataFrame, trusted: np.ndarray, corpus: np.ndarray) -> DataFrame:
    """The score of each trusted document that passes the base rules, judged by all other trusted documents: by the ``trusted`` counts less its own.
    ``corpus`` has the probabilities of the whole corpus."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column(0):
                words, counts = base_counts(text.as_py())
                if base_fails(counts):
                    continue
                buckets, own = np.unique(ngram_buckets(words), return_counts=True)
                others = trusted.sum() - own.sum()
                if others:
                    share = smoothed(trusted[buckets] - own, others, corpus[buckets])
                    scores.append(float(own @ np.log(share / corpus[buckets]) / own.sum()))
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64())], ["score"])

    return documents.select("text").mapInArrow(judge, "score double")


def smoothed(counts: np.ndarray, total: float, corpus: np.ndarray) -> np.ndarray:
    """Probabilities from ``counts`` of ``total`` n-grams. The corpus's own smooth them, so that unseen n-grams count by how common they are."""
    return (counts + SMOOTHING * total * corpus) / (total + SMOOTHING * total)


def fit(documents: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    """Learn both distributions from ``documents`` (doc_id, text): the corpus's from every row, the trusted one from every row whose doc_id is in
    ``trusted_ids``.

    The threshold comes from the scores of all trusted rows, each judged by the others: it lies twice as far below their
    5 % quantile as that is below their median, so that single junk texts among them do not pull it down. Without trusted rows all ratios and the threshold are 0.
    """
    with Workspace(documents.sparkSession, "quality") as work:
        # Part by part, so that only one part of the texts lies on disk for its join at a time. The ids may be too many for a broadcast.
        texts, ids = documents.select("doc_id", "text"), trusted_ids.select("doc_id").hint("merge")
        chosen = reduce(DataFrame.union, [work.table(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(JOIN_PARTS)) == part).join(
            ids, "doc_id", "left_semi"), f"trusted_{part}") for part in range(JOIN_PARTS)])
        trusted = ngram_counts(chosen)
        if not trusted.any():
            return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
        corpus = ngram_counts(documents) + 1
        corpus /= corpus.sum()
        low, median = scores_without_own(chosen, trusted, corpus).agg(
            F.percentile("score", F.lit(LOW_SHARE)), F.median("score")).first()
    log_ratio = np.log(smoothed(trusted, trusted.sum(), corpus) / corpus).astype(np.float32)
    return QualityModel(log_ratio, low - 2 * (median - low) if low is not None else 0.0)


def apply_rules(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Counts and verdict for every row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 50 words, or over half of them
    in repeated three-word windows), kept and score. Null and empty texts have no words and fail. Whole texts count.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words, counts = base_counts(text.as_py())
                failed = base_fails(counts)
                score = model.score(words)
                rows.append((*counts, failed, not failed and score >= model.least_score, score))
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, kinds)]],
                ["doc_id", *names, "base_failed", "kept", "score"])

    schema = f"doc_id long, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean, score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)
