"""Removal of repeated passages by distributed prefix doubling.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts at another place. Ranking every position of a large corpus
by prefixes of doubled length would move it many times over, so the positions are thinned out first: each window of
``LENGTH`` bytes is assigned to its anchor, the 32-byte string in it with the least hash, and equal windows have equal anchors at
equal places. Consecutive windows with one anchor form a run. A run whose anchor is unique is done, none of its windows repeats; where all runs with
an anchor agree in all their bytes, all their windows repeat.

What is left open is ranked by doubling. The bytes that ``BLOCK`` neighbouring windows share have a rank by their first 32 bytes; the rank of 64 bytes is
that of the pair of ranks at offsets 0 and 32, the rank of 128 bytes that of the pair of such ranks 64 apart, and two of these, overlapping, give the
rank of the whole. After each doubling, blocks with a unique rank are done. Equal strings must have equal ranks wherever they
are, so ranks are hashes of the pairs. Blocks that still disagree in their outer bytes, near the ends of a repeated passage, are
ranked window by window.

Each step sorts fewer rows than the one before. Counts are aggregated before they are joined back, so a passage that
very many documents share gathers in no task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainledger.llm.common import Workspace, stored

LENGTH = 200
ANCHOR = 32
BLOCK = 13
SHARED = LENGTH + 1 - BLOCK  # bytes that all windows of a block have in common
DOUBLED = {"rank_64": 64, "rank_128": 128}
OFFSETS = LENGTH - ANCHOR + 1  # places of an anchor in a window; a whole number of blocks
SEGMENT = 1 << 20  # windows looked at together, to bound the memory for very long texts

BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position, built from prefixes of doubled length."""
    hashes, factor, length = BYTE_CODES[data], 0x9E3779B97F4A7C15, 1
    while length < ANCHOR:
        hashes = hashes[:-length] * np.uint64(factor) + hashes[length:]
        factor, length = factor * factor % 2**64, 2 * length
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[:length - width], values[width - length:]) if width > length else values


def runs_of(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]]:
    """Per segment of ``data`` and for each run of windows with one anchor: first window, number of windows, place of the anchor
    in the first window, hash of the anchor and hash of all the run's bytes."""
    low = np.uint64(0xFFFFFFFF)
    for begin in range(0, len(data) - LENGTH + 1, SEGMENT):
        part = data[begin:begin + SEGMENT + LENGTH - 1]
        hashes = anchor_hashes(np.frombuffer(part, np.uint8))
        # Of equal hashes the last one counts.
        marked = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
        least = sliding_minimum(marked, OFFSETS)
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        count = np.diff(np.concatenate((first, [len(least)])))
        place = (low - (least[first] & low)).astype(np.int64)
        whole = [xxhash.xxh3_64_intdigest(part[a:b]) for a, b in zip(first.tolist(), (first + count + LENGTH - 1).tolist())]
        yield first + begin, count, place - first, hashes[place].view(np.int64), whole


def anchor_runs(texts: DataFrame) -> DataFrame:
    """The runs of all windows in ``texts`` (doc_id, text_key, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "first", "windows", "place", "anchor", "whole"]
        for batch in batches:
            for doc_id, text_key, text in zip(*(batch.column(i) for i in range(3))):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                for first, count, place, anchor, whole in runs_of(data):
                    n = len(first)
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(doc_id, n), pa.repeat(text_key, n), pa.array(first, pa.int64()),
                        pa.array(count.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(anchor),
                        pa.array(np.array(whole, np.uint64).view(np.int64))], names)

    return texts.mapInArrow(
        merged(find), "doc_id long, text_key long, first long, windows int, place int, anchor long, whole long")


def merged(find):
    """``find`` with its many small record batches joined to larger ones."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in find(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


def repeated_groups(rows: DataFrame, key: str, whole: str) -> DataFrame:
    """The keys that occur at least twice, and whether all their rows agree in ``whole``."""
    return rows.groupBy(key).agg(F.count("*").alias("n"), (F.min(whole) == F.max(whole)).alias("alike")).filter(
        "n > 1").drop("n")


def rank_of(data: Column, start: Column, length: int) -> Column:
    """The rank of ``length`` bytes from ``start`` (counted from 1): the pair of ranks of its two halves, which overlap where ``length`` is no doubled one."""
    if length <= ANCHOR:
        return F.xxhash64(F.substring(data, start, F.lit(length)))
    half = ANCHOR
    while 2 * half < length:
        half *= 2
    return F.xxhash64(rank_of(data, start, half), rank_of(data, start + (length - half), half))


def with_equals(work: Workspace, blocks: DataFrame) -> DataFrame:
    """``blocks`` whose common bytes occur at least twice, after ranking them by prefixes of doubled length."""
    for rank in DOUBLED:
        again = blocks.groupBy(rank).count().filter("count > 1").select(rank)
        blocks = work.table(blocks.join(again, rank, "left_semi").drop(rank), f"blocks_{rank}")
    return blocks


def open_contexts(work: Workspace, texts: DataFrame, mixed: DataFrame) -> DataFrame:
    """The first and last repeated window (from, to) of each distinct run whose anchor also occurs in other surroundings."""
    contexts = mixed.groupBy("anchor", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "first", "windows", "place")).alias("at"))
    wanted = contexts.select("at.doc_id", "at.text_key", F.struct(
        "anchor", "whole", "times", "at.first", "at.windows", "at.place").alias("run")).groupBy(
        "doc_id", "text_key").agg(F.collect_list("run").alias("runs"))
    data = F.col("text").cast("binary")
    cut = F.transform("runs", lambda r: F.struct(
        r["anchor"].alias("anchor"), r["whole"].alias("whole"), r["times"].alias("times"), r["windows"].alias("windows"),
        r["place"].alias("place"), F.substring(data, (r["first"] + 1).cast("int"), r["windows"] + LENGTH - 1).alias("data")))
    # Rows equal in doc_id and text give the same bytes twice; one of them is enough.
    contexts = work.table(joined_by_text(texts, wanted).select(F.inline(cut)).dropDuplicates(["anchor", "whole"]), "contexts")

    # Windows are numbered by the place of the anchor in them, so that blocks of different runs line up.
    block_of = lambda place: F.floor(place / BLOCK).cast("int")
    blocks = contexts.withColumn("block", F.explode(F.sequence(
        block_of(F.col("place") - F.col("windows") + 1), block_of(F.col("place"))))).withColumn(
        "last", F.col("place") - BLOCK * F.col("block"))
    complete = (F.col("last") - BLOCK + 1 >= 0) & (F.col("last") < F.col("windows"))
    start = F.col("last") + 1
    blocks = with_equals(work, blocks.select(
        "whole", "anchor", "times", F.greatest(F.lit(0), F.col("last") - BLOCK + 1).alias("from"),
        F.least(F.col("windows") - 1, F.col("last")).alias("to"),
        *[F.xxhash64("anchor", "block", rank_of(F.col("data"), start, length)).alias(rank) for rank, length in (*DOUBLED.items(), ("shared", SHARED))],
        F.when(complete, F.xxhash64(F.substring("data", F.col("last") - BLOCK + 2, F.lit(LENGTH - 1 + BLOCK)))).otherwise(
            F.xxhash64("whole", "block")).alias("all")))
    blocks_found = blocks.join(work.table(repeated_groups(blocks, "shared", "all"), "block_groups"), "shared")

    still_open = blocks_found.filter("not alike").groupBy("anchor", "whole").agg(
        F.collect_list(F.struct("from", "to")).alias("stretches"))
    keyed = contexts.join(still_open, ["anchor", "whole"]).select(
        "anchor", "whole", F.explode(F.flatten(F.transform("stretches", lambda s: F.transform(
            F.sequence(s["from"], s["to"]), lambda i: F.struct(i.alias("window"), F.xxhash64(
                "anchor", F.substring("data", i + 1, F.lit(LENGTH))).alias("key")))))).alias("w")).select(
        "anchor", "whole", "w.*")
    windows = work.table(keyed, "windows")
    again = work.table(windows.groupBy("key").count().filter("count > 1").select("key"), "window_groups")
    found = blocks_found.filter("alike").select("anchor", "whole", "from", "to").union(
        windows.join(again, "key").select("anchor", "whole", "window", "window")).union(
        contexts.filter("times > 1").select("anchor", "whole", F.lit(0), F.col("windows") - 1))
    # A run has fewer windows than a window has bytes, so any two of its windows overlap: the first and last repeated ones cover all.
    return work.table(found.groupBy("anchor", "whole").agg(F.min("from").alias("from"), F.max("to").alias("to")), "found")


def joined_by_text(texts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join on doc_id and the text's hash, so that rows with a null or repeated doc_id keep to their own text."""
    named = other.withColumnsRenamed({"doc_id": "__id", "text_key": "__key"})
    return texts.join(named, (F.xxhash64("text") == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id")), how).drop(
        "__id", "__key")


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """The byte ranges (from, to) of ``documents`` (doc_id, text) that repeated strings cover, unmerged: doc_id, text_key (hash of the text)
    and stretches, for the texts that have any."""
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    with Workspace(documents.sparkSession, "repeats") as work:
        runs = work.table(anchor_runs(texts), "runs")
        repeated = work.table(runs.join(work.table(
            repeated_groups(runs, "anchor", "whole"), "anchors"), "anchor"), "repeated")
        work.drop("runs", "anchors")
        mixed = repeated.filter("not alike")
        found = open_contexts(work, texts, mixed)
        partly = mixed.join(found, ["anchor", "whole"]).select(
            "doc_id", "text_key", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to") + LENGTH).alias("to"))
        wholly = repeated.filter("alike").select(
            "doc_id", "text_key", F.col("first").alias("from"), (F.col("first") + F.col("windows") + (LENGTH - 1)).alias("to"))
        return stored(wholly.union(partly).groupBy("doc_id", "text_key").agg(
            F.collect_list(F.struct("from", "to")).alias("stretches")))


def kept_bytes(data: bytes, stretches: pa.StructArray | None) -> tuple[bytes, int]:
    """What is left of ``data`` without its ``stretches`` (from, to), and the number of runs that were removed."""
    if not stretches:
        return data, 0
    begin, end = (side.to_numpy() for side in stretches.flatten())
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate(end[order])
    apart = np.flatnonzero(begin[1:] > end[:-1])
    begins, ends = [begin[0], *begin[apart + 1]], [*end[apart], end[-1]]
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)])), len(begins)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte of ``documents`` (doc_id, text) that lies in a string of 200 bytes found twice or more in the corpus.

    Returns per row doc_id, text (what is left; a character cut in two is dropped), n_bytes, n_removed, n_spans (removed runs) and
    kept_sha256 (of the bytes left). Matches never cross documents; overlapping matches count, and all copies go. Null texts are
    treated as empty and stay null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, stretches in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, spans = kept_bytes(data, stretches.values)
                rows.append((kept.decode("utf-8", "ignore") if text.is_valid else None, len(data), len(data) - len(kept), spans,
                             hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                             ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return joined_by_text(texts, repeated_stretches(documents), "left").select("doc_id", "text", "stretches").mapInArrow(
        cut, "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with all their columns and without the repeated passages in text. A text that consists of them goes with its row;
    null and empty texts stay."""
    columns = documents.columns
    place = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, stretches in zip(batch.column(place), batch.column(len(columns))):
                old = text.as_py()
                texts.append(kept_bytes(old.encode(), stretches.values)[0].decode("utf-8", "ignore") if old else old)
            arrays = batch.columns[:-1]
            arrays[place] = pa.array(texts, pa.string())
            stays = [bool(new) or not old.as_py() for new, old in zip(texts, batch.column(place))]
            yield pa.RecordBatch.from_arrays(arrays, columns).filter(pa.array(stays, pa.bool_()))

    return joined_by_text(documents, repeated_stretches(documents), "left").select(*columns, "stretches").mapInArrow(
        cut, documents.schema)
