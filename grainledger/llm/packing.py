"""Packing tokenized documents into training sequences of several context sizes.

Documents are routed to tiers by the smallest context size that holds them; of a longer document, all full windows of the largest size are sequences of
their own and the rest is routed. Each tier is packed into sequences of its own size, the largest tier first: the longest piece opens a
sequence, and its gap is filled with the longest pieces that fit, which come from the shorter tiers. Where none fits, one is cut to close the gap, so
sequences are always full. They are then dealt to steps so that all steps hold about the same number of tokens.

Documents are tokenized and packed in the same task, a bounded number of tokens at a time, so no token is ever stored or exchanged.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"  # names the added tokens
GROUP_TOKENS = 4_000_000  # packed together: 16 MB of ids
CACHED_CHUNKS = 400_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Cutting before a space that has white space on both sides could change the split; such texts are encoded whole.
WIDE_GAP = re.compile(r"\s \s")


class ChunkIds(dict):
    """The ids, as little-endian unsigned 32-bit integers, of a space followed by the key."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(" " + chunk), "<u4").tobytes()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids


class ChunkTokenizer:
    """Byte-level BPE that remembers the ids of recurring words.

    The split pattern starts a new piece at every space that follows or precedes other characters than white space, so a text can be
    cut there and its parts encoded apart. Most parts recur, which makes this several times faster than encoding whole texts.
    Added tokens, such as end marks written out in a text, are cut out first and have ids of their own.
    """

    def __init__(self, folder: str, cached_chunks: int = CACHED_CHUNKS):
        with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        self.added = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in added}
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.cached_chunks = cached_chunks
        self.known = ChunkIds(self.encoding)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not any(token in text for token in self.added):
            return self.encode_plain(text)
        return b"".join(self.added.get(part) or self.encode_plain(part) for part in self.added_pattern.split(text))

    def encode_plain(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if WIDE_GAP.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        if len(self.known) > self.cached_chunks:
            self.known.clear()
        first, *chunks = text.split(" ")
        return np.array(self.encoding.encode_ordinary(first), "<u4").tobytes() + b"".join(
            map(self.known.__getitem__, chunks))


def tokenizer_folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


class Shelves:
    """Pieces (length, document, start) waiting to be packed, sorted by length within each tier."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers, self.shelves, self.tokens = tiers, [[] for _ in tiers], 0

    def add(self, length: int, document: int, start: int) -> None:
        insort(self.shelves[bisect_left(self.tiers, length)], (length, document, start))
        self.tokens += length

    def take(self, most: int) -> tuple[int, int, int] | None:
        """The longest piece of up to ``most`` tokens; where all are longer, the first ``most`` tokens of the shortest."""
        for shelf in reversed(self.shelves[:bisect_left(self.tiers, most) + 1]):
            place = bisect_left(shelf, (most + 1,))
            if place:
                self.tokens -= shelf[place - 1][0]
                return shelf.pop(place - 1)
        for shelf in self.shelves:
            if shelf:
                length, document, start = shelf.pop(0)
                self.tokens -= length
                self.add(length - most, document, start + most)
                return most, document, start
        return None


def fill_sequences(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, int, int, int, int, int]]:
    """(document, start, length, sequence, offset, size of the sequence) for every piece of documents of the given ``lengths``.

    When less is left than a sequence of the tier takes, its size is halved until it is full, so the last sequences are short ones.
    """
    shelves, placed, sequence = Shelves(tiers), [], 0
    for document, length in enumerate(lengths):
        for start in range(0, length - tiers[-1] + 1, tiers[-1]):
            placed.append((document, start, tiers[-1], sequence, 0, tiers[-1]))
            sequence += 1
        if length % tiers[-1]:
            shelves.add(length % tiers[-1], document, length - length % tiers[-1])
    for size, shelf in zip(reversed(tiers), reversed(shelves.shelves)):
        while shelf:
            while size > shelves.tokens:
                size //= 2
            offset = 0
            while offset < size:
                length, document, start = shelves.take(size - offset)
                placed.append((document, start, length, sequence, offset, size))
                offset += length
            sequence += 1
    return placed


def balance_steps(tokens: np.ndarray, sequences_per_step: int) -> np.ndarray:
    """The step of each sequence: sorted by tokens, they are dealt to the steps to and fro."""
    steps = max(1, -(-len(tokens) // sequences_per_step))
    turn, seat = np.divmod(np.arange(len(tokens)), steps)
    step = np.empty(len(tokens), np.int64)
    step[np.argsort(-tokens, kind="stable")] = np.where(turn % 2 == 0, seat, steps - 1 - seat)
    return step


def pack_documents(documents: DataFrame, folder: str | None = None, tiers: tuple[int, ...] = TIERS,
                   sequences_per_step: int = 256, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack all rows of ``documents`` (doc_id, text) into full sequences of the sizes ``tiers`` (rising powers of two).

    A document's ids are those of its text (none if it is null or empty) and an end mark. Returns a row per piece: doc_id, start (the document's ids
    before it), length, ids_crc32, doc_tokens, sequence_id, offset (in the sequence), tier (the sequence's size) and step. Equal rows are
    packed each for itself. At the end of a task's documents a few sequences are shorter than the smallest tier, but still powers of two.
    """
    folder = tokenizer_folder(folder)
    if any(t & (t - 1) for t in tiers) or list(tiers) != sorted(set(tiers)):
        raise ValueError("tiers must be rising powers of two")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step"]

    def pack(waiting: list[tuple[int, bytes]], first_sequence: int) -> pa.RecordBatch:
        lengths = [len(ids) // 4 for _, ids in waiting]
        document, start, length, sequence, offset, tier = np.array(fill_sequences(lengths, tiers), np.int64).T
        sizes = np.zeros(sequence.max() + 1, np.int64)
        sizes[sequence] = tier
        checks = [zlib.crc32(memoryview(waiting[d][1])[4 * s: 4 * (s + n)]) for d, s, n in zip(document.tolist(), start.tolist(), length.tolist())]
        doc_ids = [waiting[d][0] for d in document.tolist()]
        columns = [doc_ids, start, length, checks, np.array(lengths)[document], first_sequence + sequence, offset, tier,
                   first_sequence + balance_steps(sizes, sequences_per_step)[sequence]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(folder)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        waiting, tokens, sequences = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.append((doc_id, tokenizer.encode(text.as_py() or "") + end))
                tokens += len(waiting[-1][1]) // 4
                if tokens >= group_tokens:
                    yield pack(waiting, sequences)
                    # No group has more sequences than tokens.
                    waiting, tokens, sequences = [], 0, sequences + tokens
        if waiting:
            yield pack(waiting, sequences)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_partition, ", ".join(f"{n} long" for n in names))
