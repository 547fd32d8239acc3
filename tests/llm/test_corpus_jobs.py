"""The jobs over whole tables against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from grainledger.llm import license_scan, queries, sharding
from tests.llm.test_corpus_operators import DOCUMENTS, expected_conversations

dice = random.Random(9)
# Notices, some cut or changed, among made-up words.
NOTICES = [text for _, text in license_scan.known_notices() if 1 < len(text.split()) < 25]
LICENSED = [(1000 + i, " ".join(dice.choices(["blue", "Tree", "7", "the", "of"], k=dice.randint(0, 9))) + "\n" + " ".join(
    word for word in notice.split() if dice.random() < 0.95) + " and more", None, None, "x") for i, notice in enumerate(NOTICES)]
TEXTS = [(d[0] * 37, *d[1:]) for d in DOCUMENTS + LICENSED]
CHATS = [(c, t, r, x) for c in range(12) for t, r, x in [
    (0, "user", f"hello {c % 3}"), (1, "assistant", None if c % 4 else ""), (None, None, "lost"), (2, "user", "bye")][:c % 4 + 1]] * 2
VECTORS = [(i, [dice.gauss(0, 0.1) for _ in range(8)]) for i in range(400)] + [
    (400 + i, [math.floor(8 * dice.random()) / 64] * 8) for i in range(60)] + [(460, None), (480, [1.0, None]), (500, [math.nan] * 8), (520, [-math.inf] * 8)]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name, rows, schema in (
            ("documents", TEXTS, "doc_id long, text string, lang string, source string, size string"),
            ("labels", [(d[0], i % 2, None) for i, d in enumerate(TEXTS)], "doc_id long, quality int, toxic int"),
            ("conversations", CHATS, "conv_id long, turn long, role string, text string"),
            ("embeddings", VECTORS, "vec_id long, embedding array<double>")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_shards_follow_the_permutation_table(spark, root):
    slots, shards = sharding.DEFAULT_SLOTS, queries.SHARDS
    owners = sharding.claim_slots(shards, slots)
    rows = queries.shard_documents(spark, root).collect()
    # The hash of a number that Spark computes is that of its eight bytes.
    slot = {d[0]: xxhash.xxh64_intdigest(d[0].to_bytes(8, "little"), 42) for d in TEXTS}
    signed = {i: h - 2**64 if h >= 2**63 else h for i, h in slot.items()}
    assert {r.doc_id: r.shard for r in rows} == {i: shards[owners[h % slots]] for i, h in signed.items()}


def test_quality_counts_of_every_document(spark, root):
    rows = {r.doc_id: r for r in queries.judge_quality(spark, root).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, text, *_ in TEXTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {i + n for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for n in range(3)}
        row, failed = rows[doc_id], len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and row.kept)
    assert any(r.kept for r in rows.values())


def test_the_most_similar_license_of_every_document(spark, root):
    bigrams = lambda words: set(zip(words, words[1:]))
    notices = [(name, bigrams(license_scan.words_of(text))) for name, text in license_scan.known_notices()]
    rows = {r.doc_id: r for r in queries.scan_licenses(spark, root).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, text, *_ in TEXTS[len(DOCUMENTS):]:
        words = license_scan.words_of(text)
        windows = [bigrams(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)]
        best = min((-2 * len(own & window) / (len(own) + len(window)), name) for name, own in notices for window in windows)
        expected = (best[1], pytest.approx(-best[0])) if -best[0] >= license_scan.LEAST_DICE else (None, None)
        assert (rows[doc_id].license, rows[doc_id].dice) == expected, text
    assert sum(r.license is not None for r in rows.values()) > len(LICENSED) / 2


def test_conversations_of_the_whole_table(spark, root):
    assert {r.conv_id: (r.n_turns, r.text) for r in queries.format_chats(spark, root).collect()} == expected_conversations(CHATS)


def test_neighbours_of_every_twentieth_vector(spark, root):
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in VECTORS if v and None not in v and np.isfinite(v).all()}
    expected = {}
    for query in whole:
        if query % 20 == 0:
            best = sorted((-int(np.dot(whole[query], v)), i) for i, v in whole.items() if i != query)[:20]
            expected |= {(query, n): (i, -score) for n, (score, i) in enumerate(best, 1)}
    rows = queries.nearest_vectors(spark, root).collect()
    assert len(rows) == len(expected) and {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows} == expected


def test_held_out_documents_are_not_learned_from(spark, root):
    rows = queries.identify_languages(spark, root).collect()
    assert {r.doc_id: r.held_out for r in rows} == {d[0]: zlib.crc32(str(d[0]).encode()) % 4 == 2 for d in TEXTS}
    learned = {d[2] for d in TEXTS if d[1] is not None and d[2] and zlib.crc32(str(d[0]).encode()) % 4 != 2}
    assert {r.lang_pred for r in rows} <= learned | {"und"} and all(0 <= r.score <= 1 for r in rows)
    unknown = {d[0] for d in TEXTS if not re.search(r"[^\W\d_]", d[1] or "")}
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == unknown
