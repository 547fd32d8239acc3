"""Common lines, the filter audit and importance resampling against brute force on made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grainledger.llm import common_lines, filter_audit, queries, resampling
from tests.oracle import assert_same_rows, duck

# The columns after source clash with names that the operators use.
SCHEMA = "doc_id long, text string, source string, rank string, n_lines string, part string, row string"


def made_up_documents() -> list[tuple]:
    """Texts made up for the test: shared lines, copies, signs, capitals, and null, empty and very long ones."""
    dice = random.Random(5)
    vocabulary = ["".join(dice.choices("abcdeé", k=dice.randint(1, 4))) for _ in range(300)]

    def prose(n: int) -> str:
        return "".join(dice.choice(vocabulary) + dice.choice("  \n,") for _ in range(n))

    texts = [prose(dice.randint(1, 200)) + dice.choice(["", "\n Home \t\nnews", "\nHOME", "\r\nÉtat", " #1", " ABC DEF GHI"]) for _ in range(120)]
    texts += [texts[3]] * 15 + [None, None, "", "", " \n ", "\n\n", "home", prose(60_000), "x" * 50_000]
    return [(i, text, dice.choice(["a", "b", None]), "r", "n", "p", "w") for i, text in enumerate(texts)]


DOCUMENTS = made_up_documents()
LABELS = [(i, i % 3 % 2 if i % 7 else None, int(i % 5 == 0)) for i in range(0, len(DOCUMENTS), 2)] * 2


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("least_documents, least_characters", [(10, 1), (3, 5)])
def test_common_lines_go_from_every_document(documents, least_documents, least_characters):
    lines = [(text or "").split("\n") for _, text, *_ in DOCUMENTS]
    found = Counter(key for keys in lines for key in {key_of(line) for line in keys})
    common = {k for k, n in found.items() if n >= least_documents and len(k) >= least_characters}
    assert common
    rows = common_lines.drop_common_lines(documents, least_documents, least_characters).collect()
    assert len(rows) == len(DOCUMENTS)
    for row in rows:
        kept = [line for line in lines[row.doc_id] if key_of(line) not in common]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines[row.doc_id]), len(lines[row.doc_id]) - len(kept))
        assert (row.rank, row.row, row.source) == ("r", "w", DOCUMENTS[row.doc_id][2])


def test_common_lines_of_repeated_rows_and_without_ids(spark):
    rows = [(7, "same\nown")] * 6 + [(None, "SAME ")] * 4
    kept = common_lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text, r.n_dropped) for r in kept) == {(7, "own", 1): 6, (None, "", 1): 4}


def failing(documents: list[tuple]) -> dict[int, set[str]]:
    seen, found = set(), {}
    for doc_id, text, *_ in sorted(documents, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        found[doc_id] = {letter for letter, fails in tests.items() if fails}
        seen.add(text)
    return found


def test_filter_audit_equals_applying_the_filters_in_order(documents, labels):
    fails = failing(DOCUMENTS)
    good, toxic = {d for d, q, _ in LABELS if q == 1}, {d for d, _, t in LABELS if t == 1}
    expected, shapley = {}, Counter()
    for part in ("a", "b", ""):
        ids = {d[0] for d in DOCUMENTS if (d[2] or "") == part}
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                left -= gone
                shapley[part, letter] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in fails[i] for i in ids) - len(gone), sum(fails[i] == {letter} for i in ids),
                    len(gone & good), len(gone & toxic))
    rows = filter_audit.audit(documents, labels).collect()
    assert len(rows) == len(expected) == 3 * 600
    for row in rows:
        assert tuple(row)[3:9] == expected[row.part, row.filter_order, row.step]
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_posting_lists_of_far_ids_are_split(spark, labels):
    rows = [(i * 10**12, "one $", "a") for i in range(5)] + [(None, "one $", "a")]
    failed = filter_audit.failures(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    lists = filter_audit.posting_lists(failed, labels).collect()
    assert len(lists) == 6 and sorted(len(row.E) for row in lists) == [0, 1, 1, 1, 1, 1]


def expected_scores(documents: list[tuple], target: list[str]) -> dict[int, tuple]:
    def features(text: str | None) -> tuple[list[str], list[int]]:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    own = {d[0]: features(d[1]) for d in documents}
    s, t = Counter(b for _, found in own.values() for b in found), Counter(b for text in target for b in features(text)[1])
    whole, aimed = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    scores = {}
    for doc_id, (words, found) in own.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * aimed))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        scores[doc_id] = len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    return scores


def test_resampling_equals_sorting_all_scores(spark, documents, monkeypatch):
    target = [DOCUMENTS[1][1], DOCUMENTS[2][1], None, "a b c"]
    expected = expected_scores(DOCUMENTS, target)
    monkeypatch.setattr(resampling, "PIECE", 1000)
    rows = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score) for r in rows} == expected
    order = sorted((-score, i) for i, (words, _, _, score) in expected.items() if words >= 20)
    assert {r.doc_id: r["rank"] for r in rows if r["rank"]} == {i: n for n, (_, i) in enumerate(order[:len(order) * 30 // 100], 1)}


@pytest.mark.parametrize("percent", [0, 1, 40, 100])
def test_ranks_across_many_ranges_and_ties(spark, percent):
    rows = [(i, (i * 7919) % 50 - 25 if i % 10 else None, i % 3) for i in range(5_000)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, other int").repartition(7)
    ranked = resampling.with_ranks(scored, F.col("other") != 1, percent, least_step=20).collect()
    order = sorted((-score, i) for i, score, other in rows if score is not None and other != 1)
    assert len(ranked) == len(rows)
    assert {r.doc_id: r["rank"] for r in ranked if r["rank"]} == {i: n for n, (_, i) in enumerate(order[:len(order) * percent // 100], 1)}


def test_empty_tables(spark, documents, labels):
    nothing = documents.limit(0)
    assert common_lines.drop_common_lines(nothing).count() == 0
    assert filter_audit.audit(nothing, labels.limit(0)).count() == 0
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(documents, nothing).count() == len(DOCUMENTS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_registered_jobs_equal_their_sql(spark, tables_root, tables):
    root = os.path.join(tables_root, tables)
    con = duck(root)
    assert_same_rows(queries.drop_common_lines(spark, root), con, common_lines.TEXTS_WITHOUT_COMMON_LINES_SQL)
    assert_same_rows(queries.audit_filters(spark, root), con, filter_audit.FILTER_AUDIT_SQL)


def test_registered_resampling_job(spark, tables_root):
    root = os.path.join(tables_root, "sf0.01")
    documents = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    expected = expected_scores(documents, [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()])
    rows = queries.resample_documents(spark, root).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in rows} == {i: found[1:] for i, found in expected.items()}
    order = sorted((-score, i) for i, (words, _, _, score) in expected.items() if words >= 20)
    assert {r.doc_id: r["rank"] for r in rows if r["rank"]} == {i: n for n, (_, i) in enumerate(order[:len(order) // 20], 1)}
