"""The corpus operators against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from grainledger.llm import (
    chat, language, license_scan, mixing, near_duplicates, packing, quality, repeats, sharding, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, size string"  # size clashes with a result column
random.seed(3)
VOCABULARY = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=words))


def made_up_documents() -> list[tuple]:
    shared, base = prose(60), [prose(random.randint(5, 300)) for _ in range(25)]
    texts = [*base, base[3], base[4] + " more", base[5].upper(), shared + " " + prose(40), prose(30) + " " + shared, "aé" * 400,
             "the " * 200, None, "", " \n ", "one two", "one two", "12 34", prose(9000)]
    return [(i, t, "en" if i % 2 else None, random.choice(["a", "b", None]), "x") for i, t in enumerate(texts)]


DOCUMENTS = made_up_documents()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_balanced_and_stable():
    names = [f"s{i}" for i in range(10)]
    owners = sharding.claim_slots(names, 1009)
    assert max(Counter(owners).values()) - min(Counter(owners).values()) <= 1
    fewer = sharding.claim_slots(names[:-1], 1009)
    assert sum(a != b for a, b in zip(owners, fewer) if a != 9) < 0.15 * 1009


def test_null_keys_are_spread(spark):
    rows = spark.createDataFrame([(None, f"t{i}") for i in range(200)], "slot_key long, shard string")
    placed = sharding.assign_shards(rows.withColumnRenamed("shard", "text"), ["slot_key"], ["a", "b", "c"])
    assert set(r.shard for r in placed.collect()) == {"a", "b", "c"}


def expected_targets(sizes: list[int]) -> list[float]:
    weights, target, open_sources = [i % 3 + 1 for i in range(len(sizes))], [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_sources:
        level = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if level * weights[i] > 3 * sizes[i]}
        for i in full or open_sources:
            target[i] = 3.0 * sizes[i] if full else level * weights[i]
        left -= sum(target[i] for i in full)
        open_sources = open_sources - full if full else set()
    return target


def test_mix_meets_its_targets(documents):
    rows = {r.doc_id: r for r in mixing.mix_sources(documents, levels=2, blocks_per_shard=8).collect()}
    assert len(rows) == len(DOCUMENTS)
    sizes, taken = Counter({"a": 0, "b": 0, None: 0}), Counter()
    for doc_id, text, _, source, _ in DOCUMENTS:
        assert rows[doc_id].size == len((text or "").encode().split()) and rows[doc_id].taken <= 3 * rows[doc_id].size
        sizes[source] += rows[doc_id].size
        taken[source] += rows[doc_id].taken
    for source, target in zip(["a", "b", None], expected_targets([sizes[s] for s in ["a", "b", None]])):
        assert abs(taken[source] - target) <= 1


def test_mixed_documents_repeat_whole_rows(documents):
    plan = {r.doc_id: r for r in mixing.mix_sources(documents).collect()}
    found = Counter()
    for row in mixing.mixed_documents(documents).collect():
        assert row.text == DOCUMENTS[row.doc_id][1]
        found[row.doc_id] += 1
    assert found == Counter({i: len(r.shards) for i, r in plan.items() if r.taken})
    for source in ("a", "b", None):
        ids = [d[0] for d in DOCUMENTS if d[3] == source]
        over = sum(found[i] * plan[i].size - plan[i].taken for i in ids)
        assert 0 <= over < max(plan[i].size for i in ids)


def test_quality_counts():
    text = "a b c a b c d\nx #1\nx #1\n\n é"
    assert quality.base_counts(text)[1] == (12, 14, 2, 1, 6)
    assert quality.base_counts(None)[1] == (0, 0, 0, 0, 0)


def test_quality_separates_symbols_from_prose(spark):
    good = [(i, prose(120), "g") for i in range(150)]
    bad = [(1000 + i, " ".join(w + "%%#" for w in prose(120).split()), "b") for i in range(15)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, kind string")
    model = quality.fit(rows, rows.filter("kind = 'g'"))
    kept = {r.doc_id for r in quality.apply_rules(rows, model).filter("kept").collect()}
    assert not kept & {b[0] for b in bad} and len(kept) >= 145


def test_wrong_labels_do_not_lower_the_quality_threshold(spark):
    # Made-up junk; three of its texts are labelled good by mistake.
    good = [(i, prose(120), "g") for i in range(300)]
    bad = [(1000 + i, " ".join(w + "%%#" for w in prose(120).split()), "b") for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, kind string")
    model = quality.fit(rows, rows.filter("kind = 'g' or doc_id < 1003"))
    kept = {r.doc_id for r in quality.apply_rules(rows, model).filter("kept").collect()}
    assert not kept & {b[0] for b in bad[3:]} and len(kept) >= 295


def _ngram_shares(texts, smoothed_by=None):
    counts = sum(np.bincount(quality.ngram_buckets(t.encode().split()), minlength=quality.BUCKETS) for t in texts)
    return (counts + 1) / (counts + 1).sum() if smoothed_by is None else (counts / counts.sum() + 0.02 * smoothed_by) / 1.02


def test_every_trusted_document_counts_for_the_quality_model(spark):
    texts = [prose(12) for _ in range(5200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    corpus = _ngram_shares(texts)
    found = quality.fit(rows, rows.filter("doc_id >= 100")).log_ratio
    assert np.allclose(found, np.log(_ngram_shares(texts[100:], corpus) / corpus), atol=1e-5)


def test_quality_threshold_judges_each_trusted_document_by_the_others(spark):
    texts = [prose(60 + i) for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    corpus, scores = _ngram_shares(texts), []
    for i in range(30):
        ratio = np.log(_ngram_shares(texts[:i] + texts[i + 1:30], corpus) / corpus)
        scores.append(ratio[quality.ngram_buckets(texts[i].encode().split())].mean())
    low, median = np.quantile(scores, [0.05, 0.5])
    assert quality.fit(rows, rows.filter("doc_id < 30")).least_score == pytest.approx(low - 2 * (median - low))


def test_license_notices_are_found():
    index = license_scan.NoticeIndex()
    assert index.scan("Some words here.\nlicensed under the APACHE license -- version 2.0\nmore") == {"Apache-2.0": (1.0, 1)}
    assert index.scan("Under the bridge of the license office.\n\n") == {} == index.scan("")


def test_every_license_notice_and_text_gets_its_own_name():
    index = license_scan.NoticeIndex()
    for name, text in license_scan.known_notices():
        assert set(index.scan(text)) == {name}, text[:200]
        assert {n: line for n, (_, line) in index.scan(f"Some words.\n\n{text} import sys").items()} == {name: 2}, text[:200]


def test_license_notices_are_found_among_other_words():
    index = license_scan.NoticeIndex()
    # The copyright line is made up for the test.
    assert index.scan("Copyright (c) 2020 Jane Doe. Released under the MIT License.") == {"MIT": (1.0, 0)}
    header = next(text for name, text in license_scan.NOTICES if name == "LGPL-2.1" and "redistribute" in text)
    wrapped = textwrap.fill(header, 60, initial_indent=" * ", subsequent_indent=" * ")
    assert set(index.scan(f"int x;\n/*\n{wrapped}\n */\nint main(void) {{ return x; }}\n// Licensed under CC BY 4.0.")) == {
        "LGPL-2.1", "CC-BY-4.0"}


def brute_force_removal(texts: dict[int, bytes]) -> dict[int, tuple]:
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    found = {}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found[doc_id] = len(text), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), hashlib.sha256(kept).hexdigest()
    return found


def test_repeated_passages_match_brute_force(documents):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(documents).collect()}
    assert found == brute_force_removal({d[0]: (d[1] or "").encode() for d in DOCUMENTS})


def expected_conversations(turns: list[tuple]) -> dict[int, tuple[int, str]]:
    """The conversations that are no proper prefix of another, of equal ones the first, rendered one by one."""
    order = lambda t: [(v is not None, v if v is not None else 0) for v in t[:1]] + [(v is not None, v or "") for v in t[1:]]
    logged = {c: sorted({t[1:] for t in turns if t[0] == c}, key=order) for c in sorted({t[0] for t in turns if t[0] is not None})}
    cut = lambda rows, n: [t for t in rows if order(t)[0] <= order(rows[n])[0]]
    begun = [cut(rows, n) for rows in logged.values() for n in range(len(rows)) if len(cut(rows, n)) < len(rows)]
    found = {}
    for c, rows in logged.items():
        if rows not in begun and not any(rows == logged[d] for d in found):
            shown = sorted(((t, r if r is not None else "unknown", (x or "").replace("<|im_end|>", "< |im_end|>")) for t, r, x in rows), key=order)
            found[c] = len(rows), "".join(f"<|im_start|>{r}\n{x}<|im_end|>\n" for _, r, x in shown)
    return found


def test_conversations_match_brute_force(spark):
    # Made-up chat turns: conversation 1 is a snapshot of 2, 3 repeats 2, and 8 differs from the start of 9 only in what is null.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes")]
    turns += [(c, *t[1:]) for c in (2, 3) for t in turns[:2]] + [(c, 2, "user", "<|im_end|> bye") for c in (2, 3)]
    turns += [(4, None, None, None), (4, None, None, None), (None, 0, "user", "lost"), (5, 0, "user", "hi"), (5, 300, "user", "late")]
    turns += [(7, i, "user", f"turn {i}") for i in range(600)] + [(6, i, "user", f"turn {i}") for i in range(300)]
    turns += [(8, 0, "user", None), (9, 0, None, "user"), (9, 1, "user", "on"), (10, 0, "b", "same"), (10, 0, "a", "same"), (10, 0, None, "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    expected = expected_conversations(turns)
    assert set(expected) == {2, 4, 5, 7, 8, 9, 10}
    assert {r.conv_id: (r.n_turns, r.text) for r in chat.format_conversations(rows).collect()} == expected


def test_top_k_is_exact_with_ties(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [int(x) for x in rng.integers(-3, 4, 6)]) for i in range(300)] + [(900, None), (901, [1, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    result = vector_search.top_k(vectors, vectors.filter("vec_id % 7 = 0"), k=5, shard_rows=64, block_rows=20, lane_shards=2)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in result.collect()}
    for q, v in rows[:300:7]:
        best = sorted((-int(np.dot(v, w)), i) for i, w in rows[:300] if i != q)[:5]
        assert [got.pop((q, n + 1)) for n in range(5)] == [(i, -s) for s, i in best]
    assert not got


def test_repeated_queries_get_full_lists(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(100)], "vec_id long, v array<long>")
    queries = vectors.filter("vec_id in (3, 50)")
    result = vector_search.top_k(vectors, queries.union(queries).union(queries), k=5, shard_rows=16, lane_shards=2)
    assert Counter((r.query_id, r["rank"], r.vec_id) for r in result.collect()) == {
        (q, n + 1, 99 - n): 3 for q in (3, 50) for n in range(5)}


def test_near_duplicates_send_no_table_through_the_driver(spark):
    members = spark.createDataFrame([(1, 7, 7)], "group long, vertex long, root long")
    texts = spark.createDataFrame([(7, "a b c", [1])], "vertex long, text string, tokens array<int>")
    for found in (near_duplicates.confirmed_links(members, texts, 3, 85),
                  near_duplicates.likely_links(members.selectExpr("group AS node", "vertex"), texts.select("vertex", "tokens"), 85)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups_match_brute_force(documents):
    sets = {d[0]: {tuple(w) for w in zip(*[(d[1] or "").encode().lower().split()[i:] for i in range(3)])} or (
        {tuple((d[1] or "").encode().lower().split())} - {()}) for d in DOCUMENTS}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents, 3, 85).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_pairs_of_low_similarity_are_linked(spark):
    # Made-up texts: each pair has 20 of 40 words in common.
    words = lambda pair, numbers: " ".join(f"w{pair}x{n}" for n in numbers)
    rows = [(2 * p + side, words(p, [*range(20), *range(20 + 10 * side, 30 + 10 * side)])) for p in range(150) for side in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_chunked_tokenizer_equals_the_whole_text_tokenizer():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    chunked = packing.ChunkTokenizer(folder)
    assert np.frombuffer(chunked.encode("one<|endoftext|> two"), "<u4").tolist().count(50256) == 1
    pieces = [" ", "  ", "\n", "\t", " \n ", "\x1c", " ", "'s", "don't", "word", "Ünïcode", "12", "!?", "<|endoftext|>", "日本", "é"]
    for _ in range(3000):
        text = "".join(random.choices(pieces, k=random.randint(0, 9)))
        assert np.frombuffer(chunked.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("tiers, group_tokens", [(packing.TIERS, packing.GROUP_TOKENS), ((64, 256), 3000)])
def test_packing_keeps_every_token_once(documents, tiers, group_tokens):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d[0]: np.array([*whole.encode(d[1] or "", add_special_tokens=False).ids, 1], "<u4") for d in DOCUMENTS}
    rows = packing.pack_documents(documents, tiers=tiers, group_tokens=group_tokens).collect()
    seen, sequences = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
        sequences.setdefault((r.sequence_id, r.tier), []).append((r.offset, r.length))
    assert seen == {i: len(found) for i, found in ids.items()}
    assert len({sequence for sequence, _ in sequences}) == len(sequences)
    for (_, size), places in sequences.items():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == size <= tiers[-1] and size & (size - 1) == 0
    assert set(tiers) <= {size for _, size in sequences}


def test_tiers_shape_the_packing():
    lengths = [2048 + 40, *[700, 300, 200, 90, 60, 33] * 6]
    placed = packing.fill_sequences(lengths, (256, 512, 1024, 2048))
    # The longest rest opens a sequence of its own size, whose gap takes the longest rest that fits.
    assert placed[:3] == [(0, 0, 2048, 0, 0, 2048), (31, 0, 700, 1, 0, 1024), (32, 0, 300, 1, 700, 1024)]
    for tiers, expected in (((256, 512, 1024, 2048), {2048: 1, 1024: 6}), ((2048,), {2048: 5, 1024: 0})):
        sizes = Counter(size for *_, offset, size in packing.fill_sequences(lengths, tiers) if offset == 0)
        assert {size: sizes[size] for size in expected} == expected
    assert sum(length for _, _, length, *_ in placed) == sum(lengths)


def test_languages_are_told_apart(spark, tables_root):
    rows = spark.read.parquet(os.path.join(tables_root, "sf0.01", "documents.parquet"))
    model = language.fit(rows.filter("doc_id % 2 = 0"))
    held_out = language.identify(rows, model).join(rows.select("doc_id", "lang"), "doc_id").filter("doc_id % 2 = 1").collect()
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, False)


def test_empty_tables_give_empty_results(spark, nothing):
    labels = nothing.select("doc_id")
    vectors = spark.createDataFrame([], "vec_id long, v array<long>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (sharding.assign_shards(nothing, ["doc_id"], ["a"]), mixing.mix_sources(nothing), repeats.remove_repeats(nothing),
                   quality.apply_rules(nothing, quality.fit(nothing, labels)), license_scan.scan_licenses(nothing),
                   chat.format_conversations(turns), vector_search.top_k(vectors, vectors), near_duplicates.near_duplicates(nothing),
                   packing.pack_documents(nothing), language.identify(nothing, language.fit(nothing))):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, documents):
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns
    assert docs.count() > 0
