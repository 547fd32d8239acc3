"""Near duplicates by chosen-path set similarity join.

A document is the set of its word shingles; documents whose Jaccard similarity reaches a percentage are linked, and
linked documents form groups. Independent trees branch the documents by minwise tokens: at each level a document follows the token of its
set with the least hash, so similar documents tend to stay together. Nodes with few documents are compared
exhaustively, larger ones branch on. The lower the percentage, the more trees it takes to find nearly every pair: sixteen of depth three
miss one at 85 % similarity once in some million times, and one at 80 % once in a hundred thousand.

Equal sets are joined first and go through the trees as one. Within small nodes the minwise tokens tell which documents may be similar;
these form clusters, and every link in a cluster is confirmed on the full sets. Very large clusters are compared in chunks
that share some pivots; what these leave apart then meets the whole cluster, chunk by chunk.

Tables that grow with the corpus are joined by sorting and merging, as the hints say. Their files are small for the rows they hold, and by that size
Spark would take them for small tables and broadcast them, which all have to fit in the driver's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainledger.llm.common import Workspace, stored
from grainledger.llm.repeats import joined_by_text

LEAST_TREES = 16
MISSED_PAIRS = 3e-5  # at most this share of the pairs at exactly the percentage asked for, also where nodes branch on
LEAST_PERCENT = 30  # already takes 752 trees
DEPTH = 3
MORE_LEVELS = 1  # by which nodes with too many documents branch on
SMALL = 64  # documents compared with each other in one go
PIVOTS = 16
REST_CHUNK = 256  # documents in each of two chunks that are compared later

WORD_FACTORS = np.random.default_rng(12).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def trees_for(percent: int) -> int:
    """How many trees find all but ``MISSED_PAIRS`` of the pairs at ``percent`` similarity."""
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100, not {percent}")
    share = percent / 100
    together = share**DEPTH * (1 - (1 - share)**2)**MORE_LEVELS
    return max(LEAST_TREES, math.ceil(math.log(MISSED_PAIRS) / math.log(1 - together))) if percent < 100 else LEAST_TREES


def token_hashes(trees: int) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**63, trees * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``: runs of ``words_each`` words, lower-case in A-Z, or all
    words as one if there are fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < words_each:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - words_each + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(words_each):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * WORD_FACTORS[i % 64] + hashes[i:i + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def minwise_tokens(shingles: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each token hash, the least 31-bit value over the set."""
    least = np.full(len(hashes), 2**31 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[i:i + 4096, None] * hashes) >> np.uint64(33)).min(axis=0))
    return least.astype(np.int32)


def signatures(texts: DataFrame, words_each: int, trees: int) -> DataFrame:
    """doc_id, text_key, n_shingles, vertex (hash of the set) and tokens for ``texts`` (doc_id, text_key, text)."""
    hashes = token_hashes(trees)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, vertices, tokens = [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), words_each)
                sizes.append(len(shingles))
                vertices.append(xxhash.xxh3_64_intdigest(shingles.tobytes()))
                tokens.append(minwise_tokens(shingles, hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(np.array(vertices, np.uint64).view(np.int64)), pa.array(tokens, pa.list_(pa.int32()))],
                ["doc_id", "text_key", "n_shingles", "vertex", "tokens"])

    return texts.mapInArrow(sign, "doc_id long, text_key long, n_shingles long, vertex long, tokens array<int>")


def first_connected(links: np.ndarray) -> np.ndarray:
    """The first row connected with each row of a symmetric matrix of links."""
    np.fill_diagonal(links, True)
    label = np.arange(len(links))
    while True:
        lower = np.where(links, label[None, :], len(links)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def linked_vertices(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set of the group that each set belongs to, when sets of at least ``percent`` similarity are linked."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[number] > 1
    owners, number = owners[shared], (np.cumsum(count > 1) - 1)[number[shared]]
    by_number = np.argsort(number, kind="stable")
    owners, number = owners[by_number], number[by_number]
    common = np.zeros((len(sets), len(sets)))
    for begin in range(0, int((count > 1).sum()), 8192):
        low, high = np.searchsorted(number, (begin, begin + 8192))
        present = np.zeros((len(sets), 8192), np.float32)
        present[owners[low:high], number[low:high] - begin] = 1
        common += present @ present.T
    return first_connected(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def confirmed_links(groups: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links (a, b) between the roots of similar documents within each group of ``groups`` (group, vertex, root)."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("vertex").sort_values("vertex")
        first = linked_vertices([shingle_set(text, words_each) for text in rows["text"]], percent)
        root = rows["root"].to_numpy()
        found = pd.DataFrame({"a": root, "b": root[first]})
        return found[found["a"] != found["b"]].drop_duplicates()

    return groups.join(texts.hint("merge"), "vertex").groupBy("group").applyInPandas(compare, "a long, b long")


def components(work: Workspace, links: DataFrame, name: str) -> DataFrame:
    """The least vertex (root) connected with each vertex of ``links`` (a, b), by alternating stars: all larger neighbours of a vertex
    are tied to its least one, then all smaller ones, until every group is a star."""
    edges = work.table(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}_0")
    turn = 0
    # Finished when no vertex is tied to two others, or to one that is itself tied.
    while not (edges.groupBy("a").count().filter("count > 1").isEmpty()
               and edges.join(edges.select(F.col("a").alias("b")).hint("merge"), "b", "left_semi").isEmpty()):
        turn += 1
        both = edges.union(edges.select("b", "a"))
        # Written first, so that the joins can split a vertex with very many neighbours.
        least = work.table(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), f"{name}_{turn}_least")
        large = work.table(both.join(least.hint("merge"), "a").filter("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")), f"{name}_{turn}_large")
        least = work.table(large.groupBy("a").agg(F.min("b").alias("m")), f"{name}_{turn}_least_large")
        edges = work.table(large.join(least.hint("merge"), "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select(
            "e.*").filter("a <> b").distinct(), f"{name}_{turn}")
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def least_equal_tokens(percent: int) -> int:
    """How many tokens documents of ``percent`` similarity have in common but for once in some ten million times."""
    share, count = percent / 100, trees_for(percent) * DEPTH
    return int(count * share - 5.5 * (count * share * (1 - share)) ** 0.5)


def likely_links(leaves: DataFrame, vertices: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents with enough equal tokens within each small node of ``leaves`` (node, vertex)."""
    least = least_equal_tokens(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ends = np.cumsum(members.value_lengths().to_numpy())
            vertex, tokens = members.flatten().flatten()
            vertex, tokens = vertex.to_numpy(), tokens.flatten().to_numpy().reshape(len(vertex), -1)
            first = np.arange(len(vertex))
            for begin, end in zip(np.concatenate(([0], ends[:-1])), ends):
                own = tokens[begin:end]
                first[begin:end] = begin + first_connected((own[:, None] == own).sum(axis=2) >= least)
            apart = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(vertex[apart]), pa.array(vertex[first[apart]])], ["a", "b"])

    return leaves.join(vertices.hint("merge"), "vertex").groupBy("node").agg(
        F.collect_list(F.struct("vertex", "tokens")).alias("members")).select("members").mapInArrow(compare, "a long, b long")


def candidate_links(work: Workspace, vertices: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of ``vertices`` (vertex, tokens) that may be similar, found by the trees."""
    trees = trees_for(percent)
    token = lambda i: F.element_at("tokens", i % (trees * DEPTH) + 1)
    paths = F.array(*[F.struct(F.lit(t).alias("tree"), F.xxhash64(
        F.lit(t), *[token(DEPTH * t + i) for i in range(DEPTH)]).alias("node")) for t in range(trees)])
    level = vertices.select("vertex", F.inline(paths))
    leaves = []
    for more in range(MORE_LEVELS + 1):
        level = work.table(level, f"level_{more}")
        counts = work.table(level.groupBy("node").agg(
            F.count("*").alias("count"), F.min("vertex").alias("head")).filter("count > 1"), f"counts_{more}")
        level = level.join(counts.hint("merge"), "node")
        leaves.append(likely_links(level.filter(F.col("count") <= SMALL).select("node", "vertex"), vertices, percent))
        level = level.filter(F.col("count") > SMALL)
        if more == MORE_LEVELS:
            leaves.append(level.select("vertex", "head"))
        elif level.isEmpty():
            break
        # Two branches each: a similar pair that parts in one usually stays together in the other.
        next_token = lambda branch: F.element_at("tokens", F.pmod(
            F.col("tree") * DEPTH + DEPTH + 2 * more + branch, F.lit(trees * DEPTH)).cast("int") + 1)
        level = level.join(vertices.hint("merge"), "vertex").select(
            "vertex", "tree", F.explode(F.array(*[F.xxhash64("node", F.lit(b), next_token(b)) for b in range(2)])).alias("node"))
    found = leaves[0]
    for leaf in leaves[1:]:
        found = found.union(leaf)
    return found


def chunks_of(members: DataFrame, group: str, size: str) -> DataFrame:
    """Deal the large groups of ``members`` out to chunks of about ``SMALL`` documents, twice and differently each time,
    with the group's pivots in every chunk."""
    pieces = F.ceil(F.col(size) / SMALL).cast("int")
    dealt = members.select("vertex", F.explode(F.array(*[F.xxhash64(
        group, F.lit(turn), F.pmod(F.xxhash64("vertex", F.lit(turn)), pieces)) for turn in range(2)])).alias("group"))
    by_hash = F.struct(F.xxhash64("vertex", F.lit(2)).alias("order"), "vertex")
    # The least hash of each of some random parts: a bounded number of pivots, found by a partial aggregate.
    pivots = members.groupBy(group, size, F.pmod(F.xxhash64("vertex", F.lit(3)), F.lit(PIVOTS)).alias("part")).agg(
        F.min(by_hash).alias("pivot"))
    every = F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(1)), lambda turn: F.transform(
        F.sequence(F.lit(0), pieces - 1), lambda piece: F.xxhash64(group, turn, piece.cast("long")))))).alias("group")
    return dealt.union(pivots.select("pivot.vertex", every))


def left_apart(clusters: DataFrame, roots: DataFrame) -> DataFrame:
    """Comparisons (group, vertex, root) still due in ``clusters`` (vertex, cluster), given each vertex's group so far in ``roots``: every document
    outside the cluster's largest group meets all documents of the cluster, in pairs of chunks."""
    labelled = clusters.join(roots.hint("merge"), "vertex", "left").withColumn("root", F.coalesce("root", "vertex"))
    largest = labelled.groupBy("cluster", "root").count().groupBy("cluster").agg(
        F.max(F.struct("count", "root")).alias("main"), F.sum("count").alias("size")).filter("main.count < size")
    chunks = lambda count: F.ceil(count / REST_CHUNK).cast("int")
    due = labelled.join(largest, "cluster").select(
        "cluster", "vertex", "root", (F.col("root") != F.col("main.root")).alias("outside"), chunks(F.col("size")).alias("all"),
        chunks(F.col("size") - F.col("main.count")).alias("outer"))
    place = lambda count: F.pmod(F.xxhash64("vertex"), F.col(count)).cast("int")
    outer = due.filter("outside").select("cluster", "vertex", "root", place("outer").alias("i"), F.explode(
        F.sequence(F.lit(0), F.col("all") - 1)).alias("j"))
    every = due.select("cluster", "vertex", "root", F.explode(
        F.sequence(F.lit(0), F.col("outer") - 1)).alias("i"), place("all").alias("j"))
    return outer.union(every).select(F.xxhash64("cluster", "i", "j").alias("group"), "vertex", "root")


def near_duplicates(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every row of ``documents`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept (whether it is the row's own). Null texts and
    texts without words have no shingles and are linked with nothing. ``percent`` is 30 at least. Rows with one doc_id are judged each by its text.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    with Workspace(documents.sparkSession, "near_duplicates") as work:
        signed = work.table(signatures(texts, words_each, trees_for(percent)), "signatures")
        vertices = work.table(signed.filter("n_shingles > 0").groupBy("vertex").agg(
            F.min(F.struct("doc_id", "text_key")).alias("at"), F.first("tokens").alias("tokens")), "vertices")
        clusters = components(work, candidate_links(work, vertices.select("vertex", "tokens"), percent), "candidates")
        sizes = work.table(clusters.groupBy("root").agg(F.count("*").alias("size")), "sizes")
        clusters = work.table(clusters.join(sizes.hint("merge"), "root"), "clusters")
        wanted = vertices.join(clusters.hint("merge"), "vertex", "left_semi").select("vertex", "at.doc_id", "at.text_key")
        bodies = work.table(joined_by_text(texts, wanted.hint("merge")).select("vertex", "text").dropDuplicates(["vertex"]), "bodies")
        large = clusters.filter(F.col("size") > SMALL)
        groups = clusters.filter(F.col("size") <= SMALL).select("vertex", F.col("root").alias("group")).union(
            chunks_of(large, "root", "size")).withColumn("root", F.col("vertex"))
        links = work.table(confirmed_links(groups, bodies, words_each, percent), "links")
        if not large.isEmpty():
            roots = components(work, links, "linked")
            due = left_apart(large.select("vertex", F.col("root").alias("cluster")), roots)
            links = links.union(work.table(confirmed_links(due, bodies, words_each, percent), "more_links"))
        roots = components(work, links, "final")
        named = vertices.select("vertex", "at.doc_id").join(roots.hint("merge"), "vertex", "left").withColumn(
            "root", F.coalesce("root", "vertex"))
        ids = work.table(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "ids")
        members = work.table(named.select("vertex", "root").join(ids.hint("merge"), "root").select("vertex", "component_id"), "members")
        found = signed.join(members.hint("merge"), "vertex", "left").select("doc_id", "n_shingles", F.when(
            F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
        return stored(found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def one_of_each(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without the near copies of a document with a smaller doc_id; of rows with equal doc_id and text one stays."""
    groups = near_duplicates(documents, words_each, percent).filter("kept").select(F.col("doc_id").alias("__id")).distinct()
    return documents.join(groups, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi").dropDuplicates(["doc_id", "text"])
