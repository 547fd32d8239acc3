"""Exact top-k search by inner product: ball-tree branch and bound over shards.

The vectors are dealt to shards, and each shard gets a ball tree, built once and stored. No vector in a ball with center c and radius r can
score more than q.c + r|q|, so a query opens its balls from the highest bound down and stops where the bound falls below
its k-th best score so far. A task holds the trees of a few shards; all queries pass through it in blocks, carrying that score from tree to tree.
Queries are much fewer than vectors, so they travel and the vectors stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainledger.llm.common import stored

LEAF = 256


@dataclass
class BallTree:
    """The rows of a shard, ordered so that every ball's rows lie together, and the balls: node 0 holds all rows.

    ``spans`` has the first row, the row after the last and the first of two neighbouring children (0: a leaf) of every node.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> "BallTree":
        order = np.argsort(ids, kind="stable")
        centers, radii, spans = [], [], [[0, len(ids), 0]]
        for start, stop, _ in spans:  # grows while it is walked through
            own = vectors[order[start:stop]]
            center = own.mean(axis=0)
            distances = np.linalg.norm(own - center, axis=1)
            centers.append(center)
            radii.append(float(distances.max()) * (1 + 1e-9) + 1e-6)
            if stop - start > leaf and radii[-1] > 1e-5:
                far = own[np.argmax(distances)]
                farthest = own[np.argmax(np.linalg.norm(own - far, axis=1))]
                order[start:stop] = order[start:stop][np.argsort(own @ (farthest - far), kind="stable")]
                middle = (start + stop) // 2
                spans[len(centers) - 1][2] = len(spans)
                spans += [[start, middle, 0], [middle, stop, 0]]
        return cls(ids[order], vectors[order], np.vstack(centers), np.array(radii), np.array(spans))

    def packed(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in TREE_PARTS}

    @classmethod
    def unpacked(cls, row, dims: int) -> "BallTree":
        read = lambda name, kind, width: np.frombuffer(getattr(row, name), kind).reshape((-1, width) if width else -1)
        return cls(read("ids", np.int64, 0), read("vectors", np.float64, dims), read("centers", np.float64, dims),
                   read("radii", np.float64, 0), read("spans", np.int64, 3))


TREE_PARTS = ("ids", "vectors", "centers", "radii", "spans")


class TopK:
    """The best ``k`` (score, vec_id) of each query so far; higher scores first, then smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.norms = np.linalg.norm(vectors, axis=1)

    def compare(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the queries ``rows`` against some vectors and keep the best."""
        scores = self.vectors[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids[None, :]] = -np.inf
        better = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[better], scores[better]
        scores = np.hstack((self.scores[rows], scores))
        found = np.hstack((self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))))
        best = np.lexsort((found, -scores), axis=-1)[:, :self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)

    def search(self, tree: BallTree) -> None:
        """Take all queries through the ball tree of one shard."""
        level, leaves = [(0, np.full(len(self.ids), np.inf))], []
        while level:  # bounds tighten on the way down
            below = []
            for node, bound in level:
                bound = np.minimum(bound, self.vectors @ tree.centers[node] + tree.radii[node] * self.norms)
                if (bound >= self.scores[:, -1]).any():
                    child = tree.spans[node, 2]
                    if child:
                        below += [(child, bound), (child + 1, bound)]
                    else:
                        leaves.append((node, bound))
            level = below
        if not leaves:
            return
        bounds = np.stack([bound for _, bound in leaves], axis=1)
        # Bounds are rounded numbers and scores are whole ones: a little slack keeps ties from being cut.
        bounds += 1e-6 * (1 + np.abs(bounds))
        by_bound = np.argsort(-bounds, axis=1, kind="stable")
        for turn in range(len(leaves)):
            choice = by_bound[:, turn]
            open_rows = np.flatnonzero(bounds[np.arange(len(choice)), choice] >= self.scores[:, -1])
            if not len(open_rows):
                break
            for number in np.unique(choice[open_rows]):
                start, stop, _ = tree.spans[leaves[number][0]]
                self.compare(open_rows[choice[open_rows] == number], tree.ids[start:stop], tree.vectors[start:stop])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 16_384, block_rows: int = 4_096,
          lane_shards: int = 8) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``: query_id, rank, vec_id, score.

    Both have vec_id (long) and v (array of whole numbers). A query is never its own result; ties go to the smaller vec_id, and
    repeated rows are candidates each. Repeated queries are answered each, with ``k`` rows of their own. Rows with a null vector or component take
    no part; shorter vectors are filled up with zeros. Scores are exact below 2**53. Up to ``lane_shards`` shards are searched by one task, fewer
    where that leaves cores idle.
    """
    clean = lambda df: df.filter("v is not null and not exists(v, x -> x is null)").select("vec_id", "v")
    shape = clean(vectors).agg(F.count("*").alias("n"), F.max(F.size("v")).alias("dims")).first()
    count, dims = shape["n"], max(1, shape["dims"] or 1)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    lanes = max(1, -(-count // (shard_rows * lane_shards)), min(cores, -(-count // LEAF)))
    shards = lanes * max(1, -(-count // (lanes * shard_rows)))
    blocks = max(1, -(-clean(queries).count() // block_rows))

    def matrix(group: pd.DataFrame) -> np.ndarray:
        rows = np.zeros((len(group), dims))
        for i, v in enumerate(group["v"]):
            rows[i, :min(dims, len(v))] = v[:dims]
        return rows

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree.build(group["vec_id"].to_numpy(np.int64), matrix(group))
        return pd.DataFrame([{"part": group["part"].iloc[0], **tree.packed()}])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        return pd.DataFrame({"part": group["part"].iloc[:1], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [matrix(group).tobytes()]})

    def dealt(df: DataFrame, parts: int):
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
        return df.select("vec_id", F.col("v").cast("array<double>").alias("v"), part).groupBy("part")

    binary = ", ".join(f"{name} binary" for name in TREE_PARTS)
    trees = stored(dealt(clean(vectors), shards).applyInPandas(plant, f"part long, {binary}"))
    asked = stored(dealt(clean(queries), blocks).applyInPandas(pack, "part long, ids binary, vectors binary"))
    # Each lane gets its trees first, then every block of queries.
    visits = trees.withColumn("lane", F.pmod("part", F.lit(lanes)).cast("int")).withColumn("asks", F.lit(False)).unionByName(
        asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lane, grown = None, []
        for frame in frames:
            for visit in frame.itertuples(index=False):
                if visit.lane != lane:
                    lane, grown = visit.lane, []
                if not visit.asks:
                    grown.append(BallTree.unpacked(visit, dims))
                    continue
                best = TopK(np.frombuffer(visit.ids, np.int64), np.frombuffer(visit.vectors, np.float64).reshape(-1, dims), k)
                for tree in grown:
                    best.search(tree)
                row, place = np.nonzero(np.isfinite(best.scores))
                yield pd.DataFrame({"block": visit.part, "place": row, "query_id": best.ids[row], "vec_id": best.found[row, place],
                                    "score": best.scores[row, place].astype(np.int64)})

    found = visits.repartitionById(lanes, "lane").sortWithinPartitions("lane", "asks", "part").mapInPandas(
        search, "block long, place long, query_id long, vec_id long, score long")
    # Queries may share an id, but each has a place of its own in its block.
    order = Window.partitionBy("block", "place").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
