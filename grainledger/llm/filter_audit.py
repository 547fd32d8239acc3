"""Which filter removes what: the interaction of quality filters in every order.

Every filter keeps sorted lists of the ids that fail it, one per part of the corpus and range of ids. What a filter still removes after others
is the difference of its list and the union of theirs; merging the lists range by range gives the sizes, which are then summed. So each text is
read once, however many orders are compared.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainledger.llm.common import stored

ID_RANGE = 16_384  # ids in one posting list, which bounds its size
LETTERS = bytes(range(65, 91))
SIGNS = b"#$%&*|"
TEXT_FILTERS = ("A", "B", "C", "D")
FILTERS = (*TEXT_FILTERS, "E")

# The audit of every order, from counts of the documents that fail the same filters.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failing AS (
    SELECT doc_id, part, [len(words) < 50,
        100 * len(list_distinct(words)) < 65 * len(words),
        100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
    FROM texts),
counted AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad
    FROM failing LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(range(1, 6)) AS i),
orders AS (
    SELECT [a.i, b.i, c.i, d.i, e.i] AS places FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5),
steps AS (SELECT places, step, places[step] AS here, places[:step - 1] AS earlier FROM orders, (SELECT i AS step FROM letters)),
audited AS (
    SELECT part, array_to_string(list_transform(places, lambda p: chr((64 + p)::INTEGER)), '') AS filter_order, step, here,
        sum(n) FILTER (NOT gone AND NOT fails[here]) AS kept, sum(n) FILTER (NOT gone AND fails[here]) AS removed,
        sum(n) FILTER (gone AND fails[here]) AS redundant,
        sum(n) FILTER (fails[here] AND len(list_filter(fails, lambda f: f)) = 1) AS unique_fails,
        sum(good) FILTER (NOT gone AND fails[here]) AS good_lost, sum(bad) FILTER (NOT gone AND fails[here]) AS toxic_lost
    FROM (SELECT *, len(list_filter(earlier, lambda p: fails[p])) > 0 AS gone FROM counted, steps) GROUP BY part, places, step, here)
SELECT part, filter_order, step, coalesce(kept, 0) AS kept, coalesce(removed, 0) AS removed, coalesce(redundant, 0) AS redundant,
    coalesce(unique_fails, 0) AS unique_fails, coalesce(good_lost, 0) AS good_lost, coalesce(toxic_lost, 0) AS toxic_lost,
    coalesce(sum(removed) OVER (PARTITION BY part, here), 0) AS shapley
FROM audited
"""


def text_failures(text: str | None) -> tuple[bool, bool, bool, bool]:
    """Whether a text has under 50 words, under 65 % different words, over 5 % capital letters A-Z, or one of ``SIGNS``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, LETTERS))
    return (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text or ""),
            len(data.translate(None, SIGNS)) < len(data))


def failures(documents: DataFrame) -> DataFrame:
    """doc_id, part and one boolean column per filter for every row of ``documents`` (doc_id, source, text).

    Filters A to D judge the text alone (``text_failures``); E fails a text that a row with a smaller doc_id has too, in whatever part and
    whether removed or not. A null source is the part '', a null text is empty, and a null doc_id counts as the smallest id.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(2)]
            failed = list(zip(*map(text_failures, texts))) or [[]] * 4
            digests = [hashlib.blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(f, pa.bool_()) for f in failed], pa.array(digests, pa.binary())],
                ["doc_id", "part", *TEXT_FILTERS, "digest"])

    smallest = F.lit(-2**63).cast("long")
    judged = stored(documents.select(
        F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        judge, f"doc_id long, part string, {', '.join(f'{f} boolean' for f in TEXT_FILTERS)}, digest binary"))
    # The first row of each text is found by its own id, so that many copies of one text don't meet in a task.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", *TEXT_FILTERS, F.col("first").isNull().alias("E"))


def posting_lists(failed: DataFrame, labels: DataFrame, filters: tuple[str, ...] = FILTERS) -> DataFrame:
    """Per part and range of ids: n (its documents) and the sorted ids that fail each of ``filters``, are good or are toxic.

    Rows of a part that share a doc_id are one document, which fails what any of them fails. ``labels`` (doc_id, quality, toxic) may have
    repeated rows, of which one is enough, and nulls, which say nothing.
    """
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return failed.join(marks, "doc_id", "left").groupBy("part", F.floor(F.col("doc_id") / ID_RANGE).alias("id_range")).agg(
        F.size(F.collect_set("doc_id")).alias("n"),
        *[F.sort_array(F.collect_set(F.when(F.col(c), F.col("doc_id")))).alias(c) for c in (*filters, "good", "toxic")])


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The difference of two sorted lists. The search for each id goes on from where the last one ended."""
    if not len(others):
        return ids
    place = np.searchsorted(others, ids)
    return ids[others[np.minimum(place, len(others) - 1)] != ids]


def merged(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The union of two sorted lists."""
    new = without(others, ids)
    return np.insert(ids, np.searchsorted(ids, new), new) if len(new) else ids


def sizes_by_earlier_filters(lists: DataFrame, filters: tuple[str, ...] = FILTERS) -> DataFrame:
    """Per part, filter and set of earlier filters (``earlier``, a sum of powers of two by place in ``filters``): the documents kept after both,
    and the documents, good ones and toxic ones that only the filter removes."""
    names = ["kept", "removed", "good_lost", "toxic_lost"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = [batch.column(2 + i)[row].values.to_numpy(zero_copy_only=False) for i in range(len(filters) + 2)]
                union = [ids[0][:0]]
                for chosen in range(1, 2 ** len(filters)):
                    last = chosen.bit_length() - 1
                    union.append(merged(union[chosen - 2**last], ids[last]))
                found = []
                for place, earlier in itertools.product(range(len(filters)), range(2 ** len(filters))):
                    if not earlier >> place & 1:
                        removed = without(ids[place], union[earlier])
                        marked = [len(removed) - len(without(removed, ids[mark])) for mark in (-2, -1)]
                        found.append((filters[place], earlier, batch.column(1)[row].as_py() - len(union[earlier | 1 << place]), len(removed), *marked))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[row].as_py()] * len(found)), *map(pa.array, zip(*found))], ["part", "filter", "earlier", *names])

    schema = f"part string, filter string, earlier long, {', '.join(f'{n} long' for n in names)}"
    sizes = lists.select("part", "n", *filters, "good", "toxic").mapInArrow(merge, schema)
    return sizes.groupBy("part", "filter", "earlier").agg(*[F.sum(n).alias(n) for n in names])


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of every filter at every step of every order of the filters, per part of ``documents`` (doc_id, source, text).

    Returns part, filter_order, step, and the documents that are kept after it, removed by it, redundant (they fail its filter but were removed before)
    or fail its filter only, the good and toxic ones it removes, and shapley: what its filter removes in all orders together. Without documents
    there are no rows; other columns of the inputs are ignored.
    """
    sizes = sizes_by_earlier_filters(posting_lists(failures(documents), labels))
    orders = [("".join(order), step + 1, letter, sum(1 << FILTERS.index(f) for f in order[:step]))
              for order in itertools.permutations(FILTERS) for step, letter in enumerate(order)]
    steps = documents.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, earlier long")
    same_filter = Window.partitionBy("part", "filter")
    # The more filters come earlier, the less is left to remove: all of its failures without any, only its own after all others.
    whole = sizes.withColumns({"failing": F.max("removed").over(same_filter), "unique_fails": F.min("removed").over(same_filter)})
    return whole.join(F.broadcast(steps), ["filter", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
        "good_lost", "toxic_lost", F.sum("removed").over(same_filter).alias("shapley"))
