"""Mixing sources to target weights.

Targets: all sources together keep the corpus's size, shared out by weight; no source is repeated more than
``max_repeats`` times, and what a source cannot use is shared among the others by weight.

Sampling: each source's documents are put in a pseudo-random order, and its target is drawn from that order,
starting over when it is used up. The drawn stream is cut into equal blocks. A splitting tree deals the blocks out to
the output shards: every node orders its blocks by a hash and hands one half to each child, which draws the sources'
counts from the multivariate hypergeometric distribution while the quotas stay exact. Each shard then takes its own
disjoint stretch of every source's stream and is shuffled locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from grainledger.llm.common import stored, word_count

PARTS = 64  # of each output shard, so that no task holds a whole one

def everything() -> WindowSpec:
    """All rows; used over one row per source only."""
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def source_key(source: Column) -> Column:
    """A key without nulls that sorts sources by code point, the null source last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words to take per source, from ``sizes`` (key, source_size): weights are 1, 2, 3, repeating in key order.

    The windows here run over one row per source.
    """
    by_key = Window.orderBy("key")
    ranked = sizes.withColumn("rank", F.row_number().over(by_key)).withColumn(
        "weight", (F.col("rank") - 1) % 3 + 1).withColumn("cap", F.col("source_size") * max_repeats)
    # The shares rise together per unit of weight; the sources that reach their cap first come first.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    ranked = ranked.withColumn("used", F.coalesce(
        F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = ranked.withColumn("weights_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    level = (F.sum("source_size").over(everything()) - F.col("used")) / F.col("weights_left")
    ranked = ranked.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    # The first source that stays below its cap at its own level sets the level of all the rest.
    ranked = ranked.withColumn("level", F.first(fits, ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return ranked.select("key", "rank", "source_size", F.least(
        F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def split_blocks(quotas: DataFrame, levels: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """Deal the blocks of all sources out to ``2 ** levels`` shards: (rank, cuts), where ``cuts`` holds for each shard the share of
    the source's stream that ends with it. The tree handles a fixed number of blocks, whatever the corpus's size."""
    total = blocks_per_shard * 2**levels
    share = F.coalesce(F.col("target") / F.sum("target").over(everything()), F.lit(0.0)) * total
    exact = quotas.select("rank", F.floor(share).alias("whole"), (share - F.floor(share)).alias("rest"))
    missing = total - F.sum("whole").over(everything())
    by_rest = Window.orderBy(F.col("rest").desc(), "rank")
    blocks = exact.withColumn("missing", missing).select(
        "rank", (F.col("whole") + (F.row_number().over(by_rest) <= F.col("missing")).cast("int")).alias("blocks"))
    nodes = blocks.groupBy().agg(F.flatten(F.collect_list(
        F.array_repeat("rank", F.col("blocks").cast("int")))).alias("held")).select(F.lit(0).alias("node"), "held")
    for level in range(levels):
        nodes = nodes.withColumn("held", F.transform(F.array_sort(F.transform(
            F.array_sort("held"), lambda rank, i: F.struct(
                F.xxhash64(i, F.col("node"), F.lit(level), F.lit(seed)).alias("order"), i.alias("i"), rank.alias("rank")))),
            lambda x: x["rank"]))
        half = (F.size("held") / 2).cast("int")
        nodes = nodes.select("node", F.posexplode(F.array(
            F.slice("held", F.lit(1), half), F.slice("held", half + 1, F.size("held")))).alias("side", "held")).select(
            (F.col("node") * 2 + F.col("side")).alias("node"), "held")
    counts = nodes.select("node", F.explode("held").alias("rank")).groupBy("rank", "node").count()
    so_far = Window.partitionBy("rank").orderBy("node")
    whole = Window.partitionBy("rank")
    return counts.select("rank", F.struct(
        (F.sum("count").over(so_far) / F.sum("count").over(whole)).alias("until"), "node").alias("cut")).groupBy(
        "rank").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))


def mix_sources(documents: DataFrame, max_repeats: int = 3, levels: int = 6, blocks_per_shard: int = 64,
                buckets: int = 1024, seed: int = 17) -> DataFrame:
    """What the mix takes of each row of ``documents`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (the source's), taken (words, repeats counted) and shards (the
    output shard of each copy). A source's last document is taken in part, so that the source meets its
    target to the word. Null and empty texts have size 0 and are never taken. Equal rows are separate documents. Reruns agree.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = stored(documents.select(
        "doc_id", source_key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size"),
        order.alias("order"), F.pmod(order, F.lit(buckets)).alias("bucket")))
    per_bucket = sized.groupBy("key", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select("key", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start"))
    targets = source_targets(per_bucket.groupBy("key").agg(F.sum("bucket_size").alias("source_size")), max_repeats)
    targets = stored(targets)
    plan = targets.join(split_blocks(targets, levels, blocks_per_shard, seed), "rank", "left").drop("rank")
    inside = Window.partitionBy("key", "bucket").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, ["key", "bucket"]).withColumn("start", F.col("start") + F.col("bucket_start")).join(plan, "key")
    quota = F.round("target").cast("long")
    rounds = F.coalesce(F.floor(F.try_divide(quota, F.col("source_size"))), F.lit(0)).cast("long")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), quota - rounds * F.col("source_size") - F.col("start")))
    copies = F.when(F.col("size") > 0, rounds + (rest > 0).cast("int")).otherwise(0).cast("int")
    at = lambda copy: (copy * F.col("source_size") + F.col("start")) / quota
    any_shard = F.pmod(F.xxhash64("key"), F.lit(2**levels)).cast("int")
    shard_of = lambda copy: F.coalesce(F.element_at(F.filter("cuts", lambda c: c["until"] > at(copy)), 1)["node"], any_shard)
    shards = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), shard_of)).otherwise(
        F.array().cast("array<int>"))
    return placed.select("doc_id", "size", "source_size", "target", (rounds * F.col("size") + rest).alias("taken"),
                         shards.alias("shards"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: the rows of ``documents``, each as often as it is taken. Texts stay whole, also
    that of a partly taken copy, so a source exceeds its target by less than one document. Rows are dealt to parts of their output shards and shuffled within them. Rows
    that share a doc_id are each taken as often as one of them."""
    taken = mix_sources(documents, **options).filter("taken > 0").select(
        F.col("doc_id").alias("__id"), F.posexplode("shards").alias("__copy", "__shard")).dropDuplicates(["__id", "__copy"])
    rows = documents.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")))
    order = F.xxhash64("doc_id", "__copy")
    return rows.repartition("__shard", F.pmod(order, F.lit(PARTS))).sortWithinPartitions("__shard", order).select(
        *documents.columns)
