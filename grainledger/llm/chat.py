"""Chat formatting with cumulative-snapshot collapse.

Chat logs often store a conversation again after each exchange, so that shorter snapshots are prefixes of longer ones.
Every turn gets the rolling fingerprint of the conversation up to it. A conversation whose last fingerprint
is that of an earlier turn elsewhere is a snapshot and goes; what remains is rendered for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_fingerprints(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """(conv_id, turn, f1, f2, last): the fingerprint of each conversation up to and with each turn number.

    Fingerprints combine the turns' own hashes by exclusive or, first within parts of ``turns_per_part`` turn numbers and then across
    the parts, so that no single task sees all of a very long conversation.
    """
    # Spark's hash passes over nulls, so whether a value is null is hashed too.
    values = [column for name in ("turn", "role", "text") for column in (F.col(name), F.col(name).isNull())]
    hashed = turns.select(
        "conv_id", "turn", F.floor(F.col("turn") / turns_per_part).alias("part"),
        F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *reversed(values)).alias("h2")).distinct()
    steps = hashed.groupBy("conv_id", "part", "turn").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    parts = steps.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id").orderBy("part").rowsBetween(1, 1)
    offsets = parts.select(
        "conv_id", "part", F.coalesce(F.bit_xor("p1").over(earlier), F.lit(0)).alias("p1"),
        F.coalesce(F.bit_xor("p2").over(earlier), F.lit(0)).alias("p2"),
        F.count("*").over(later).alias("parts_after"))
    inside = Window.partitionBy("conv_id", "part").orderBy("turn")
    rolled = steps.select(
        "conv_id", "part", "turn", F.bit_xor("h1").over(inside).alias("h1"), F.bit_xor("h2").over(inside).alias("h2"),
        F.lead(F.lit(1)).over(inside).isNull().alias("ends_part"))
    same = (F.col("a.conv_id") == F.col("b.conv_id")) & F.col("a.part").eqNullSafe(F.col("b.part"))
    return rolled.alias("a").join(offsets.alias("b"), same).select(
        "a.conv_id", "a.turn", F.expr("h1 ^ p1").alias("f1"), F.expr("h2 ^ p2").alias("f2"),
        (F.col("ends_part") & (F.col("parts_after") == 0)).alias("last"))


def maximal_conversations(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """The conv_id of every conversation that is no prefix of another; of equal ones, the smallest conv_id."""
    prefixes = prefix_fingerprints(turns, turns_per_part)
    whole = prefixes.filter("last").groupBy("f1", "f2").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.filter("not last").select("f1", "f2").distinct()
    return whole.join(begun, ["f1", "f2"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame, turns_per_part: int = 256, start: str = "<|im_start|>",
                         end: str = "<|im_end|>") -> DataFrame:
    """Render the maximal conversations of ``turns`` (conv_id, turn, role, text), one row each: conv_id, n_turns, text.

    Each turn becomes ``start`` role, line break, text, ``end``, line break, in turn order. Repeated rows count once; turns of one number follow by
    role and text; a null role reads "unknown", a null text is empty, null turn numbers come first, and rows with a
    null conv_id are left out. Markers within texts get a space after their first character, so that no text can open or close a turn.
    Long conversations are sorted and rendered in parts of ``turns_per_part`` turn numbers before the parts are joined.
    """
    rows = turns.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
    clean = F.coalesce("text", F.lit(""))
    for marker in (start, end):
        clean = F.replace(clean, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    line = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), clean.alias("text"))
    kept = rows.distinct().join(maximal_conversations(rows, turns_per_part), "conv_id", "left_semi")
    shown = F.transform(F.sort_array(F.collect_list(line)), lambda x: F.concat(F.lit(start), x["role"], F.lit("\n"), x["text"], F.lit(end + "\n")))
    parts = kept.groupBy("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")).agg(
        F.count("*").alias("n"), F.array_join(shown, "").alias("text"))
    return parts.groupBy("conv_id").agg(
        F.sum("n").cast("int").alias("n_turns"), F.sort_array(F.collect_list(F.struct("part", "text"))).alias("parts")).select(
        "conv_id", "n_turns", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"))
