"""Removal of lines that many documents share: menus, notices, footers.

Lines are compared by their key: without ASCII white space at both ends, A-Z in lower case. Documents are exploded into the distinct keys of
their lines, the keys hashed, and the documents of each hash counted. Lines of a frequent key are then found by position, and every text is
put together again from the positions that are left.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainledger.session import run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_DOCUMENTS = 10
LEAST_CHARACTERS = 1
RESULTS = ("text", "n_lines", "n_dropped")

# What is left of every document, with the limits above.
TEXTS_WITHOUT_COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
        unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS position
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (key IN (FROM common)) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (key NOT IN (FROM common)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def hashed(*values: Column) -> list[Column]:
    """128 bits in two columns, so that different values meet in no corpus."""
    return [F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2")]


def drop_common_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``documents`` (doc_id, text and any others) without the lines whose key has ``least_characters`` code points and occurs in
    ``least_documents`` rows, with the columns n_lines (before dropping) and n_dropped.

    Every row counts as a document, repeated ones too. A null or empty text is one empty line and becomes an empty text. Columns
    already named n_lines or n_dropped are replaced. The frequent hashes are written to the shared checkpoint folder; Spark broadcasts them
    only while that table is small.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    keys = F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)))
    rows = documents.select(F.xxhash64("doc_id", "text").alias("r1"), F.xxhash64(F.lit(1), "doc_id", "text").alias("r2"), keys.alias("keys"))

    long_enough = F.char_length("key") >= max(1, least_characters)
    frequent = rows.select(F.explode_outer(F.array_distinct("keys")).alias("key")).where(long_enough).select(*hashed(F.col("key"))).groupBy(
        "h1", "h2").count().where(F.col("count") >= least_documents).select("h1", "h2")
    path = f"{run_dir(spark, 'common_lines')}/frequent"
    frequent.write.parquet(path)
    frequent = spark.read.schema(frequent.schema).parquet(path)

    # Equal rows have equal positions, so one set serves all of them.
    dropped = rows.select("r1", "r2", F.posexplode_outer("keys").alias("position", "key")).where(long_enough).select(
        "r1", "r2", "position", *hashed(F.col("key"))).join(frequent, ["h1", "h2"], "left_semi").groupBy("r1", "r2").agg(
        F.collect_set("position").alias("dropped"))

    others = [c for c in documents.columns if c not in RESULTS]
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.split(text, "\n").alias("lines"),
                             F.xxhash64("doc_id", "text").alias("r1"), F.xxhash64(F.lit(1), "doc_id", "text").alias("r2"))
    count = F.size("lines")
    kept = F.array_except(F.sequence(F.lit(0), count - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return whole.join(dropped, ["r1", "r2"], "left").select("row", "lines", kept.alias("kept")).select(
        *[F.col("row").getField(c).alias(c) for c in others],
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("text"),
        count.cast("long").alias("n_lines"), (count - F.size("kept")).cast("long").alias("n_dropped"))
