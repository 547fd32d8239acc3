"""Typed tables for views without a declared record: columns and types are learned from the records themselves.

Every field of every record is counted by the JSON types of its values, in one aggregate over all pages, so a column that first appears in a late
page is found like any other and the order of the pages doesn't matter. A field is numeric when more than half of its values are JSON numbers; a
number that arrives as text is then read too. A field of text alone stays text, so that codes keep their leading zeros.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from grainledger.functions import whole_number
from grainledger.session import checkpointed
from grainledger.sources.pages import FLAG, NO_VALUE, NUMBER, find_field, number_of, with_fields

PLACE = ("company_code", "page_id", "row_pos")  # where a row was sent, kept in front of its fields

# The learned columns of every view, from DuckDB's own reading of the JSON.
LEARNED_COLUMNS_SQL = r"""
WITH arrays AS (
    SELECT page_id, view_name, CASE
        WHEN json_exists(j, '$.d.results') THEN j->'$.d.results' WHEN json_exists(j, '$.d.EntitySets') THEN j->'$.d.EntitySets'
        ELSE j->'$.value' END AS elements
    FROM (SELECT *, try_cast(body AS JSON) AS j FROM view_pages)),
records AS (
    SELECT view_name, page_id || ':' || i AS record, elements->(i::INTEGER) AS r
    FROM (SELECT *, unnest(range(json_array_length(elements)::BIGINT)) AS i FROM arrays WHERE json_type(elements) = 'ARRAY')
    WHERE json_type(elements->(i::INTEGER)) = 'OBJECT'),
sizes AS (SELECT view_name, count(*) AS row_count FROM records GROUP BY ALL),
sent AS (SELECT view_name, record, r, unnest(json_keys(r)) AS key FROM records),
named AS (
    SELECT view_name, record, lower(trim(key)) AS column_name, json_extract(r, '$."' || key || '"') AS v
    FROM sent WHERE NOT starts_with(trim(key), '__')),
fields AS (
    SELECT view_name, record, column_name, arg_min(json_type(v), json_type(v) = 'NULL') AS kind, arg_min(v->>'$', json_type(v) = 'NULL') AS t
    FROM named GROUP BY ALL),
read AS (
    SELECT *, kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AS is_number,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (kind = 'VARCHAR' AND regexp_full_match(trim(t), '[+-]?[0-9]+([.][0-9]+)?'))
            THEN try_cast(trim(t) AS DOUBLE) END AS n
    FROM fields WHERE kind <> 'NULL'),
counted AS (
    SELECT view_name, column_name, count(*) AS filled, count(n) AS readable, 2 * count(*) FILTER (is_number) > count(*) AS numeric,
        bool_and(n = floor(n) AND abs(n) < 9.2e18) FILTER (n IS NOT NULL) AS whole, bool_and(kind = 'BOOLEAN') AS flags
    FROM read GROUP BY ALL)
SELECT view_name, column_name, CASE WHEN numeric AND whole THEN 'bigint' WHEN numeric THEN 'double' WHEN flags THEN 'boolean' ELSE 'string' END AS data_type,
    row_count, coalesce(filled, 0) AS filled, CASE WHEN numeric THEN filled - readable ELSE 0 END AS unreadable
FROM (SELECT DISTINCT view_name, column_name FROM named) JOIN sizes USING (view_name) LEFT JOIN counted USING (view_name, column_name)
"""


def _double(field: Column) -> Column:
    return F.when(field["kind"] == NUMBER, field["text"].try_cast("double")).otherwise(number_of(field).cast("double"))


def _whole(field: Column) -> Column:
    """The value as a bigint where it has no fraction, however small, and fits."""
    value = _double(field)
    return F.when(value == F.rint(value), whole_number(number_of(field)))


def learned_columns(records: DataFrame) -> DataFrame:
    """The columns of every view in ``records`` (view_name and the parsed ``_fields``): view_name, column_name, data_type (bigint, double, boolean or
    string), row_count, filled (rows with a value) and unreadable (rows whose value a numeric column can't take)."""
    # One more entry per record, without a name, counts the rows of the view in the same aggregate.
    fields = records.where("_fields is not null").select(
        "view_name", F.explode(F.concat("_fields", F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("name", "kind", "text")])))).alias("f"))
    field = F.col("f")
    counts = fields.groupBy("view_name", F.col("f.name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(field["kind"] != NO_VALUE).alias("filled"), F.count_if(field["kind"] == NUMBER).alias("numbers"),
        F.count_if(field["kind"] == FLAG).alias("flags"), F.count(_double(field)).alias("readable"), F.count(_whole(field)).alias("whole"))
    numeric = F.col("numbers") * 2 > F.col("filled")
    data_type = (F.when(numeric & (F.col("whole") == F.col("readable")), "bigint").when(numeric, "double")
                 .when((F.col("filled") > 0) & (F.col("flags") == F.col("filled")), "boolean").otherwise("string"))
    row_count = F.max(F.when(F.col("column_name").isNull(), F.col("rows"))).over(Window.partitionBy("view_name"))
    return counts.select(
        "view_name", "column_name", data_type.alias("data_type"), row_count.alias("row_count"), "filled",
        F.when(numeric, F.col("filled") - F.col("readable")).otherwise(0).alias("unreadable")).where("column_name is not null")


def _typed(field: Column, data_type: str) -> Column:
    value = {"bigint": _whole, "double": _double}.get(data_type)
    return value(field) if value else field["text"].cast(data_type)


def typed_table(records: DataFrame, columns: Iterable[Row], place: Sequence[str] = PLACE) -> DataFrame:
    """``records`` of one view as a table: the columns ``place`` of the records, then the learned ``columns``. A field with a name of ``place``
    is called ``sent_<name>``."""
    columns = sorted(columns, key=lambda c: c.column_name)
    # The fields are looked up first, so that each is searched for once however often its type refers to it.
    found = records.where("_fields is not null").select(*place, *[
        find_field(F.lit(c.column_name)).alias(f"_{i}") for i, c in enumerate(columns)])
    return found.select(*place, *[
        _typed(F.col(f"_{i}"), c.data_type).alias(f"sent_{c.column_name}" if c.column_name in place else c.column_name)
        for i, c in enumerate(columns)])


def typed_records(rows: DataFrame) -> DataFrame:
    """Rows of a single view whose column ``record`` holds JSON objects, as a typed table with the other columns in front.

    The rows are written to the checkpoint folder first, so that a service is asked once for them.
    """
    parsed = with_fields(checkpointed(rows)).withColumn("view_name", F.lit(""))
    return typed_table(parsed, learned_columns(parsed).collect(), [c for c in rows.columns if c != "record"])


def write_views(records: DataFrame, target: str) -> DataFrame:
    """Write one typed table per view to ``views/<view>`` of a new folder ``target/tables-*``, and return :func:`learned_columns`, which names the folder's tables.

    ``records`` (view_name, company_code, page_id, row_pos, reason, ``_fields``) is a stored table, partitioned by view. Pages without a row array
    are listed in ``quarantined_pages`` of that folder, values that a numeric column can't take in ``unreadable_values``.
    """
    spark = records.sparkSession
    folder = f"{target}/tables-{uuid.uuid4().hex}"
    learned_columns(records).write.parquet(f"{folder}/columns")
    learned = spark.read.parquet(f"{folder}/columns")
    views: dict[str, list[Row]] = {}
    for column in learned.collect():  # one row per column of a view
        views.setdefault(column.view_name, []).append(column)
    for view, columns in views.items():
        typed_table(records.where(F.col("view_name").eqNullSafe(F.lit(view))), columns).write.parquet(f"{folder}/views/{urllib.parse.quote(str(view), safe='')}")
    records.where("reason is not null").select("page_id", "view_name", "company_code", "http_status", "reason").write.parquet(f"{folder}/quarantined_pages")
    field = F.col("f")
    unreadable = records.select(*PLACE, "view_name", F.explode("_fields").alias("f")).withColumn("column_name", field["name"]).join(
        learned.where("unreadable > 0").select("view_name", "column_name"), ["view_name", "column_name"])
    unreadable.where((field["kind"] != NO_VALUE) & _double(field).isNull()).select(
        "view_name", "column_name", *PLACE, field["text"].alias("value")).write.parquet(f"{folder}/unreadable_values")
    return learned
