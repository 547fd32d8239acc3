"""Queries without expected-result SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import decimal
import os
import re
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grainledger.functions import parse_plain_number
from grainledger.plans import sales as sales_jobs


def test_filter_products_matches_a_set_filter(spark, tables_root):
    root = os.path.join(tables_root, "odd")
    lines = sales_jobs.sales_lines(spark, root).select(
        "company_code", "sales_order_number", "line_item", "material_number").collect()
    priced = {(r.company_code, r.material_number) for r in spark.read.parquet(
        os.path.join(root, "price_conditions.parquet")).where(F.col("material_number").isNotNull()).collect()}
    expected = sorted(tuple(r) for r in lines if (r.company_code, r.material_number) in priced)
    got = sorted(tuple(r) for r in sales_jobs.filter_products(spark, root).collect())
    assert got == expected


_PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _python_parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(decimal.Decimal(t)) if _PLAIN.fullmatch(t) else None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,6}(\.[0-9]{1,4})? ?\Z"),
    st.text(alphabet=" 0123456789.,+-eNaif", max_size=8)), min_size=1, max_size=20))
def test_parse_plain_number_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_plain_number(F.col("t")).cast("double").alias("v")).collect()]
    assert got == [_python_parse(t) for t in texts]
