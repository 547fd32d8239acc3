"""Landed tables, streams with restarts, the report writer, page decoding, learned views and the OData source."""

from __future__ import annotations

import contextlib
import io
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grainledger.operators import inventory, sales
from grainledger.plans import pipelines, reports
from grainledger.sources import learned_views, odata
from grainledger.sources.report_sink import write_tables
from grainledger.sources.tables import read_table
from tests.oracle import spark_rows
from tests.rows import sale, table


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def _small_sales(spark, root):
    return read_table(spark, os.path.join(root, "odd"), "sales_records")


def _arriving(spark, name: str, parts):
    """A table folder into which the given parts arrive one by one, yielded after each arrival."""
    root = tempfile.mkdtemp(prefix="arriving-")
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        yield root


def test_merged_lines_ignore_the_order_of_files_and_reruns(spark, tables_root):
    raw = _small_sales(spark, tables_root)
    expected = _sorted(sales.current_sales_lines(raw))
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=7)
    for order in ([0, 1, 2], [2, 0, 1, 1]):  # the last file repeats rows that were merged before
        target = tempfile.mkdtemp(prefix="merge-")
        for root in _arriving(spark, "sales_records", [parts[i] for i in order]):
            merged = pipelines.merge_sales_lines(spark, root, target)
        assert _sorted(merged) == expected
        landed = spark.read.parquet(f"{target}/sales_records").count()
        assert _sorted(pipelines.merge_sales_lines(spark, root, target)) == expected
        assert spark.read.parquet(f"{target}/sales_records").count() == landed


def test_files_of_an_unfinished_write_are_ignored(spark):
    rows = [sale("1", "F01", 1, 1, 1, row_id=1), sale("2", "F01", 1, 1, 1, row_id=2)]
    target = tempfile.mkdtemp(prefix="merge-")
    for root in _arriving(spark, "sales_records", [table(spark, "sales_records", rows[:1])]):
        pipelines.merge_sales_lines(spark, root, target)
    # A file that was written but never committed (a crash in between).
    pq.write_table(pq.read_table(f"{root}/sales_records.parquet"), f"{target}/sales_records/part-unfinished.parquet")
    assert spark.read.parquet(f"{target}/sales_records").count() == 1


def test_a_newer_snapshot_replaces_a_company_stock(spark):
    snap = lambda rid, rnd, stock: {"row_id": rid, "company_code": "K1", "game_id": 1, "sim_round": rnd,
                                    "sim_step": 20, "material_number": "F01", "storage_location": "02",
                                    "stock": stock}
    rounds = [table(spark, "inventory_snapshots", [snap(1, 1, 10), snap(2, 1, 5)]), table(spark, "inventory_snapshots", [snap(3, 2, 7)])]
    target, found = tempfile.mkdtemp(prefix="inv-"), []
    for root in _arriving(spark, "inventory_snapshots", rounds):
        found.append(sorted((r.row_id, r.stock) for r in pipelines.current_inventory(spark, root, target).collect()))
    assert found == [[(1, 10), (2, 5)], [(3, 7)]]


def test_later_price_settings_replace_earlier_ones(spark):
    price = lambda cid, rnd, value: {"condition_id": cid, "company_code": "K1", "game_id": 1, "material_number": "F01",
                                     "distribution_channel": "10", "price": value, "sim_round": rnd, "sim_step": 1}
    # The newest setting arrives first.
    log = [table(spark, "price_conditions", [price(3, 3, 7)]), table(spark, "price_conditions", [price(1, 1, 5), price(2, 3, 6)])]
    target = tempfile.mkdtemp(prefix="prices-")
    for root in _arriving(spark, "price_conditions", log):
        assert [r.condition_id for r in pipelines.current_price_conditions(spark, root, target).collect()] == [3]


def _landing(spark, tables_root, parts: int):
    """Split the small sales table into several files landing in a new folder."""
    folder = tempfile.mkdtemp(prefix="landing-")
    data = pq.read_table(os.path.join(tables_root, "odd", "sales_records.parquet"))
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_write_report_round_trip(spark):
    out = tempfile.mkdtemp(prefix="report-")
    a = spark.createDataFrame([(1, "x", 2.5), (2, "y", None)], "id bigint, name string, __meta double")
    empty = spark.createDataFrame([], "id bigint")
    written = write_tables(spark, {"a": a, "empty": empty}, out)
    assert [(r.table_name, r.rows_written, r.columns_written) for r in written.collect()] == [("a", 2, 2)]
    assert not os.path.exists(f"{out}/empty")
    assert _sorted(spark.read.parquet(f"{out}/a")) == _sorted(a.drop("__meta"))


def test_performance_report_counts_match_queries(spark, tables_root):
    from grainledger.plans import finance as finance_jobs
    from grainledger.plans import inventory as inventory_jobs
    from grainledger.plans import sales as sales_jobs
    root = os.path.join(tables_root, "sf0.001")
    counts = {r.table_name: r.row_count for r in reports.performance_report(spark, root).collect()}
    assert counts == {
        "valuation": finance_jobs.latest_valuation(spark, root).count(),
        "sales_by_product": sales_jobs.sales_by_product(spark, root).count(),
        "sales_by_area": sales_jobs.sales_by_area(spark, root).count(),
        "sales_by_channel": sales_jobs.sales_by_channel(spark, root).count(),
        "inventory": inventory_jobs.inventory_availability(spark, root).count(),
        "production_orders": inventory_jobs.production_progress(spark, root).count(),
        "purchase_orders": read_table(spark, root, "purchase_orders").distinct().count(),
    }


def _pages(spark, bodies):
    rows = [(i, view, "K1", 200, body) for i, (view, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, view_name string, company_code string, http_status int, "
                                       "body string")


# Made-up response bodies for the test, in the shapes the service sends.
BODIES = [
    ("Sales", json.dumps({"d": {"results": [
        {"ROW_ID": 1, "SALES_ORDER_NUMBER": "1", "LINE_ITEM": "000010", "SIM_ROUND": 1, "SIM_STEP": "2",
         "MATERIAL_NUMBER": "F01", "MATERIAL_DESCRIPTION": "d", "DISTRIBUTION_CHANNEL": "10", " AREA ": "North",
         "QUANTITY": " 5 ", "QUANTITY_DELIVERED": 5, "NET_VALUE": "12.5", "COST": 3, "__metadata": {"uri": "u"}},
        {"ROW_ID": 2.5, "QUANTITY": "x"}, 7]}})),
    ("Sales", json.dumps({"value": []})),
    ("Market", json.dumps({"d": {"EntitySets": [{"SIM_PERIOD": 1}]}})),
    ("Sales", json.dumps({"error": {"message": "busy"}})),
    ("Sales", '{"value": [{"ROW_ID": 1'),
]


def test_ingest_quarantines_and_reruns(spark):
    pg = _pages(spark, BODIES)
    undeclared = pg.where("page_id = 0").withColumn("page_id", F.lit(9).cast("bigint")).withColumn("view_name", F.lit("Notes"))
    target = tempfile.mkdtemp(prefix="ingest-")
    for root in _arriving(spark, "view_pages", [pg, undeclared]):
        for _ in range(2):
            rows = pipelines.ingest_view_pages(spark, root, target)
            assert rows.count() == 3 and rows.where("valid").count() == 1
    bad = sorted((r.page_id, r.reason) for r in spark.read.parquet(f"{target}/quarantined_pages").collect())
    assert bad == [(3, "no_row_array"), (4, "not_json"), (9, "undeclared_view")]
    assert sorted((r.view_name, r.page_id, r.row_pos) for r in pipelines.quarantined_rows(spark, target).collect()) == [
        ("Market", 2, 0), ("Sales", 0, 1), ("Sales", 0, 2)]


def test_views_are_typed_by_what_their_pages_hold(spark):
    # Made-up records for the test: a code with leading zeros, numbers as text, a column of the second page only, and clashing names.
    early = json.dumps({"value": [{" Code": "007", "AMOUNT": 12.0, "Rate": 1, "OPEN": True, "Empty": None, "page_id": "x", "__metadata": {}},
                                  {"CODE": None, "code ": "08", "AMOUNT": " 7 ", "Rate": 0.5, "OPEN": False}, 5]})
    late = json.dumps({"d": {"results": [{"AMOUNT": 3, "RATE": "n/a", "LATER": {"a": [1]}}]}})
    target, bodies = tempfile.mkdtemp(prefix="learned-"), [("Postings", early), ("Postings", late), ("Postings", "cut sh")]
    for root in _arriving(spark, "view_pages", [_pages(spark, bodies[:1]), _pages(spark, bodies).where("page_id > 0")]):
        learned = pipelines.land_undeclared_views(spark, root, target)
    assert {r.column_name: tuple(r)[2:] for r in learned.collect()} == {
        "code": ("string", 3, 2, 0), "amount": ("bigint", 3, 3, 0), "rate": ("double", 3, 3, 1), "open": ("boolean", 3, 2, 0),
        "empty": ("string", 3, 0, 0), "page_id": ("string", 3, 1, 0), "later": ("string", 3, 1, 0)}
    newest = max((os.path.join(target, f) for f in os.listdir(target) if f.startswith("tables-")), key=os.path.getmtime)
    rows = spark.read.parquet(f"{newest}/views/Postings").orderBy("page_id", "row_pos").collect()
    assert [(r.page_id, r.row_pos, r.code, r.amount, r.rate, r.open, r.later, r.sent_page_id) for r in rows] == [
        (0, 0, "007", 12, 1.0, True, None, "x"), (0, 1, "08", 7, 0.5, False, None, None), (1, 0, None, 3, None, None, '{"a":[1]}', None)]
    assert [(r.page_id, r.reason) for r in spark.read.parquet(f"{newest}/quarantined_pages").collect()] == [(2, "not_json")]
    assert [(r.column_name, r.page_id, r.row_pos, r.value) for r in spark.read.parquet(f"{newest}/unreadable_values").collect()] == [
        ("rate", 1, 0, "n/a")]


def test_replayed_odata_pages(spark):
    recorded = _pages(spark, BODIES)
    rows = odata.replay(recorded, "Sales", mode="DROPMALFORMED")
    assert sorted((r.row_id or 0, r.area) for r in rows.collect()) == [(0, None), (1, "North")]
    assert [r.row_id for r in odata.replay(recorded, "Sales", {"area": "North"}, top=1, mode="DROPMALFORMED").collect()] == [1]
    with pytest.raises(Exception, match="holds no rows array"):
        odata.replay(recorded, "Sales").collect()


def test_odata_source_reads_answers_and_pushes_filters(spark):
    # Files stand for the service: their names are the requests.
    folder = tempfile.mkdtemp(prefix="service-")
    for name, body in (("Sales?$format=json", BODIES[0][1]), ("Sales?$format=json&$filter=AREA eq 'North'", BODIES[0][1]),
                       ("Notes?$format=json", '{"value": [{"A": "01", "B": 2}, {"B": "3"}]}')):
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    odata.register(spark)

    def read(view):
        return spark.read.format("odata").option("url", f"file://{folder}").option("view", view).option("filter_pushdown", True).load()

    assert read("Sales").count() == 2
    filtered = read("Sales").where(F.col("area") == "North")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        filtered.explain("formatted")
    assert "PushedFilters: [EqualTo(area,North)]" in plan.getvalue()
    assert 1 in [r.row_id for r in filtered.collect()]
    typed = learned_views.typed_records(read("Notes"))
    assert typed.dtypes == [("a", "string"), ("b", "string")] and sorted(map(tuple, typed.collect()), key=str) == [("01", "2"), (None, "3")]


def test_odata_request_url():
    url = odata.request_url("https://erp.example.test/odata", "Sales", [("company_code", "O'Neil"), ("sim_round", 2)],
                            top=10, skip=20)
    assert "%24filter=COMPANY_CODE%20eq%20%27O%27%27Neil%27%20and%20SIM_ROUND%20eq%202" in url
    assert "%24top=10" in url and "%24skip=20" in url
