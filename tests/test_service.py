"""From answers of the ERP service to price advice, and from response pages to tables."""

from __future__ import annotations

import json
import tempfile

import pyarrow as pa

from grainledger.operators import inventory, market, pricing, sales
from grainledger.plans.decisions import decision_board
from grainledger.sources import odata
from grainledger.sources.service import VIEW_TABLES, as_table, land_views, view_rows

PRODUCTS = [f"P{i}" for i in range(1, 10)]
# Made-up answers: nine products priced like the market, six of them sold.
ANSWERS = {
    "Market": [{"MATERIAL_DESCRIPTION": f"Desc {p}", "DISTRIBUTION_CHANNEL": "10", "SALES_ORGANIZATION": "Market", "AREA": "North",
                "AVERAGE_PRICE": "100.0", "QUANTITY": 1000, "NET_VALUE": 100000, "SIM_PERIOD": 1} for p in PRODUCTS],
    "Current_Pricing_Conditions": [{"MATERIAL_NUMBER": p, "MATERIAL_DESCRIPTION": f"Desc {p}", "DISTRIBUTION_CHANNEL": "10",
                                    "PRICE": "100.00"} for p in PRODUCTS],
    "Current_Inventory": [{"MATERIAL_NUMBER": p, "STOCK": 100, "RESTRICTED": 0} for p in PRODUCTS],
    "Sales": [{"ROW_ID": i, "SALES_ORDER_NUMBER": str(i), "LINE_ITEM": "10", "MATERIAL_NUMBER": p, "DISTRIBUTION_CHANNEL": "10",
               "QUANTITY": q} for i, (p, q) in enumerate(zip(PRODUCTS, [60, 50, 40, 30, 20, 10]))],
}


def test_price_advice_from_service_answers(spark, monkeypatch):
    monkeypatch.setattr(odata.HttpTransport, "get", lambda self, url: json.dumps(
        {"d": {"results": next(rows for view, rows in ANSWERS.items() if f"/{view}?" in url)}}))

    def fetched(view):
        schema = odata.view_schema(view)
        reader = odata.ODataReader({"view": view, "url": "https://erp.example.test/odata"}, schema)
        rows = pa.Table.from_batches([batch for part in reader.partitions() for batch in reader.read(part)])
        return as_table(spark.createDataFrame(rows, schema), view, "K1", 1)

    prices = fetched("Current_Pricing_Conditions")
    top = pricing.top_price_adjustments(pricing.price_adjustments(
        pricing.current_price_conditions(prices), market.market_price_benchmarks(market.market_rows(fetched("Market")), prices),
        sales.sales_velocity(sales.current_sales_lines(fetched("Sales"))),
        inventory.stock_by_material(inventory.current_inventory(fetched("Current_Inventory")))))
    assert [(r.material_number, r.velocity, r.stock, r.action) for r in top.orderBy("rank").collect()] == [
        (p, q, 100, "MAINTAIN") for p, q in zip(PRODUCTS, [60, 50, 40, 30, 20])]


def test_pages_become_typed_rows(spark):
    body = json.dumps({"value": [{" Quantity ": "7.0", "MATERIAL_NUMBER": "F01", "__metadata": {"made": "up"}}, {"QUANTITY": "many"}, 5]})
    pages = spark.createDataFrame([("Independent_Requirements", "K1", 3, body), ("Independent_Requirements", "K2", 3, "not JSON")],
                                  "view_name string, company_code string, game_id long, body string")
    rows = view_rows(pages, "Independent_Requirements").collect()
    assert sorted((r.company_code, r.game_id, r.material_number or "", r.quantity) for r in rows) == [("K1", 3, "", None), ("K1", 3, "F01", 7)]


def test_landed_pages_lead_to_decisions(spark):
    pages = [(view, "K1", 1, json.dumps({"d": {"results": rows[i:i + 4]}})) for view, rows in ANSWERS.items() for i in range(0, len(rows), 4)]
    # A made-up view without a table of its own comes along.
    pages.append(("Financial_Postings", "K1", 1, '{"value": [{"ACCOUNT": "0400", "AMOUNT": 12.5}]}'))
    served = spark.createDataFrame(pages, "view_name string, company_code string, game_id long, body string")
    target = land_views(spark, served, f"{tempfile.mkdtemp(prefix='landed-')}/tables", (*VIEW_TABLES, "Financial_Postings"))
    assert spark.read.parquet(f"{target}/financial_postings.parquet").collect() == [("K1", 1, "0400", 12.5)]
    rows = {(r.topic, r.subject, r.detail): (r.decision, r.amount) for r in decision_board(spark, target).collect()}
    assert {subject: found for (topic, subject, _), found in rows.items() if topic == "price"} == {p: ("MAINTAIN", 100.0) for p in PRODUCTS[:5]}
    assert {subject: found for (topic, subject, _), found in rows.items() if topic == "reorder"} == {
        p: (urgency, days) for p, urgency, days in zip(PRODUCTS, ["CRITICAL", "CRITICAL", "CRITICAL", "HIGH", "HIGH", "MEDIUM"], [1.7, 2.0, 2.5, 3.3, 5.0, 10.0])}
