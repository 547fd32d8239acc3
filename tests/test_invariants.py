"""Invariants: results do not depend on row order or partitioning, each company's rows equal a run over that
company alone, and the OData reader pages a live service correctly (its transport replaced in-process)."""

from __future__ import annotations

import json
import os
import urllib.parse

import pytest
from pyspark.sql import functions as F

from grainledger.operators import inventory, sales
from grainledger.sources import odata
from grainledger.sources.tables import read_table
from tests.oracle import spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


@pytest.fixture(scope="module")
def odd(spark, tables_root):
    root = os.path.join(tables_root, "odd")
    return {t: read_table(spark, root, t) for t in ("sales_records", "inventory_snapshots")}


def test_sales_figures_ignore_order_and_partitioning(odd):
    raw = odd["sales_records"]
    shuffled = raw.repartition(13, "row_id").orderBy(F.rand(seed=5))
    for op in (sales.sales_by_product, sales.sales_by_area, sales.daily_consumption):
        assert _sorted(op(sales.current_sales_lines(raw))) == _sorted(op(sales.current_sales_lines(shuffled)))


def test_each_company_equals_its_own_run(odd):
    raw, snaps = odd["sales_records"], odd["inventory_snapshots"]
    companies = [r.company_code for r in raw.select("company_code").distinct().orderBy("company_code").take(3)]

    def alerts(lines_raw, snapshots):
        return inventory.reorder_alerts(inventory.current_inventory(snapshots),
                                        sales.daily_consumption(sales.current_sales_lines(lines_raw)))

    everyone = alerts(raw, snaps)
    by_product = sales.sales_by_product(sales.current_sales_lines(raw))
    for c in companies:
        one = F.col("company_code") == c
        assert _sorted(everyone.where(one)) == _sorted(alerts(raw.where(one), snaps.where(one)))
        assert _sorted(by_product.where(one)) == _sorted(
            sales.sales_by_product(sales.current_sales_lines(raw.where(one))))


class FakeService:
    """Answers OData requests from a fixed list of made-up Sales records."""

    def __init__(self, records, next_links=False, page=2):
        self.records, self.next_links, self.page, self.urls = records, next_links, page, []

    def get(self, url):
        self.urls.append(url)
        parsed = urllib.parse.urlparse(url)
        params = dict(urllib.parse.parse_qsl(parsed.query))
        rows = self.records
        if "$filter" in params:
            name, _, value = params["$filter"].split(" ", 2)
            rows = [r for r in rows if str(r.get(name)) == value.strip("'")]
        if parsed.path.endswith("/$count"):
            return str(len(rows))
        skip = int(params.get("$skip", 0))
        top = int(params.get("$top", len(rows)))
        if self.next_links:
            chunk = rows[skip:skip + self.page]
            body = {"d": {"results": chunk}}
            if skip + self.page < len(rows):
                body["d"]["__next"] = f"https://erp.example.test/odata/Sales?$skip={skip + self.page}"
            return json.dumps(body)
        return json.dumps({"value": rows[skip:skip + top]})


# Made-up records for the test.
RECORDS = [{"ROW_ID": i, "SALES_ORDER_NUMBER": f"{i:010d}", "LINE_ITEM": "000010", "QUANTITY": str(i),
            "DISTRIBUTION_CHANNEL": "10" if i % 2 else "12", "__metadata": {"uri": "u"}} for i in range(5)]


def _read_all(reader, service, monkeypatch):
    monkeypatch.setattr(odata.HttpTransport, "get", lambda self, url: service.get(url))
    rows = []
    for partition in reader.partitions():
        rows.extend(row for batch in reader.read(partition) for row in batch.to_pylist())
    return rows


def test_http_paging_by_count(monkeypatch):
    service = FakeService(RECORDS)
    options = {"view": "Sales", "url": "https://erp.example.test/odata", "page_size": "2", "order_by": "ROW_ID"}
    reader = odata.ODataFilteringReader(options, odata.view_schema("Sales"))
    list(reader.pushFilters([odata.EqualTo(("distribution_channel",), "10")]))
    monkeypatch.setattr(odata.HttpTransport, "get", lambda self, url: service.get(url))
    parts = reader.partitions()
    assert [(p.skip, p.top) for p in parts] == [(0, 2)]
    rows = [r for p in parts for batch in reader.read(p) for r in batch.to_pylist()]
    assert [r["row_id"] for r in rows] == [1, 3]
    assert any("%24count" in u or "/$count" in u for u in service.urls)
    assert all("DISTRIBUTION_CHANNEL%20eq%20%2710%27" in u for u in service.urls)


def test_http_follows_next_links(monkeypatch):
    service = FakeService(RECORDS, next_links=True, page=2)
    reader = odata.ODataReader({"view": "Sales", "url": "https://erp.example.test/odata"},
                               odata.view_schema("Sales"))
    rows = _read_all(reader, service, monkeypatch)
    assert [r["row_id"] for r in rows] == [0, 1, 2, 3, 4]
    assert [r["quantity"] for r in rows] == [0, 1, 2, 3, 4]
    assert len(service.urls) == 3
