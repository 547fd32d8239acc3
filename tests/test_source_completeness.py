"""No rows are lost on the way in: short service pages, capped reads, folder tables, resumed jobs; and the sales
extract is read once."""

from __future__ import annotations

import json
import os
import tempfile
import urllib.parse

import pytest

from grainledger.operators import market as operators
from grainledger.plans import decisions, inventory, pipelines, pricing, sales
from grainledger.sources import odata
from grainledger.sources.tables import read_table


def served(rows: int, most: int):
    """A stand-in for the service: ``rows`` made-up rows, at most ``most`` in one answer."""

    def get(self, url: str) -> str:
        asked = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
        if "/$count" in url:
            return str(rows)
        skip, top = int(asked.get("$skip", ["0"])[0]), int(asked.get("$top", [rows])[0])
        found = [{"ROW_ID": i} for i in range(skip, min(rows, skip + min(top, most)))]
        return json.dumps({"d": {"results": found}})

    return get


@pytest.mark.parametrize("top", [None, 5])
def test_short_answers_lose_no_rows(monkeypatch, top):
    monkeypatch.setattr(odata.HttpTransport, "get", served(7, 2))
    options = {"view": "Sales", "url": "https://erp.example.test/odata", "page_size": "3", "order_by": "ROW_ID"}
    reader = odata.ODataReader(options | ({"top": str(top)} if top else {}), odata.view_schema("Sales"))
    assert [i for part in reader.partitions() for batch in reader.read(part) for i in batch["row_id"].to_pylist()] == list(range(top or 7))


def test_elements_that_are_no_objects_are_skipped_but_counted(monkeypatch):
    # Made-up answers of two elements each, one of them no object in the first.
    elements = [{"ROW_ID": 0}, "made up", {"ROW_ID": 2}, {"ROW_ID": 3}]

    def get(self, url):
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlparse(url).query))
        if "/$count" in url:
            return str(len(elements))
        skip = int(query.get("$skip", 0))
        return json.dumps({"value": elements[skip:skip + min(2, int(query["$top"]))]})

    monkeypatch.setattr(odata.HttpTransport, "get", get)
    reader = odata.ODataReader({"view": "Sales", "url": "https://erp.example.test/odata", "page_size": "3", "order_by": "ROW_ID"},
                               odata.view_schema("Sales"))
    assert [i for part in reader.partitions() for batch in reader.read(part) for i in batch["row_id"].to_pylist()] == [0, 2, 3]


def test_unordered_pages_and_error_answers_are_refused(monkeypatch):
    options = {"view": "Sales", "url": "https://erp.example.test/odata"}
    with pytest.raises(ValueError, match="order_by"):
        odata.ODataReader(options | {"page_size": "3"}, odata.view_schema("Sales"))
    monkeypatch.setattr(odata.HttpTransport, "get", lambda self, url: '{"error": {"code": "made up"}}')
    reader = odata.ODataReader(options, odata.view_schema("Sales"))
    with pytest.raises(ValueError, match="no rows array"):
        list(reader.read(reader.partitions()[0]))


def test_merging_again_into_a_target_changes_nothing(spark, tables_root):
    root, target = os.path.join(tables_root, "sf0.001"), tempfile.mkdtemp(prefix="merge-target-")
    first = sorted(map(str, pipelines.merge_sales_lines(spark, root, target).collect()))
    assert sorted(map(str, pipelines.merge_sales_lines(spark, root, target).collect())) == first


def scans(df, column: str) -> int:
    """How often the plan reads a table with the given column."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and column in line for line in plan.splitlines())


@pytest.mark.parametrize("job, column", [
    *[(job, "restricted") for job in (inventory.inventory_availability, inventory.reorder_alerts, inventory.projected_stock_by_round)],
    (inventory.projected_stock_by_round, "requirement_id"),
    (pricing.price_adjustments, "sim_period")])
def test_inputs_are_read_once(spark, tables_root, job, column):
    assert scans(job(spark, os.path.join(tables_root, "sf0.001")), column) == 1


@pytest.mark.parametrize("job, column", [(pricing.price_adjustments, "condition_id"),
                                         (pricing.sales_with_price_advice, "condition_id"), (decisions.decision_board, "sales_order_number"),
                                         (decisions.decision_board, "restricted"), (decisions.decision_board, "condition_id")])
def test_shared_inputs_come_from_a_stored_table(spark, tables_root, job, column):
    assert scans(job(spark, os.path.join(tables_root, "sf0.001")), column) == 0


def test_sketched_medians_class_like_exact_ones_in_large_catalogues(spark):
    shares = spark.createDataFrame([("K1", str(i), i * 7919 % 20_000, float(i * 104_729 % 20_011)) for i in range(20_000)],
                                   "company_code string, material_number string, market_value long, share_pct double")
    exact, sketched = ({r.material_number: r.quadrant for r in classed(shares).collect()}
                       for classed in (operators.market_quadrants, operators.approx_market_quadrants))
    assert len(sketched) == 20_000 and sum(exact[m] != sketched[m] for m in exact) <= 0.02 * 20_000
