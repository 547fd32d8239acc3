"""Plans and forecasts: their laws on whole tables, and their answers on small made-up games."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest

from grainledger.operators import marketing, price_model, sales
from grainledger.plans import pricing
from tests.rows import sale, table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_optimal_prices(spark, tables_root, scale):
    root = os.path.join(tables_root, scale)
    groups = defaultdict(list)
    for r in pricing.optimize_prices(spark, root).collect():
        groups[r.company_code, r.material_number, r.distribution_channel, r.sim_round].append(r)
    sold = defaultdict(int)
    for r in sales.current_sales_lines(spark.read.parquet(f"{root}/sales_records.parquet")).groupBy(
            "company_code", "material_number", "distribution_channel", "sim_round").sum("quantity").collect():
        sold[tuple(r)[:4]] = r[4]
    error = unchanged = 0
    for key, rows in groups.items():
        rows.sort(key=lambda r: r.price_change_pct)
        assert [r.price_change_pct for r in rows] == list(range(-20, 21, 5)) and sum(r.best for r in rows) == 1
        assert max(r.expected_profit for r in rows) == next(r.expected_profit for r in rows if r.best)
        assert all(a.expected_quantity >= b.expected_quantity >= 0 for a, b in zip(rows, rows[1:]))
        if rows[0].actual is not None:
            assert rows[4].actual == sold[key]
            error += abs(rows[4].expected_quantity - sold[key])
            unchanged += abs(sold[*key[:3], key[3] - 1] - sold[key])
    assert error <= unchanged


def test_learned_elasticity(spark):
    # Made-up sales that halve when the price doubles, at two companies of different size.
    lines = [sale(str(i), "F01", size * quantity, size * quantity * price, 1, company=company, step=step)
             for i, (company, size, step, quantity, price) in enumerate(
                 (c, s, n, q, p) for c, s in (("K1", 1), ("K2", 10)) for n, (q, p) in enumerate(((80, 1), (40, 2), (20, 4))))]
    found = price_model.elasticities(price_model.price_histories(table(spark, "sales_records", lines)), "ever").collect()
    assert [(r.material_number, pytest.approx(r.elasticity)) for r in found] == [("F01", -1.0)]


def test_budget_goes_where_it_earns_most(spark):
    # Made-up spend and returns of one company: 100 to spend again, 60 of it at the best place.
    spend = [("K1", "F01", "North", 1, 60), ("K1", "F01", "South", 2, 70), ("K1", "F02", "North", 2, 30), ("K1", "F03", "West", 1, 90)]
    by_round = spark.createDataFrame(spend, "company_code string, material_number string, area string, sim_round long, _spend int")
    returns = spark.createDataFrame([("K1", "F01", "North", 3.0), ("K1", "F01", "South", 1.0), ("K1", "F02", "North", -1.0), ("K1", "F03", "West", 9.0)],
                                    "company_code string, material_number string, area string, roi double")
    stock = spark.createDataFrame([("K1", "F01", 5), ("K1", "F02", 5), ("K1", "F03", 0)], "company_code string, material_number string, stock long")
    rows = marketing.marketing_budget(by_round, returns, stock).collect()
    assert {(r.material_number, r.area): (r.budget, r.spend, r.expected_profit) for r in rows} == {
        ("F01", "North"): (100, 60, 180), ("F01", "South"): (100, 40, 40), ("F02", "North"): (100, 0, 0), ("F03", "West"): (100, 0, 0)}
