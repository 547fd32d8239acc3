"""Thresholds and edge cases of the rules, on small rows built by each test."""

from __future__ import annotations

from pyspark.sql import functions as F

from grainledger.functions import parse_plain_number, round_half_even
from grainledger.operators import inventory, market, marketing, pricing, procurement, sales
from tests.rows import rows_of, sale, table


def test_parse_plain_number(spark):
    texts = [" 12.5 ", "12.0", "x", "", "NaN", "4,05", "1.2.3", "-3", "+7.25", "inf", "10,000.00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_plain_number(F.col("t")).cast("double").alias("v")).collect()}
    assert got[" 12.5 "] == 12.5 and got["12.0"] == 12.0 and got["-3"] == -3.0 and got["+7.25"] == 7.25
    for bad in ["x", "", "NaN", "4,05", "1.2.3", "inf", "10,000.00", None]:
        assert got[bad] is None


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (-0.004,), (1.015,), (2.675,)], "x double")
    got = [r.r for r in df.select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    assert got[:3] == [0.12, 0.38, 2.5]
    assert str(got[3]) == "0.0"
    # Rounding scales first: 1.015 * 100 stays below the half (1.01), 2.675 * 100 is exactly 267.5 (2.68).
    assert got[4] == 1.01 and got[5] == 2.68


def test_sales_lines_keep_latest_posting(spark):
    rows = [
        sale("1", "F01", 10, 100, 40, posted=0, row_id=1),
        sale("1", "F01", 12, 120, 48, posted=30, row_id=2),
        sale("1", "F01", 12, 120, 48, posted=30, row_id=2),
        sale("2", "F02", 5, 50, 20, posted=0, row_id=3),
        sale("2", "F02", 6, 60, 24, posted=0, row_id=4),
    ]
    lines = sales.current_sales_lines(table(spark, "sales_records", rows))
    assert rows_of(lines, "sales_order_number", "row_id") == [("1", 2), ("2", 4)]


def test_sales_by_product_null_key_and_bad_quantities(spark):
    rows = [sale("1", None, 10, 100, 40), sale("2", "F01", 0, 0, 0), sale("3", "F01", 0, None, None, line="000020")]
    out = sales.sales_by_product(sales.current_sales_lines(table(spark, "sales_records", rows)))
    [r] = out.collect()
    assert r.material_number == "F01" and r.quantity == 0 and r.average_price is None and r.margin_pct is None


def test_ratio_of_two_zeros_is_zero_by_product_area(spark):
    rows = [sale("1", "F01", 0, 0, 0)]
    [r] = sales.sales_by_product_area(sales.current_sales_lines(table(spark, "sales_records", rows))).collect()
    assert (r.margin_pct, r.average_price, r.average_cost) == (0.0, 0.0, 0.0)


def test_totals_agree_across_groupings(spark, tables_root):
    import os
    from grainledger.plans.sales import sales_lines
    lines = sales_lines(spark, os.path.join(tables_root, "sf0.001")).where(
        F.col("material_number").isNotNull() & F.col("area").isNotNull() & F.col("distribution_channel").isNotNull())
    totals = [df.agg(F.sum("quantity"), F.sum("net_value"), F.sum("cost")).first()
              for df in (sales.sales_by_product(lines), sales.sales_by_area(lines), sales.sales_by_channel(lines))]
    assert totals[0] == totals[1] == totals[2]


def test_channel_label(spark):
    rows = [sale("1", "F01", 1, 1, 1, channel=c, line=f"0000{i}0") for i, c in enumerate(["10", "12", "14", "16"])]
    out = sales.channel_labels(table(spark, "sales_records", rows))
    assert dict(rows_of(out, "distribution_channel", "label")) == {
        "10": "Hypermarkets (DC10)", "12": "Grocery (DC12)", "14": "Convenience (DC14)", "16": "DC16"}


def test_open_purchase_orders_keep_open_and_missing_status(spark):
    rows = [{"purchasing_order": str(i), "company_code": "K1", "game_id": 1, "vendor": "V1", "material_number": "R01",
             "quantity": 1, "status": s} for i, s in enumerate(["Delivered", "Open", None])]
    out = procurement.open_purchase_orders(table(spark, "purchase_orders", rows))
    assert rows_of(out, "purchasing_order") == [("1",), ("2",)]


def _market(spark, prices_text):
    rows = [{"game_id": 1, "sim_period": 2, "material_description": "Desc F01", "distribution_channel": "10",
             "area": "North", "sales_organization": "Market", "quantity": 1, "average_price": p, "net_value": 1}
            for p in prices_text]
    rows.append({**rows[0], "sim_period": 1, "average_price": "100"})
    return table(spark, "market_figures", rows)


def _prices(spark, items):
    return table(spark, "price_conditions", [
        {"condition_id": i, "company_code": c, "game_id": 1, "material_number": m, "material_description": f"Desc {m}",
         "distribution_channel": ch, "price": p, "sim_round": 1, "sim_step": 1}
        for i, (c, m, ch, p) in enumerate(items)])


def test_benchmark_counts_bad_prices_as_zero_rows(spark):
    market_rows = market.market_rows(_market(spark, ["4", "6", "n/a"]))
    bench = market.market_price_benchmarks(market_rows, _prices(spark, [("K1", "F01", "10", 5)]))
    [r] = bench.collect()
    assert r.benchmark_price == 3.33 and r.material_number == "F01"


def _adjust(spark, own, market_price, velocity, stock):
    current = spark.createDataFrame([("K1", "F01", "10", 1, own)],
                                    "company_code string, material_number string, distribution_channel string, "
                                    "game_id bigint, price double")
    bench = spark.createDataFrame([(1, "F01", "10", float(market_price))],
                                  "game_id bigint, material_number string, distribution_channel string, "
                                  "benchmark_price double")
    vel = spark.createDataFrame([("K1", "F01", "10", velocity)],
                                "company_code string, material_number string, distribution_channel string, velocity bigint")
    st = spark.createDataFrame([("K1", "F01", stock)], "company_code string, material_number string, stock bigint")
    [r] = pricing.price_adjustments(current, bench, vel, st).collect()
    return r.action, r.advised_price, r.reason


def test_price_rules_underpriced(spark):
    assert _adjust(spark, 90.0, 100, 51, 100) == ("INCREASE", 95.0, "UNDERPRICED")
    assert _adjust(spark, 90.0, 100, 50, 99) == ("INCREASE", 95.0, "UNDERPRICED")
    assert _adjust(spark, 90.0, 100, 50, 100) == ("MAINTAIN", 90.0, "GAIN_SHARE")


def test_price_rules_overpriced(spark):
    assert _adjust(spark, 110.0, 100, 51, 0)[0::2] == ("MAINTAIN", "PREMIUM_ACCEPTED")
    assert _adjust(spark, 110.0, 100, 50, 0)[0::2] == ("MONITOR", "PREMIUM_SLOW")
    assert _adjust(spark, 110.0, 100, 10, 0)[0::2] == ("MONITOR", "PREMIUM_SLOW")
    assert _adjust(spark, 110.0, 100, 9, 0) == ("DECREASE", 99.0, "OVERPRICED")


def test_price_rules_aligned(spark):
    assert _adjust(spark, 101.0, 100, 49, 501) == ("DECREASE", 95.0, "CLEAR_STOCK")
    assert _adjust(spark, 101.0, 100, 50, 501)[0::2] == ("MAINTAIN", "ALIGNED")
    assert _adjust(spark, 101.0, 100, 49, 500)[0::2] == ("MAINTAIN", "ALIGNED")


def test_nine_product_pricing_scenario(spark):
    """Nine products priced at the market price of 100; six of them sold 60 down to 10 units."""
    products = [f"P{i}" for i in range(1, 10)]
    market_rows = table(spark, "market_figures", [
        {"game_id": 1, "sim_period": 1, "material_description": f"Desc {p}", "distribution_channel": "10",
         "area": "North", "sales_organization": "Market", "quantity": 1000, "average_price": "100.0",
         "net_value": 100000} for p in products])
    prices = _prices(spark, [("K1", p, "10", 100.0) for p in products])
    stock = spark.createDataFrame([("K1", p, 100) for p in products],
                                  "company_code string, material_number string, stock bigint")
    sold = table(spark, "sales_records", [sale(str(i), p, q, q * 100, 0) for i, (p, q) in
                                          enumerate(zip(products, [60, 50, 40, 30, 20, 10]), start=1)])
    adjustments = pricing.price_adjustments(
        pricing.current_price_conditions(prices),
        market.market_price_benchmarks(market.market_rows(market_rows), prices),
        sales.sales_velocity(sales.current_sales_lines(sold)), stock)
    top = pricing.top_price_adjustments(adjustments).orderBy("rank").collect()
    assert [r.velocity for r in top] == [60, 50, 40, 30, 20]
    assert {r.material_number for r in top} == {"P1", "P2", "P3", "P4", "P5"}
    assert all(r.gap_pct == 0.0 and r.action == "MAINTAIN" and r.advised_price == 100.0 for r in top)


def _advice(spark, own_qty, market_qty, own_net=None):
    own_net = own_net if own_net is not None else own_qty * 10
    lines = table(spark, "sales_records", [sale("1", "F01", own_qty, own_net, 0)])
    market_rows = table(spark, "market_figures", [
        {"game_id": 1, "sim_period": 1, "material_description": "Desc F01", "distribution_channel": "10",
         "area": "North", "sales_organization": "Market", "quantity": market_qty, "average_price": "1",
         "net_value": 1}])
    prices = _prices(spark, [("K1", "F01", "10", 10)])
    return market_rows, prices, sales.current_sales_lines(lines)


def test_channel_price_advice_bands(spark):
    got = []
    for own in (29, 30, 50, 51):
        m, p, lines = _advice(spark, own, 100)
        [r] = market.channel_price_advice(market.market_rows(m), p, lines).collect()
        got.append(r.advised_price)
    assert got == [10.5, 10.0, 10.0, 9.8]


def test_zone_potential(spark):
    got = []
    for own in (30, 120):
        m, p, lines = _advice(spark, own, 100)
        [r] = market.zone_potential(market.market_rows(m), p, lines).collect()
        got.append(r.potential)
    assert got == [70, -20]


def _current_inventory(spark, items):
    return inventory.current_inventory(table(spark, "inventory_snapshots", [
        {"row_id": i, "company_code": c, "game_id": 1, "sim_round": 2, "sim_step": 20, "material_number": m,
         "storage_location": loc, "stock": s, "restricted": r} for i, (c, m, loc, s, r) in enumerate(items)]))


def test_reorder_urgencies(spark):
    current = _current_inventory(spark, [("K1", f"F0{i}", "02", s, None) for i, s in enumerate([30, 70, 140, 141])])
    daily = spark.createDataFrame([("K1", f"F0{i}", 10.0) for i in range(4)],
                                  "company_code string, material_number string, daily_use double")
    out = inventory.reorder_alerts(current, daily)
    assert [u for _, u in rows_of(out, "material_number", "urgency")] == ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def test_net_requirements_uses_first_row(spark):
    current = _current_inventory(spark, [("K1", "F01", "02", 30, 5), ("K1", "F01", "88", 500, 0)])
    forecasts = table(spark, "demand_forecasts", [{"requirement_id": 1, "company_code": "K1", "game_id": 1,
                                                   "sim_round": 3, "material_number": "F01", "quantity": 100}])
    [r] = inventory.net_requirements(forecasts, current).collect()
    assert (r.need, r.stock, r.order_quantity) == (100, 30, 70)


def test_stock_level_alert_bounds(spark):
    got = []
    for total in (49_999, 50_000, 250_000, 250_001):
        current = _current_inventory(spark, [("K1", "F01", "02", total, 0), ("K1", "R01", "01", 7, 0)])
        products = spark.createDataFrame([("K1", "F01")], "company_code string, material_number string")
        [r] = inventory.stock_level_alert(current, products).collect()
        got.append((r.total_stock, r.alert))
    assert got == [(49_999, "SHORTAGE"), (50_000, "HEALTHY"), (250_000, "HEALTHY"), (250_001, "OVERSTOCK")]


def test_stock_carrying_fee(spark):
    got = []
    for units in (250_000, 250_001, 300_000):
        [r] = inventory.stock_carrying_cost(_current_inventory(spark, [("K1", "F01", "02", units, 0)])).collect()
        got.append(r.daily_fee)
    assert got == [0, 500, 1000]


def _position(spark, rating, net_debt, cash, profit=0):
    from decimal import Decimal
    return spark.createDataFrame([("K1", Decimal(net_debt), Decimal(cash), Decimal(profit), rating)],
                                 "company_code string, net_debt decimal(28,2), cash decimal(28,2), "
                                 "profit decimal(28,2), rating string")


def test_revenue_scenarios_whole_percent_steps(spark):
    current = spark.createDataFrame([("K1", "F01", "10", 10.0)],
                                    "company_code string, material_number string, distribution_channel string, "
                                    "price double")
    out = {r.change_pct: r for r in pricing.revenue_scenarios(current).collect()}
    assert len(out) == 9
    assert (out[10].new_price, out[10].quantity, out[10].revenue) == (11.0, 750, 8250.0)
    assert out[-20].quantity == 1500


def test_marketing_cannibalization(spark):
    def plan(stocks):
        active = spark.createDataFrame([("K1", m) for m in stocks], "company_code string, material_number string")
        stock = spark.createDataFrame([("K1", m, s) for m, s in stocks.items()],
                                      "company_code string, material_number string, stock bigint")
        lines = sales.current_sales_lines(table(spark, "sales_records", [sale("1", "F99", 1, 1, 1)]))
        return dict(rows_of(marketing.marketing_plan(active, lines, stock), "material_number", "north"))
    assert plan({"F11": 10, "F12": 20}) == {"F11": "PAUSE", "F12": "FOCUS"}
    assert plan({"F11": 0, "F12": 20}) == {"F11": "STOP", "F12": "FOCUS"}
    assert plan({"F11": 10}) == {"F11": "ALTERNATE"}


def test_empty_inputs_keep_schema(spark):
    empty = table(spark, "sales_records", [])
    out = sales.sales_by_product(sales.current_sales_lines(empty))
    assert out.count() == 0
    assert out.columns == ["company_code", "material_number", "material_description", "quantity", "net_value",
                           "cost", "profit", "average_price", "margin_pct"]
