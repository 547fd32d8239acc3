"""Stock: the current inventory snapshot and the measures, alerts and projections built on it.

A company's current snapshot is its inventory rows at its greatest (sim_round, sim_step). They are found by rank: Spark applies the rank filter in
every task before rows are exchanged, so the table is read once and older snapshots never leave their tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainledger.functions import ratio, round_half_even

FINISHED_GOODS = "02"
LAST_ROUND = 8


def current_inventory(snapshots: DataFrame) -> DataFrame:
    """Each company's rows at its latest snapshot time, one row per row_id (copies share a row_id)."""
    newest = Window.partitionBy("company_code").orderBy(F.desc("sim_round"), F.desc("sim_step"))
    return (snapshots.withColumn("_age", F.rank().over(newest)).where(F.col("_age") == 1)
            .dropDuplicates(["row_id"]).select(*snapshots.columns))


def inventory_availability(current: DataFrame) -> DataFrame:
    """Per current row: available = stock − restricted (NULLs as 0), raw and held at zero."""
    available = (F.coalesce(F.col("stock"), F.lit(0)) - F.coalesce(F.col("restricted"), F.lit(0))).cast("bigint")
    return current.select("row_id", "company_code", "material_number", "storage_location",
                          available.alias("available"),
                          F.greatest(available, F.lit(0)).cast("bigint").alias("available_clamped"))


def stock_by_material(current: DataFrame) -> DataFrame:
    """Current stock per company and material over all storage locations."""
    return (current.groupBy("company_code", "material_number")
            .agg(F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("stock")))


def finished_goods_totals(current: DataFrame) -> DataFrame:
    """Per company: stock and row count at the finished-goods location."""
    at_fg = F.col("storage_location") == FINISHED_GOODS
    return current.groupBy("company_code").agg(
        F.coalesce(F.sum(F.when(at_fg, F.coalesce(F.col("stock"), F.lit(0))).otherwise(F.lit(0))), F.lit(0))
        .cast("bigint").alias("fg_stock"),
        F.count(F.when(at_fg, F.lit(1))).cast("bigint").alias("fg_rows"))


def stock_level_alert(current: DataFrame, products: DataFrame, shortage_below: int = 50_000,
                      overstock_above: int = 250_000) -> DataFrame:
    """Per company: total current stock of its priced products, classed SHORTAGE, HEALTHY or OVERSTOCK."""
    flagged = current.join(products.select("company_code", "material_number").withColumn("_priced", F.lit(True)),
                           ["company_code", "material_number"], "left")
    totals = flagged.groupBy("company_code").agg(
        F.coalesce(F.sum(F.when(F.col("_priced"), F.coalesce(F.col("stock"), F.lit(0)))), F.lit(0))
        .cast("bigint").alias("total_stock"))
    alert = (F.when(F.col("total_stock") > overstock_above, "OVERSTOCK")
             .when(F.col("total_stock") < shortage_below, "SHORTAGE").otherwise("HEALTHY"))
    return totals.select("company_code", "total_stock", alert.alias("alert"))


def stock_carrying_cost(current: DataFrame, unit_value: float = 1.38, free_units: int = 250_000,
                        fee_block: int = 50_000, fee_per_block: int = 500) -> DataFrame:
    """Per company: units in stock, cash tied up, and the daily storage fee for each started block above the
    free limit."""
    units = current.groupBy("company_code").agg(
        F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("units"))
    critical = F.col("units") > free_units
    fee = F.when(critical, (F.floor((F.col("units") - free_units) / fee_block) + 1) * fee_per_block).otherwise(0)
    return units.select("company_code", "units", (F.col("units") * unit_value).alias("cash_tied_up"),
                        critical.alias("critical"), fee.cast("bigint").alias("daily_fee"))


def stockouts(current: DataFrame) -> DataFrame:
    """Current rows whose stock is exactly 0."""
    return current.where(F.col("stock") == 0).select("row_id", "company_code", "material_number",
                                                     "storage_location")


def last_stock_row(current: DataFrame) -> DataFrame:
    """Per company and material, ``stock_row`` (stock, restricted) of the current row with the greatest row_id."""
    return (current.groupBy("company_code", "material_number")
            .agg(F.max_by(F.struct("stock", "restricted"), "row_id").alias("stock_row")))


def stock_cover(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, material, available stock, daily use, days of cover and urgency (CRITICAL ≤ 3, HIGH ≤ 7, MEDIUM ≤ 14, else LOW) for ``rows`` with
    stock_row and daily_use; without a stock row, available is NULL."""
    available = F.when(F.col("stock_row").isNotNull(), F.coalesce(F.col("stock_row.stock"), F.lit(0)) - F.coalesce(
        F.col("stock_row.restricted"), F.lit(0))).cast("bigint")
    days = F.when(F.col("daily_use") > 0, ratio(F.col("available"), F.col("daily_use"))).otherwise(F.lit(999.0))
    urgency = (F.when(F.col("_days") <= 3, "CRITICAL").when(F.col("_days") <= 7, "HIGH")
               .when(F.col("_days") <= 14, "MEDIUM").otherwise("LOW"))
    return (rows.withColumn("available", available).withColumn("_days", days)
            .select(*keys, "material_number", "available",
                    round_half_even(F.col("daily_use"), 1).alias("daily_use"),
                    round_half_even(F.col("_days"), 1).alias("days_of_cover"), urgency.alias("urgency")))


def reorder_alerts(current: DataFrame, daily: DataFrame) -> DataFrame:
    """Per company and sold material in stock: days of cover and urgency, from the current row with the greatest row_id."""
    return stock_cover(last_stock_row(current).join(daily, ["company_code", "material_number"]), ["company_code"])


def forecast_rows(forecasts: DataFrame) -> DataFrame:
    """Demand forecasts with copies (equal requirement_id) once."""
    return forecasts.dropDuplicates(["requirement_id"])


def net_requirements(forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """Per company and material: summed forecast minus the stock of the first current row; positive only."""
    need = (forecast_rows(forecasts).groupBy("company_code", "material_number")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("need")))
    first_row = (current.groupBy("company_code", "material_number")
                 .agg(F.min_by("stock", "row_id").alias("stock")))
    joined = need.join(first_row, ["company_code", "material_number"], "left").withColumn(
        "stock", F.coalesce(F.col("stock"), F.lit(0)).cast("bigint"))
    return (joined.withColumn("order_quantity", (F.col("need") - F.col("stock")).cast("bigint"))
            .where(F.col("order_quantity") > 0)
            .select("company_code", "material_number", "need", "stock", "order_quantity"))


def forecast_accuracy(forecasts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per company, finished good and played round: forecast against quantity sold.

    Played rounds are those with any sales line of the company. error = sold − forecast; abs_pct_error =
    |error| / forecast × 100 (2 places), NULL for a zero forecast.
    """
    keys = ["company_code", "material_number", "sim_round"]
    forecast = (forecast_rows(forecasts).groupBy(*keys)
                .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("forecast_quantity")))
    # One row per played round, with the quantities by material: the lines are read once.
    sold = F.when(F.col("material_number").isNotNull(), F.struct("material_number", "_sold"))
    played = (lines.groupBy(*keys).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("_sold"))
              .groupBy("company_code", "sim_round").agg(F.map_from_entries(F.collect_list(sold)).alias("_by_material")))
    rows = forecast.join(played, ["company_code", "sim_round"]).withColumn(
        "sold_quantity", F.coalesce(F.try_element_at("_by_material", F.col("material_number")), F.lit(0)))
    error = (F.col("sold_quantity") - F.col("forecast_quantity")).cast("bigint")
    return rows.select(*keys, "forecast_quantity", "sold_quantity", error.alias("error"),
                       round_half_even(ratio(F.abs(error), F.col("forecast_quantity")) * 100, 2)
                       .alias("abs_pct_error"))


def projected_stock_by_round(current: DataFrame, production: DataFrame, forecasts: DataFrame,
                             last_round: int = LAST_ROUND) -> DataFrame:
    """Roll finished-goods stock forward from the snapshot round to the last round.

    closing(r) = max(0, opening(r) + receipts(r) − demand(r)) is a running sum clamped at zero, which has the
    closed form S(r) − min(0, min over k ≤ r of S(k)) with S the running sum from the opening stock. It is a
    cumulative sum and a cumulative minimum over at most ``last_round`` rows per company and material.
    """
    at_fg = F.when(F.col("storage_location") == FINISHED_GOODS, F.coalesce(F.col("stock"), F.lit(0)))
    # One row per company with its stock by material, and one per product with its demand by round: each input is read once.
    companies = (current.groupBy("company_code", "material_number").agg(
        F.max("sim_round").alias("_c"), F.coalesce(F.sum(at_fg), F.lit(0)).cast("bigint").alias("_stock"))
        .groupBy("company_code").agg(F.max("_c").alias("_c"), F.map_from_entries(
            F.collect_list(F.struct("material_number", "_stock"))).alias("_stocks")))
    demand = (forecast_rows(forecasts).groupBy("company_code", "material_number", "sim_round")
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("_demand"))
              .groupBy("company_code", "material_number").agg(F.map_from_entries(
                  F.collect_list(F.struct("sim_round", "_demand"))).alias("_demands")))
    open_qty = F.greatest(F.lit(0), F.col("target_quantity") - F.coalesce(F.col("confirmed_quantity"), F.lit(0)))
    receipts = (production.dropDuplicates(["production_order"])
                .groupBy("company_code", "material_number", F.col("end_round").alias("sim_round"))
                .agg(F.coalesce(F.sum(open_qty), F.lit(0)).cast("bigint").alias("receipts")))
    grid = (demand.join(companies.where(F.col("_c") < last_round), "company_code")
            .withColumn("sim_round", F.explode(F.sequence(F.col("_c") + 1, F.lit(last_round)))))
    keys = ["company_code", "material_number"]
    rows = grid.join(receipts, keys + ["sim_round"], "left").select(
        *keys, "sim_round", F.coalesce(F.try_element_at("_stocks", F.col("material_number")), F.lit(0)).alias("_open"),
        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        F.coalesce(F.try_element_at("_demands", F.col("sim_round")), F.lit(0)).cast("bigint").alias("demand"))
    upto = Window.partitionBy(*keys).orderBy("sim_round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.col("_open") + F.sum(F.col("receipts") - F.col("demand")).over(upto)
    rows = rows.withColumn("_s", running)
    closing = F.col("_s") - F.least(F.lit(0), F.min("_s").over(upto))
    rows = rows.withColumn("closing", closing.cast("bigint"))
    opening_r = F.lag("closing", 1).over(Window.partitionBy(*keys).orderBy("sim_round"))
    rows = rows.withColumn("opening", F.coalesce(opening_r, F.col("_open")).cast("bigint"))
    shortfall = F.greatest(F.lit(0), F.col("demand") - F.col("opening") - F.col("receipts")).cast("bigint")
    return rows.select(*keys, "sim_round", "opening", "receipts", "demand", "closing", shortfall.alias("shortfall"))



def production_plan(projected: DataFrame, production: DataFrame, profitability: DataFrame) -> DataFrame:
    """What each company makes of its coming shortfalls, the most profitable products first, within its capacity.

    Capacity is the most that the company has confirmed in one round; free of it is what orders ending in the round don't still take.
    """
    open_quantity = F.greatest(F.coalesce(F.col("target_quantity"), F.lit(0)) - F.coalesce(F.col("confirmed_quantity"), F.lit(0)), F.lit(0))
    rounds = production.dropDuplicates(["production_order"]).groupBy("company_code", "end_round").agg(
        F.sum(F.coalesce("confirmed_quantity", F.lit(0))).alias("_made"), F.sum(open_quantity).alias("_open"))
    companies = rounds.groupBy("company_code").agg(
        F.max("_made").alias("_capacity"), F.map_from_entries(F.collect_list(F.when(
            F.col("end_round").isNotNull(), F.struct("end_round", "_open")))).alias("_opens"))
    free = F.col("_capacity") - F.coalesce(F.try_element_at("_opens", F.col("sim_round")), F.lit(0))
    first = Window.partitionBy("company_code", "sim_round").orderBy(F.col("unit_profit").desc_nulls_last(), "material_number")
    wanted_before = F.coalesce(F.sum("shortfall").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    planned = F.least(F.col("shortfall"), F.greatest(F.col("free_capacity") - wanted_before, F.lit(0))).cast("bigint")
    return (projected.where(F.col("shortfall") > 0).join(companies, "company_code", "left")
            .join(profitability.select("company_code", "material_number", "unit_profit"), ["company_code", "material_number"], "left")
            .withColumn("free_capacity", F.greatest(F.coalesce(free, F.lit(0)), F.lit(0)).cast("bigint"))
            .select("company_code", "sim_round", "material_number", "shortfall", "unit_profit", F.row_number().over(first).alias("priority"),
                    "free_capacity", planned.alias("planned"), (F.col("shortfall") - planned).alias("unmet")))


# Expected-result SQL (DuckDB) over the source tables registered as views under their names.

CURRENT_INVENTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM inventory_snapshots),
t AS (SELECT company_code, max((sim_round, sim_step)) AS latest FROM s GROUP BY company_code)
SELECT s.* FROM s JOIN t ON s.company_code = t.company_code AND (s.sim_round, s.sim_step) = t.latest
QUALIFY row_number() OVER (PARTITION BY s.row_id) = 1
"""

INVENTORY_AVAILABILITY_SQL = f"""
SELECT row_id, company_code, material_number, storage_location,
  CAST(coalesce(stock, 0) - coalesce(restricted, 0) AS BIGINT) AS available,
  CAST(greatest(coalesce(stock, 0) - coalesce(restricted, 0), 0) AS BIGINT) AS available_clamped
FROM ({CURRENT_INVENTORY_SQL})
"""

STOCK_BY_MATERIAL_SQL = f"""
SELECT company_code, material_number, CAST(coalesce(sum(stock), 0) AS BIGINT) AS stock
FROM ({CURRENT_INVENTORY_SQL}) GROUP BY ALL
"""

FINISHED_GOODS_TOTALS_SQL = f"""
SELECT company_code,
  CAST(coalesce(sum(CASE WHEN storage_location = '02' THEN coalesce(stock, 0) ELSE 0 END), 0) AS BIGINT) AS fg_stock,
  CAST(count(*) FILTER (WHERE storage_location = '02') AS BIGINT) AS fg_rows
FROM ({CURRENT_INVENTORY_SQL}) GROUP BY ALL
"""

STOCK_LEVEL_ALERT_SQL = f"""
WITH c AS ({CURRENT_INVENTORY_SQL}),
a AS (SELECT DISTINCT company_code, material_number FROM price_conditions WHERE material_number IS NOT NULL),
t AS (SELECT c.company_code, CAST(coalesce(sum(coalesce(c.stock, 0))
        FILTER (WHERE a.material_number IS NOT NULL), 0) AS BIGINT) AS total_stock
      FROM c LEFT JOIN a ON c.company_code = a.company_code AND c.material_number = a.material_number
      GROUP BY c.company_code)
SELECT company_code, total_stock,
  CASE WHEN total_stock > 250000 THEN 'OVERSTOCK' WHEN total_stock < 50000 THEN 'SHORTAGE' ELSE 'HEALTHY' END AS alert
FROM t
"""

STOCK_CARRYING_COST_SQL = f"""
WITH u AS (SELECT company_code, CAST(coalesce(sum(stock), 0) AS BIGINT) AS units
           FROM ({CURRENT_INVENTORY_SQL}) GROUP BY ALL)
SELECT company_code, units, units * 1.38 AS cash_tied_up, units > 250000 AS critical,
  CAST(CASE WHEN units > 250000 THEN (floor((units - 250000) / 50000) + 1) * 500 ELSE 0 END AS BIGINT) AS daily_fee
FROM u
"""

STOCKOUTS_SQL = f"""
SELECT row_id, company_code, material_number, storage_location FROM ({CURRENT_INVENTORY_SQL}) WHERE stock = 0
"""

NET_REQUIREMENTS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM demand_forecasts),
n AS (SELECT company_code, material_number, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS need FROM f GROUP BY ALL),
s AS (SELECT company_code, material_number, stock FROM ({CURRENT_INVENTORY_SQL})
      QUALIFY row_number() OVER (PARTITION BY company_code, material_number ORDER BY row_id) = 1),
j AS (SELECT n.company_code, n.material_number, n.need, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock
      FROM n LEFT JOIN s USING (company_code, material_number))
SELECT *, need - stock AS order_quantity FROM j WHERE need - stock > 0
"""


def _reorder_alerts_sql() -> str:
    from grainledger.operators.sales import DAILY_CONSUMPTION_SQL
    return f"""
WITH c AS ({CURRENT_INVENTORY_SQL}),
l AS (SELECT company_code, material_number, stock, restricted FROM c
      QUALIFY row_number() OVER (PARTITION BY company_code, material_number ORDER BY row_id DESC) = 1),
j AS (SELECT l.company_code, l.material_number,
        CAST(coalesce(l.stock, 0) - coalesce(l.restricted, 0) AS BIGINT) AS available, d.daily_use
      FROM l JOIN ({DAILY_CONSUMPTION_SQL}) d USING (company_code, material_number)),
k AS (SELECT *, CASE WHEN daily_use > 0 THEN available / daily_use ELSE 999.0 END AS days FROM j)
SELECT company_code, material_number, available, round_even(daily_use * 10, 0) / 10 + 0.0 AS daily_use,
  round_even(days * 10, 0) / 10 + 0.0 AS days_of_cover,
  CASE WHEN days <= 3 THEN 'CRITICAL' WHEN days <= 7 THEN 'HIGH' WHEN days <= 14 THEN 'MEDIUM' ELSE 'LOW' END
    AS urgency
FROM k
"""


REORDER_ALERTS_SQL = _reorder_alerts_sql()

PROJECTED_STOCK_BY_ROUND_SQL = f"""
WITH RECURSIVE c AS ({CURRENT_INVENTORY_SQL}),
cr AS (SELECT company_code, max(sim_round) AS c FROM c GROUP BY ALL),
op AS (SELECT company_code, material_number, coalesce(sum(stock), 0) AS open FROM c WHERE storage_location = '02'
       GROUP BY ALL),
f AS (SELECT DISTINCT * FROM demand_forecasts),
dm AS (SELECT company_code, material_number, sim_round, coalesce(sum(quantity), 0) AS demand FROM f GROUP BY ALL),
po AS (SELECT DISTINCT * FROM production_orders),
rc AS (SELECT company_code, material_number, end_round AS sim_round,
         coalesce(sum(greatest(0, target_quantity - coalesce(confirmed_quantity, 0))), 0) AS receipts
       FROM po GROUP BY ALL),
pairs AS (SELECT DISTINCT company_code, material_number FROM f),
grid AS (SELECT p.company_code, p.material_number, cr.c, r.sim_round FROM pairs p JOIN cr USING (company_code),
         LATERAL (SELECT unnest(range(cr.c + 1, 9)) AS sim_round) r WHERE cr.c < 8),
rows AS (SELECT g.*, coalesce(op.open, 0) AS open, coalesce(rc.receipts, 0) AS receipts,
           coalesce(dm.demand, 0) AS demand
         FROM grid g LEFT JOIN op USING (company_code, material_number)
         LEFT JOIN rc USING (company_code, material_number, sim_round)
         LEFT JOIN dm USING (company_code, material_number, sim_round)),
proj AS (
  SELECT company_code, material_number, sim_round, open AS opening, receipts, demand,
         greatest(0, open + receipts - demand) AS closing
  FROM rows WHERE sim_round = c + 1
  UNION ALL
  SELECT r.company_code, r.material_number, r.sim_round, p.closing, r.receipts, r.demand,
         greatest(0, p.closing + r.receipts - r.demand)
  FROM proj p JOIN rows r ON r.company_code = p.company_code AND r.material_number = p.material_number
                         AND r.sim_round = p.sim_round + 1)
SELECT company_code, material_number, CAST(sim_round AS BIGINT) AS sim_round, CAST(opening AS BIGINT) AS opening,
  CAST(receipts AS BIGINT) AS receipts, CAST(demand AS BIGINT) AS demand, CAST(closing AS BIGINT) AS closing,
  CAST(greatest(0, demand - opening - receipts) AS BIGINT) AS shortfall
FROM proj
"""


def _forecast_accuracy_sql() -> str:
    from grainledger.operators.sales import CURRENT_SALES_LINES_SQL
    return f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
f AS (SELECT company_code, material_number, sim_round, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS forecast_quantity
      FROM (SELECT DISTINCT * FROM demand_forecasts) GROUP BY ALL),
s AS (SELECT company_code, material_number, sim_round, CAST(sum(quantity) AS BIGINT) AS sold_quantity
      FROM lines WHERE material_number IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT company_code, sim_round FROM lines),
j AS (SELECT f.*, CAST(coalesce(s.sold_quantity, 0) AS BIGINT) AS sold_quantity
      FROM f SEMI JOIN p USING (company_code, sim_round)
      LEFT JOIN s USING (company_code, material_number, sim_round))
SELECT *, sold_quantity - forecast_quantity AS error,
  round_even(abs(sold_quantity - forecast_quantity) / nullif(CAST(forecast_quantity AS DOUBLE), 0) * 100 * 100, 0)
    / 100 + 0.0 AS abs_pct_error
FROM j
"""


FORECAST_ACCURACY_SQL = _forecast_accuracy_sql()


def _production_plan_sql() -> str:
    from grainledger.operators.sales import PRODUCT_PROFITABILITY_SQL
    return f"""
WITH s AS (SELECT * FROM ({PROJECTED_STOCK_BY_ROUND_SQL}) WHERE shortfall > 0),
o AS (SELECT DISTINCT * FROM production_orders),
m AS (SELECT company_code, end_round AS sim_round, sum(coalesce(confirmed_quantity, 0)) AS made,
        sum(greatest(coalesce(target_quantity, 0) - coalesce(confirmed_quantity, 0), 0)) AS waiting FROM o GROUP BY ALL),
c AS (SELECT company_code, max(made) AS capacity FROM m GROUP BY ALL),
f AS (SELECT s.company_code, s.sim_round, s.material_number, s.shortfall, u.unit_profit,
        greatest(coalesce(c.capacity, 0) - coalesce(m.waiting, 0), 0) AS free_capacity
      FROM s LEFT JOIN c USING (company_code) LEFT JOIN m USING (company_code, sim_round)
      LEFT JOIN ({PRODUCT_PROFITABILITY_SQL}) u USING (company_code, material_number)),
r AS (SELECT *, row_number() OVER w AS priority, sum(shortfall) OVER w AS upto FROM f
      WINDOW w AS (PARTITION BY company_code, sim_round ORDER BY unit_profit DESC NULLS LAST, material_number ROWS UNBOUNDED PRECEDING))
SELECT *, greatest(least(shortfall, free_capacity - upto + shortfall), 0) AS planned,
  shortfall - greatest(least(shortfall, free_capacity - upto + shortfall), 0) AS unmet
FROM r
"""


PRODUCTION_PLAN_SQL = _production_plan_sql()
