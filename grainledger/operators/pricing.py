"""Selling prices: the current price per key, price advice against the market, and revenue scenarios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainledger.functions import ratio, round_half_even

PRICE_KEY = ["company_code", "material_number", "distribution_channel"]

# Price changes of the revenue scenarios, in whole percents.
SCENARIO_CHANGES = list(range(-20, 21, 5))
DEFAULT_ELASTICITY = -2.5
DEFAULT_BASE_QUANTITY = 1000


def current_price_conditions(prices: DataFrame) -> DataFrame:
    """Per company, material and channel: the setting with the greatest (sim_round, sim_step, condition_id)."""
    latest = F.max_by(F.struct(*prices.columns), F.struct("sim_round", "sim_step", "condition_id"))
    return (prices.where(F.col("material_number").isNotNull())
            .groupBy(*PRICE_KEY).agg(latest.alias("_c"))
            .select(*PRICE_KEY, "_c.game_id", "_c.material_description", "_c.price", "_c.sim_round",
                    "_c.sim_step", "_c.condition_id"))


def last_settings(prices: DataFrame) -> DataFrame:
    """The log of settings without those that a later one of the same company, game, material, description and channel replaced.

    Current prices, priced products and the lookup of materials by description all follow from this small table as they do from the log.
    """
    keys = ["company_code", "game_id", "material_number", "material_description", "distribution_channel"]
    others = ["sim_round", "sim_step", "condition_id", "price"]
    return prices.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*others[:3])).alias("_s")).select(*keys, "_s.*")


def active_products(prices: DataFrame) -> DataFrame:
    """Distinct (company, material) pairs with any price setting, whatever the price."""
    return (prices.where(F.col("material_number").isNotNull())
            .select("company_code", "material_number").distinct())


def price_adjustments(current: DataFrame, benchmarks: DataFrame, velocity: DataFrame,
                      stock: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per current price with a market benchmark: gap to market %, velocity, stock and a price action.

    The first matching rule wins; the rules use the unrounded gap. Prices and the gap are shown rounded to 2
    places. ``by`` names further key columns that all four inputs have, such as the round they are known at.
    """
    by = by or []
    joined = (current.join(benchmarks, ["game_id", "material_number", "distribution_channel", *by])
              .join(velocity, [*PRICE_KEY, *by], "left")
              .join(stock, ["company_code", "material_number", *by], "left"))
    own = F.coalesce(F.col("price"), F.lit(0)).cast("double")
    market = F.col("benchmark_price")
    velocity_c = F.coalesce(F.col("velocity"), F.lit(0)).cast("bigint")
    stock_c = F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")
    gap = ratio(own - market, market) * 100

    def rule(action: str, price: Column, reason: str):
        return F.struct(F.lit(action).alias("action"), price.alias("advised"), F.lit(reason).alias("reason"))

    decision = (
        F.when((gap < -1) & ((velocity_c > 50) | (stock_c < 100)), rule("INCREASE", (own + market) / 2, "UNDERPRICED"))
        .when(gap < -1, rule("MAINTAIN", own, "GAIN_SHARE"))
        .when((gap > 1) & (velocity_c > 50), rule("MAINTAIN", own, "PREMIUM_ACCEPTED"))
        .when((gap > 1) & (velocity_c < 10), rule("DECREASE", market * 0.99, "OVERPRICED"))
        .when(gap > 1, rule("MONITOR", own, "PREMIUM_SLOW"))
        .when((stock_c > 500) & (velocity_c < 50), rule("DECREASE", market * 0.95, "CLEAR_STOCK"))
        .otherwise(rule("MAINTAIN", own, "ALIGNED")))
    return joined.select(
        *PRICE_KEY, *by, round_half_even(own, 2).alias("own_price"), market.alias("market_price"),
        round_half_even(gap, 2).alias("gap_pct"), velocity_c.alias("velocity"), stock_c.alias("stock"),
        decision.action.alias("action"), round_half_even(decision.advised, 2).alias("advised_price"),
        decision.reason.alias("reason"))


def top_price_adjustments(adjustments: DataFrame, k: int = 5) -> DataFrame:
    """Per company, the k adjustments with the greatest velocity above 0 (ties: material, then channel)."""
    w = Window.partitionBy("company_code").orderBy(F.col("velocity").desc(), "material_number",
                                                   "distribution_channel")
    return (adjustments.where(F.col("velocity") > 0).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int")))


def sales_with_price_advice(by_product: DataFrame, active: DataFrame, top_adjustments: DataFrame) -> DataFrame:
    """Product sales of priced products with the action of the product's highest-ranked top adjustment, or '-'."""
    action = (top_adjustments.groupBy("company_code", "material_number")
              .agg(F.max_by("action", "rank").alias("action")))
    return (by_product.join(active, ["company_code", "material_number"], "left_semi")
            .join(action, ["company_code", "material_number"], "left")
            .select("company_code", "material_number", "quantity", "net_value", "cost", "profit", "margin_pct",
                    F.coalesce(F.col("action"), F.lit("-")).alias("action")))


def revenue_scenarios(current: DataFrame, elasticity: Column | None = None,
                      base_quantity: int = DEFAULT_BASE_QUANTITY) -> DataFrame:
    """Nine rows per current price: new price, quantity and revenue for changes of −20% to +20%.

    q = max(0, base × (100 + e × d) / 100) for a change of d whole percents; quantity is q truncated and
    revenue uses the untruncated q. ``elasticity`` may be a column; the default is a constant −2.5.
    """
    e = (elasticity if elasticity is not None else F.lit(DEFAULT_ELASTICITY)).cast("double")
    rows = (current.where(F.col("price").isNotNull())
            .withColumn("elasticity_used", e)
            .withColumn("change_pct", F.explode(F.array(*[F.lit(d) for d in SCENARIO_CHANGES]))))
    d = F.col("change_pct").cast("double")
    new_price = F.col("price").cast("double") * (F.lit(100.0) + d) / 100
    q = F.greatest(F.lit(0.0), F.lit(float(base_quantity)) * (F.lit(100.0) + F.col("elasticity_used") * d) / 100)
    return rows.select(*PRICE_KEY, F.col("change_pct").cast("int"), "elasticity_used",
                       new_price.alias("new_price"), q.cast("bigint").alias("quantity"),
                       (new_price * q).alias("revenue"))


def fit_price_elasticity(points: DataFrame) -> DataFrame:
    """Per company and material: OLS slope of ln(quantity) on ln(unit price) over its price points.

    Only points with positive price and quantity are used; the slope and intercept are NULL with fewer than
    two distinct prices. Sums are mergeable moments, so each product is fitted in one aggregate.
    """
    pts = points.where((F.col("unit_price") > 0) & (F.col("quantity") > 0)).select(
        "company_code", "material_number", F.ln("unit_price").alias("x"),
        F.ln(F.col("quantity").cast("double")).alias("y"))
    fit = pts.groupBy("company_code", "material_number").agg(
        F.count(F.lit(1)).alias("n_points"), F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"), F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    slope = F.when(F.col("_lo") < F.col("_hi"), F.col("_cxy") / F.col("_vx"))
    return fit.select("company_code", "material_number", F.col("n_points").cast("bigint"),
                      slope.alias("elasticity"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


# Expected-result SQL (DuckDB) over the source tables registered as views under their names.

CURRENT_PRICE_CONDITIONS_SQL = """
SELECT company_code, material_number, distribution_channel, game_id, material_description, price, sim_round,
       sim_step, condition_id
FROM (SELECT DISTINCT * FROM price_conditions WHERE material_number IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY company_code, material_number, distribution_channel
                           ORDER BY sim_round DESC, sim_step DESC, condition_id DESC) = 1
"""

ACTIVE_PRODUCTS_SQL = """
SELECT DISTINCT company_code, material_number FROM price_conditions WHERE material_number IS NOT NULL
"""

REVENUE_SCENARIOS_SQL = f"""
WITH c AS ({CURRENT_PRICE_CONDITIONS_SQL}),
s AS (SELECT c.*, d.change_pct FROM c, (SELECT unnest(range(-20, 21, 5)) AS change_pct) d WHERE price IS NOT NULL),
q AS (SELECT *, CAST(price AS DOUBLE) * (100.0 + change_pct) / 100 AS new_price,
        greatest(0.0, 1000.0 * (100.0 + (-2.5) * change_pct) / 100) AS q FROM s)
SELECT company_code, material_number, distribution_channel, CAST(change_pct AS INTEGER) AS change_pct, new_price,
       CAST(trunc(q) AS BIGINT) AS quantity, new_price * q AS revenue
FROM q
"""


def _price_adjustments_sql() -> str:
    from grainledger.operators.inventory import STOCK_BY_MATERIAL_SQL
    from grainledger.operators.market import MARKET_PRICE_BENCHMARKS_SQL
    from grainledger.operators.sales import SALES_VELOCITY_SQL
    return f"""
WITH c AS ({CURRENT_PRICE_CONDITIONS_SQL}), b AS ({MARKET_PRICE_BENCHMARKS_SQL}),
v AS ({SALES_VELOCITY_SQL}), s AS ({STOCK_BY_MATERIAL_SQL}),
j AS (SELECT c.company_code, c.material_number, c.distribution_channel,
        CAST(coalesce(c.price, 0) AS DOUBLE) AS own, b.benchmark_price AS market,
        CAST(coalesce(v.velocity, 0) AS BIGINT) AS velocity, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock
      FROM c JOIN b USING (game_id, material_number, distribution_channel)
      LEFT JOIN v USING (company_code, material_number, distribution_channel)
      LEFT JOIN s USING (company_code, material_number)),
g AS (SELECT *, (own - market) / nullif(market, 0) * 100 AS gap FROM j),
r AS (SELECT *,
  CASE WHEN gap < -1 AND (velocity > 50 OR stock < 100) THEN 'INCREASE' WHEN gap < -1 THEN 'MAINTAIN'
       WHEN gap > 1 AND velocity > 50 THEN 'MAINTAIN' WHEN gap > 1 AND velocity < 10 THEN 'DECREASE'
       WHEN gap > 1 THEN 'MONITOR' WHEN stock > 500 AND velocity < 50 THEN 'DECREASE' ELSE 'MAINTAIN' END AS action,
  CASE WHEN gap < -1 AND (velocity > 50 OR stock < 100) THEN (own + market) / 2 WHEN gap < -1 THEN own
       WHEN gap > 1 AND velocity > 50 THEN own WHEN gap > 1 AND velocity < 10 THEN market * 0.99
       WHEN gap > 1 THEN own WHEN stock > 500 AND velocity < 50 THEN market * 0.95 ELSE own END AS advised,
  CASE WHEN gap < -1 AND (velocity > 50 OR stock < 100) THEN 'UNDERPRICED' WHEN gap < -1 THEN 'GAIN_SHARE'
       WHEN gap > 1 AND velocity > 50 THEN 'PREMIUM_ACCEPTED' WHEN gap > 1 AND velocity < 10 THEN 'OVERPRICED'
       WHEN gap > 1 THEN 'PREMIUM_SLOW' WHEN stock > 500 AND velocity < 50 THEN 'CLEAR_STOCK'
       ELSE 'ALIGNED' END AS reason
  FROM g)
SELECT company_code, material_number, distribution_channel, round_even(own * 100, 0) / 100 + 0.0 AS own_price,
  market AS market_price, round_even(gap * 100, 0) / 100 + 0.0 AS gap_pct, velocity, stock, action,
  round_even(advised * 100, 0) / 100 + 0.0 AS advised_price, reason
FROM r
"""


PRICE_ADJUSTMENTS_SQL = _price_adjustments_sql()

TOP_PRICE_ADJUSTMENTS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY company_code
                                  ORDER BY velocity DESC, material_number, distribution_channel) AS INTEGER) AS rank
FROM ({PRICE_ADJUSTMENTS_SQL}) WHERE velocity > 0
QUALIFY rank <= 5
"""


def _sales_with_price_advice_sql() -> str:
    from grainledger.operators.sales import SALES_BY_PRODUCT_SQL
    return f"""
WITH p AS ({SALES_BY_PRODUCT_SQL}), a AS ({ACTIVE_PRODUCTS_SQL}),
t AS (SELECT company_code, material_number, arg_max(action, rank) AS action FROM ({TOP_PRICE_ADJUSTMENTS_SQL})
      GROUP BY ALL)
SELECT p.company_code, p.material_number, p.quantity, p.net_value, p.cost, p.profit, p.margin_pct,
       coalesce(t.action, '-') AS action
FROM p SEMI JOIN a USING (company_code, material_number) LEFT JOIN t USING (company_code, material_number)
"""


SALES_WITH_PRICE_ADVICE_SQL = _sales_with_price_advice_sql()


def _fit_price_elasticity_sql() -> str:
    from grainledger.operators.sales import PRICE_POINT_DEMAND_SQL
    return f"""
WITH p AS (SELECT company_code, material_number, ln(unit_price) AS x, ln(CAST(quantity AS DOUBLE)) AS y
           FROM ({PRICE_POINT_DEMAND_SQL}) WHERE unit_price > 0 AND quantity > 0),
f AS (SELECT company_code, material_number, count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx,
        avg(x) AS mx, avg(y) AS my, min(x) < max(x) AS spread FROM p GROUP BY ALL)
SELECT company_code, material_number, CAST(n AS BIGINT) AS n_points,
  CASE WHEN spread THEN cxy / vx END AS elasticity, my - (CASE WHEN spread THEN cxy / vx END) * mx AS intercept
FROM f
"""


FIT_PRICE_ELASTICITY_SQL = _fit_price_elasticity_sql()

REVENUE_SCENARIOS_FITTED_SQL = f"""
WITH c AS ({CURRENT_PRICE_CONDITIONS_SQL}), e AS ({FIT_PRICE_ELASTICITY_SQL}),
s AS (SELECT c.*, coalesce(e.elasticity, -2.5) AS elasticity_used, d.change_pct
      FROM c LEFT JOIN e USING (company_code, material_number), (SELECT unnest(range(-20, 21, 5)) AS change_pct) d
      WHERE c.price IS NOT NULL),
q AS (SELECT *, CAST(price AS DOUBLE) * (100.0 + change_pct) / 100 AS new_price,
        greatest(0.0, 1000.0 * (100.0 + elasticity_used * change_pct) / 100) AS q FROM s)
SELECT company_code, material_number, distribution_channel, CAST(change_pct AS INTEGER) AS change_pct,
  elasticity_used, new_price, CAST(trunc(q) AS BIGINT) AS quantity, new_price * q AS revenue
FROM q
"""
