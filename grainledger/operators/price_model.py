"""How demand answers to price, learned from the sales of all companies, and the most profitable price that follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainledger.functions import ratio
from grainledger.operators.demand import expected_quantity, fit_last_round_weight
from grainledger.operators.inventory import LAST_ROUND
from grainledger.operators.pricing import PRICE_KEY, SCENARIO_CHANGES

STEEPEST = -5.0  # no learned elasticity is taken to be steeper
MOMENTS = ["n", "x", "y", "xx", "xy"]


def price_histories(lines: DataFrame) -> DataFrame:
    """Per company, material and channel: quantities per round, from the company's first to its last (0 without lines), ``last_round``, ``since`` (the key's
    first round), and sums of the logarithms of price (x) and quantity (y) per game day, over all rounds and ``before`` the last."""
    company = Window.partitionBy("company_code")
    sold = F.when((F.col("quantity") > 0) & (F.col("net_value") > 0), F.col("quantity"))
    price = F.ln(ratio(F.col("net_value"), sold))
    days = (lines.where(F.col("material_number").isNotNull()).groupBy(*PRICE_KEY, "sim_round", "sim_step")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"), F.sum("net_value").alias("net_value"))
            .withColumn("x", price).withColumn("y", F.when(price.isNotNull(), F.ln(F.col("quantity").cast("double")))))
    rounds = days.groupBy(*PRICE_KEY, "sim_round").agg(
        F.sum("quantity").alias("quantity"), F.struct(F.count("x").cast("double").alias("n"), *[F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in (
            ("x", F.col("x")), ("y", F.col("y")), ("xx", F.col("x") * F.col("x")), ("xy", F.col("x") * F.col("y")))]).alias("m")).withColumn(
        "first_round", F.min("sim_round").over(company)).withColumn("last_round", F.max("sim_round").over(company))

    def sums(name: str, counted: Column) -> Column:
        return F.struct(*[F.coalesce(F.sum(F.when(counted, F.col(f"m.{m}"))), F.lit(0.0)).alias(m) for m in MOMENTS]).alias(name)

    keys = rounds.groupBy(*PRICE_KEY, "first_round", "last_round").agg(
        F.map_from_entries(F.collect_list(F.struct("sim_round", "quantity"))).alias("_sold"), F.min("sim_round").alias("since"),
        sums("ever", F.lit(True)), sums("before", F.col("sim_round") < F.col("last_round")))
    return keys.select(*PRICE_KEY, "last_round", "since", "ever", "before", F.transform(
        F.sequence("first_round", "last_round"), lambda r: F.coalesce(F.try_element_at("_sold", r), F.lit(0))).alias("quantities"))


def elasticities(histories: DataFrame, known: str) -> DataFrame:
    """Per material: by what power of its price the quantity changes, never above 0, from the differences within each company and channel.

    Where a material's own sales don't fall with its price, that of all materials together is taken.
    """
    k = F.col(known)
    within = histories.where(k["n"] > 1).groupBy("material_number").agg(
        F.sum(k["xx"] - k["x"] * k["x"] / k["n"]).alias("xx"), F.sum(k["xy"] - k["x"] * k["y"] / k["n"]).alias("xy"))
    slope = lambda xy, xx: F.when(xx > 1e-6, F.greatest(xy / xx, F.lit(STEEPEST)))
    together = within.agg(slope(F.sum("xy"), F.sum("xx"))).first()[0]
    own = slope(F.col("xy"), F.col("xx"))
    return within.select("material_number", F.when(own < 0, own).otherwise(F.lit(min(together or 0.0, 0.0))).alias("elasticity"))


def optimize_prices(histories: DataFrame, current: DataFrame, profitability: DataFrame) -> DataFrame:
    """Expected quantity and profit at nine prices around each current one, for the company's last round and its next.

    The last round is forecast from the rounds before it, of every company, and stands beside what was sold. ``best`` marks the most profitable
    price of each round; of equal ones, the smallest change. ``histories`` (see :func:`price_histories`) is read several times and should be stored.
    """
    priced = (current.where(F.col("price") > 0).select(*PRICE_KEY, F.col("price").cast("double").alias("_price"))
              .join(profitability.where(F.col("unit_cost").isNotNull()).select("company_code", "material_number", "unit_cost"), ["company_code", "material_number"])
              .join(histories.where(F.col("since") < F.col("last_round")), PRICE_KEY))
    forecasts = []
    for known, held_out in (("before", True), ("ever", False)):
        rounds = F.slice("quantities", F.lit(1), F.size("quantities") - 1) if held_out else F.col("quantities")
        rows = priced.join(elasticities(histories, known), "material_number", "left").withColumns({
            "sim_round": F.col("last_round") + (0 if held_out else 1), "_usual": expected_quantity(rounds, fit_last_round_weight(histories, held_out)),
            "actual": F.element_at("quantities", -1).cast("bigint") if held_out else F.lit(None).cast("bigint")})
        forecasts.append(rows if held_out else rows.where(F.col("last_round") < LAST_ROUND))
    change = 1 + F.col("price_change_pct") / 100
    rows = forecasts[0].unionByName(forecasts[1]).withColumn("price_change_pct", F.explode(F.array(*map(F.lit, SCENARIO_CHANGES)))).withColumns({
        "price": F.col("_price") * change, "expected_quantity": F.col("_usual") * F.pow(change, F.coalesce("elasticity", F.lit(0.0)))})
    rows = rows.withColumn("expected_profit", (F.col("price") - F.col("unit_cost")) * F.col("expected_quantity"))
    order = Window.partitionBy(*PRICE_KEY, "sim_round").orderBy(F.desc("expected_profit"), F.abs("price_change_pct"), "price_change_pct")
    return rows.select(*PRICE_KEY, "sim_round", "price_change_pct", "price", "expected_quantity", "expected_profit",
                       (F.row_number().over(order) == 1).alias("best"), "actual")
