"""Sales profitability: current sales lines and their sums by product, area and channel, and the rankings
and portfolio classes built on them.

All operators take the current sales lines (:func:`current_sales_lines`): an extract may repeat a row, and a
line may be posted again later with completed figures, so each line keeps only its latest posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainledger.functions import channel_label, ratio, ratio_zero_when_both_zero, round_half_even

LINE_KEY = ["company_code", "sales_order_number", "line_item"]
MONEY = "decimal(28,2)"


def current_sales_lines(sales: DataFrame) -> DataFrame:
    """One row per line (company, order, line item): its posting with the latest posted_at, then greatest row_id.

    A line has only a few postings, so this is one shuffle on the line key and a first-row window; the line
    key has no hot values even when one company or product dominates.
    """
    latest_first = Window.partitionBy(*LINE_KEY).orderBy(F.col("posted_at").desc(), F.col("row_id").desc())
    return (sales.withColumn("_posting", F.row_number().over(latest_first))
            .where(F.col("_posting") == 1).drop("_posting"))


def line_sums(lines: DataFrame) -> DataFrame:
    """Quantity, net value and cost summed per (company, game, material, description, area, channel).

    Every sales table of this module rolls up from this grain exactly (decimal sums), so a job that needs
    several of them can compute, or checkpoint, this small aggregate once and derive the rest from it.
    """
    keys = ["company_code", "game_id", "material_number", "material_description", "area", "distribution_channel"]
    return lines.groupBy(*keys).agg(F.sum("quantity").alias("quantity"), F.sum("net_value").alias("net_value"),
                                    F.sum("cost").alias("cost"))


def _money_sum(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY).alias(col)


def _sales_sums(lines: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Sums of quantity, net value and cost per ``keys``; lines with a NULL key are dropped, NULL measures add 0."""
    kept = lines.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    aggs = [
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        _money_sum("net_value"),
        _money_sum("cost"),
    ] + (extra or [])
    return (kept.groupBy(*keys).agg(*aggs)
            .withColumn("profit", (F.col("net_value") - F.col("cost")).cast(MONEY)))


def _margin(places: int, zero_over_zero: bool = False) -> Column:
    share = (ratio_zero_when_both_zero if zero_over_zero else ratio)(F.col("profit"), F.col("net_value"))
    return round_half_even(share * 100, places)


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Per company and material: quantity, net value, cost, profit, unrounded average price, margin % (2 places).

    Lines are summed per (company, material, description) first, a hash aggregate over the lines; only that
    small result is reduced to one row per material with the smallest description seen.
    """
    by_description = (
        lines.where(F.col("company_code").isNotNull() & F.col("material_number").isNotNull())
        .groupBy("company_code", "material_number", "material_description")
        .agg(F.sum("quantity").alias("quantity"), F.sum("net_value").alias("net_value"),
             F.sum("cost").alias("cost")))
    sums = _sales_sums(by_description, ["company_code", "material_number"],
                       [F.min("material_description").alias("material_description")])
    return sums.select(
        "company_code", "material_number", "material_description", "quantity", "net_value", "cost", "profit",
        ratio(F.col("net_value"), F.col("quantity")).alias("average_price"),
        _margin(2).alias("margin_pct"),
    )


def sales_by_area(lines: DataFrame) -> DataFrame:
    """Per company and area: sums, profit and margin % (2 places)."""
    sums = _sales_sums(lines, ["company_code", "area"])
    return sums.select("company_code", "area", "quantity", "net_value", "cost", "profit",
                       _margin(2).alias("margin_pct"))


def sales_by_channel(lines: DataFrame) -> DataFrame:
    """Per company and distribution channel: sums, profit and margin % (2 places), with the channel label."""
    sums = _sales_sums(lines, ["company_code", "distribution_channel"])
    return sums.select("company_code", "distribution_channel",
                       channel_label(F.col("distribution_channel")).alias("label"),
                       "quantity", "net_value", "cost", "profit", _margin(2).alias("margin_pct"))


def sales_by_round(lines: DataFrame) -> DataFrame:
    """Per company and game round: sums, profit and margin % (2 places), to follow results through the game."""
    sums = _sales_sums(lines, ["company_code", "sim_round"])
    return sums.select("company_code", "sim_round", "quantity", "net_value", "cost", "profit",
                       _margin(2).alias("margin_pct"))


def sales_by_product_area(lines: DataFrame) -> DataFrame:
    """Per company, material and area: sums, profit, margin % (1 place), average price and cost (2 places).

    A ratio of two zeros is 0 here.
    """
    sums = _sales_sums(lines, ["company_code", "material_number", "area"])
    return sums.select(
        "company_code", "material_number", "area", "quantity", "net_value", "cost", "profit",
        _margin(1, zero_over_zero=True).alias("margin_pct"),
        round_half_even(ratio_zero_when_both_zero(F.col("net_value"), F.col("quantity")), 2).alias("average_price"),
        round_half_even(ratio_zero_when_both_zero(F.col("cost"), F.col("quantity")), 2).alias("average_cost"),
    )


def sales_by_product_channel(lines: DataFrame) -> DataFrame:
    """Per company, material and channel: sums, profit, margin % (1 place) and average price (2 places)."""
    sums = _sales_sums(lines, ["company_code", "material_number", "distribution_channel"])
    return sums.select(
        "company_code", "material_number", "distribution_channel",
        channel_label(F.col("distribution_channel")).alias("label"),
        "quantity", "net_value", "cost", "profit",
        _margin(1, zero_over_zero=True).alias("margin_pct"),
        round_half_even(ratio_zero_when_both_zero(F.col("net_value"), F.col("quantity")), 2).alias("average_price"),
    )


def product_profitability(lines: DataFrame) -> DataFrame:
    """Per company and material: sums, margin % (2 places), unrounded unit cost and unit profit."""
    sums = _sales_sums(lines, ["company_code", "material_number"])
    return sums.select(
        "company_code", "material_number", "quantity", "net_value", "cost", "profit",
        _margin(2).alias("margin_pct"),
        ratio(F.col("cost"), F.col("quantity")).alias("unit_cost"),
        ratio(F.col("profit"), F.col("quantity")).alias("unit_profit"),
    )


def sale_line_metrics(lines: DataFrame) -> DataFrame:
    """Per line: profit (NULL measures as 0) and unrounded margin %, 0 when the net value is 0 or NULL."""
    net = F.coalesce(F.col("net_value"), F.lit(0))
    profit = (net - F.coalesce(F.col("cost"), F.lit(0))).cast("decimal(19,2)")
    return lines.select(
        *LINE_KEY, profit.alias("profit"),
        F.coalesce(ratio(profit, net) * 100, F.lit(0.0)).alias("margin_pct"),
    )


def unit_prices(lines: DataFrame) -> DataFrame:
    """Lines with a material and their unit price: r2(net value / quantity), 0 unless quantity > 0."""
    net = F.coalesce(F.col("net_value"), F.lit(0))
    price = F.when(F.col("quantity") > 0, round_half_even(ratio(net, F.col("quantity")), 2)).otherwise(F.lit(0.0))
    return (lines.where(F.col("material_number").isNotNull())
            .select("company_code", "game_id", "material_number", "quantity", "net_value", "cost",
                    price.alias("unit_price")))


def price_point_demand(lines: DataFrame) -> DataFrame:
    """Per company, material and unit price point: quantity, net value, cost and margin amount."""
    sums = _sales_sums(unit_prices(lines), ["company_code", "material_number", "unit_price"])
    return sums.select("company_code", "material_number", "unit_price", "quantity", "net_value", "cost",
                       F.col("profit").alias("margin_amount"))


def sales_velocity(lines: DataFrame) -> DataFrame:
    """Total quantity per company, material and channel over all history (a total, not a rate)."""
    sums = _sales_sums(lines, ["company_code", "material_number", "distribution_channel"])
    return sums.select("company_code", "material_number", "distribution_channel",
                       F.col("quantity").alias("velocity"))


def daily_consumption(lines: DataFrame) -> DataFrame:
    """Per company and material: total quantity, the company's number of distinct game days and daily use.

    Days are the distinct sim_step values of all the company's lines (rounds ignored), at least 1. Both come from
    one aggregate per (company, material) with its few steps, so the lines are read once.
    """
    totals = (lines.groupBy("company_code", "material_number")
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
                   F.collect_set("sim_step").alias("_steps")))
    company_steps = F.flatten(F.collect_list("_steps").over(Window.partitionBy("company_code")))
    days = F.greatest(F.size(F.array_distinct(company_steps)), F.lit(1)).cast("bigint")
    return (totals.withColumn("days", days).where(F.col("material_number").isNotNull())
            .select("company_code", "material_number", "total_quantity", "days",
                    ratio(F.col("total_quantity"), F.col("days")).alias("daily_use")))


def top_products(by_product: DataFrame, k: int = 5) -> DataFrame:
    """Per company, the k best products by net value and the k best by profit (ties: smaller material first)."""
    measure = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                  for m in ("net_value", "profit")]))
    stacked = by_product.select("company_code", "material_number", measure.alias("_m")).select(
        "company_code", "_m.measure", "material_number", "_m.value")
    w = Window.partitionBy("company_code", "measure").orderBy(F.col("value").desc(), F.col("material_number"))
    return (stacked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("company_code", "measure", F.col("rank").cast("int"), "material_number", "value"))


def best_area(by_area: DataFrame) -> DataFrame:
    """Per company, the area with the greatest profit; ties go to the smallest area name."""
    best = F.min_by(F.struct("area", "profit"), F.struct(-F.col("profit"), F.col("area")))
    return by_area.groupBy("company_code").agg(best.alias("b")).select("company_code", "b.area", "b.profit")


def best_channel(by_channel: DataFrame) -> DataFrame:
    """Per company, the channel with the greatest rounded margin %; ties go to the smallest channel code."""
    best = F.min_by(F.struct("distribution_channel", "label", "margin_pct"),
                    F.struct(-F.col("margin_pct"), F.col("distribution_channel")))
    return (by_channel.where(F.col("margin_pct").isNotNull()).groupBy("company_code").agg(best.alias("b"))
            .select("company_code", "b.distribution_channel", "b.label", "b.margin_pct"))


def profit_contribution(by_product: DataFrame) -> DataFrame:
    """Per company and material: profit as a percentage of the company's total profit (2 places)."""
    total = F.sum("profit").over(Window.partitionBy("company_code"))
    return by_product.select("company_code", "material_number", "profit",
                             round_half_even(ratio(F.col("profit"), total) * 100, 2).alias("contribution_pct"))


def portfolio_quadrants(by_product: DataFrame) -> DataFrame:
    """Classify products against the company's plain means of rounded margin % and of net value.

    Means are compared exactly: ``x >= sum / n`` is evaluated as ``x * n >= sum`` in decimals.
    """
    company = Window.partitionBy("company_code")
    margin = F.col("margin_pct").cast("decimal(20,2)")
    margin_sum = F.sum(margin).over(company)
    margin_n = F.count(margin).over(company)
    net_sum = F.sum("net_value").over(company)
    net_n = F.count(F.lit(1)).over(company)
    high_margin = margin * margin_n >= margin_sum
    high_net = F.col("net_value") * net_n >= net_sum
    cls = (F.when(F.col("margin_pct").isNull(), F.lit(None).cast("string"))
           .when(high_margin & high_net, "STAR")
           .when(~high_margin & ~high_net, "DOG")
           .when(high_net, "CASH_COW")
           .otherwise("QUESTION_MARK"))
    return by_product.select("company_code", "material_number", "margin_pct", "net_value", cls.alias("class"))


def portfolio_weights(by_product: DataFrame, k: int = 6) -> DataFrame:
    """Per company, the k products with the greatest volume-weighted margin score and their weights (1 place)."""
    company = Window.partitionBy("company_code")
    total = F.sum("quantity").over(company)
    score = ratio(F.col("profit"), F.col("net_value")) * 100 * F.col("quantity") / F.nullif(total, F.lit(0))
    scored = by_product.select("company_code", "material_number", score.alias("score")).where(
        F.col("score").isNotNull())
    ranked = scored.withColumn(
        "_rank", F.row_number().over(company.orderBy(F.col("score").desc(), F.col("material_number"))))
    kept = ranked.where(F.col("_rank") <= k)
    return kept.select("company_code", "material_number", "score",
                       round_half_even(ratio(F.col("score"), F.sum("score").over(company)) * 100, 1)
                       .alias("weight_pct"))


def filter_products(lines: DataFrame, products: DataFrame | None) -> DataFrame:
    """Lines whose (company, material) pair is in ``products``; ``None`` keeps all lines, an empty set none."""
    kept = lines if products is None else lines.join(
        products.select("company_code", "material_number"), ["company_code", "material_number"], "left_semi")
    return kept.select(*LINE_KEY, "material_number")


def channel_labels(sales: DataFrame) -> DataFrame:
    """Each distinct channel code seen in sales, with its label."""
    codes = sales.select("distribution_channel").where(F.col("distribution_channel").isNotNull()).distinct()
    return codes.select("distribution_channel", channel_label(F.col("distribution_channel")).alias("label"))



def order_fulfilment(sales: DataFrame) -> DataFrame:
    """Per company and product: how completely and how fast order lines are delivered, and what is still owed.

    A line's postings are compared by time; a posting is complete when it delivers its whole quantity. Lines count under the product and quantity
    of their last posting. short_lines didn't start complete, completed_lines were completed later, after mean_hours on average.
    """
    delivered = F.coalesce(F.col("quantity_delivered"), F.lit(0))
    complete = delivered >= F.col("quantity")
    moment = F.struct("posted_at", "row_id")
    lines = sales.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct("material_number", "quantity", delivered.alias("delivered")), moment).alias("last"),
        F.min_by(complete, moment).alias("_at_once"), F.min(F.unix_micros("posted_at")).alias("_first"),
        F.min(F.when(complete, F.unix_micros("posted_at"))).alias("_complete"))
    completed = ~F.col("_at_once") & F.col("_complete").isNotNull()
    total = lambda value: F.sum(value).cast("bigint")
    waited = total(F.when(completed, F.col("_complete") - F.col("_first")))
    return lines.where("last.material_number is not null and last.quantity > 0").groupBy("company_code", "last.material_number").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("_at_once")).alias("short_lines"), F.count_if(completed).alias("completed_lines"),
        total(F.col("last.quantity")).alias("ordered"), total(F.col("last.delivered")).alias("delivered"),
        total(F.greatest(F.col("last.quantity") - F.col("last.delivered"), F.lit(0))).alias("backlog"),
        (ratio(waited, F.count_if(completed)) / 3.6e9).alias("mean_hours"))


# Expected-result SQL (DuckDB) over the source tables registered as views under their names; each states what
# the operator above returns and serves as its test.

CURRENT_SALES_LINES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM sales_records)
QUALIFY row_number() OVER (PARTITION BY company_code, sales_order_number, line_item
                           ORDER BY posted_at DESC, row_id DESC) = 1
"""

_SUMS = """
CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
CAST(coalesce(sum(net_value), 0) AS DECIMAL(28,2)) AS net_value,
CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS cost,
CAST(coalesce(sum(net_value), 0) - coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS profit
"""

SALES_BY_PRODUCT_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
s AS (SELECT company_code, material_number, min(material_description) AS material_description, {_SUMS}
      FROM lines WHERE material_number IS NOT NULL GROUP BY ALL)
SELECT company_code, material_number, material_description, quantity, net_value, cost, profit,
       CAST(net_value AS DOUBLE) / nullif(CAST(quantity AS DOUBLE), 0) AS average_price,
       round_even(CAST(profit AS DOUBLE) / nullif(CAST(net_value AS DOUBLE), 0) * 100 * 100, 0) / 100 + 0.0
         AS margin_pct
FROM s
"""

SALES_BY_AREA_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
s AS (SELECT company_code, area, {_SUMS} FROM lines WHERE area IS NOT NULL GROUP BY ALL)
SELECT company_code, area, quantity, net_value, cost, profit,
       round_even(CAST(profit AS DOUBLE) / nullif(CAST(net_value AS DOUBLE), 0) * 100 * 100, 0) / 100 + 0.0
         AS margin_pct
FROM s
"""

_LABEL_SQL = """CASE distribution_channel WHEN '10' THEN 'Hypermarkets (DC10)' WHEN '12' THEN 'Grocery (DC12)'
  WHEN '14' THEN 'Convenience (DC14)' ELSE 'DC' || distribution_channel END"""

SALES_BY_CHANNEL_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
s AS (SELECT company_code, distribution_channel, {_SUMS} FROM lines
      WHERE distribution_channel IS NOT NULL GROUP BY ALL)
SELECT company_code, distribution_channel, {_LABEL_SQL} AS label, quantity, net_value, cost, profit,
       round_even(CAST(profit AS DOUBLE) / nullif(CAST(net_value AS DOUBLE), 0) * 100 * 100, 0) / 100 + 0.0
         AS margin_pct
FROM s
"""

_ZERO_RATIO = ("CASE WHEN {a} = 0 AND {b} = 0 THEN 0.0 "
               "ELSE CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0) END")

SALES_BY_PRODUCT_AREA_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
s AS (SELECT company_code, material_number, area, {_SUMS} FROM lines
      WHERE material_number IS NOT NULL AND area IS NOT NULL GROUP BY ALL)
SELECT company_code, material_number, area, quantity, net_value, cost, profit,
  round_even(({_ZERO_RATIO.format(a='profit', b='net_value')}) * 100 * 10, 0) / 10 + 0.0 AS margin_pct,
  round_even(({_ZERO_RATIO.format(a='net_value', b='quantity')}) * 100, 0) / 100 + 0.0 AS average_price,
  round_even(({_ZERO_RATIO.format(a='cost', b='quantity')}) * 100, 0) / 100 + 0.0 AS average_cost
FROM s
"""

SALES_BY_PRODUCT_CHANNEL_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
s AS (SELECT company_code, material_number, distribution_channel, {_SUMS} FROM lines
      WHERE material_number IS NOT NULL AND distribution_channel IS NOT NULL GROUP BY ALL)
SELECT company_code, material_number, distribution_channel, {_LABEL_SQL} AS label,
  quantity, net_value, cost, profit,
  round_even(({_ZERO_RATIO.format(a='profit', b='net_value')}) * 100 * 10, 0) / 10 + 0.0 AS margin_pct,
  round_even(({_ZERO_RATIO.format(a='net_value', b='quantity')}) * 100, 0) / 100 + 0.0 AS average_price
FROM s
"""

PRODUCT_PROFITABILITY_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
s AS (SELECT company_code, material_number, {_SUMS} FROM lines WHERE material_number IS NOT NULL GROUP BY ALL)
SELECT company_code, material_number, quantity, net_value, cost, profit,
  round_even(CAST(profit AS DOUBLE) / nullif(CAST(net_value AS DOUBLE), 0) * 100 * 100, 0) / 100 + 0.0 AS margin_pct,
  CAST(cost AS DOUBLE) / nullif(CAST(quantity AS DOUBLE), 0) AS unit_cost,
  CAST(profit AS DOUBLE) / nullif(CAST(quantity AS DOUBLE), 0) AS unit_profit
FROM s
"""

SALE_LINE_METRICS_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL})
SELECT company_code, sales_order_number, line_item,
  CAST(coalesce(net_value, 0) - coalesce(cost, 0) AS DECIMAL(19,2)) AS profit,
  coalesce(CAST(coalesce(net_value, 0) - coalesce(cost, 0) AS DOUBLE)
           / nullif(CAST(coalesce(net_value, 0) AS DOUBLE), 0) * 100, 0.0) AS margin_pct
FROM lines
"""

PRICE_POINT_DEMAND_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
p AS (SELECT *, CASE WHEN quantity > 0 THEN
        round_even(CAST(coalesce(net_value, 0) AS DOUBLE) / CAST(quantity AS DOUBLE) * 100, 0) / 100 + 0.0
        ELSE 0.0 END AS unit_price
      FROM lines WHERE material_number IS NOT NULL)
SELECT company_code, material_number, unit_price,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(net_value), 0) AS DECIMAL(28,2)) AS net_value,
  CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS cost,
  CAST(coalesce(sum(net_value), 0) - coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS margin_amount
FROM p GROUP BY company_code, material_number, unit_price
"""

SALES_VELOCITY_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL})
SELECT company_code, material_number, distribution_channel, CAST(sum(quantity) AS BIGINT) AS velocity
FROM lines WHERE material_number IS NOT NULL AND distribution_channel IS NOT NULL GROUP BY ALL
"""

DAILY_CONSUMPTION_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
sold AS (SELECT * FROM lines WHERE material_number IS NOT NULL),
d AS (SELECT company_code, CAST(greatest(count(DISTINCT sim_step), 1) AS BIGINT) AS days FROM lines GROUP BY ALL),
t AS (SELECT company_code, material_number, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM sold GROUP BY ALL)
SELECT company_code, material_number, total_quantity, days,
       CAST(total_quantity AS DOUBLE) / CAST(days AS DOUBLE) AS daily_use
FROM t JOIN d USING (company_code)
"""

TOP_PRODUCTS_SQL = f"""
WITH p AS ({SALES_BY_PRODUCT_SQL}),
m AS (SELECT company_code, 'net_value' AS measure, material_number, net_value AS value FROM p
      UNION ALL SELECT company_code, 'profit', material_number, profit FROM p)
SELECT company_code, measure, CAST(rank AS INTEGER) AS rank, material_number, value FROM (
  SELECT *, row_number() OVER (PARTITION BY company_code, measure ORDER BY value DESC, material_number) AS rank
  FROM m) WHERE rank <= 5
"""

BEST_AREA_SQL = f"""
WITH a AS ({SALES_BY_AREA_SQL})
SELECT company_code, area, profit FROM a
QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY profit DESC, area) = 1
"""

BEST_CHANNEL_SQL = f"""
WITH c AS ({SALES_BY_CHANNEL_SQL})
SELECT company_code, distribution_channel, label, margin_pct FROM c WHERE margin_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY margin_pct DESC, distribution_channel) = 1
"""

PROFIT_CONTRIBUTION_SQL = f"""
WITH p AS ({SALES_BY_PRODUCT_SQL})
SELECT company_code, material_number, profit,
  round_even(CAST(profit AS DOUBLE) / nullif(CAST(sum(profit) OVER (PARTITION BY company_code) AS DOUBLE), 0)
             * 100 * 100, 0) / 100 + 0.0 AS contribution_pct
FROM p
"""

PORTFOLIO_QUADRANTS_SQL = f"""
WITH p AS ({SALES_BY_PRODUCT_SQL}),
m AS (SELECT *,
  CAST(margin_pct AS DECIMAL(20,2)) * count(margin_pct) OVER w
    >= sum(CAST(margin_pct AS DECIMAL(20,2))) OVER w AS high_margin,
  net_value * count(*) OVER w >= sum(net_value) OVER w AS high_net
  FROM p WINDOW w AS (PARTITION BY company_code))
SELECT company_code, material_number, margin_pct, net_value,
  CASE WHEN margin_pct IS NULL THEN NULL WHEN high_margin AND high_net THEN 'STAR'
       WHEN NOT high_margin AND NOT high_net THEN 'DOG' WHEN high_net THEN 'CASH_COW'
       ELSE 'QUESTION_MARK' END AS class
FROM m
"""

PORTFOLIO_WEIGHTS_SQL = f"""
WITH p AS ({SALES_BY_PRODUCT_SQL}),
s AS (SELECT company_code, material_number,
        CAST(profit AS DOUBLE) / nullif(CAST(net_value AS DOUBLE), 0) * 100 * quantity
          / nullif(sum(quantity) OVER (PARTITION BY company_code), 0) AS score FROM p),
k AS (SELECT * FROM s WHERE score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY score DESC, material_number) <= 6)
SELECT company_code, material_number, score,
  round_even(score / nullif(sum(score) OVER (PARTITION BY company_code), 0) * 100 * 10, 0) / 10 + 0.0
    AS weight_pct
FROM k
"""

CHANNEL_LABEL_SQL = f"""
SELECT DISTINCT distribution_channel, {_LABEL_SQL} AS label FROM sales_records
WHERE distribution_channel IS NOT NULL
"""

DISTINCT_EXTRACT_ROWS_SQL = "SELECT DISTINCT * FROM sales_records"

SALES_BY_ROUND_SQL = f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
s AS (SELECT company_code, sim_round, {_SUMS} FROM lines GROUP BY ALL)
SELECT company_code, sim_round, quantity, net_value, cost, profit,
       round_even(CAST(profit AS DOUBLE) / nullif(CAST(net_value AS DOUBLE), 0) * 100 * 100, 0) / 100 + 0.0
         AS margin_pct
FROM s
"""

SALES_BY_PRODUCT_FIGURES_SQL = f"""
SELECT company_code, material_number, quantity, net_value, cost, profit, average_price, margin_pct
FROM ({SALES_BY_PRODUCT_SQL})
"""

ORDER_FULFILMENT_SQL = """
WITH p AS (SELECT DISTINCT *, coalesce(quantity_delivered, 0) AS d FROM sales_records),
l AS (SELECT company_code, sales_order_number, line_item, arg_max(coalesce(material_number, ''), (posted_at, row_id)) AS material_number,
        arg_max(quantity, (posted_at, row_id)) AS q, arg_max(d, (posted_at, row_id)) AS d, arg_min(d >= quantity, (posted_at, row_id)) AS at_once,
        min(posted_at) AS first, min(posted_at) FILTER (d >= quantity) AS complete
      FROM p GROUP BY ALL)
SELECT company_code, material_number, count(*) AS lines, count(*) FILTER (NOT at_once) AS short_lines,
  count(*) FILTER (NOT at_once AND complete IS NOT NULL) AS completed_lines, sum(q) AS ordered, sum(d) AS delivered,
  sum(greatest(q - d, 0)) AS backlog, avg(date_diff('microsecond', first, complete) / 3.6e9) FILTER (NOT at_once AND complete IS NOT NULL) AS mean_hours
FROM l WHERE material_number <> '' AND q > 0 GROUP BY ALL
"""
