"""Market figures: the latest market period, market values, material lookup by description, price
benchmarks, market share, quadrants, and channel and area advice.

The market view has no material number, so rows get one through the game's price conditions: a description
maps to the greatest material number priced under exactly that description. The lookup holds one row per
(game, description), so joining it never multiplies market rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainledger.functions import parse_plain_number, ratio, round_half_even
from grainledger.operators.sales import MONEY

CHANNELS = ["10", "12", "14"]
AREAS = ["North", "South", "West"]
WHOLE_MARKET = "Market"


def market_rows(market: DataFrame) -> DataFrame:
    """Market figures with exact repeated rows once."""
    return market.distinct()


def latest_market_period(rows: DataFrame) -> DataFrame:
    """Per game, the whole-market rows of its greatest period; all of them when that period is not above 0.

    Periods that are not above 0 rank alike, so a game without a later one keeps them all. Earlier rows are dropped before the exchange.
    """
    newest = Window.partitionBy("game_id").orderBy(F.greatest("sim_period", F.lit(0)).desc())
    return (rows.where(F.col("sales_organization") == WHOLE_MARKET).withColumn("_age", F.rank().over(newest))
            .where(F.col("_age") == 1).select(*rows.columns))


def market_value(rows: DataFrame) -> DataFrame:
    """Each market row with its money value: net value, or quantity × average price without a net value column."""
    if "net_value" in rows.columns:
        value = F.col("net_value").cast("double")
    else:
        value = (F.col("quantity") * parse_plain_number(F.col("average_price"))).cast("double")
    keys = ["game_id", "sim_period", "material_description", "distribution_channel", "area",
            "sales_organization"]
    return rows.select(*keys, value.alias("value"))


def description_lookup(prices: DataFrame) -> DataFrame:
    """(game, description) → the greatest material number priced under that exact description."""
    return (prices.where(F.col("material_number").isNotNull() & F.col("material_description").isNotNull())
            .groupBy("game_id", "material_description")
            .agg(F.max("material_number").alias("material_number")))


def resolve_market_material(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Market rows with the material number their description resolves to; unresolved rows are dropped."""
    if "material_number" in rows.columns:
        return rows.where(F.col("material_number").isNotNull())
    return rows.join(description_lookup(prices), ["game_id", "material_description"]).select(
        *rows.columns, "material_number")


def market_price_benchmarks(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Per game, material and channel: the plain mean average price of the latest period, rounded to 2 places.

    Unreadable prices count as 0 but still count as rows. Means that are not above 0 are dropped; when several
    descriptions resolve to one key the greatest description wins.
    """
    latest = latest_market_period(rows)
    price = F.coalesce(parse_plain_number(F.col("average_price")), F.lit(0))
    means = (latest.groupBy("game_id", "material_description", "distribution_channel")
             .agg((F.sum(price).cast("double") / F.count(F.lit(1))).alias("mean")))
    resolved = means.join(description_lookup(prices), ["game_id", "material_description"]).where(
        F.col("mean") > 0)
    best = F.max_by(F.col("mean"), F.col("material_description"))
    return (resolved.groupBy("game_id", "material_number", "distribution_channel").agg(best.alias("mean"))
            .select("game_id", "material_number", "distribution_channel",
                    round_half_even(F.col("mean"), 2).alias("benchmark_price")))


def market_share(rows: DataFrame, prices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per company and material of its game's market: market value, own revenue and share % (1 place).

    The market value sums every period and organization of the game. Share is 0 when both values are 0 and
    NULL when only the market value is.
    """
    resolved = resolve_market_material(rows, prices)
    market = (resolved.groupBy("game_id", "material_number")
              .agg(F.coalesce(F.sum("net_value"), F.lit(0)).cast(MONEY).alias("market_value")))
    # One row per company of a game, with its revenue by material: the lines are read once.
    sold = (lines.groupBy("company_code", "game_id", "material_number")
            .agg(F.coalesce(F.sum("net_value"), F.lit(0)).cast(MONEY).alias("own_value")))
    revenue = F.when(F.col("material_number").isNotNull(), F.struct("material_number", "own_value"))
    companies = sold.groupBy("company_code", "game_id").agg(
        F.map_from_entries(F.collect_list(revenue)).alias("_revenue"))
    own_value = F.try_element_at("_revenue", F.col("material_number"))
    joined = companies.join(market, "game_id").withColumn(
        "own_value", F.coalesce(own_value, F.lit(0)).cast(MONEY))
    share = (F.when((F.col("market_value") == 0) & (F.col("own_value") == 0), F.lit(0.0))
             .otherwise(round_half_even(ratio(F.col("own_value"), F.col("market_value")) * 100, 1)))
    return joined.select("company_code", "material_number", "market_value", "own_value", share.alias("share_pct"))


def overall_market_share(shares: DataFrame) -> DataFrame:
    """Per company: total market value, own value and unrounded share %, 0 when the market total is not above 0."""
    totals = shares.groupBy("company_code").agg(
        F.sum("market_value").cast(MONEY).alias("market_total"),
        F.sum("own_value").cast(MONEY).alias("own_total"))
    share = F.when(F.col("market_total") > 0, ratio(F.col("own_total"), F.col("market_total")) * 100).otherwise(
        F.lit(0.0))
    return totals.select("company_code", "market_total", "own_total", share.alias("share_pct"))


def _quadrant(high_market: Column, high_share: Column) -> Column:
    return (F.when(high_market & high_share, "STAR").when(high_market, "OPPORTUNITY")
            .when(high_share, "NICHE").otherwise("WEAK"))


def market_quadrants(shares: DataFrame) -> DataFrame:
    """Classify products by market value and share against the company's medians (≥ is high).

    Exact medians gather each company's values in one task; that group holds one row per product of the
    game's catalogue. For very large catalogues use :func:`approx_market_quadrants`.
    """
    rows = shares.where(F.col("share_pct").isNotNull())
    value = F.col("market_value").cast("double")
    company = Window.partitionBy("company_code")
    quadrant = _quadrant(value >= F.median(value).over(company), F.col("share_pct") >= F.median("share_pct").over(company))
    return rows.select("company_code", "material_number", "market_value", "share_pct", quadrant.alias("quadrant"))


def approx_market_quadrants(shares: DataFrame, sketch_size: int = 1600) -> DataFrame:
    """As :func:`market_quadrants`, with medians from quantile sketches, whose rank is off by about 0.2 % at this size.

    The sketches are built where the rows are and merged, so no task holds a whole company. ``shares`` is read twice and should be stored.
    """
    rows = shares.where(F.col("share_pct").isNotNull())
    value = F.col("market_value").cast("double")
    medians = rows.groupBy("company_code").agg(*[
        F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(column, F.lit(sketch_size)), F.lit(0.5)).alias(name)
        for column, name in ((value, "_value"), (F.col("share_pct"), "_share"))])
    return rows.join(medians, "company_code").select(
        "company_code", "material_number", "market_value", "share_pct",
        _quadrant(value >= F.col("_value"), F.col("share_pct") >= F.col("_share")).alias("quadrant"))


def _own_and_market(rows: DataFrame, prices: DataFrame, lines: DataFrame, dim: str, values: list[str]):
    own = (lines.where(F.col("material_number").isNotNull() & F.col(dim).isin(values))
           .groupBy("company_code", "game_id", "material_number", dim)
           .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("own_qty"),
                F.coalesce(F.sum("net_value"), F.lit(0)).cast(MONEY).alias("own_net")))
    market = (resolve_market_material(rows, prices).where(F.col(dim).isin(values))
              .groupBy("game_id", "material_number", dim)
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("market_qty")))
    return own.join(market, ["game_id", "material_number", dim])


def channel_price_advice(rows: DataFrame, prices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per company, material and channel (10, 12, 14): own average price × 1.05 below 30% quantity share,
    × 0.98 above 50%, else unchanged; rounded to 2 places."""
    both = _own_and_market(rows, prices, lines, "distribution_channel", CHANNELS)
    own_avg = F.when(F.col("own_qty") > 0, ratio(F.col("own_net"), F.col("own_qty"))).otherwise(F.lit(0.0))
    share = F.when(F.col("market_qty") == 0, F.when(F.col("own_qty") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
                   ).otherwise(ratio(F.col("own_qty"), F.col("market_qty")))
    factor = F.when(share < 0.3, F.lit(1.05)).when(share > 0.5, F.lit(0.98)).otherwise(F.lit(1.0))
    return both.select("company_code", "material_number", "distribution_channel",
                       round_half_even(own_avg * factor, 2).alias("advised_price"))


def zone_potential(rows: DataFrame, prices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per company, material and area (North, South, West): (1 − quantity share) × market quantity, rounded."""
    both = _own_and_market(rows, prices, lines, "area", AREAS)
    share = F.when(F.col("market_qty") > 0, ratio(F.col("own_qty"), F.col("market_qty"))).otherwise(F.lit(0.0))
    potential = F.rint((F.lit(1.0) - share) * F.col("market_qty")).cast("bigint")
    return both.select("company_code", "material_number", "area", potential.alias("potential"))



def reconcile_market_report(rows: DataFrame, prices: DataFrame, lines: DataFrame) -> DataFrame:
    """What the market report says each company sold beside the company's own books, per round, product, channel and area.

    Both sides are summed together, so nothing is lost where only one has rows (status REPORT_ONLY or BOOKS_ONLY). Otherwise they are EQUAL when
    quantity and value agree and DIFFERENT when not. Descriptions that no price condition knows, and lines without material or area, count under ''.
    """
    keys = ["game_id", "company_code", "sim_round", "material_number", "distribution_channel", "area"]
    unnamed = [F.coalesce(c, F.lit("")).alias(c) for c in ("material_number", "area")]
    reported = (rows.where(F.col("sales_organization") != WHOLE_MARKET)
                .join(description_lookup(prices), ["game_id", "material_description"], "left")
                .select("game_id", F.col("sales_organization").alias("company_code"), F.col("sim_period").alias("sim_round"),
                        "distribution_channel", *unnamed, F.lit("reported").alias("side"), "quantity", "net_value"))
    booked = lines.select("game_id", "company_code", "sim_round", "distribution_channel", *unnamed, F.lit("booked").alias("side"), "quantity", "net_value")

    def total(side: str, measure: str, dtype: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(measure))), F.lit(0)).cast(dtype).alias(f"{side}_{measure.removeprefix('net_')}")

    sums = reported.unionByName(booked).groupBy(*keys).agg(
        *[total(side, "quantity", "bigint") for side in ("reported", "booked")], *[total(side, "net_value", MONEY) for side in ("reported", "booked")],
        F.min("side").alias("_low"), F.max("side").alias("_high"))
    equal = (F.col("reported_quantity") == F.col("booked_quantity")) & (F.col("reported_value") == F.col("booked_value"))
    status = (F.when(F.col("_low") == "reported", "REPORT_ONLY").when(F.col("_high") == "booked", "BOOKS_ONLY")
              .when(equal, "EQUAL").otherwise("DIFFERENT"))
    return sums.withColumn("status", status).drop("_low", "_high")


# Expected-result SQL (DuckDB) over the source tables registered as views under their names.

MARKET_ROWS_SQL = "SELECT DISTINCT * FROM market_figures"

LATEST_MARKET_PERIOD_SQL = f"""
WITH m AS ({MARKET_ROWS_SQL}), w AS (SELECT * FROM m WHERE sales_organization = 'Market'),
p AS (SELECT game_id, max(sim_period) AS latest FROM w GROUP BY game_id)
SELECT w.* FROM w JOIN p USING (game_id) WHERE p.latest <= 0 OR w.sim_period = p.latest
"""

MARKET_VALUE_SQL = f"""
SELECT game_id, sim_period, material_description, distribution_channel, area, sales_organization,
       CAST(net_value AS DOUBLE) AS value
FROM ({MARKET_ROWS_SQL})
"""

DESCRIPTION_LOOKUP_SQL = """
SELECT game_id, material_description, max(material_number) AS material_number FROM price_conditions
WHERE material_number IS NOT NULL AND material_description IS NOT NULL GROUP BY ALL
"""

RESOLVE_MARKET_MATERIAL_SQL = f"""
SELECT m.*, l.material_number FROM ({MARKET_ROWS_SQL}) m
JOIN ({DESCRIPTION_LOOKUP_SQL}) l USING (game_id, material_description)
"""

_PLAIN_NUMBER_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+([.][0-9]+)?') "
                     "THEN TRY_CAST(trim({c}) AS DECIMAL(38,10)) END")

MARKET_PRICE_BENCHMARKS_SQL = f"""
WITH l AS ({LATEST_MARKET_PERIOD_SQL}),
means AS (SELECT game_id, material_description, distribution_channel,
            CAST(sum(coalesce({_PLAIN_NUMBER_SQL.format(c='average_price')}, 0)) AS DOUBLE) / count(*) AS mean
          FROM l GROUP BY ALL),
r AS (SELECT m.*, k.material_number FROM means m JOIN ({DESCRIPTION_LOOKUP_SQL}) k
      USING (game_id, material_description) WHERE m.mean > 0)
SELECT game_id, material_number, distribution_channel, round_even(mean * 100, 0) / 100 + 0.0 AS benchmark_price
FROM r QUALIFY row_number() OVER (PARTITION BY game_id, material_number, distribution_channel
                                  ORDER BY material_description DESC) = 1
"""

_SALES_BY_PRODUCT_NET_SQL = """
SELECT company_code, material_number, CAST(coalesce(sum(net_value), 0) AS DECIMAL(28,2)) AS own_value
FROM lines WHERE material_number IS NOT NULL GROUP BY ALL
"""


def _with_lines(body: str) -> str:
    from grainledger.operators.sales import CURRENT_SALES_LINES_SQL
    return f"WITH lines AS ({CURRENT_SALES_LINES_SQL}), {body}"


MARKET_SHARE_SQL = _with_lines(f"""
r AS ({RESOLVE_MARKET_MATERIAL_SQL}),
mv AS (SELECT game_id, material_number, CAST(coalesce(sum(net_value), 0) AS DECIMAL(28,2)) AS market_value
       FROM r GROUP BY ALL),
cg AS (SELECT DISTINCT company_code, game_id FROM lines),
own AS ({_SALES_BY_PRODUCT_NET_SQL}),
j AS (SELECT cg.company_code, mv.material_number, mv.market_value,
        CAST(coalesce(own.own_value, 0) AS DECIMAL(28,2)) AS own_value
      FROM cg JOIN mv USING (game_id) LEFT JOIN own USING (company_code, material_number))
SELECT *, CASE WHEN market_value = 0 AND own_value = 0 THEN 0.0
  ELSE round_even(CAST(own_value AS DOUBLE) / nullif(CAST(market_value AS DOUBLE), 0) * 100 * 10, 0) / 10 + 0.0
  END AS share_pct
FROM j
""")

OVERALL_MARKET_SHARE_SQL = f"""
WITH s AS ({MARKET_SHARE_SQL}),
t AS (SELECT company_code, CAST(sum(market_value) AS DECIMAL(28,2)) AS market_total,
        CAST(sum(own_value) AS DECIMAL(28,2)) AS own_total FROM s GROUP BY ALL)
SELECT *, CASE WHEN market_total > 0 THEN CAST(own_total AS DOUBLE) / CAST(market_total AS DOUBLE) * 100
  ELSE 0.0 END AS share_pct FROM t
"""

MARKET_QUADRANTS_SQL = f"""
WITH s AS (SELECT * FROM ({MARKET_SHARE_SQL}) WHERE share_pct IS NOT NULL),
m AS (SELECT company_code, median(CAST(market_value AS DOUBLE)) AS mm, median(share_pct) AS ms
      FROM s GROUP BY ALL)
SELECT company_code, material_number, market_value, share_pct,
  CASE WHEN CAST(market_value AS DOUBLE) >= mm AND share_pct >= ms THEN 'STAR'
       WHEN CAST(market_value AS DOUBLE) >= mm THEN 'OPPORTUNITY' WHEN share_pct >= ms THEN 'NICHE'
       ELSE 'WEAK' END AS quadrant
FROM s JOIN m USING (company_code)
"""

_OWN_AND_MARKET_SQL = """
own AS (SELECT company_code, game_id, material_number, {dim}, CAST(sum(quantity) AS BIGINT) AS own_qty,
          CAST(coalesce(sum(net_value), 0) AS DECIMAL(28,2)) AS own_net FROM lines
        WHERE material_number IS NOT NULL AND {dim} IN ({values}) GROUP BY ALL),
mk AS (SELECT game_id, material_number, {dim}, CAST(sum(quantity) AS BIGINT) AS market_qty FROM r
       WHERE {dim} IN ({values}) GROUP BY ALL),
b AS (SELECT * FROM own JOIN mk USING (game_id, material_number, {dim}))
"""

CHANNEL_PRICE_ADVICE_SQL = _with_lines(f"""
r AS ({RESOLVE_MARKET_MATERIAL_SQL}),
{_OWN_AND_MARKET_SQL.format(dim='distribution_channel', values="'10', '12', '14'")},
s AS (SELECT *, CASE WHEN own_qty > 0 THEN CAST(own_net AS DOUBLE) / own_qty ELSE 0.0 END AS own_avg,
        CASE WHEN market_qty = 0 THEN (CASE WHEN own_qty > 0 THEN 1.0 ELSE 0.0 END)
             ELSE CAST(own_qty AS DOUBLE) / market_qty END AS share FROM b)
SELECT company_code, material_number, distribution_channel,
  round_even(own_avg * (CASE WHEN share < 0.3 THEN 1.05 WHEN share > 0.5 THEN 0.98 ELSE 1.0 END)::DOUBLE * 100, 0)
    / 100 + 0.0 AS advised_price
FROM s
""")

ZONE_POTENTIAL_SQL = _with_lines(f"""
r AS ({RESOLVE_MARKET_MATERIAL_SQL}),
{_OWN_AND_MARKET_SQL.format(dim='area', values="'North', 'South', 'West'")},
s AS (SELECT *, CASE WHEN market_qty > 0 THEN CAST(own_qty AS DOUBLE) / market_qty ELSE 0.0 END AS share FROM b)
SELECT company_code, material_number, area, CAST(round_even((1.0 - share) * market_qty, 0) AS BIGINT) AS potential
FROM s
""")

RECONCILE_MARKET_REPORT_SQL = _with_lines(f"""
r AS (SELECT game_id, sales_organization AS company_code, sim_period AS sim_round, coalesce(material_number, '') AS material_number,
        distribution_channel, area, CAST(sum(quantity) AS BIGINT) AS q, CAST(coalesce(sum(net_value), 0) AS DECIMAL(28,2)) AS v
      FROM ({MARKET_ROWS_SQL}) LEFT JOIN ({DESCRIPTION_LOOKUP_SQL}) USING (game_id, material_description)
      WHERE sales_organization <> 'Market' GROUP BY ALL),
b AS (SELECT game_id, company_code, sim_round, coalesce(material_number, '') AS material_number, distribution_channel, coalesce(area, '') AS area,
        CAST(sum(quantity) AS BIGINT) AS q, CAST(coalesce(sum(net_value), 0) AS DECIMAL(28,2)) AS v
      FROM lines GROUP BY ALL)
SELECT game_id, company_code, sim_round, material_number, distribution_channel, area, coalesce(r.q, 0) AS reported_quantity,
  coalesce(b.q, 0) AS booked_quantity, coalesce(r.v, 0) AS reported_value, coalesce(b.v, 0) AS booked_value,
  CASE WHEN b.q IS NULL THEN 'REPORT_ONLY' WHEN r.q IS NULL THEN 'BOOKS_ONLY' WHEN r.q = b.q AND r.v = b.v THEN 'EQUAL' ELSE 'DIFFERENT' END AS status
FROM r FULL JOIN b USING (game_id, company_code, sim_round, material_number, distribution_channel, area)
""")
