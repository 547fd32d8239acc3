"""Marketing: spend per product, the area plan per priced product, and the choice among rival products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainledger.functions import parse_plain_number

STOP = "STOP"

# Size tests on a product: its description contains the text, or its code is one of the codes.
SMALL = ("500g", ["F04", "F05"])
LARGE = ("1kg", ["F11", "F12", "F13"])

# Area levels per product, first match wins: (code it contains, description words, size, north, south, west,
# rival). A product matches when its code contains the code, or its description contains one of the words
# and it has the size.
PLAN_RULES = [
    ("F04", ["Raisin"], "small", None, "MEDIUM", "PRIORITY", False),
    ("F05", ["Original"], "small", "PRIORITY", None, None, False),
    ("F11", ["Nut", "Noix"], "large", "ALTERNATE", "SUSTAIN", None, True),
    ("F12", ["Blueberry", "Bleuet"], "large", "ALTERNATE", "SUSTAIN", None, True),
    ("F13", ["Strawberry", "Fraise"], "large", None, "SUSTAIN", "MEDIUM", False),
]


def marketing_spend(expenses: DataFrame) -> DataFrame:
    """Per company and description: readable spend, number of entries and number of unreadable amounts."""
    amount = parse_plain_number(F.col("amount"))
    rows = expenses.dropDuplicates(["expense_id"]).where(F.col("material_description").isNotNull())
    return rows.groupBy("company_code", "material_description").agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast("double").alias("spend"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count(F.when(amount.isNull(), F.lit(1))).cast("bigint").alias("bad_amounts"))


def product_descriptions(lines: DataFrame) -> DataFrame:
    """Per company and material: the description with the lowest summed net value (ties: smallest)."""
    sums = (lines.where(F.col("material_number").isNotNull() & F.col("material_description").isNotNull())
            .groupBy("company_code", "material_number", "material_description")
            .agg(F.coalesce(F.sum("net_value"), F.lit(0)).alias("_net")))
    return sums.groupBy("company_code", "material_number").agg(
        F.min_by("material_description", F.struct("_net", "material_description")).alias("description"))


def _size(test, desc, code):
    text, codes = test
    return desc.contains(text) | code.isin(codes)


def _levels(code, desc):
    small, large = _size(SMALL, desc, code), _size(LARGE, desc, code)
    none = F.lit(None).cast("string")
    result = F.struct(none.alias("north"), none.alias("south"), none.alias("west"), F.lit(False).alias("rival"))
    for rule_code, words, size, north, south, west, rival in reversed(PLAN_RULES):
        word_match = F.lit(False)
        for w in words:
            word_match = word_match | desc.contains(w)
        match = code.contains(rule_code) | (word_match & (small if size == "small" else large))
        levels = F.struct(*[(F.lit(v) if v else none).alias(n) for n, v in
                            (("north", north), ("south", south), ("west", west))],
                          F.lit(rival).alias("rival"))
        result = F.when(match, levels).otherwise(result)
    return result


def marketing_levels(active: DataFrame, lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Per priced product: description, stock and the rule's area levels, all STOP when out of stock."""
    rows = (active.join(product_descriptions(lines), ["company_code", "material_number"], "left")
            .join(stock, ["company_code", "material_number"], "left")
            .select("company_code", "material_number",
                    F.coalesce(F.col("description"), F.lit("")).alias("description"),
                    F.coalesce(F.col("stock"), F.lit(0)).cast("bigint").alias("stock")))
    lv = _levels(F.col("material_number"), F.col("description"))
    out = F.col("stock") == 0
    return rows.select(
        "company_code", "material_number", "description", "stock",
        *[F.when(out, F.lit(STOP)).otherwise(lv[a]).alias(a) for a in ("north", "south", "west")],
        lv["rival"].alias("rival"))


def with_rival_choice(levels: DataFrame) -> DataFrame:
    """Adds ``rival_north``: among a company's two or more rival products, FOCUS for the one with most stock
    (ties: smallest code), PAUSE for the others and STOP for those out of stock; NULL elsewhere.

    A window over each company's priced products, a group bounded by the product catalogue.
    """
    company = Window.partitionBy("company_code")
    rivals = F.sum(F.col("rival").cast("int")).over(company)
    focus = F.min_by(F.when(F.col("rival"), F.col("material_number")),
                     F.struct(~F.col("rival"), -F.col("stock"), F.col("material_number"))).over(company)
    choice = (F.when(F.col("stock") == 0, F.lit(STOP))
              .when(F.col("material_number") == focus, "FOCUS").otherwise("PAUSE"))
    return levels.withColumn("rival_north", F.when(F.col("rival") & (rivals >= 2), choice))


def marketing_cannibalization(levels: DataFrame) -> DataFrame:
    """Among two or more rival products of a company: FOCUS the one with most stock, PAUSE the others, STOP
    those out of stock."""
    return (with_rival_choice(levels).where(F.col("rival_north").isNotNull())
            .select("company_code", "material_number", "stock", F.col("rival_north").alias("north")))


def marketing_plan(active: DataFrame, lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Per priced product: area levels, with North set by the rival choice where it applies."""
    chosen = with_rival_choice(marketing_levels(active, lines, stock))
    return chosen.select("company_code", "material_number", "description", "stock",
                         F.coalesce(F.col("rival_north"), F.col("north")).alias("north"), "south", "west", "rival")



def marketing_budget(by_round: DataFrame, returns: DataFrame, stock: DataFrame) -> DataFrame:
    """Spread each company's next marketing budget over products and areas so that it earns the most extra profit.

    The budget is what the company spent in its latest round with marketing. Money goes to the highest return first, for each product and area up to the
    most it got in a round before, since nothing is known about more. What earned nothing, or is out of stock, gets none.
    ``by_round`` is the spend per company, material, area and round, ``returns`` the extra profit per euro (roi) of each.
    """
    company = Window.partitionBy("company_code")
    spent = by_round.where(F.col("_spend") > 0).withColumn("_last", F.max("sim_round").over(company))
    places = (spent.groupBy("company_code", "material_number", "area").agg(
        F.max("_spend").cast("double").alias("most_spent"), F.sum(F.when(F.col("sim_round") == F.col("_last"), F.col("_spend"))).alias("_now"))
        .withColumn("budget", F.sum("_now").over(company).cast("double")))
    keys = ["company_code", "material_number"]
    rows = places.join(returns.select(*keys, "area", "roi"), [*keys, "area"], "left").join(stock, keys, "left").withColumn(
        "_takes", F.when((F.col("roi") > 0) & (F.col("stock") > 0), F.col("most_spent")).otherwise(F.lit(0.0)))
    best_first = company.orderBy(F.desc_nulls_last("roi"), "material_number", "area").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.col("budget") - F.coalesce(F.sum("_takes").over(best_first), F.lit(0.0)), F.lit(0.0))
    return rows.withColumn("spend", F.least("_takes", left)).select(
        *keys, "area", "budget", "roi", "most_spent", F.coalesce(F.col("stock"), F.lit(0)).alias("stock"), "spend",
        F.coalesce(F.col("spend") * F.col("roi"), F.lit(0.0)).alias("expected_profit"))


# Expected-result SQL (DuckDB) over the source tables registered as views under their names.

MARKETING_SPEND_SQL = """
WITH e AS (SELECT DISTINCT * FROM marketing_expenses WHERE material_description IS NOT NULL),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(trim(amount) AS DECIMAL(38,10)) END AS a FROM e)
SELECT company_code, material_description, CAST(coalesce(sum(a), 0) AS DOUBLE) AS spend,
       CAST(count(*) AS BIGINT) AS entries, CAST(count(*) FILTER (WHERE a IS NULL) AS BIGINT) AS bad_amounts
FROM p GROUP BY ALL
"""


def _marketing_levels_sql() -> str:
    from grainledger.operators.inventory import STOCK_BY_MATERIAL_SQL
    from grainledger.operators.pricing import ACTIVE_PRODUCTS_SQL
    from grainledger.operators.sales import CURRENT_SALES_LINES_SQL
    return f"""
WITH lines AS ({CURRENT_SALES_LINES_SQL}),
ds AS (SELECT company_code, material_number, material_description, coalesce(sum(net_value), 0) AS net FROM lines
       WHERE material_number IS NOT NULL AND material_description IS NOT NULL GROUP BY ALL),
d AS (SELECT company_code, material_number, material_description AS description FROM ds
      QUALIFY row_number() OVER (PARTITION BY company_code, material_number ORDER BY net, material_description) = 1),
b AS (SELECT a.company_code, a.material_number, coalesce(d.description, '') AS description,
        CAST(coalesce(s.stock, 0) AS BIGINT) AS stock
      FROM ({ACTIVE_PRODUCTS_SQL}) a LEFT JOIN d USING (company_code, material_number)
      LEFT JOIN ({STOCK_BY_MATERIAL_SQL}) s USING (company_code, material_number)),
z AS (SELECT *, contains(description, '500g') OR material_number IN ('F04', 'F05') AS small,
        contains(description, '1kg') OR material_number IN ('F11', 'F12', 'F13') AS large FROM b),
r AS (SELECT *, CASE
    WHEN contains(material_number, 'F04') OR (contains(description, 'Raisin') AND small) THEN 1
    WHEN contains(material_number, 'F05') OR (contains(description, 'Original') AND small) THEN 2
    WHEN contains(material_number, 'F11') OR ((contains(description, 'Nut') OR contains(description, 'Noix'))
         AND large) THEN 3
    WHEN contains(material_number, 'F12') OR ((contains(description, 'Blueberry')
         OR contains(description, 'Bleuet')) AND large) THEN 4
    WHEN contains(material_number, 'F13') OR ((contains(description, 'Strawberry')
         OR contains(description, 'Fraise')) AND large) THEN 5 END AS rule FROM z)
SELECT company_code, material_number, description, stock,
  CASE WHEN stock = 0 THEN 'STOP' WHEN rule = 2 THEN 'PRIORITY' WHEN rule IN (3, 4) THEN 'ALTERNATE' END AS north,
  CASE WHEN stock = 0 THEN 'STOP' WHEN rule = 1 THEN 'MEDIUM' WHEN rule IN (3, 4, 5) THEN 'SUSTAIN' END AS south,
  CASE WHEN stock = 0 THEN 'STOP' WHEN rule = 1 THEN 'PRIORITY' WHEN rule = 5 THEN 'MEDIUM' END AS west,
  coalesce(rule IN (3, 4), false) AS rival
FROM r
"""


MARKETING_LEVELS_SQL = _marketing_levels_sql()

MARKETING_CANNIBALIZATION_SQL = f"""
WITH r AS (SELECT * FROM ({MARKETING_LEVELS_SQL}) WHERE rival),
n AS (SELECT company_code, count(*) AS n FROM r GROUP BY ALL),
f AS (SELECT company_code, material_number AS focus FROM r
      QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY stock DESC, material_number) = 1)
SELECT r.company_code, r.material_number, r.stock,
  CASE WHEN r.stock = 0 THEN 'STOP' WHEN r.material_number = f.focus THEN 'FOCUS' ELSE 'PAUSE' END AS north
FROM r JOIN n USING (company_code) JOIN f USING (company_code) WHERE n.n >= 2
"""

MARKETING_PLAN_SQL = f"""
SELECT l.company_code, l.material_number, l.description, l.stock, coalesce(c.north, l.north) AS north, l.south,
       l.west, l.rival
FROM ({MARKETING_LEVELS_SQL}) l LEFT JOIN ({MARKETING_CANNIBALIZATION_SQL}) c USING (company_code, material_number)
"""
