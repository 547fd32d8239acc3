"""Purchase and production orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainledger.functions import ratio, round_half_even

DELIVERED = "Delivered"
OPEN = "Open"


def open_purchase_orders(orders: DataFrame) -> DataFrame:
    """Distinct purchase order rows whose status is not exactly 'Delivered' (a NULL status is open)."""
    return orders.distinct().where(~F.col("status").eqNullSafe(DELIVERED))


def current_purchase_orders(orders: DataFrame) -> DataFrame:
    """One row per purchase order: its delivered row (latest goods receipt) if any, else an open row."""
    delivered = F.col("status").eqNullSafe(DELIVERED)
    tie_breakers = [F.col(c) for c in ("company_code", "game_id", "vendor", "material_number", "quantity", "status")]
    pick = F.max_by(F.struct(*orders.columns),
                    F.struct(delivered, F.col("goods_receipt_round"), F.col("goods_receipt_step"), *tie_breakers))
    chosen = orders.groupBy("purchasing_order").agg(pick.alias("_o")).select("_o.*")
    is_delivered = F.col("status").eqNullSafe(DELIVERED)
    return chosen.select(
        "purchasing_order", "company_code", "game_id", "vendor", "material_number", "quantity",
        F.when(is_delivered, F.col("status")).otherwise(F.lit(OPEN)).alias("status"),
        F.when(is_delivered, F.col("goods_receipt_round")).alias("goods_receipt_round"),
        F.when(is_delivered, F.col("goods_receipt_step")).alias("goods_receipt_step"),
        (~is_delivered).alias("is_open"))


def vendor_concentration(orders: DataFrame) -> DataFrame:
    """Per company and vendor, over the reconciled purchase orders: orders, quantity ordered, its share of
    the company's purchased quantity (1 place) and the vendor's rank by quantity (ties: vendor code)."""
    current = current_purchase_orders(orders)
    per_vendor = current.groupBy("company_code", "vendor").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
    company = Window.partitionBy("company_code")
    share = round_half_even(ratio(F.col("quantity"), F.sum("quantity").over(company)) * 100, 1)
    rank = F.row_number().over(company.orderBy(F.col("quantity").desc(), F.col("vendor")))
    return per_vendor.select("company_code", "vendor", "orders", "quantity", share.alias("share_pct"),
                             rank.cast("int").alias("rank"))


def production_orders(orders: DataFrame) -> DataFrame:
    """Production orders with copies (equal production_order) once."""
    return orders.dropDuplicates(["production_order"])


def production_progress(orders: DataFrame) -> DataFrame:
    """Per production order: percent confirmed (2 places; 0 for a zero target) and completeness."""
    confirmed = F.coalesce(F.col("confirmed_quantity"), F.lit(0)).cast("bigint")
    progress = F.when(F.col("target_quantity") == 0, F.lit(0.0)).otherwise(
        round_half_even(ratio(confirmed, F.col("target_quantity")) * 100, 2))
    return production_orders(orders).select(
        "production_order", "company_code", "material_number", "target_quantity", confirmed.alias("confirmed"),
        progress.alias("progress_pct"), (confirmed >= F.col("target_quantity")).alias("is_complete"))


# Expected-result SQL (DuckDB) over the source tables registered as views under their names.

OPEN_PURCHASE_ORDERS_SQL = """
SELECT DISTINCT * FROM purchase_orders WHERE status IS DISTINCT FROM 'Delivered'
"""

CURRENT_PURCHASE_ORDERS_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchase_orders),
c AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY purchasing_order ORDER BY
        (status IS NOT DISTINCT FROM 'Delivered') DESC, goods_receipt_round DESC NULLS LAST,
        goods_receipt_step DESC NULLS LAST, company_code DESC NULLS LAST, game_id DESC NULLS LAST,
        vendor DESC NULLS LAST, material_number DESC NULLS LAST, quantity DESC NULLS LAST,
        status DESC NULLS LAST) = 1)
SELECT purchasing_order, company_code, game_id, vendor, material_number, quantity,
  CASE WHEN status = 'Delivered' THEN status ELSE 'Open' END AS status,
  CASE WHEN status = 'Delivered' THEN goods_receipt_round END AS goods_receipt_round,
  CASE WHEN status = 'Delivered' THEN goods_receipt_step END AS goods_receipt_step,
  status IS DISTINCT FROM 'Delivered' AS is_open
FROM c
"""

PRODUCTION_PROGRESS_SQL = """
SELECT production_order, company_code, material_number, target_quantity,
  CAST(coalesce(confirmed_quantity, 0) AS BIGINT) AS confirmed,
  CASE WHEN target_quantity = 0 THEN 0.0 ELSE
    round_even(CAST(coalesce(confirmed_quantity, 0) AS DOUBLE) / target_quantity * 100 * 100, 0) / 100 + 0.0
  END AS progress_pct,
  coalesce(confirmed_quantity, 0) >= target_quantity AS is_complete
FROM (SELECT DISTINCT * FROM production_orders)
"""

VENDOR_CONCENTRATION_SQL = f"""
WITH c AS ({CURRENT_PURCHASE_ORDERS_SQL}),
v AS (SELECT company_code, vendor, CAST(count(*) AS BIGINT) AS orders,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity FROM c GROUP BY ALL)
SELECT *, round_even(quantity / nullif(CAST(sum(quantity) OVER (PARTITION BY company_code) AS DOUBLE), 0)
                     * 100 * 10, 0) / 10 + 0.0 AS share_pct,
  CAST(row_number() OVER (PARTITION BY company_code ORDER BY quantity DESC, vendor) AS INTEGER) AS rank
FROM v
"""
