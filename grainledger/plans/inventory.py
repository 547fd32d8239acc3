"""Inventory and procurement jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainledger.operators import inventory, pricing, procurement, sales
from grainledger.plans.sales import sales_lines
from grainledger.sources.tables import read_table


def current_inventory_rows(spark: SparkSession, root: str) -> DataFrame:
    return inventory.current_inventory(read_table(spark, root, "inventory_snapshots"))


def inventory_availability(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_availability(current_inventory_rows(spark, root))


def stock_by_material(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_by_material(current_inventory_rows(spark, root))


def finished_goods_totals(spark: SparkSession, root: str) -> DataFrame:
    return inventory.finished_goods_totals(current_inventory_rows(spark, root))


def stock_level_alert(spark: SparkSession, root: str) -> DataFrame:
    products = pricing.active_products(read_table(spark, root, "price_conditions"))
    return inventory.stock_level_alert(current_inventory_rows(spark, root), products)


def stock_carrying_cost(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_carrying_cost(current_inventory_rows(spark, root))


def stockouts(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stockouts(current_inventory_rows(spark, root))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    return inventory.reorder_alerts(current_inventory_rows(spark, root),
                                    sales.daily_consumption(sales_lines(spark, root)))


def net_requirements(spark: SparkSession, root: str) -> DataFrame:
    return inventory.net_requirements(read_table(spark, root, "demand_forecasts"),
                                      current_inventory_rows(spark, root))


def projected_stock_by_round(spark: SparkSession, root: str) -> DataFrame:
    return inventory.projected_stock_by_round(current_inventory_rows(spark, root),
                                              read_table(spark, root, "production_orders"),
                                              read_table(spark, root, "demand_forecasts"))


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return procurement.open_purchase_orders(read_table(spark, root, "purchase_orders"))


def current_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return procurement.current_purchase_orders(read_table(spark, root, "purchase_orders"))


def production_progress(spark: SparkSession, root: str) -> DataFrame:
    return procurement.production_progress(read_table(spark, root, "production_orders"))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return inventory.forecast_accuracy(read_table(spark, root, "demand_forecasts"), sales_lines(spark, root))


def vendor_concentration(spark: SparkSession, root: str) -> DataFrame:
    return procurement.vendor_concentration(read_table(spark, root, "purchase_orders"))


def production_plan(spark: SparkSession, root: str) -> DataFrame:
    production = read_table(spark, root, "production_orders")
    projected = inventory.projected_stock_by_round(current_inventory_rows(spark, root), production, read_table(spark, root, "demand_forecasts"))
    return inventory.production_plan(projected, production, sales.product_profitability(sales_lines(spark, root)))
