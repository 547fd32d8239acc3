"""Sales jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainledger.operators import pricing, sales
from grainledger.sources.tables import read_table


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales.current_sales_lines(read_table(spark, root, "sales_records"))


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_product(sales_lines(spark, root))


def sales_by_area(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_area(sales_lines(spark, root))


def sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_channel(sales_lines(spark, root))


def sales_by_round(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_round(sales_lines(spark, root))


def sales_by_product_area(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_product_area(sales_lines(spark, root))


def sales_by_product_channel(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_product_channel(sales_lines(spark, root))


def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_profitability(sales_lines(spark, root))


def sale_line_metrics(spark: SparkSession, root: str) -> DataFrame:
    return sales.sale_line_metrics(sales_lines(spark, root))


def price_point_demand(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_point_demand(sales_lines(spark, root))


def sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_velocity(sales_lines(spark, root))


def daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_consumption(sales_lines(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products(sales_by_product(spark, root))


def best_area(spark: SparkSession, root: str) -> DataFrame:
    return sales.best_area(sales_by_area(spark, root))


def best_channel(spark: SparkSession, root: str) -> DataFrame:
    return sales.best_channel(sales_by_channel(spark, root))


def profit_contribution(spark: SparkSession, root: str) -> DataFrame:
    return sales.profit_contribution(sales_by_product(spark, root))


def portfolio_quadrants(spark: SparkSession, root: str) -> DataFrame:
    return sales.portfolio_quadrants(sales_by_product(spark, root))


def portfolio_weights(spark: SparkSession, root: str) -> DataFrame:
    return sales.portfolio_weights(sales_by_product(spark, root))


def channel_label(spark: SparkSession, root: str) -> DataFrame:
    return sales.channel_labels(read_table(spark, root, "sales_records"))


def filter_products(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines of each company's priced products (its active products)."""
    products = pricing.active_products(read_table(spark, root, "price_conditions"))
    return sales.filter_products(sales_lines(spark, root), products)


def order_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_fulfilment(read_table(spark, root, "sales_records"))
