"""Pricing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainledger.operators import market, price_model, pricing, sales
from grainledger.operators.inventory import stock_by_material
from grainledger.plans.inventory import current_inventory_rows
from grainledger.plans.sales import sales_lines
from grainledger.session import checkpointed
from grainledger.sources.tables import read_table


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    return pricing.current_price_conditions(read_table(spark, root, "price_conditions"))


def active_products(spark: SparkSession, root: str) -> DataFrame:
    return pricing.active_products(read_table(spark, root, "price_conditions"))


def stored_settings(spark: SparkSession, root: str) -> DataFrame:
    """The last settings, read once from the log and stored, for jobs that use them in several places."""
    return checkpointed(pricing.last_settings(read_table(spark, root, "price_conditions")))


def _adjustments(spark: SparkSession, root: str, settings: DataFrame, lines: DataFrame) -> DataFrame:
    benchmarks = market.market_price_benchmarks(market.market_rows(read_table(spark, root, "market_figures")), settings)
    return pricing.price_adjustments(pricing.current_price_conditions(settings), benchmarks,
                                     sales.sales_velocity(lines), stock_by_material(current_inventory_rows(spark, root)))


def price_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return _adjustments(spark, root, stored_settings(spark, root), sales_lines(spark, root))


def top_price_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return pricing.top_price_adjustments(price_adjustments(spark, root))


def sales_with_price_advice(spark: SparkSession, root: str) -> DataFrame:
    """Product figures and velocities both roll up from one checkpointed aggregate of the sales lines."""
    from grainledger.plans.reports import shared_line_sums
    sums, settings = shared_line_sums(spark, root), stored_settings(spark, root)
    top = pricing.top_price_adjustments(_adjustments(spark, root, settings, sums))
    return pricing.sales_with_price_advice(sales.sales_by_product(sums), pricing.active_products(settings), top)


def revenue_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return pricing.revenue_scenarios(current_prices(spark, root)).drop("elasticity_used")


def fit_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return pricing.fit_price_elasticity(sales.price_point_demand(sales_lines(spark, root)))


def revenue_scenarios_fitted(spark: SparkSession, root: str) -> DataFrame:
    fitted = fit_price_elasticity(spark, root).select("company_code", "material_number", "elasticity")
    current = current_prices(spark, root).join(fitted, ["company_code", "material_number"], "left")
    elasticity = F.coalesce(F.col("elasticity"), F.lit(pricing.DEFAULT_ELASTICITY))
    return pricing.revenue_scenarios(current, elasticity)


def optimize_prices(spark: SparkSession, root: str) -> DataFrame:
    """The sales extract is read once, into a stored table of sums per game day."""
    keys = [*pricing.PRICE_KEY, "sim_round", "sim_step"]
    days = checkpointed(sales_lines(spark, root).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("quantity", "net_value", "cost")]))
    return price_model.optimize_prices(checkpointed(price_model.price_histories(days)), current_prices(spark, root), sales.product_profitability(days))
