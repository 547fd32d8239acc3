"""Finance and marketing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainledger.operators import finance, marketing, pricing
from grainledger.operators.inventory import stock_by_material
from grainledger.plans.inventory import current_inventory_rows
from grainledger.plans.sales import sales_lines
from grainledger.session import checkpointed
from grainledger.sources.tables import read_table


def latest_valuation(spark: SparkSession, root: str) -> DataFrame:
    return finance.latest_valuation(read_table(spark, root, "company_valuations"))


def cash_position(spark: SparkSession, root: str) -> DataFrame:
    return finance.cash_position(latest_valuation(spark, root))


def debt_payoff(spark: SparkSession, root: str) -> DataFrame:
    return finance.debt_payoff(cash_position(spark, root))


def valuation_impact(spark: SparkSession, root: str) -> DataFrame:
    return finance.valuation_impact(cash_position(spark, root))


def valuation_rules_history(spark: SparkSession, root: str) -> DataFrame:
    return finance.valuation_rules_history(read_table(spark, root, "company_valuations"))


def company_league_table(spark: SparkSession, root: str) -> DataFrame:
    return finance.company_league_table(latest_valuation(spark, root))


def setup_payback(spark: SparkSession, root: str) -> DataFrame:
    return finance.setup_payback(read_table(spark, root, "production_orders"))


def marketing_spend(spark: SparkSession, root: str) -> DataFrame:
    return marketing.marketing_spend(read_table(spark, root, "marketing_expenses"))


def _plan_inputs(spark: SparkSession, root: str):
    active = pricing.active_products(read_table(spark, root, "price_conditions"))
    return active, sales_lines(spark, root), stock_by_material(current_inventory_rows(spark, root))


def marketing_plan(spark: SparkSession, root: str) -> DataFrame:
    return marketing.marketing_plan(*_plan_inputs(spark, root))


def marketing_cannibalization(spark: SparkSession, root: str) -> DataFrame:
    return marketing.marketing_cannibalization(marketing.marketing_levels(*_plan_inputs(spark, root)))


def final_valuation_forecast(spark: SparkSession, root: str) -> DataFrame:
    return finance.final_valuation_forecast(checkpointed(finance.closing_valuations(read_table(spark, root, "company_valuations"))))
