"""What every company should decide now, in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainledger.operators import finance, inventory, market, marketing, pricing, sales
from grainledger.plans.pricing import stored_settings
from grainledger.session import checkpointed
from grainledger.sources.tables import read_table


def sales_sums(lines: DataFrame) -> DataFrame:
    """The current sales lines summed per product, description, channel and game day, from which velocity, daily use and descriptions follow."""
    keys = ["company_code", "material_number", "material_description", "distribution_channel", "sim_step"]
    return lines.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("quantity", "net_value", "cost")])


def decision_board(spark: SparkSession, root: str) -> DataFrame:
    """Price actions, reorders, requirements, marketing levels and spend, debt and production setup of every company.

    Each row has a topic, the subject (a material or its description), a detail (channel or area), a decision and its amount;
    parts that a topic doesn't have are empty, a missing decision or amount is NULL. Sales sums, current stock and price settings are stored once
    and shared by the topics, so each table is read once.
    """
    sold = checkpointed(sales_sums(sales.current_sales_lines(read_table(spark, root, "sales_records"))))
    current = checkpointed(inventory.current_inventory(read_table(spark, root, "inventory_snapshots")))
    settings = stored_settings(spark, root)
    stock = inventory.stock_by_material(current)
    benchmarks = market.market_price_benchmarks(market.market_rows(read_table(spark, root, "market_figures")), settings)
    adjustments = pricing.price_adjustments(pricing.current_price_conditions(settings), benchmarks, sales.sales_velocity(sold), stock)
    plan = marketing.marketing_plan(pricing.active_products(settings), sold, stock)
    levels = plan.select("company_code", "material_number", F.explode(F.array(*[
        F.struct(F.lit(area).alias("area"), F.col(area).alias("level")) for area in ("north", "south", "west")])).alias("plan"))
    cash = finance.cash_position(finance.latest_valuation(read_table(spark, root, "company_valuations")))

    def topic(rows: DataFrame, name: str, subject: Column, detail: Column, decision: Column, amount: Column) -> DataFrame:
        return rows.select("company_code", F.lit(name).alias("topic"), subject.alias("subject"), detail.alias("detail"),
                           decision.cast("string").alias("decision"), amount.cast("double").alias("amount"))

    material, none, nothing = F.col("material_number"), F.lit(""), F.lit(None)
    return reduce(DataFrame.unionByName, [
        topic(pricing.top_price_adjustments(adjustments), "price", material, F.col("distribution_channel"), F.col("action"),
              F.col("advised_price")),
        topic(inventory.reorder_alerts(current, sales.daily_consumption(sold)), "reorder", material, none, F.col("urgency"),
              F.col("days_of_cover")),
        topic(inventory.net_requirements(read_table(spark, root, "demand_forecasts"), current), "requirement", material, none, nothing,
              F.col("order_quantity")),
        topic(levels.where("plan.level is not null"), "marketing", material, F.col("plan.area"), F.col("plan.level"), nothing),
        topic(marketing.marketing_spend(read_table(spark, root, "marketing_expenses")), "spend", F.col("material_description"), none,
              nothing, F.col("spend")),
        topic(finance.debt_payoff(cash), "debt", none, none, F.col("action"), F.col("amount")),
        topic(finance.setup_payback(read_table(spark, root, "production_orders")), "setup", none, none, F.col("decision"),
              F.col("payback_days"))])
