"""The source tables, with one declared schema each, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of each view, with canonical lower-case names.
TABLE_SCHEMAS = {
    "sales_records": (
        "row_id bigint, company_code string, game_id bigint, sales_order_number string, line_item string, "
        "sim_round bigint, sim_step bigint, material_number string, material_description string, "
        "distribution_channel string, area string, quantity bigint, quantity_delivered bigint, "
        "net_value decimal(18,2), cost decimal(18,2), currency string, posted_at timestamp"
    ),
    "market_figures": (
        "game_id bigint, sim_period bigint, material_description string, distribution_channel string, "
        "area string, sales_organization string, quantity bigint, average_price string, net_value decimal(18,2)"
    ),
    "price_conditions": (
        "condition_id bigint, company_code string, game_id bigint, material_number string, "
        "material_description string, distribution_channel string, price decimal(18,2), sim_round bigint, "
        "sim_step bigint"
    ),
    "inventory_snapshots": (
        "row_id bigint, company_code string, game_id bigint, sim_round bigint, sim_step bigint, "
        "material_number string, material_description string, storage_location string, stock bigint, "
        "restricted bigint"
    ),
    "company_valuations": (
        "company_code string, game_id bigint, sim_round bigint, sim_step bigint, bank_cash_account decimal(18,2), "
        "accounts_receivable decimal(18,2), bank_loan decimal(18,2), accounts_payable decimal(18,2), "
        "profit decimal(18,2), company_valuation decimal(18,2), credit_rating string"
    ),
    "purchase_orders": (
        "purchasing_order string, company_code string, game_id bigint, vendor string, material_number string, "
        "quantity bigint, status string, goods_receipt_round bigint, goods_receipt_step bigint"
    ),
    "production_orders": (
        "production_order string, company_code string, game_id bigint, material_number string, "
        "target_quantity bigint, confirmed_quantity bigint, begin_round bigint, begin_step bigint, "
        "end_round bigint, end_step bigint"
    ),
    "demand_forecasts": (
        "requirement_id bigint, company_code string, game_id bigint, sim_round bigint, material_number string, "
        "quantity bigint"
    ),
    "marketing_expenses": (
        "expense_id bigint, company_code string, game_id bigint, sim_round bigint, sim_step bigint, "
        "material_description string, area string, amount string"
    ),
    "view_pages": (
        "page_id bigint, view_name string, company_code string, fetched_at timestamp, http_status int, "
        "body string"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names and drop metadata columns (names starting with '__')."""
    kept = [c for c in df.columns if not c.strip().startswith("__")]
    renamed = [c.strip().lower() for c in kept]
    if renamed == df.columns:
        return df
    return df.select([F.col(f"`{c}`").alias(n) for c, n in zip(kept, renamed)])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one view from ``root/<name>.parquet`` with its declared schema and canonical column names."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return normalize_columns(reader.parquet(table_path(root, name)))
