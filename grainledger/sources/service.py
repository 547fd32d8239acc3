"""Views of the ERP service as the tables that the jobs read.

The service answers for one company of one game at a time, so its rows carry neither; both come from the read. Columns that a view
doesn't send are filled in: a missing ``*_id`` is a hash of the row, so that copies share it; a missing round or step is 0, the
present; everything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainledger.functions import whole_number
from grainledger.sources import pages as page_decoding
from grainledger.sources.learned_views import typed_records
from grainledger.sources.tables import TABLE_SCHEMAS, table_path

VIEW_TABLES = {
    "Sales": "sales_records",
    "Market": "market_figures",
    "Current_Inventory": "inventory_snapshots",
    "Current_Pricing_Conditions": "price_conditions",
    "Company_Valuation": "company_valuations",
    "Production_Orders": "production_orders",
    "Purchase_Orders": "purchase_orders",
    "Independent_Requirements": "demand_forecasts",
    "Marketing_Expenses": "marketing_expenses",
}
READ_FROM = ("company_code", "game_id")


def table_fields(view: str) -> list[T.StructField]:
    return T._parse_datatype_string(TABLE_SCHEMAS[VIEW_TABLES[view]]).fields


def as_table(rows: DataFrame, view: str, company_code: str, game_id: int) -> DataFrame:
    """Rows of ``view``, as the ``odata`` source returns them for one company, in the shape of the view's table."""
    known = {"company_code": F.lit(company_code), "game_id": F.lit(game_id), "sim_round": F.lit(0), "sim_step": F.lit(0)}

    def column(name: str):
        if name in rows.columns:
            return F.col(name)
        return known.get(name, F.xxhash64(*rows.columns) if name.endswith("_id") else F.lit(None))

    return rows.select(*[column(f.name).cast(f.dataType).alias(f.name) for f in table_fields(view)])


def view_rows(pages: DataFrame, view: str) -> DataFrame:
    """All rows of ``view`` in response ``pages`` (view_name, company_code, game_id, body), in the shape of the view's table.

    Values that don't fit their column are NULL. A game's market is the same for all of its companies and comes once.
    """
    records = pages.where(F.col("view_name") == view).select(
        *READ_FROM, F.explode(page_decoding.sent_fields(F.col("body"))).alias("sent")).where("sent is not null").select(
        *READ_FROM, F.transform_keys("sent", lambda name, _: F.lower(F.trim(name))).alias("sent"))

    def column(field: T.StructField):
        if field.name in READ_FROM:
            return F.col(field.name)
        value = F.try_element_at("sent", F.lit(field.name))
        if isinstance(field.dataType, T.LongType):
            value = F.coalesce(value.try_cast("bigint"), whole_number(value.try_cast("decimal(38,10)")))
        if field.name in ("sim_round", "sim_step") or field.name.endswith("_id"):
            value = F.coalesce(value, F.xxhash64(*READ_FROM, F.map_entries("sent")) if field.name.endswith("_id") else F.lit(0))
        return value.try_cast(field.dataType).alias(field.name)

    rows = records.select(*[column(f) for f in table_fields(view)])
    return rows.distinct() if view == "Market" else rows


def learned_rows(pages: DataFrame, view: str) -> DataFrame:
    """All rows of a ``view`` that has no table of its own, with columns and types learned from its pages."""
    records = page_decoding.page_elements(pages.where(F.col("view_name") == view))
    return typed_records(records.select(*READ_FROM, "record"))


def land_views(spark: SparkSession, pages: DataFrame, target: str, views=tuple(VIEW_TABLES)) -> str:
    """Write one typed table per view to the new folder ``target``, which every job can then take as its root. A view without a table of its own is
    written under its name in lower case."""
    for view in views:
        rows = view_rows(pages, view) if view in VIEW_TABLES else learned_rows(pages, view)
        rows.write.parquet(table_path(target, VIEW_TABLES.get(view, view.lower())))
    return target
