"""Jobs that maintain tables as files arrive: current prices, stock and sales lines, and ingested service pages.

Each run lands the files that no earlier run took (see ``sources.landing``) in ``target``, or in a new folder of the cluster's shared
checkpoint folder, and returns the current rows. What is current follows from all landed rows, so neither the order of the files nor a
repeated run changes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainledger.operators import inventory, pricing, sales
from grainledger.session import run_dir
from grainledger.sources import learned_views
from grainledger.sources import pages as page_decoding
from grainledger.sources.landing import landed_table, start_landing, table_stream


def current_price_conditions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The selling price in force per company, material and channel; a later setting replaces an earlier one."""
    return pricing.current_price_conditions(
        landed_table(spark, root, "price_conditions", target or run_dir(spark, "current_price_conditions")))


def current_inventory(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The current stock rows; a company's newest snapshot replaces all of its rows."""
    return inventory.current_inventory(
        landed_table(spark, root, "inventory_snapshots", target or run_dir(spark, "current_inventory")))


def merge_sales_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The current sales lines; a line's latest posting replaces the earlier ones."""
    return sales.current_sales_lines(landed_table(spark, root, "sales_records", target or run_dir(spark, "merge_sales_lines")))


def land_records(spark: SparkSession, pages: DataFrame, target: str) -> DataFrame:
    """Parse a stream of response pages once, land the records by view and return all records landed so far."""
    parsed = page_decoding.parsed_pages(pages)
    start_landing(parsed, f"{target}/records", ("view_name",)).awaitTermination()
    return spark.read.schema(parsed.schema).parquet(f"{target}/records")


def ingest_pages(spark: SparkSession, pages: DataFrame, target: str) -> None:
    """Turn a stream of response pages into one typed table per view with a declared record, ``target/<view>``.

    Rows that aren't valid lie apart in their table's partition ``valid=false``. Pages that can't be read, or whose view has no declared
    record, are listed in ``target/quarantined_pages``.
    """
    schema = land_records(spark, pages, target).schema
    records = spark.readStream.schema(schema).parquet(f"{target}/records")
    undeclared = F.when(~F.coalesce(F.col("view_name").isin(*page_decoding.RECORDS), F.lit(False)), "undeclared_view")
    bad_pages = records.where(F.coalesce("row_pos", F.lit(0)) == 0).withColumn("reason", F.coalesce("reason", undeclared)).where(
        "reason is not null").select("page_id", "view_name", "company_code", "http_status", "reason")
    running = [start_landing(bad_pages, f"{target}/quarantined_pages")]
    rows = records.where("row_pos is not null")
    for view in page_decoding.RECORDS:
        typed = page_decoding.sales_rows(rows) if view == "Sales" else page_decoding.typed_view_rows(rows, view)
        running.append(start_landing(typed, f"{target}/{view}", ("valid",)))
    for query in running:
        query.awaitTermination()


def quarantined_rows(spark: SparkSession, target: str) -> DataFrame:
    """View, page and position of every ingested row that isn't valid."""
    return reduce(DataFrame.unionByName, [
        spark.read.schema("page_id bigint, row_pos int, valid boolean").parquet(f"{target}/{view}").where("not valid").select(
            F.lit(view).alias("view_name"), "page_id", "row_pos") for view in page_decoding.RECORDS])


def ingest_view_pages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest the raw view pages and return the typed Sales rows, valid and invalid."""
    target = target or run_dir(spark, "ingest_view_pages")
    ingest_pages(spark, table_stream(spark, root, "view_pages"), target)
    columns = ", ".join(f"{name} {kind}" for name, kind in page_decoding.SALES_TYPED)
    return spark.read.schema(f"page_id bigint, row_pos int, {columns}, valid boolean").parquet(f"{target}/Sales")


def land_undeclared_views(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land every view as a typed table whose columns are learned from its pages; returns the columns with their types and how full they are."""
    target = target or run_dir(spark, "land_undeclared_views")
    return learned_views.write_views(land_records(spark, table_stream(spark, root, "view_pages"), target), target)
