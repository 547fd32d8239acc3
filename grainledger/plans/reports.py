"""Report jobs: the seven-table performance report, the executive summary and the strategy findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainledger.operators import finance, inventory, procurement, reports, sales
from grainledger.session import checkpointed, run_dir
from grainledger.sources.report_sink import write_tables
from grainledger.sources.tables import read_table


def shared_line_sums(spark: SparkSession, root: str) -> DataFrame:
    """The small per-(company, material, description, area, channel) sums of the current sales lines,
    checkpointed once (a cut in lineage written to the shared checkpoint folder) so several sales tables
    roll up from one read of the sales extract."""
    return checkpointed(sales.line_sums(sales.current_sales_lines(read_table(spark, root, "sales_records"))))


def performance_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven report tables over all companies, each input read once."""
    sums = shared_line_sums(spark, root)
    current = inventory.current_inventory(read_table(spark, root, "inventory_snapshots"))
    return {
        "valuation": finance.latest_valuation(read_table(spark, root, "company_valuations")),
        "sales_by_product": sales.sales_by_product(sums),
        "sales_by_area": sales.sales_by_area(sums),
        "sales_by_channel": sales.sales_by_channel(sums),
        "inventory": inventory.inventory_availability(current),
        "production_orders": procurement.production_progress(read_table(spark, root, "production_orders")),
        "purchase_orders": read_table(spark, root, "purchase_orders").distinct(),
    }


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven tables, empty ones included, and return each table's row count."""
    written = write_tables(spark, performance_tables(spark, root), run_dir(spark, "performance_report"),
                           skip_empty=False)
    return written.select("table_name", F.col("rows_written").alias("row_count"))


def write_report(spark: SparkSession, root: str) -> DataFrame:
    """Write each non-empty table of the performance report to its own folder; list what was written."""
    return write_tables(spark, performance_tables(spark, root), run_dir(spark, "write_report"))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_summary(read_table(spark, root, "company_valuations"),
                                     sales.current_sales_lines(read_table(spark, root, "sales_records")))


def strategy_findings(spark: SparkSession, root: str) -> DataFrame:
    """Build the findings, write them as a table and return the table as read back."""
    findings = reports.strategy_findings(shared_line_sums(spark, root))
    path = f"{run_dir(spark, 'strategy_findings')}/findings"
    findings.write.parquet(path)
    return spark.read.parquet(path)
