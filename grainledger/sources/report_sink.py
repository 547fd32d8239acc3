"""Writing report tables: one folder of Parquet files per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def without_metadata(df: DataFrame) -> DataFrame:
    """Drop columns whose names start with '__'."""
    return df.select([f"`{c}`" for c in df.columns if not c.startswith("__")])


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                 skip_empty: bool = True) -> DataFrame:
    """Write each table to the new folder ``out_dir/<name>`` without metadata columns.

    Rows are counted while they are written, so each table is computed once and never held. With ``skip_empty`` a table that turns out empty
    isn't listed and its folder, just created, goes again. Returns (table_name, rows_written, columns_written).
    """
    written = []
    for name, df in tables.items():
        clean, seen = without_metadata(df), Observation()
        folder = f"{out_dir.rstrip('/')}/{name}"
        clean.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(folder)  # fails if the folder was there before
        if seen.get["rows"] or not skip_empty:
            written.append((name, seen.get["rows"], len(clean.columns)))
        else:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return spark.createDataFrame(written, "table_name string, rows_written bigint, columns_written int")
