"""Landing arriving files in a table, each file once.

The files of a table folder are read as a stream up to what is there now, and appended to a Parquet table. Spark's checkpoint remembers which
files were taken and the sink's own log which output is complete, so a run that was stopped is resumed without loss or repeats, and another run over
the same files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grainledger.sources.tables import TABLE_SCHEMAS


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of the table ``name`` in ``root`` (one file or a folder of part files) as a stream."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet*")


def start_landing(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append the rows of a stream to the Parquet table at ``path`` until everything present has been taken."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{path}_progress")
    return writer.partitionBy(*partition_by).trigger(availableNow=True).start()


def landed_table(spark: SparkSession, root: str, name: str, target: str) -> DataFrame:
    """Land what arrived in the table ``name`` since the last run, and return all rows landed in ``target`` so far."""
    start_landing(table_stream(spark, root, name), f"{target}/{name}").awaitTermination()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{target}/{name}")
