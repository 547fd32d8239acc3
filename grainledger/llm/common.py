"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainledger.session import run_dir, shared_dir

# A word is a run of bytes other than ASCII white space: exactly what bytes.split() yields.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there, so that a lost executor
    costs a read and not a recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Words of a text; 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class Workspace:
    """Tables of one run in a new folder of the shared checkpoint folder; leaving the block deletes that folder.

    Unlike a checkpoint, a written table is compressed, and joins deal it out anew, so that skewed keys can be split.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, run_dir(spark, job)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.drop()
        self.release_shuffles()

    def release_shuffles(self) -> None:
        """Have Spark delete the shuffle files of finished steps, which it does once nothing refers to their plans."""
        gc.collect()
        self.spark._jvm.System.gc()

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no later step reads, or without names the whole folder."""
        for folder in [f"{self.path}/{name}" for name in names] or [self.path]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        self.release_shuffles()
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")
