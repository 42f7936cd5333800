"""Intermediate tables in the shared work folder, and joins with tables that may be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.session import new_work_dir

SMALL_BYTES = 24 << 20


class Scratch:
    """Tables that one run writes, so that no later step computes them again; each can be removed once it has served."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, new_work_dir(spark, job)
        self.names: set[str] = set()

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        self.names.add(name)
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        """Delete tables that this run has written and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for name in self.names & set(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.names.discard(name)


def small_side(frame: DataFrame, bytes_a_row: int | Column) -> DataFrame:
    """Mark a written table to be sent to all executors if all its rows take at most SMALL_BYTES; else leave the join
    to shuffles."""
    size = frame.agg(F.sum(F.lit(bytes_a_row) if isinstance(bytes_a_row, int) else bytes_a_row)).first()[0] or 0
    return F.broadcast(frame) if size <= SMALL_BYTES else frame
