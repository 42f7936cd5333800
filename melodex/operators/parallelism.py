"""Matching the partition count of small inputs to the cores that process them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions when it has fewer.

    For CPU-heavy per-row work (parsing payloads) on an input that arrives
    in a few large splits. Inputs that already have enough partitions, as
    any large table has, are returned unchanged, so no shuffle is added.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
