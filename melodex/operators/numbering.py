"""Dense ids for the distinct values of a column, computed inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets the distinct values are numbered in; each bucket is numbered by one task.
ID_BUCKETS = 1024


def dense_ids(values: DataFrame, col: str, id_col: str, buckets: int = ID_BUCKETS) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2, ... without gathering them in one task.

    Distinct values are hashed into ``buckets`` buckets and numbered within
    each bucket; a bucket's first id is the count of values in the buckets
    before it, taken from a table of one row per bucket. Hashing distinct
    values spreads them evenly, so no bucket is hot.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    bucketed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)))
    within = bucketed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(col))) - 1)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (within.join(F.broadcast(offsets), "_bucket")
            .select(col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("long").alias(id_col)))


def ordered_ids(df: DataFrame, col: str, id_col: str, prefix_chars: int = 2) -> DataFrame:
    """Number the rows of ``df`` 1, 2, 3, ... in ascending order of the string ``col``.

    Rows are grouped by the first ``prefix_chars`` characters of ``col``;
    because a fixed-length prefix orders the same way as the whole string,
    numbering within each prefix group and adding the count of rows in the
    groups before it gives the global position. Only the table of group
    sizes, one row per prefix, is ordered in one place. Make ``col`` unique
    for a repeatable numbering.
    """
    prefixed = df.withColumn("_prefix", F.substring(F.col(col), 1, prefix_chars))
    within = prefixed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_prefix").orderBy(F.col(col))))
    sizes = prefixed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_prefix",
        F.sum("_n").over(Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"))
    numbered = within.join(F.broadcast(offsets), "_prefix")
    return numbered.withColumn(id_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("int")) \
        .drop("_prefix", "_pos", "_offset")
