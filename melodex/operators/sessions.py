"""Gap-based sessions without gathering a key's rows in one task.

A row starts a session when the previous row of its key (by time, then
tie-break) is more than ``gap`` earlier, or when there is none. Rows are
cut into time buckets as wide as the gap and ordered within each (key,
bucket) only. The previous row of a bucket's first row can only lie in the
bucket just before (anything earlier is more than a gap away), so one
small per-bucket summary supplies it. Session starts are then carried
forward across buckets through the same summary, which holds one row per
key and bucket, a size set by the time span, not by the row count. A key
that holds a third of all rows is thus spread over all its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int) -> DataFrame:
    """``df`` with ``session_start``: the time of the first row of the row's session.

    ``df`` is read by several branches of the plan; pass a materialised
    (checkpointed or stored) input when it is expensive to compute.
    """
    gap_us = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    rows = df.withColumn("_b", F.floor(micros / F.lit(gap_us)))

    in_bucket = Window.partitionBy(key, "_b").orderBy(F.col(ts), F.col(tiebreak))
    rows = rows.withColumn("_prev", F.lag(ts).over(in_bucket))

    last_in_bucket = (rows.groupBy(key, "_b").agg(F.max(ts).alias("_last"))
                      .select(key, (F.col("_b") + 1).alias("_b"), F.col("_last").alias("_before")))
    rows = rows.join(last_in_bucket, [key, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    starts = prev.isNull() | ((micros - F.unix_micros(prev)) > F.lit(gap_us))
    rows = rows.withColumn("_start", F.when(starts, F.col(ts)))

    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_open", F.max("_start").over(upto))

    per_bucket = rows.groupBy(key, "_b").agg(F.max("_start").alias("_last_start"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_b", F.max("_last_start").over(earlier).alias("_carried"))
    rows = rows.join(carried, [key, "_b"], "left")
    return (rows.withColumn("session_start", F.coalesce("_open", "_carried"))
            .drop("_b", "_prev", "_before", "_start", "_open", "_carried"))
