"""Keeping the latest row per key, the read side of an upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row in ``order`` (put the winning version first).

    Spark plans the ``row_number() = 1`` filter as a group limit before and
    after the shuffle on the key, so at most one row per key and map
    partition is shuffled. Make ``order`` total for repeatable results.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
