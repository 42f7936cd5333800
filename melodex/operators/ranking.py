"""Top-k lists, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order (end it with a unique column) so that
    the result is repeatable. The limit is planned as a per-partition
    top-k followed by one merge of at most ``k`` rows per partition; the
    numbering then runs over those ``k`` rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group of ``keys`` in ``order``, numbered 1..k.

    Spark plans the rank filter as a group limit on both sides of the
    shuffle, so at most ``k`` rows per group and map partition cross the
    network. Apply it to aggregated rows (one per group member) so a large
    group costs one row per distinct member, not one per input row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
