"""Bounded-memory sketches for frequent items.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity``
counters in every partition, merging the summary batch by batch, so a
partition's memory is bounded whatever its number of distinct items.
Misra-Gries summaries are mergeable: adding the counters of all partitions
gives an estimate that never exceeds an item's true count and falls short of
it by at most ``N / (capacity + 1)``, N being the number of items. The merge
is an ordinary aggregation over at most ``capacity`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters, subtracting the (capacity+1)-th count."""
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[capacity]
    kept = ordered.iloc[:capacity] - cut
    return kept[kept > 0]


def _summaries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0).astype("int64")
            summary = _prune(summary, capacity)
        yield pd.DataFrame({"item": summary.index.astype(object), "counter": summary.values})
    return summarize


def heavy_hitters(items: DataFrame, item_col: str, capacity: int) -> DataFrame:
    """Estimated counts of the frequent values of ``item_col``.

    Returns (item, estimate) for every value still counted in some
    partition summary. Each estimate is at most the true count and at least
    the true count minus ``N / (capacity + 1)``.
    """
    schema = StructType([StructField("item", StringType(), True),
                         StructField("counter", LongType(), False)])
    partial = items.select(F.col(item_col).alias("item")).mapInPandas(_summaries(capacity), schema)
    return partial.groupBy("item").agg(F.sum("counter").alias("estimate"))
