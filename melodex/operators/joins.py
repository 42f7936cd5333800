"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows and in bytes of its values as text, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20


def is_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows and ``max_bytes`` bytes, so that it can be shipped whole to every task."""
    size = dim.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length(F.struct("*").cast("string"))), F.lit(0)).alias("bytes")).first()
    return size["rows"] <= max_rows and size["bytes"] <= max_bytes


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``dim`` for a broadcast join when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The size is measured on the (already pruned) dimension. Beyond either
    limit the join is left to the planner, which shuffles both sides
    and lets adaptive execution split skewed keys.
    """
    return F.broadcast(dim) if is_small(dim, max_rows, max_bytes) else dim
