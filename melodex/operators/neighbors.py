"""Exact top-k item search against a set of reference items.

Queries and reference items are dealt into blocks of bounded size, and every
block of queries meets every block of items in a task of its own, where numpy
scores them and keeps only each query's best ``k``. The winners of all blocks
are merged by a top-k per query. The answer is exact whatever the number of
items; no (query, item) pair becomes a row, and neither side passes through
the driver or has to fit into one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.operators.ranking import top_k_per_group

# Reference rows and query rows, on average, that meet in one task.
CHUNK_ROWS = 50_000
QUERY_ROWS = 2_500

# Query rows scored together; bounds the distance matrix at QUERY_BLOCK x chunk.
QUERY_BLOCK = 256

RESULT_COLUMNS = ["query_id", "rank", "item_id", "score"]


def _best_k(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the ``k`` smallest scores, ties by smaller id, and their scores."""
    finite = np.isfinite(scores)
    n = int(finite.sum())
    if n == 0:
        return np.empty(0, dtype=np.int64), np.empty(0)
    take = min(k, n)
    cand = np.flatnonzero(finite)
    if n > take:
        kth = np.partition(scores[cand], take - 1)[take - 1]
        cand = cand[scores[cand] <= kth]
    order = np.lexsort((ids[cand], scores[cand]))[:take]
    chosen = cand[order]
    return chosen, scores[chosen]


def _searcher(k: int, mode: str, exclude_self: bool, excluded: bool):
    """Function that scores one block of queries against one block of items."""
    def search(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(items):
            ref_ids, ref = items["_id"].to_numpy(np.int64), np.stack(items["_vec"].to_numpy()).astype(np.float64)
            q_ids, q = queries["_qid"].to_numpy(np.int64), np.stack(queries["_vec"].to_numpy()).astype(np.float64)
            for lo in range(0, len(q), QUERY_BLOCK):
                block = q[lo:lo + QUERY_BLOCK]
                if mode == "distance":
                    d2 = np.zeros((len(block), len(ref)))
                    for j in range(q.shape[1]):
                        d2 += (block[:, j, None] - ref[None, :, j]) ** 2
                    scores = np.sqrt(d2)  # ranked as reported, so that equal distances are ties
                else:
                    scores = -(block @ ref.T)
                if exclude_self:
                    scores[q_ids[lo:lo + QUERY_BLOCK, None] == ref_ids[None, :]] = np.inf
                for row, s in enumerate(scores, lo):
                    if excluded and queries["_excluded"].iloc[row] is not None:
                        s[np.isin(ref_ids, np.asarray(queries["_excluded"].iloc[row], dtype=np.int64))] = np.inf
                    idx, best = _best_k(s, ref_ids, k)
                    found.append((np.full(len(idx), q_ids[row]), ref_ids[idx], best if mode == "distance" else -best))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "item_id", "score"), columns)))
    return search


def _run(queries: DataFrame, items: DataFrame, k: int, mode: str, exclude_self: bool,
         chunk_rows: int, query_rows: int) -> DataFrame:
    """Best ``k`` of items (_id, _vec) for each of queries (_qid, _vec, and _excluded if given)."""
    query_blocks = max(1, math.ceil(queries.count() / query_rows))
    item_blocks = max(1, math.ceil(items.count() / chunk_rows))

    def dealt(rows: DataFrame, id_col: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(id_col), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    left = dealt(queries, "_qid", "_query_block", query_blocks, "_item_block", item_blocks)
    right = dealt(items, "_id", "_item_block", item_blocks, "_query_block", query_blocks)
    keys = ["_query_block", "_item_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _searcher(k, mode, exclude_self, "_excluded" in queries.columns), "query_id long, item_id long, score double")
    order = [F.col("score").asc() if mode == "distance" else F.col("score").desc(), F.col("item_id").asc()]
    return top_k_per_group(found, ["query_id"], k, order).select(*RESULT_COLUMNS)


def nearest_by_distance(items: DataFrame, id_col: str, feature_cols: list[str], k: int,
                        chunk_rows: int = CHUNK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """For every item, the ``k`` other items nearest in Euclidean distance, ties by smaller id.

    Returns (query_id, rank, item_id, score) with score the distance.
    """
    refs = items.select(F.col(id_col).cast("long").alias("_id"),
                        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("_vec"))
    return _run(refs.withColumnRenamed("_id", "_qid"), refs, k, "distance", True, chunk_rows, query_rows)


def best_by_dot_product(queries: DataFrame, query_id: str, query_vec: str, items: DataFrame,
                        item_id: str, item_vec: str, k: int, excluded: str | None = None,
                        chunk_rows: int = CHUNK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """For every query vector, the ``k`` items with the highest dot product, ties by smaller id.

    ``excluded`` names an array column of item ids a query must not get.
    Returns (query_id, rank, item_id, score).
    """
    q = queries.select(F.col(query_id).cast("long").alias("_qid"), F.col(query_vec).alias("_vec"),
                       *([F.col(excluded).alias("_excluded")] if excluded else []))
    refs = items.select(F.col(item_id).cast("long").alias("_id"), F.col(item_vec).alias("_vec"))
    return _run(q, refs, k, "dot", False, chunk_rows, query_rows)
