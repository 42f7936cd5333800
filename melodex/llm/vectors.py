"""Search whole-number vectors in blocks: blocks of queries against blocks of candidates, one pair at a time.

A block is one row that holds its vectors in packed form. Each block of queries meets the candidates in several
stripes, each in the order of its blocks; a task keeps only the queries' best finds and one block of candidates.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_ROWS, BLOCK_ROWS, STRIPES = 32_768, 8_192, 16
BLOCKS = "part long, stripe long, payload binary"


def usable(frame: DataFrame, id_column: str, vector_column: str, *others: Column) -> DataFrame:
    """The rows (id, vector, others) whose vectors are neither null nor hold a null, infinite or undefined component."""
    finite = "not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return frame.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), *others).where(f"vector is not null and {finite}")


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """A row of floor(scale * component) for each vector; shorter vectors end in zeros."""
    values = np.asarray(column.flatten()).astype(np.float64)
    sizes = np.asarray(column.value_lengths()).astype(np.int64)
    limit = float(2**63 - 1024)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.floor(scale * values).clip(-limit, limit)
    return matrix


def packed(matrix: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    least, most = matrix.min(initial=0), matrix.max(initial=0)
    return matrix.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= least and most <= np.iinfo(t).max))


def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix.astype(np.float64) ** 2).sum(1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of `a` with all rows of `b`; those beyond a long are set to its limits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width].T
    reach = lengths(a).max(initial=0) * lengths(b.T).max(initial=0)
    if reach < 2**53:  # no partial sum is longer than this, so floating-point numbers hold each of them exactly
        kind = np.float32 if reach < 2**24 else np.float64
        return a.astype(kind) @ b.astype(kind)
    near, exact = a.astype(np.float64) @ b.astype(np.float64), a.astype(np.int64) @ b.astype(np.int64)
    exact[(near > 2.0**63) | ((near > 2.0**62) & (exact < 0))] = np.iinfo(np.int64).max
    exact[(near < -(2.0**63)) | ((near < -(2.0**62)) & (exact > 0))] = np.iinfo(np.int64).min
    return exact


def without_spare_copies(order: np.ndarray, matrix: np.ndarray, keep: int) -> np.ndarray:
    """Of equal rows, only the first `keep` in `order`: no list of that many finds can hold another."""
    rows = np.ascontiguousarray(packed(matrix[order]))
    if not rows.size:
        return order[:keep]
    same = np.unique(rows.view(f"V{rows.shape[1] * rows.itemsize}")[:, 0], return_inverse=True)[1]
    by_copy = np.argsort(same, kind="stable")
    first = np.searchsorted(same[by_copy], same[by_copy])
    return order[np.sort(by_copy[np.arange(len(order)) - first < keep])]


class Best:
    """The highest scores of several rows, ties by smaller id."""

    def __init__(self, rows: int, size: int):
        self.size = size
        self.scores = np.full((rows, size), np.iinfo(np.int64).min)
        self.ids = np.full((rows, size), np.iinfo(np.int64).max)
        self.filled = np.zeros((rows, size), bool)

    def floor(self) -> np.ndarray:
        """What a score must reach, for each row, to be among the best."""
        return self.scores[:, -1]

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Offer the allowed scores of a matrix, whose columns belong to `ids`."""
        allowed = allowed & (scores >= self.floor()[rows][:, None])
        if allowed.sum() > 4 * self.size * len(rows) and scores.shape[1] > self.size:
            least = np.partition(np.where(allowed, scores, -np.inf), -self.size, axis=1)[:, -self.size]
            allowed &= scores >= least[:, None]
        row, column = np.nonzero(allowed)
        self.add_pairs(rows[row], scores[row, column].astype(np.int64), ids[column])

    def add_pairs(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(rows)
        if not len(touched):
            return
        rows = np.append(rows, np.repeat(touched, self.size))
        scores, ids = np.append(scores, self.scores[touched]), np.append(ids, self.ids[touched])
        filled = np.append(np.ones(len(rows) - touched.size * self.size, bool), self.filled[touched])
        order = np.lexsort((ids, ~filled, ~scores, rows))  # ~x turns the order of whole numbers round
        take = order[np.searchsorted(rows[order], touched)[:, None] + np.arange(self.size)]
        self.scores[touched], self.ids[touched], self.filled[touched] = scores[take], ids[take], filled[take]


class Search(Protocol):
    """What a block of queries finds; made from the block's payload."""

    def add(self, block: dict) -> None: ...

    def found(self) -> Iterator[list[pa.Array]]: ...


def blocks(frame: DataFrame, make: Callable[[pa.Table], dict]) -> DataFrame:
    """Turn each partition into a block, or into several if it is more than twice as large as a block should be."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, waiting, rows = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            payload = pickle.dumps(make(pa.Table.from_batches(waiting).combine_chunks()), 5)
            return pa.RecordBatch.from_arrays([pa.array([(part << 20) + number]), pa.array([(part + number) % STRIPES]), pa.array([payload], pa.binary())], ["part", "stripe", "payload"])

        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows > 2 * QUERY_ROWS:
                yield block()
                number, waiting, rows = number + 1, [], 0
        if rows:
            yield block()

    return frame.mapInArrow(run, BLOCKS)


def search(queries: DataFrame, candidates: DataFrame, start: Callable[[int, dict], Search], schema: str) -> DataFrame:
    """Let each block of queries see all blocks of candidates: one search for each stripe of them.

    start(part, payload) begins a search; both tables are written ones that come from `blocks`.
    """
    parts = [row.part for row in queries.select("part").collect()]
    if not parts:
        return queries.sparkSession.createDataFrame([], schema)
    every = candidates.select(F.explode(F.array(*map(F.lit, parts))).alias("query"), "stripe", F.col("part").alias("place"), "payload")
    own = queries.select(F.col("part").alias("query"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STRIPES - 1).cast("long"))).alias("stripe"), F.lit(-1).cast("long").alias("place"), "payload")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        going: Search | None = None
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            for query, place, payload in zip(batch.column("query").to_pylist(), batch.column("place").to_pylist(), batch.column("payload"), strict=True):
                content = pickle.loads(payload.as_buffer())
                if place >= 0:
                    going.add(content)
                    continue
                if going:
                    yield from (pa.RecordBatch.from_arrays(found, names) for found in going.found())
                going = start(query, content)
        if going:
            yield from (pa.RecordBatch.from_arrays(found, names) for found in going.found())

    cells = own.union(every).repartition(2 * STRIPES * len(parts), "query", "stripe").sortWithinPartitions("query", "stripe", "place")
    return cells.mapInArrow(run, schema)
