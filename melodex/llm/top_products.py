"""Exact search for the vectors with the highest inner products.

Candidates are taken by descending length. Vectors are turned so that their first components carry most of their
length, as the singular vectors of all data tell. The product of a few leading components and, by the inequality
of Cauchy and Schwarz, the lengths of the rest bound a score from above; only where that bound reaches a query's
worst find so far is the exact product of the whole numbers computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.llm.tables import Scratch
from melodex.llm.vectors import BLOCK_ROWS, QUERY_ROWS, Best, blocks, lengths, packed, products, search, usable, whole_numbers, without_spare_copies

_STEP = 2_048


def _second_moments(rows: DataFrame, scale: int) -> tuple[int, int, np.ndarray]:
    """The number of rows, of queries among them, and the sum of all vectors' outer products."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, queries, total = 0, 0, np.zeros((0, 0))
        for batch in batches:
            if "vector" in batch.schema.names:
                matrix = whole_numbers(batch.column("vector"), scale).astype(np.float64)
                sums = [(len(batch), int(np.asarray(batch.column("is_query").cast(pa.int8())).sum()), matrix.T @ matrix)]
            else:
                sums = [(n, q, np.frombuffer(m, np.float64).reshape(w, w)) for n, q, w, m in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            for rows, asked, moments in sums:
                more = max(len(moments) - len(total), 0)
                total = np.pad(total, (0, more))
                total[: len(moments), : len(moments)] += moments
                count, queries = count + rows, queries + asked
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([queries]), pa.array([len(total)]), pa.array([total.tobytes()], pa.binary())], ["rows", "queries", "width", "moments"])

    schema = "rows long, queries long, width long, moments binary"
    sums = rows.select("vector", "is_query").mapInArrow(add, schema).repartition(8).mapInArrow(add, schema).coalesce(1).mapInArrow(add, schema).first()
    return (sums.rows, sums.queries, np.frombuffer(sums.moments).reshape(sums.width, sums.width)) if sums else (0, 0, np.zeros((0, 0)))


class _TopProducts:
    """The best candidates of a block of queries, which sees candidates by descending length."""

    def __init__(self, part: int, queries: dict, turn: np.ndarray, size: int):
        self.part, self.ids, self.vectors, self.turn = part, queries["ids"], queries["vectors"], turn
        self.best, self.lengths = Best(len(self.ids), size), lengths(self.vectors)
        self.leading, self.rest = self.split(self.vectors)

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading components after the turn, and the lengths of what they leave."""
        leading = vectors.astype(np.float64) @ self.turn[: vectors.shape[1]]
        return leading, np.sqrt((lengths(vectors) ** 2 - (leading**2).sum(1)).clip(0))

    def add(self, block: dict) -> None:
        reach = lengths(block["vectors"])
        for begin in range(0, len(reach), _STEP):
            ids, vectors = block["ids"][begin : begin + _STEP], block["vectors"][begin : begin + _STEP]
            leading, rest = self.split(vectors)
            slack = 1e-6 * reach[begin]  # for the rounding of lengths and turned components
            for first in range(0, len(self.ids), _STEP):
                some = np.arange(first, min(first + _STEP, len(self.ids)))
                some = some[self.lengths[some] * (reach[begin] + slack) + 1 >= self.best.floor()[some]]
                if len(some):
                    self.compare(some, ids, vectors, leading, rest, slack)

    def compare(self, some: np.ndarray, ids: np.ndarray, vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, slack: float) -> None:
        most = self.leading[some] @ leading.T + self.rest[some][:, None] * rest
        possible = most + self.lengths[some][:, None] * slack + 1 >= self.best.floor()[some][:, None]
        possible &= self.ids[some][:, None] != ids
        many = possible.mean(1) > 0.02
        if many.any():
            self.best.add(some[many], products(self.vectors[some[many]], vectors), ids, possible[many])
        row, column = np.nonzero(possible & ~many[:, None])
        for begin in range(0, len(row), 1 << 16):  # few pairs are left in these rows
            r, c = row[begin : begin + (1 << 16)], column[begin : begin + (1 << 16)]
            own, found = np.unique(c), some[np.unique(r)]
            if len(own) * len(found) < 64 * len(r) or self.lengths.max() * lengths(vectors).max() >= 2**53:
                score = products(self.vectors[found], vectors[own])[np.searchsorted(found, some[r]), np.searchsorted(own, c)]
            else:
                width = min(vectors.shape[1], self.vectors.shape[1])
                score = np.einsum("ij,ij->i", self.vectors[some[r], :width].astype(np.float64), vectors[c, :width].astype(np.float64))
            good = score >= self.best.floor()[some[r]]
            self.best.add_pairs(some[r][good], score[good].astype(np.int64), ids[c][good])

    def found(self) -> Iterator[list[pa.Array]]:
        row, place = np.nonzero(self.best.filled)
        yield [pa.array((np.int64(self.part) << 24) + row), pa.array(self.ids[row]), pa.array(self.best.ids[row, place]), pa.array(self.best.scores[row, place])]


def top_products(rows: DataFrame, is_query: Column, *, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64, size: int = 20) -> DataFrame:
    """Find, for each query, the `size` other rows with the highest inner products: query_id, rank, the id, score.

    Queries are the rows for which `is_query` holds. Components count as floor(scale * component), so scores are whole
    numbers; ties go to the smaller id. Queries with fewer other rows get all of them. Rows whose vector is null, or
    holds a component that is null or not finite, take no part. Shorter vectors count as if zeros followed. Rows with
    the query's own id are never found; each of several queries with one id has its own results. Scores beyond the
    range of a long are set to its limits.
    """
    good = usable(rows, id_column, vector_column, F.coalesce(is_query, F.lit(False)).alias("is_query"))
    count, asked, moments = _second_moments(good, scale)
    turn = np.linalg.eigh(moments)[1][:, ::-1][:, : math.ceil(len(moments) / 4)]

    def in_order(table: pa.Table) -> dict:
        ids, vectors = np.asarray(table["id"]), whole_numbers(table["vector"].combine_chunks(), scale)
        order = without_spare_copies(np.argsort(ids, kind="stable"), vectors, size + 1)
        order = order[np.argsort(-lengths(vectors[order]), kind="stable")]
        return {"ids": ids[order], "vectors": packed(vectors[order])}

    def as_asked(table: pa.Table) -> dict:
        return {"ids": np.asarray(table["id"]), "vectors": packed(whole_numbers(table["vector"].combine_chunks(), scale))}

    scratch = Scratch(rows.sparkSession, "top-products")
    length = F.expr(f"aggregate(vector, 0D, (sum, x) -> sum + pow(floor({scale} * double(x)), 2))").alias("length")
    by_length = good.select("id", "vector", length).repartitionByRange(max(math.ceil(count / BLOCK_ROWS), 1), F.desc("length"), "id")
    candidates = scratch.write("candidates", blocks(by_length.drop("length"), in_order))
    queries = scratch.write("queries", blocks(good.where("is_query").select("id", "vector").repartition(max(math.ceil(asked / QUERY_ROWS), 1)), as_asked))
    found = search(queries, candidates, lambda part, block: _TopProducts(part, block, turn, size), "query long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size).select("query_id", "rank", F.col("id").alias(id_column), "score")


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 20 matches of every twentieth embedding among all embeddings."""
    return top_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
