"""Mine hard negatives: rows of other labels that come close to a row's own kind, but not too close.

Each block of candidates is held as a cover tree. To make inner products a matter of distance, every candidate gets
one more component that brings all to the same length; the product with a query then differs from that with a node's
centre by at most the query's length times the node's covering radius. Queries descend level by level, leave out nodes
that lie outside all their windows, take the most promising leaves first and compare whole numbers there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.llm.tables import Scratch
from melodex.llm.vectors import BLOCK_ROWS, QUERY_ROWS, Best, blocks, lengths, packed, products, search, usable, whole_numbers, without_spare_copies

_LEAF_ROWS, _LEVELS, _AT_ONCE, _STEP = 64, 12, 64, 1_024
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _children(points: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray] | None:
    """Deal members to centres further apart than `radius`, each member within it; the centre comes first.

    None if the members lie so far apart that most would stand alone.
    """
    found, left = [], members
    while len(left):
        if len(found) > len(members) // 8 + 1:
            return None
        ahead = left[:_AT_ONCE]
        apart = np.linalg.norm(points[ahead][:, None] - points[ahead], axis=2) > radius
        centres: list[int] = []
        for k in range(len(ahead)):
            if apart[k, centres].all():
                centres.append(k)
        centre = points[ahead[centres]]
        squares = (points[left] ** 2).sum(1)[:, None] - 2 * points[left] @ centre.T + (centre**2).sum(1)
        nearest, distance = squares.argmin(1), squares.min(1)
        nearest[centres] = np.arange(len(centres))
        taken = distance <= radius**2
        taken[centres] = True
        for k in range(len(centres)):
            own = left[taken & (nearest == k)]
            centre_row = ahead[centres[k]]
            found.append(np.append(centre_row, own[own != centre_row]))
        left = left[~taken]
    return found


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[dict[str, np.ndarray]]]:
    """An order of the rows, and the tree's levels from the root down.

    Each level divides the ordered rows into nodes: `start` is a node's first row and its centre, `radius` the distance
    of its furthest row once all have the same length, `parent` the node above. The last level holds the leaves.
    """
    reach = lengths(vectors)
    points = np.column_stack([vectors.astype(np.float64), np.sqrt((reach.max(initial=0) ** 2 - reach**2).clip(0))])

    def radius_of(node: np.ndarray) -> float:
        return float(np.linalg.norm(points[node] - points[node[0]], axis=1).max())

    nodes = [np.arange(len(vectors))]
    radii, parents = [radius_of(nodes[0])], [0]
    whole, levels = [False], []
    scale = radii[0]
    for _ in range(_LEVELS):
        levels.append((nodes, radii, parents))
        scale /= 2
        below: list[tuple[np.ndarray, float, int, bool]] = []
        for k, node in enumerate(nodes):
            parts = None if whole[k] or len(node) <= _LEAF_ROWS or radii[k] == 0 else [node] if radii[k] <= scale else _children(points, node, scale)
            if parts is None or len(parts) == 1:
                below.append((node, radii[k], k, parts is None))
            else:
                below += [(part, radius_of(part), k, False) for part in parts]
        nodes, radii, parents, whole = (list(c) for c in zip(*below, strict=True))
        if all(whole):
            break
    levels.append((nodes, radii, parents))
    order = np.concatenate(nodes)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return order, [{"start": place[[n[0] for n in nodes]], "radius": np.array(radii), "parent": np.array(parents)} for nodes, radii, parents in levels]


class _Windows:
    """The best finds of a block of queries, each with several windows of scores, among rows of its own or other labels."""

    def __init__(self, queries: dict, own_label: bool, size: int):
        self.own_label, self.numbers = own_label, queries["numbers"]
        self.ids, self.labels, self.vectors = queries["ids"], queries["labels"], queries["vectors"]
        self.low, self.high = queries["low"], queries["high"]  # a column for each window; unused ones are empty
        self.best, self.lengths = Best(self.low.size, size), lengths(self.vectors)

    def floors(self, rows: np.ndarray) -> np.ndarray:
        """The least score that still counts in each window of some queries."""
        return np.maximum(self.low[rows], self.best.floor().reshape(self.low.shape)[rows])

    def add(self, block: dict) -> None:
        if self.own_label:
            rows = np.flatnonzero(np.isin(self.labels, block["labels"]))
        else:
            rows = np.flatnonzero((self.labels != block["labels"][0]) | (block["labels"] != block["labels"][0]).any())
        for begin in range(0, len(rows), _STEP):
            self.descend(rows[begin : begin + _STEP], block)

    def inside(self, rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which nodes, with scores between `least` and `most`, reach into some window."""
        found, floors = np.zeros(most.shape, bool), self.floors(rows)
        for k in range(floors.shape[1]):
            found |= (most >= floors[:, k : k + 1]) & (least <= self.high[rows, k : k + 1])
        return found

    def descend(self, rows: np.ndarray, block: dict) -> None:
        vectors, reach = block["vectors"], self.lengths[rows][:, None]
        alive = np.ones((len(rows), 1), bool)
        for level in block["levels"]:
            alive = alive[:, level["parent"]]
            some = np.flatnonzero(alive.any(0))
            if not len(some):
                return
            centre = products(self.vectors[rows], vectors[level["start"][some]]).astype(np.float64)
            spread = reach * level["radius"][some] * (1 + 1e-9) + 1 + 1e-9 * np.abs(centre)
            alive[:, some] &= self.inside(rows, centre - spread, centre + spread)
            most = np.full(alive.shape, -np.inf)
            most[:, some] = centre + spread
        self.take_leaves(rows, block, alive, most)

    def take_leaves(self, rows: np.ndarray, block: dict, alive: np.ndarray, most: np.ndarray) -> None:
        """Compare with the rows of leaves, those with the highest possible scores first."""
        start = block["levels"][-1]["start"]
        end = np.append(start[1:], len(block["ids"]))
        leaves = np.argsort(-np.where(alive, most, -np.inf).max(0), kind="stable")
        leaves = leaves[alive[:, leaves].any(0)]
        chunks = np.cumsum(end[leaves] - start[leaves]) // _STEP
        for chunk in np.unique(chunks):
            some = leaves[chunks == chunk]
            still = alive[:, some] & (most[:, some] >= self.floors(rows).min(1)[:, None])
            some, asked = some[still.any(0)], rows[still.any(1)]
            for begin in range(0, (members := np.concatenate([np.arange(start[k], end[k]) for k in some] or [np.zeros(0, np.int64)])).size, 4 * _STEP):
                self.compare(asked, block, members[begin : begin + 4 * _STEP])

    def compare(self, rows: np.ndarray, block: dict, members: np.ndarray) -> None:
        score, ids = products(self.vectors[rows], block["vectors"][members]), block["ids"][members]
        allowed = (self.labels[rows][:, None] == block["labels"][members]) == self.own_label
        allowed &= self.ids[rows][:, None] != ids
        for k in range(self.low.shape[1]):
            self.best.add(rows * self.low.shape[1] + k, score, ids, allowed & (score >= self.low[rows, k : k + 1]) & (score <= self.high[rows, k : k + 1]))

    def found(self) -> Iterator[list[pa.Array]]:
        row, place = np.nonzero(self.best.filled)
        query, window = np.divmod(row, self.low.shape[1])
        yield [pa.array(self.numbers[query]), pa.array(self.ids[query]), pa.array(window), pa.array(self.best.ids[row, place]), pa.array(self.best.scores[row, place])]


def _best(found: DataFrame, size: int) -> DataFrame:
    """The best finds of each query and window over all stripes, with their rank."""
    rank = F.row_number().over(Window.partitionBy("query", "window").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, is_anchor: Column, *, id_column: str = "vec_id", vector_column: str = "embedding", label: str | Column = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Find rows of other labels whose score is a given share of that of an anchor's positives.

    A row's score is its inner product with the anchor, with components taken as floor(scale * component); higher scores
    come first, ties by smaller id. Anchors are the rows for which `is_anchor` holds, an anchor's positives its first
    other rows of the same label. For each anchor and positive, the first rows of other labels are returned whose
    score lies between `least_percent` and `most_percent` of the positive's. Columns: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    Rows without a label, and those whose vector is null or holds a component that is null or not finite, take no part.
    A positive with a negative score has no negatives. Rows with the anchor's own id are neither its positives nor its
    negatives; each of several anchors with one id has its own results.
    """
    label = F.col(label) if isinstance(label, str) else label
    good = usable(rows, id_column, vector_column, label.cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where("label is not null")
    count, asked = good.agg(F.count("*"), F.count_if("is_anchor")).first()

    def as_tree(table: pa.Table) -> dict:
        ids, labels, vectors = np.asarray(table["id"]), np.asarray(table["label"]), whole_numbers(table["vector"].combine_chunks(), scale)
        order = np.lexsort((ids, labels))
        order = without_spare_copies(order, np.column_stack([vectors, labels]), max(positives, negatives) + 1)
        tree, levels = cover_tree(vectors[order])
        order = order[tree]
        return {"ids": ids[order], "labels": labels[order], "vectors": packed(vectors[order]), "levels": levels}

    def as_anchors(table: pa.Table) -> dict:
        vectors = packed(whole_numbers(table["vector"].combine_chunks(), scale))
        every = np.ones((len(vectors), 1), np.int64)
        return {"numbers": np.asarray(table["number"]), "ids": np.asarray(table["id"]), "labels": np.asarray(table["label"]), "vectors": vectors,
                "low": every * _LOWEST, "high": every * _HIGHEST}

    def with_windows(table: pa.Table) -> dict:
        anchors, scores = as_anchors(table), table["scores"].combine_chunks()
        low, high = np.full((len(table), positives), _HIGHEST), np.full((len(table), positives), _LOWEST)
        for k, found in enumerate(scores.to_pylist()):
            for place, score in enumerate(found):
                low[k, place], high[k, place] = -(-least_percent * score // 100), most_percent * score // 100
        return anchors | {"low": low, "high": high}

    scratch = Scratch(rows.sparkSession, "hard-negatives")
    by_label = good.select("id", "vector", "label").repartitionByRange(max(math.ceil(count / BLOCK_ROWS), 1), "label", F.xxhash64("vector"), "id")
    trees = scratch.write("trees", blocks(by_label, as_tree))
    parts = max(math.ceil(asked / QUERY_ROWS), 1)
    anchors = scratch.write("anchors", good.where("is_anchor").select("id", "vector", "label").repartition(parts).withColumn("number", F.monotonically_increasing_id()))

    schema = "query long, id long, window long, found long, score long"
    asked_rows = scratch.write("asked", blocks(anchors.repartition(parts), as_anchors))
    near = search(asked_rows, trees, lambda part, block: _Windows(block, True, positives), schema)
    near = scratch.write("positives", _best(near, positives).select(F.col("query").alias("number"), "rank", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")))

    scores = near.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score")))["positive_score"].alias("scores"))
    windows = scratch.write("windows", blocks(anchors.join(scores, "number").repartition(parts), with_windows))
    far = _best(search(windows, trees, lambda part, block: _Windows(block, False, negatives), schema), negatives)
    return (far.select(F.col("query").alias("number"), F.col("id").alias("anchor_id"), (F.col("window") + 1).alias("place"), "rank", F.col("found").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(near.withColumnRenamed("rank", "place"), ["number", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. The label of every seventh row is shifted, so that labels overlap."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0, label=label)
